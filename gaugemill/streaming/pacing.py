"""Watermarks aligned to the slowest shard, for jobs that write each window once.

Spark's built-in watermark follows the fastest shard and silently drops late records. To avoid this,
an ingest query reads the feed and tracks per-shard progress. It forwards the records, followed by a
progress marker: the arrival time that all shards have passed. Only markers advance the watermark.
Records older than the latest marker go to a side table, so windowed queries never drop data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from gaugemill import files
from gaugemill.functions.epochs import epoch_seconds
from gaugemill.functions.payloads import normalize_payload
from gaugemill.operators.ingest import MAX_AHEAD_SECONDS, TIMELY_RANGE_SECONDS
from gaugemill.schemas import STREAM_RECORD_SCHEMA
from gaugemill.sinks.folders import read_dataset, write_batch_if_nonempty
from gaugemill.sources.feeds import build_file_stream_reader
from gaugemill.streaming.relay import Relay
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.shards import ShardLedger

_MAX_EPOCH_SECONDS = epoch_seconds("9999-01-01")


class PacedFeed:
    """Starts ingesting a feed and exposes its deduplicated, on-time records as ``records``.

    Late records are written unchanged to the run's ``too_late`` side table and counted as
    ``n_late`` in the ``ledger``. If the run has no trigger interval, the constructor blocks until
    all available data is ingested. Windows use arrival time or, with ``on_sample_time``, the event
    time of timely samples. ``prepare`` is applied before records are forwarded, so transformations
    shared by several downstream queries run only once.
    """

    def __init__(
        self,
        run: StreamRun,
        feed: DataFrame,
        on_sample_time: bool = False,
        name: str = "feed",
        prepare: Callable[[DataFrame], DataFrame] = lambda records: records,
    ) -> None:
        self._prepare = prepare
        self._spread = TIMELY_RANGE_SECONDS if on_sample_time else 0
        self._run = run
        self._marks = f"{run.checkpoint}/{name}/marks"
        self._shards = run.shards if "shard" in feed.columns else 1
        self._relay = Relay(run.spark, f"{run.checkpoint}/{name}/relay")
        self.ledger = ShardLedger(run.spark, f"{run.checkpoint}/{name}")
        self.records = self._relay.stream(prepare(feed).schema)

        files.make_folder(run.spark, self._marks)
        marker_times = (
            filename.partition("_")[0]
            for filename in files.list_folder(run.spark, self._marks)
        )
        self._closed = max(map(int, filter(None, marker_times)), default=None)
        ingest_query = run.for_each_batch(f"{name}/intake", feed, self._take_in)
        if run.trigger_seconds is None:
            ingest_query.awaitTermination()
            if run.has_ended():
                self._mark(_MAX_EPOCH_SECONDS, "end")

    def watermarked(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add a marker-driven watermark on ``time_column`` to a stream derived from ``records``."""
        max_ts = F.timestamp_seconds(F.lit(_MAX_EPOCH_SECONDS))
        marker_ts = F.timestamp_seconds(F.col("value").cast("long"))
        # A batch may contain data, markers or both. The state schema must be the same in each case,
        # so make the data columns nullable to match the marker columns.
        nullable_columns = {
            name: F.when(F.col(time_column).isNotNull(), F.col(name))
            for name in df.columns
        }
        # Spark uses the minimum of the two watermarks, so push the data's to the maximum timestamp.
        data_stream = df.withColumns(nullable_columns).unionByName(
            self._mark_rows(df.schema, time_column, F.greatest(marker_ts, max_ts)),
            allowMissingColumns=True,
        )
        # Spark also drops rows exactly at the watermark, hence the extra second.
        delay = f"{self._spread + 1} seconds"
        marker_stream = self._mark_rows(
            df.schema, time_column, marker_ts
        ).withWatermark(time_column, delay)
        return (
            data_stream.withWatermark(time_column, delay)
            .filter(F.col(time_column) < max_ts)
            .unionByName(
                marker_stream.filter(F.col(time_column) > max_ts),
                allowMissingColumns=True,
            )
        )

    def _take_in(self, batch_df: DataFrame, batch_id: str) -> None:
        if not self.ledger.has_recorded(batch_id):
            receipt = self.ledger.receive(batch_df, batch_id)
            arrival_time = F.unix_seconds("arrival_ts")
            cutoff = F.lit(self._closed).cast("long")
            is_late = (arrival_time < cutoff).eqNullSafe(True)
            if self._spread:
                event_time = F.from_json(
                    normalize_payload(F.col("payload")), "timestamp long"
                )["timestamp"]
                is_window_open = event_time.between(
                    cutoff - self._spread, arrival_time + MAX_AHEAD_SECONDS
                )
                is_late &= ~is_window_open.eqNullSafe(True)
            records = receipt.records.select(*batch_df.columns)
            if self._closed is not None:
                write_batch_if_nonempty(
                    records.filter(is_late), self._run.side_table("too_late"), batch_id
                )
            self._relay.send(self._prepare(records.filter(~is_late)), batch_id)
            shard_aggs = {"clock": F.max(arrival_time), "n_late": F.count_if(is_late)}
            self.ledger.record(receipt, receipt.records, **shard_aggs)
        if (next_cutoff := self._reached()) is not None:
            self._mark(next_cutoff, batch_id)

    def _reached(self) -> int | None:
        """Return the arrival time before which no more records are expected. It never decreases."""
        slowest_shard_time = F.when(F.count("clock") >= self._shards, F.min("clock"))
        lag_bounded_time = F.greatest(
            slowest_shard_time, F.max("clock") - F.lit(self._run.max_lag_seconds)
        )
        cutoff = F.greatest(
            F.lit(self._closed), lag_bounded_time - self._run.max_disorder_seconds
        )
        return self.ledger.entries().coalesce(1).agg(cutoff).first()[0]

    def _mark(self, cutoff: int, batch_id: str) -> None:
        self._closed = cutoff
        if not files.exists(
            self._run.spark, path := f"{self._marks}/{cutoff}_{batch_id}"
        ):
            files.write_text(self._run.spark, f"{self._marks}/_draft", str(cutoff))
            files.rename(self._run.spark, f"{self._marks}/_draft", path)

    def _mark_rows(
        self, schema: StructType, time_column: str, timestamp: Column
    ) -> DataFrame:
        """Return a stream with one row per progress marker.

        Other string and numeric columns are zero-filled, since a join would filter out null keys
        before the watermark is computed. The zeros are derived from the marker because the
        optimizer would fold literals into the aggregates.
        """
        zero = F.instr("value", " ")
        fillable_fields = [
            field
            for field in schema
            if isinstance(field.dataType, StringType | NumericType)
        ]
        zero_columns = (
            zero.cast(field.dataType).alias(field.name) for field in fillable_fields
        )
        return (
            build_file_stream_reader(self._run.spark)
            .text(self._marks)
            .select(timestamp.alias(time_column), *zero_columns)
        )


def read_too_late_records(spark: SparkSession, side_tables_path: str) -> DataFrame:
    """Read the records that arrived after their windows had been written."""
    return read_dataset(spark, f"{side_tables_path}/too_late", STREAM_RECORD_SCHEMA)


def count_excluded_records(
    spark: SparkSession, side_tables_path: str
) -> dict[str, int]:
    """Count the rejected and late records in a job's side tables by exclusion reason."""
    rejected = read_dataset(spark, f"{side_tables_path}/rejected", "reason string")
    too_late = read_too_late_records(spark, side_tables_path).select(F.lit("too_late"))
    return dict(rejected.union(too_late).groupBy("reason").count().collect())
