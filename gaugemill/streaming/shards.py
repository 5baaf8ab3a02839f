"""Track a consumer's position and the maximum event time for each shard."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.functions.epochs import floor_to
from gaugemill.operators.ordered import with_running_total
from gaugemill.sinks.folders import read_dataset, write_batch
from gaugemill.sinks.upsert import UpsertTable
from gaugemill.streaming.run import StreamRun

COUNTERS = ("n_read", "n_skipped", "n_rejected", "n_late")

_PROGRESS_COLUMNS = ("start", "position", "clock")
_LEDGER_SCHEMA = ", ".join(
    ["shard string", *(f"{name} long" for name in (*_PROGRESS_COLUMNS, *COUNTERS))]
)
_RECORD_KEY = ["shard", "seq"]
_RECEIVED_SCHEMA = "shard string, seq long, batch string"
_ATTACHED = "attached"

# Shard name used to count the records of an unsharded feed.
_DEFAULT_SHARD = "all"


class ShardOrderError(RuntimeError):
    """Raised when a job that requires per-shard ordering receives an out-of-order record."""


@dataclass(frozen=True)
class ReceivedBatch:
    """A deduplicated batch: the ``records`` to process, and any ``skipped`` as backlog."""

    batch: str
    records: DataFrame
    skipped: DataFrame | None = None


class ShardLedger:
    """Stores a consumer's progress and counters per shard, and the key of every received record.

    Progress consists of the exclusive starting seq (``start``), the highest seq read
    (``position``) and the maximum event time seen (``clock``). A job commits each batch here as
    its last step, so any batch in the ledger is complete.
    """

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self._spark = spark
        self._received = f"{checkpoint}/received"
        self._table = UpsertTable(spark, f"{checkpoint}/shards")

    def is_new(self) -> bool:
        """Return whether the consumer has neither set start positions nor read any records."""
        return self._table.is_new()

    def entries(self) -> DataFrame:
        """Return one row per shard seen so far."""
        return self._table.read(_LEDGER_SCHEMA)

    def accounts(self) -> DataFrame:
        """Return each shard's start and current positions, and its skipped, read and rejected counts."""
        return self.entries().select(
            "shard",
            F.col("start").alias("start_seq"),
            F.coalesce("position", "start").alias("last_seq"),
            "n_skipped",
            "n_read",
            "n_rejected",
        )

    def totals(self) -> dict[str, int]:
        """Return the counters summed over all shards and runs."""
        sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTERS)
        return self.entries().coalesce(1).agg(*sums).first().asDict()

    def has_recorded(self, batch_id: str) -> bool:
        """Return whether a retried batch has already been committed."""
        return self._table.has_applied(batch_id)

    def attach_after(self, backlog: DataFrame) -> None:
        """Start each shard after its last record in ``backlog``, if the consumer is new.

        This is a no-op on restart, so records that arrived during downtime are not skipped.
        """
        if self.is_new():
            self._merge(
                backlog.groupBy("shard").agg(F.max("seq").alias("start")), _ATTACHED
            )

    def after_start(self, records: DataFrame) -> DataFrame:
        """Filter out backlog records, for jobs that do not otherwise use this ledger."""
        if self.is_new():
            return records
        return (
            self._located(records).filter(~F.col("is_backlog")).select(*records.columns)
        )

    def receive(
        self, df: DataFrame, batch_id: str, in_order: bool = False
    ) -> ReceivedBatch:
        """Deduplicate records within and across batches, and add each shard's ``saved_clock``.

        Records are keyed by shard and seq, and the earliest arrival is kept. Seqs have gaps and
        segments may arrive out of order, so a seq below the current position is not necessarily a
        duplicate and is checked against the received keys. If it is new and ``in_order`` is set,
        :class:`ShardOrderError` is raised before anything is written. Payloads are not shuffled
        for an in-order batch without duplicates.
        """
        if "shard" not in df.columns:
            default_key_columns = {
                "shard": F.lit(_DEFAULT_SHARD),
                "seq": F.lit(None).cast("long"),
            }
            return ReceivedBatch(batch_id, df.withColumns(default_key_columns))

        lookup_seq = F.when(F.col("is_behind") | F.col("is_backlog"), F.col("seq"))
        max_key_count, has_backlog, min_lookup_seq, max_lookup_seq = (
            self._located(df.groupBy(*_RECORD_KEY).count())
            .agg(
                F.max("count"),
                F.bool_or("is_backlog"),
                F.min(lookup_seq),
                F.max(lookup_seq),
            )
            .first()
        )
        if min_lookup_seq is not None:
            seen = read_dataset(self._spark, self._received, _RECEIVED_SCHEMA)
            seen = seen.filter(
                F.col("seq").between(min_lookup_seq, max_lookup_seq)
                & (F.col("batch") != batch_id)
            )
            # Force a sort-merge join: keys compress so well that Spark would otherwise broadcast
            # millions of them through the driver.
            df = df.join(seen.hint("merge"), _RECORD_KEY, "anti")
        if (max_key_count or 0) > 1:
            earliest = F.min(
                F.struct("arrival_ts", *df.drop(*_RECORD_KEY, "arrival_ts").columns)
            )
            df = (
                df.groupBy(*_RECORD_KEY)
                .agg(earliest.alias("first"))
                .select(*_RECORD_KEY, "first.*")
            )

        flagged = self._located(df)
        records = flagged.filter(~F.col("is_backlog"))
        if (
            in_order
            and min_lookup_seq is not None
            and (out_of_order := records.filter("is_behind").first())
        ):
            raise ShardOrderError(
                f"Seq {out_of_order.seq} of shard {out_of_order.shard} came after a higher one"
            )
        write_batch(df.select(*_RECORD_KEY), self._received, batch_id)
        skipped = flagged.filter("is_backlog") if has_backlog else None
        return ReceivedBatch(batch_id, records.drop("is_backlog", "is_behind"), skipped)

    def record(
        self, received: ReceivedBatch, processed: DataFrame, **extra_aggs: Column
    ) -> None:
        """Commit a batch to the ledger. ``processed`` has one row per record in the batch.

        ``extra_aggs`` aggregate those rows into additional progress columns and counters.
        """
        updates = processed.groupBy("shard").agg(
            F.max("seq").alias("position"),
            F.count("*").alias("n_read"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        if received.skipped is not None:
            skipped_counts = received.skipped.groupBy("shard").agg(
                F.count("*").alias("n_skipped")
            )
            updates = updates.unionByName(skipped_counts, allowMissingColumns=True)
        self._merge(updates, received.batch)

    def _located(self, records: DataFrame) -> DataFrame:
        def is_at_or_before(position_column: str) -> Column:
            return (F.col("seq") <= F.col(position_column)).eqNullSafe(True)

        return records.join(
            self.entries().select("shard", *_PROGRESS_COLUMNS), "shard", "left"
        ).select(
            *records.columns,
            is_at_or_before("start").alias("is_backlog"),
            is_at_or_before("position").alias("is_behind"),
            F.col("clock").alias("saved_clock"),
        )

    def _merge(self, updates: DataFrame, batch_id: str) -> None:
        def aggregate_by_shard(df: DataFrame) -> DataFrame:
            return df.groupBy("shard").agg(
                *(F.max(name).alias(name) for name in _PROGRESS_COLUMNS),
                *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTERS),
            )

        missing_columns = [
            name
            for name in (*_PROGRESS_COLUMNS, *COUNTERS)
            if name not in updates.columns
        ]
        aligned_updates = updates.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("long"))
        )
        self._table.merge(aligned_updates, batch_id, aggregate_by_shard)


def with_lateness(
    samples: DataFrame, window_seconds: int, allowed_delay: int = 0
) -> DataFrame:
    """Add ``shard_clock``, ``window_end`` and ``late`` to received samples with a ``reason`` column.

    ``shard_clock`` is the maximum event time of the preceding accepted records in the same shard.
    A record is late if that time, minus the allowed delay, has reached the end of its window.
    Spark's watermark only advances between batches, so it would make lateness depend on batch size.
    """
    accepted_time = F.when(F.col("reason").isNull(), F.col("timestamp"))
    with_shard_clock = with_running_total(
        samples, ["shard"], "seq", {"shard_clock": (F.max, accepted_time)}
    )
    return with_shard_clock.withColumns(
        {
            "shard_clock": F.greatest("shard_clock", "saved_clock"),
            "window_end": floor_to(accepted_time, window_seconds) + window_seconds,
        }
    ).withColumn(
        "late",
        (F.col("shard_clock") - allowed_delay >= F.col("window_end")).eqNullSafe(True),
    )


def start_capture(run: StreamRun, records: DataFrame, path: str) -> None:
    """Write every record to a table exactly once, despite duplicate or out-of-order delivery.

    Call :meth:`ShardLedger.attach_after` first to start at the latest records.
    """
    ledger = ShardLedger(run.spark, run.checkpoint)

    def capture_batch(batch_df: DataFrame, batch_id: str) -> None:
        if ledger.has_recorded(batch_id):
            return
        received = ledger.receive(batch_df, batch_id)
        sorted_records = received.records.select(
            *batch_df.columns
        ).sortWithinPartitions(*_RECORD_KEY)
        write_batch(sorted_records, path, batch_id)
        ledger.record(received, received.records)

    run.for_each_batch("capture", records, capture_batch)
