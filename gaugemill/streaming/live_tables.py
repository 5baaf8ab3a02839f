"""Tables updated incrementally from the stream. Out-of-order and late records are always merged."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.functions import epochs
from gaugemill.functions.figures import (
    is_finite,
    merge_stats_aggs,
    stats_aggs,
    stats_mean,
)
from gaugemill.operators import windows
from gaugemill.operators.hourly import compute_hourly_partials
from gaugemill.operators.ingest import (
    parse_and_validate_samples,
    parse_flat_samples,
    has_valid_timestamp,
    parse_typed_samples,
)
from gaugemill.operators.inventory import with_inventory_entry
from gaugemill.operators.samples import filter_valid_measurements, has_series_key
from gaugemill.schemas import HOUR_PARTITION_COLUMNS, SERIES_KEYS, VALUE
from gaugemill.session import cached, session_settings, get_shuffle_partition_count
from gaugemill.sinks.change_log import ChangeLog, combine_shared_days
from gaugemill.sinks.upsert import UpsertTable
from gaugemill.streaming.run import StreamRun

# About 200,000 samples per shuffle partition. The default 64 MB is too large to group and sort.
_SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


class IngestCounters:
    """Running counts of records and bytes per metric name. Invalid payloads share one row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path)

    def start(self, run: StreamRun, records: DataFrame) -> None:
        """Start counting ``records``, publishing all counters after each batch."""
        counters = (
            parse_and_validate_samples(records)
            .groupBy("valid", "name")
            .agg(
                F.count("*").alias("n"),
                F.count(VALUE).alias("n_values"),
                F.sum(F.octet_length("payload")).alias("bytes"),
                F.max(F.unix_millis("arrival_ts")).alias("last_arrival_ms"),
            )
        )
        run.for_each_batch(
            "ingest-counters", counters, self._table.replace, mode="complete"
        )

    def read(self) -> DataFrame:
        """Return the most recently published counters."""
        return self._table.read()


class LiveTable(ABC):
    """Base class for tables of partial aggregates that merge each micro-batch exactly once.

    Each batch is pre-aggregated to one row per key, so a hot key costs no more than any other.
    Only those rows are written, regardless of the table's size.
    """

    _QUERY: str
    _ORDER: tuple[str, ...] = ("timestamp",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = ChangeLog(spark, path, self._combine, self._ORDER)

    def start(self, run: StreamRun, records: DataFrame) -> None:
        """Start merging ``records`` into the table."""
        run.for_each_batch(self._QUERY, self._samples(records), self._merge)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current contents."""

    @abstractmethod
    def _samples(self, records: DataFrame) -> DataFrame:
        """Parse raw records into the samples this table needs."""

    @abstractmethod
    def _reduce(self, samples: DataFrame) -> DataFrame:
        """Aggregate one batch of samples into the table's schema."""

    @abstractmethod
    def _combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    def _merge(self, samples: DataFrame, batch_id: str) -> None:
        self._table.append(self._reduce(samples), batch_id)


class FirstSamples(LiveTable):
    """The first sample of every published five-second window."""

    _QUERY = "first-samples"

    def read(self) -> DataFrame:
        """Return each window's sample count and the seq and value of its earliest arrival."""
        return windows.finalize_first_samples(self._table.read())

    def _samples(self, records: DataFrame) -> DataFrame:
        return parse_flat_samples(records).select("name", "arrival_ts", "seq", VALUE)

    def _reduce(self, samples: DataFrame) -> DataFrame:
        return windows.compute_first_sample_partials(samples)

    def _combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("name", "timestamp").agg(
            F.sum("n").alias("n"), F.min("first").alias("first")
        )


class FieldSummaries(LiveTable):
    """Five-second summaries of every numeric sample field, regardless of its name."""

    _QUERY = "field-summaries"

    def read(self) -> DataFrame:
        """Return statistics per metric, field and published window."""
        return windows.finalize_field_summaries(self._table.read())

    def _samples(self, records: DataFrame) -> DataFrame:
        return parse_typed_samples(records).select("name", "arrival_ts", "fields")

    def _reduce(self, samples: DataFrame) -> DataFrame:
        return windows.compute_field_partials(samples)

    def _combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("name", "field", "timestamp").agg(*merge_stats_aggs())


class LiveHourlyFigures(LiveTable):
    """The hourly rollup, maintained directly from the stream. Late samples update their hour.

    It is partitioned by hour like the published rollup. A batch rewrites the affected partitions.
    """

    _QUERY = "hourly-figures"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, HOUR_PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        """Return sample counts and statistics over finite values, per metric and hour."""
        label = epochs.hour_label(F.col("hour_start")).alias("hour_label")
        mean = stats_mean().alias("avg")
        return self._table.read().select(
            "name", label, "n", "n_values", "min", "max", mean
        )

    def _samples(self, records: DataFrame) -> DataFrame:
        return parse_flat_samples(records).select("name", "timestamp", VALUE)

    def _reduce(self, samples: DataFrame) -> DataFrame:
        return compute_hourly_partials(samples).withColumns(
            epochs.calendar_parts(F.col("hour_start"))
        )

    def _combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("name", "hour_start", *HOUR_PARTITION_COLUMNS).agg(
            *merge_stats_aggs()
        )

    def _merge(self, samples: DataFrame, batch_id: str) -> None:
        with cached(self._reduce(samples)) as changes:
            self._table.merge(changes, batch_id, self._combine)


class LatestValues(LiveTable):
    """The latest value of every series. Late or duplicate samples never overwrite a newer value."""

    _QUERY = "latest-values"
    _ORDER = ()
    _READING = ("timestamp", "seq", VALUE, "esxhostname")

    def read(self) -> DataFrame:
        """Return the latest record per series by timestamp, breaking ties by highest seq."""
        return self._table.read().select(
            *SERIES_KEYS, "seq", "timestamp", VALUE, "esxhostname"
        )

    def _samples(self, records: DataFrame) -> DataFrame:
        is_valid = has_series_key() & is_finite(F.col(VALUE)) & has_valid_timestamp()
        samples = parse_flat_samples(records, ["source", "cpu", "esxhostname"]).filter(
            is_valid
        )
        return samples.select(*SERIES_KEYS, *self._READING)

    def _reduce(self, samples: DataFrame) -> DataFrame:
        return self._combine(samples)

    def _combine(self, partials: DataFrame) -> DataFrame:
        latest = partials.groupBy(*SERIES_KEYS).agg(
            F.max(F.struct(*self._READING)).alias("latest")
        )
        return latest.select(*SERIES_KEYS, "latest.*")


class MergedSamples(LiveTable):
    """One row per series and timestamp, bootstrapped from the archive and upserted from the stream.

    Stream records are deduplicated by keeping the highest seq. Each batch writes only its own
    samples, and only days that appear in multiple batches are merged on read.
    """

    _QUERY = "merged-samples"
    _KEY = (*SERIES_KEYS, "timestamp")

    def __init__(self, spark: SparkSession, path: str) -> None:
        combine = partial(combine_shared_days, key=self._KEY, combine=self._combine)
        self._table = ChangeLog(spark, path, combine, self._ORDER)

    def load(self, samples: DataFrame) -> None:
        """Bootstrap the table with the maximum archived value per key, unless already populated."""
        if self._table.last_batch() is None:
            archived = self._as_rows(
                samples.withColumn("seq", F.lit(None).cast("long"))
            )
            self._table.append(self._combine(archived), "archive")

    def read(self) -> DataFrame:
        """Return the samples with their merge ``action``: kept, inserted or matched."""
        action = (
            F.when(F.col("seq").isNull(), "kept")
            .when(F.col("archived").isNull(), "inserted")
            .otherwise("matched")
        )
        value = F.coalesce("streamed", "archived")
        return self._table.read().select(
            *self._KEY, value.alias(VALUE), action.alias("action")
        )

    def _samples(self, records: DataFrame) -> DataFrame:
        return self._as_rows(parse_flat_samples(records, ["source", "cpu"]))

    def _reduce(self, samples: DataFrame) -> DataFrame:
        return self._combine(samples)

    def _combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self._KEY).agg(
            F.max("archived").alias("archived"),
            F.max_by("streamed", "seq").alias("streamed"),
            F.max("seq").alias("seq"),
        )

    def _merge(self, samples: DataFrame, batch_id: str) -> None:
        # A write task holds two copies of its rows, so use at least twice the input partition count.
        query_session = samples.sparkSession
        num_partitions = max(
            get_shuffle_partition_count(query_session),
            2 * samples.rdd.getNumPartitions(),
        )
        settings = {
            **_SMALL_PARTITION_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        with session_settings(query_session, settings):
            super()._merge(samples, batch_id)

    def _as_rows(self, samples: DataFrame) -> DataFrame:
        is_streamed = F.col("seq").isNotNull()
        return (
            filter_valid_measurements(samples)
            .filter(has_series_key())
            .select(
                *self._KEY,
                F.when(~is_streamed, F.col(VALUE)).alias("archived"),
                F.when(is_streamed, F.col(VALUE)).alias("streamed"),
                "seq",
            )
        )


class TeamUsage(LiveTable):
    """Usage per owning team, metric and minute, using the inventory as of each sample's arrival.

    ``read_inventory`` is called for each batch, so new scans take effect without a restart.
    """

    _QUERY = "team-usage"
    _ORDER = ("minute_start",)
    _KEY = ("known", "team", "name", "minute_start")

    def __init__(
        self, spark: SparkSession, path: str, read_inventory: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, path)
        self._read_inventory = read_inventory

    def read(self) -> DataFrame:
        """Return usage statistics. ``known`` is false where the host had not been scanned yet."""
        return self._table.read().select(
            *self._KEY, "n", stats_mean().alias("avg"), "max"
        )

    def _samples(self, records: DataFrame) -> DataFrame:
        samples = parse_flat_samples(records, ["esxhostname"]).filter(
            is_finite(F.col(VALUE))
        )
        return samples.select("esxhostname", "name", "arrival_ts", VALUE)

    def _reduce(self, samples: DataFrame) -> DataFrame:
        arrival_ts = F.col("arrival_ts")
        return (
            with_inventory_entry(
                samples, "esxhostname", arrival_ts, self._read_inventory(), ["team"]
            )
            .groupBy(
                F.col("entry").isNotNull().alias("known"),
                F.col("entry.team").alias("team"),
                "name",
                epochs.floor_to(F.unix_seconds(arrival_ts), epochs.MINUTE).alias(
                    "minute_start"
                ),
            )
            .agg(*stats_aggs(F.col(VALUE)))
        )

    def _combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self._KEY).agg(*merge_stats_aggs())

    def _merge(self, samples: DataFrame, batch_id: str) -> None:
        # The inventory lookup reads the samples twice, so cache them to avoid reparsing.
        with cached(samples):
            super()._merge(samples, batch_id)
