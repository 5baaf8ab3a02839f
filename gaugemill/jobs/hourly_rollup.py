"""Hourly rollup jobs: batch publishing, incremental updates and daily aggregation."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugemill.functions.epochs import DAY, floor_div
from gaugemill.functions.figures import merge_stats_aggs, parse_figure, stats_mean
from gaugemill.operators.hourly import (
    compute_formatted_hourly_stats,
    compute_hourly_partials,
)
from gaugemill.operators.samples import flatten, filter_invalid_timestamps
from gaugemill.schemas import (
    DAY_PARTITION_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    HOURLY_STATS_SCHEMA,
)
from gaugemill.session import cached
from gaugemill.sinks.folders import (
    repartition_for_write,
    read_dataset,
    save,
    write_batch,
    write_partitions,
)
from gaugemill.sinks.upsert import UpsertTable
from gaugemill.sources.archive import list_partitions, read_archive

_HOURLY_STATS_SCHEMA = (
    "name string, hour_start long, n long, n_values long, total double, min double, max double, "
    "n_runs int"
)


def publish_hourly_rollup(
    spark: SparkSession,
    table: str,
    path: str,
    quarantine: str,
    zone: str = "UTC",
    append: bool = False,
) -> list[str]:
    """Aggregate the archive ``table`` by metric and hour, and write hour-partitioned JSON Lines.

    By default, only the hourly partitions present in the archive are overwritten, so reruns are
    idempotent, even after a failure. The table must therefore contain all samples for those hours.
    Rows with invalid timestamps go to ``quarantine``. Returns the labels of the hours written.
    """
    samples = flatten(read_archive(spark, table))
    write_batch(filter_invalid_timestamps(samples), quarantine)

    observation = Observation()
    hourly_stats = repartition_for_write(
        compute_formatted_hourly_stats(samples, zone), HOUR_PARTITION_COLUMNS
    )
    observed = hourly_stats.observe(
        observation, F.collect_set("timestamp").alias("hours")
    )
    write_partitions(observed, path, HOUR_PARTITION_COLUMNS, "json", append)
    return sorted(observation.get["hours"])


def read_hourly_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Read the published hourly statistics."""
    return read_dataset(spark, path, HOURLY_STATS_SCHEMA, "json")


def folder_label() -> Column:
    """Format a published row's hourly partition columns as a timestamp label."""
    return F.format_string("%04d-%02d-%02d %02d:00:00", *HOUR_PARTITION_COLUMNS)


def roll_up_daily(
    hourly_stats: DataFrame, hourly_path: str, daily_path: str
) -> DataFrame:
    """Deduplicate hourly rows from append-mode runs, then write and return daily statistics.

    The hourly rollup has no sample counts, so the daily mean is an unweighted mean of hourly means.
    """
    deduplicated = save(_deduplicate_hours(hourly_stats), hourly_path)
    daily_stats = deduplicated.groupBy("name", *DAY_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_hours"),
        F.sum("n_dropped").alias("n_dropped"),
        F.min(parse_figure(F.col("min"))).alias("min"),
        F.max(parse_figure(F.col("max"))).alias("max"),
        F.avg(parse_figure(F.col("avg"))).alias("avg"),
    )
    return save(daily_stats, daily_path)


def _deduplicate_hours(hourly_stats: DataFrame) -> DataFrame:
    latest = F.max(F.struct("written_ts", "avg", "max", "min", "timestamp"))
    return (
        hourly_stats.groupBy("name", *HOUR_PARTITION_COLUMNS)
        .agg(latest.alias("latest"), (F.count("*") - 1).alias("n_dropped"))
        .select("name", "latest.*", *HOUR_PARTITION_COLUMNS, "n_dropped")
    )


class IncrementalRollup:
    """Hourly statistics updated incrementally from unprocessed archive partitions.

    A partition may contain late samples for any earlier hour; they are merged into that hour's
    stored aggregate. Processed partitions are committed atomically with the result, so a repeated
    or interrupted run never double-counts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, ["epoch_day"])

    def catch_up(self, archive: DataFrame, complete_until: int | None = None) -> int:
        """Process new partitions, one run per delivery day, and return the number of runs.

        Each partition is read only once, so pass the archive unfiltered. If data is still arriving,
        set ``complete_until`` to the time up to which it is complete, in epoch seconds; partitions
        that end after that time are deferred to a later run.
        """
        hours_by_day = self._new_folders(archive, complete_until)
        for day, hours in sorted(hours_by_day.items()):
            partition_filter = F.col("hour").isin(hours)
            for column, value in zip(DAY_PARTITION_COLUMNS, day, strict=True):
                partition_filter &= F.col(column) == value
            partitions = ["/".join((*day, hour)) for hour in sorted(hours)]
            self._add(flatten(archive.filter(partition_filter)), partitions)
        return len(hours_by_day)

    def read(self) -> DataFrame:
        """Return counts, statistics and the number of contributing runs per metric and hour."""
        return self._table.read(_HOURLY_STATS_SCHEMA).select(
            "name",
            "hour_start",
            "n",
            "n_values",
            "min",
            "max",
            stats_mean().alias("avg"),
            "n_runs",
        )

    def _new_folders(
        self, archive: DataFrame, complete_until: int | None
    ) -> Mapping[tuple[str, ...], list[str]]:
        processed = {
            tuple(partition.split("/")) for partition in self._table.progress()
        }
        pending = list_partitions(archive) - processed
        if complete_until is not None:
            cutoff_hour = datetime.fromtimestamp(complete_until, UTC).strftime(
                "%Y/%m/%d/%H"
            )
            pending = {
                partition for partition in pending if "/".join(partition) < cutoff_hour
            }
        hours_by_day = defaultdict(list)
        for *day, hour in pending:
            hours_by_day[tuple(day)].append(hour)
        return hours_by_day

    def _add(self, samples: DataFrame, partitions: list[str]) -> None:
        def merge_partials(df: DataFrame) -> DataFrame:
            return df.groupBy("name", "hour_start", "epoch_day").agg(
                *merge_stats_aggs(), F.sum("n_runs").cast("int").alias("n_runs")
            )

        updates = compute_hourly_partials(samples).withColumns(
            {"epoch_day": floor_div(F.col("hour_start"), DAY), "n_runs": F.lit(1)}
        )
        with cached(updates):
            self._table.merge(
                updates, partitions[0], merge_partials, progress=partitions
            )
