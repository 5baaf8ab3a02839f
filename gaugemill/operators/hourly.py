"""Hourly aggregates per metric, based on event time."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gaugemill.functions import epochs
from gaugemill.functions.figures import (
    format_figure,
    finite_or_null,
    min_max_avg,
    reproducible_mean,
    stats_aggs,
)
from gaugemill.operators.samples import filter_valid_timestamps, hour_start
from gaugemill.schemas import HOUR_PARTITION_COLUMNS, VALUE


def compute_formatted_hourly_stats(
    samples: DataFrame, timezone: str = "UTC"
) -> DataFrame:
    """Compute the published rollup: hourly min, max and mean as strings with two decimals."""
    stats = _group_by_local_hour(samples, timezone).agg(
        format_figure(F.min(VALUE)).alias("min"),
        format_figure(F.max(VALUE)).alias("max"),
        format_figure(reproducible_mean(F.col(VALUE))).alias("avg"),
    )
    return _with_hour_labels(stats, "timestamp").select(
        "name", "timestamp", "min", "max", "avg", *HOUR_PARTITION_COLUMNS
    )


def compute_hourly_stats(samples: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute unrounded stats per local hour. An hour repeated when DST ends yields one row."""
    stats = _group_by_local_hour(samples, timezone).agg(
        F.count("*").alias("n"), *min_max_avg(F.col(VALUE))
    )
    return _with_hour_labels(stats, "hour_label").select(
        "name", "hour_label", *HOUR_PARTITION_COLUMNS, "n", "min", "max", "avg"
    )


def compute_hourly_partials(samples: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates of the finite values per metric and ``hour_start``."""
    return (
        filter_valid_timestamps(samples)
        .groupBy("name", hour_start())
        .agg(*stats_aggs(finite_or_null(F.col(VALUE))))
    )


def _group_by_local_hour(samples: DataFrame, timezone: str) -> GroupedData:
    local_hour = epochs.floor_to(
        epochs.local_seconds(F.col("timestamp"), timezone), epochs.HOUR
    )
    return filter_valid_timestamps(samples).groupBy(
        "name", local_hour.alias("local_hour")
    )


def _with_hour_labels(stats: DataFrame, label_col: str) -> DataFrame:
    local_hour = F.col("local_hour")
    return stats.withColumns(
        {label_col: epochs.hour_label(local_hour), **epochs.calendar_parts(local_hour)}
    )
