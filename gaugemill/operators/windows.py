"""Tumbling-window summaries per metric, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.functions.figures import stats_aggs, stats_mean, stats_min_or_nan
from gaugemill.operators.columns import join_null_safe
from gaugemill.schemas import VALUE

WINDOW_SECONDS = 5

# Single-sample windows have no spread to chart, so they are not published.
MIN_SAMPLES = 2


def tumbling_window(time_col: str | Column, seconds: int) -> Column:
    """Return the epoch-aligned ``[start, end)`` window for a timestamp column."""
    return F.window(time_col, f"{seconds} seconds")


def window_end_ms() -> Column:
    """Return the end of the ``window`` column in epoch milliseconds."""
    return F.unix_millis("window.end")


def compute_window_partials(
    samples: DataFrame,
    time_col: str | Column,
    seconds: int = WINDOW_SECONDS,
    keys: Sequence[str] = ("name",),
) -> DataFrame:
    """Compute mergeable partial aggregates per key and window.

    ``timestamp`` is the window end in epoch milliseconds. Map-side aggregation means that even a
    hot metric shuffles only one row per task and window. Rows with a null ``time_col`` are dropped.
    """
    partials = samples.groupBy(*keys, tumbling_window(time_col, seconds)).agg(
        *stats_aggs(F.col(VALUE))
    )
    return partials.withColumn("timestamp", window_end_ms()).drop("window")


def finalize_summaries(
    partials: DataFrame, min_samples: int = MIN_SAMPLES, keys: Sequence[str] = ("name",)
) -> DataFrame:
    """Convert partial aggregates to summaries for windows with at least ``min_samples`` samples.

    Null values count toward ``min_samples``. Any NaN makes the maximum, minimum and mean NaN.
    """
    return partials.filter(F.col("n") >= min_samples).select(
        *keys,
        F.col("max").alias("maxCPU"),
        stats_min_or_nan().alias("minCPU"),
        stats_mean().alias("avgCPU"),
        "timestamp",
    )


def compute_window_summaries(
    samples: DataFrame,
    time_col: str | Column,
    seconds: int = WINDOW_SECONDS,
    min_samples: int = MIN_SAMPLES,
    keys: Sequence[str] = ("name",),
) -> DataFrame:
    """Compute the maximum, minimum and mean for windows with at least ``min_samples`` samples."""
    return finalize_summaries(
        compute_window_partials(samples, time_col, seconds, keys), min_samples, keys
    )


def compute_first_sample_partials(
    samples: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute each window's sample count and first sample, ordered by arrival time then ``seq``.

    Merge these partial aggregates with ``sum(n)`` and ``min(first)``.
    """
    sample_struct = F.struct(
        F.unix_micros("arrival_ts").alias("arrival_us"), "seq", VALUE
    )
    return (
        samples.groupBy("name", tumbling_window("arrival_ts", seconds))
        .agg(F.count("*").alias("n"), F.min(sample_struct).alias("first"))
        .select("name", window_end_ms().alias("timestamp"), "n", "first")
    )


def finalize_first_samples(
    partials: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Return the first sample of each window with at least ``min_samples`` samples.

    ``partials`` is the output of :func:`compute_first_sample_partials`.
    """
    return partials.filter(F.col("n") >= min_samples).select(
        "name",
        "timestamp",
        "n",
        F.col("first.seq").alias("first_seq"),
        F.col("first")[VALUE].alias("first_value"),
    )


def compute_field_partials(
    samples: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute window partials per metric and ``field``; the null-field row counts the samples."""
    count_sentinel = F.lit(None).cast("struct<key: string, value: double>")
    entries = samples.select(
        "name",
        "arrival_ts",
        F.inline(F.array_append(F.map_entries("fields"), count_sentinel)).alias(
            "field", VALUE
        ),
    )
    return compute_window_partials(
        entries, "arrival_ts", seconds, keys=("name", "field")
    )


def finalize_field_summaries(
    partials: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Return per-field statistics for windows with at least ``min_samples`` samples.

    ``partials`` is the output of :func:`compute_field_partials`.
    """
    valid_windows = partials.filter(
        F.col("field").isNull() & (F.col("n") >= min_samples)
    )
    field_partials = partials.filter(F.col("field").isNotNull())
    return join_null_safe(
        field_partials, valid_windows, ["name", "timestamp"], "left_semi"
    ).select(
        "name",
        "field",
        "timestamp",
        "n_values",
        "max",
        stats_min_or_nan().alias("min"),
        stats_mean().alias("avg"),
    )
