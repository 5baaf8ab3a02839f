"""Per-series reports.

All reports take the output of :func:`~gaugemill.operators.samples.series_points`. No task gets more
than a day of one series; state that crosses midnight is carried over in one or two rows per day.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gaugemill.functions.epochs import DAY, HOUR, floor_to, utc_date, floor_div
from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.ordered import runs, with_next, with_previous
from gaugemill.schemas import LOAD_METRICS, SERIES_KEYS

CHART_BUCKET_SECONDS = 6 * HOUR


def downsample_for_chart(
    points: DataFrame, bucket_seconds: int = CHART_BUCKET_SECONDS
) -> DataFrame:
    """Downsample each series to the first, last, min and max point of every time bucket.

    This preserves all peaks and dips in a line chart. Ties are broken by earliest timestamp.
    Input already partitioned into periods of ``bucket_seconds`` needs no extra shuffle or sort.
    """
    ts, value = F.col("timestamp"), F.col("value")
    sort_keys = {"is_first": ts, "is_last": -ts, "is_min": value, "is_max": -value}
    buckets = points.groupBy(floor_to(ts, bucket_seconds), *SERIES_KEYS).agg(
        *(
            F.min(F.struct(sort_key.alias("rank"), ts, value))
            .dropFields("rank")
            .alias(flag)
            for flag, sort_key in sort_keys.items()
        )
    )
    selected_df = buckets.select(
        *SERIES_KEYS, F.inline(F.array_distinct(F.array(*sort_keys))), *sort_keys
    )
    return selected_df.withColumns(
        {flag: F.col(flag)["timestamp"] == ts for flag in sort_keys}
    )


def series_catalog(points: DataFrame, report_day: int) -> DataFrame:
    """Return each series' time range, median sampling interval (``step``) and latest value.

    A series is ``stale`` if it has no point on the day starting at ``report_day`` (epoch seconds).
    """
    ts = F.col("timestamp")
    spacings = _group_by_spacing(points).agg(
        F.count("*").alias("n"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.max_by("value", ts).alias("last_value"),
        F.bool_or(ts.between(report_day, report_day + DAY - 1)).alias("reported"),
    )
    return (
        _with_median_marker(spacings)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("n").alias("n_points"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max_by("last_value", "last_ts").alias("last_value"),
            F.min("from_median").alias("step"),
            (~F.bool_or("reported")).alias("stale"),
        )
    )


def series_gaps(points: DataFrame, min_steps: int = 3) -> DataFrame:
    """Find consecutive points that are more than ``min_steps`` median sampling intervals apart."""
    # Collect timestamps into one array per day and spacing to reduce the rows in the join below.
    spacings = (
        _group_by_spacing(points, floor_to(F.col("timestamp"), DAY))
        .agg(F.collect_list("timestamp").alias("times"))
        .filter(F.col("spacing").isNotNull())
    )
    counts = spacings.groupBy(*SERIES_KEYS, "spacing").agg(
        F.sum(F.size("times")).alias("n")
    )
    median_steps = (
        _with_median_marker(counts)
        .groupBy(*SERIES_KEYS)
        .agg(F.min("from_median").alias("step"))
    )
    return (
        join_null_safe(spacings, median_steps, SERIES_KEYS)
        .filter(F.col("spacing") > min_steps * F.col("step"))
        .withColumn("next_ts", F.explode_outer("times"))
        .select(
            *SERIES_KEYS,
            (F.col("next_ts") - F.col("spacing")).alias("last_ts"),
            "next_ts",
            "step",
            (floor_div(F.col("spacing"), F.col("step")) - 1).alias("missed"),
        )
    )


def resample_to_grid(
    points: DataFrame, step: int = HOUR, max_gap: int = 6 * HOUR
) -> DataFrame:
    """Resample each series to a fixed time grid, linearly interpolating gaps up to ``max_gap``."""
    ts = F.col("timestamp")
    value = F.col("value")
    grid_ts = F.col("grid_ts")
    prev_ts = F.col("previous.timestamp")
    prev_value = F.col("previous.value")
    lower_bound = F.when(ts - prev_ts <= max_gap, prev_ts).otherwise(ts - 1)
    first_grid_ts = floor_to(lower_bound, step) + step
    grid_timestamps = F.when(
        first_grid_ts <= ts, F.sequence(first_grid_ts, ts, F.lit(step))
    )
    interpolated_value = prev_value + (value - prev_value) * (grid_ts - prev_ts) / (
        ts - prev_ts
    )
    return (
        with_previous(points, SERIES_KEYS, ["value"])
        .withColumn("grid_ts", F.explode(grid_timestamps))
        .select(
            *SERIES_KEYS,
            grid_ts,
            F.when(grid_ts == ts, value).otherwise(interpolated_value).alias("value"),
            (grid_ts != ts).alias("interpolated"),
        )
    )


def find_flatlines(points: DataFrame, min_points: int = 6) -> DataFrame:
    """Find stuck counters: runs of at least ``min_points`` consecutive identical values."""
    return runs(points, SERIES_KEYS, "value", min_points).select(
        *SERIES_KEYS,
        "start_ts",
        "end_ts",
        "n_points",
        "value",
        F.isnull("next_ts").alias("ongoing"),
    )


def saturation_episodes(
    points: DataFrame, threshold: float = 90.0, max_gap: int = HOUR, min_points: int = 3
) -> DataFrame:
    """Find periods when a host's or guest's CPU or memory usage stayed at or above ``threshold``."""
    value = F.col("value")
    load_points = points.filter(F.col("name").isin(*LOAD_METRICS)).withColumns(
        {
            "saturated": value >= threshold,
            "total": value,
            "top": F.struct(value, (-F.col("timestamp")).alias("earliness")),
        }
    )
    return (
        runs(
            load_points,
            SERIES_KEYS,
            "saturated",
            min_points,
            max_gap,
            {"total": F.sum, "top": F.max},
        )
        .filter("saturated")
        .select(
            *SERIES_KEYS,
            "start_ts",
            "end_ts",
            "n_points",
            F.col("top.value").alias("peak"),
            (-F.col("top.earliness")).alias("peak_ts"),
            (F.col("total") / F.col("n_points")).alias("avg"),
        )
    )


def compute_daily_time_weighted_stats(
    points: DataFrame, max_hold: int = HOUR
) -> DataFrame:
    """Compute daily coverage and time-weighted mean, forward-filling values up to ``max_hold``."""
    start_ts = F.col("timestamp")
    day_start = F.col("day_start")
    end_ts = F.least(F.col("next.timestamp"), start_ts + max_hold)
    covered_seconds = F.least(end_ts, day_start + DAY) - F.greatest(start_ts, day_start)
    return (
        with_next(points, SERIES_KEYS)
        .withColumn(
            "day_start",
            F.explode(F.sequence(floor_to(start_ts, DAY), end_ts - 1, F.lit(DAY))),
        )
        .groupBy(*SERIES_KEYS, utc_date(day_start).alias("day"))
        .agg(
            F.sum(covered_seconds).alias("covered_seconds"),
            (F.sum(F.col("value") * covered_seconds) / F.sum(covered_seconds)).alias(
                "weighted_avg"
            ),
        )
    )


def _group_by_spacing(points: DataFrame, *extra_keys: Column) -> GroupedData:
    """Group points by series and by seconds since the previous point (null for the first)."""
    spacing = (F.col("timestamp") - F.col("previous.timestamp")).alias("spacing")
    return with_previous(points, SERIES_KEYS).groupBy(
        *SERIES_KEYS, spacing, *extra_keys
    )


def _with_median_marker(spacings: DataFrame) -> DataFrame:
    """Copy ``spacing`` to ``from_median`` on the rows at or above the series' lower median.

    Distinct spacings sum to at most 130 years, so each window partition has under 100,000 rows.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("spacing")
    n = F.when(F.col("spacing").isNotNull(), F.col("n"))
    running_count = F.sum(n).over(
        series_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum(n).over(
        series_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return spacings.withColumn(
        "from_median", F.when(2 * running_count >= total_count, F.col("spacing"))
    )
