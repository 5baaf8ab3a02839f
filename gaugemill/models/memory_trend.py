"""Estimate memory growth per host and guest, and the days until usage reaches a limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugemill.functions.epochs import DAY
from gaugemill.operators.samples import series_points
from gaugemill.schemas import MEMORY_METRICS

# Slopes at or below this many percentage points per day are treated as no growth.
_FLAT_SLOPE_THRESHOLD = 0.01


def fit_memory_trends(
    samples: DataFrame,
    report_time: int,
    history_days: int = 30,
    limit: float = 90.0,
    min_points: int = 24,
) -> DataFrame:
    """Fit a linear regression to each memory series' recent points.

    ``slope`` is the growth per day and ``level`` is the fitted value at ``report_time`` (epoch
    seconds). ``days_left`` is the time until the trend reaches ``limit``, or null if it is below
    the limit and not growing.
    """
    keys = ["name", "source"]
    time = F.col("timestamp")
    slope = F.col("slope")
    level = F.col("level")
    recent_samples = samples.filter(
        F.col("name").isin(*MEMORY_METRICS)
        & time.between(report_time - history_days * DAY, report_time - 1)
    )
    offset_days = (time - report_time) / DAY
    days_left = F.when(level >= limit, 0.0).when(
        slope > _FLAT_SLOPE_THRESHOLD, (limit - level) / slope
    )
    return (
        series_points(recent_samples, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_points"),
            F.regr_slope("value", offset_days).alias("slope"),
            F.regr_intercept("value", offset_days).alias("level"),
        )
        .filter(F.col("n_points") >= min_points)
        .withColumn("days_left", days_left)
    )
