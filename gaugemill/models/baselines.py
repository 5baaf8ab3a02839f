"""Hour-of-day baselines for each series, and outlier detection against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugemill.functions.epochs import hour_of_day
from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.samples import (
    filter_valid_measurements,
    has_series_key,
    series_points,
)
from gaugemill.schemas import SERIES_KEYS, VALUE

MAX_DEVIATIONS = 3.0

# Prevents floating-point summation order from flagging a value exactly on the threshold.
_TOLERANCE = 1e-9


def fit_baselines(samples: DataFrame, cutoff: int, min_values: int = 5) -> DataFrame:
    """Compute the mean (``expected``) and sample ``stddev`` per series and UTC hour of day.

    Only samples before ``cutoff`` are used. Groups with too few or constant values get no baseline.
    """
    timestamp = F.col("timestamp")
    return (
        series_points(samples.filter(timestamp < cutoff))
        .groupBy(*SERIES_KEYS, hour_of_day(timestamp).alias("hour_of_day"))
        .agg(
            F.avg("value").alias("expected"),
            F.stddev_samp("value").alias("stddev"),
            ((F.count("*") >= min_values) & (F.min("value") < F.max("value"))).alias(
                "usable"
            ),
        )
        .filter("usable")
        .drop("usable")
    )


def find_outliers(
    samples: DataFrame, baselines: DataFrame, max_deviations: float = MAX_DEVIATIONS
) -> DataFrame:
    """Return the batch or streaming samples whose absolute z-score exceeds ``max_deviations``."""
    valid_samples = (
        filter_valid_measurements(samples)
        .filter(has_series_key())
        .withColumns(
            {"value": F.col(VALUE), "hour_of_day": hour_of_day(F.col("timestamp"))}
        )
    )
    residual = F.col("value") - F.col("expected")
    return (
        join_null_safe(valid_samples, baselines, [*SERIES_KEYS, "hour_of_day"])
        .filter(F.abs(residual) > (max_deviations + _TOLERANCE) * F.col("stddev"))
        .withColumn("score", F.try_divide(residual, F.col("stddev")))
    )
