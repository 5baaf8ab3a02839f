"""Estimate each series' baseline mean and standard deviation by iterative sigma clipping."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.partitions import broadcast_if_small
from gaugemill.operators.samples import MAX_POINTS_PER_TASK, split_series_by_length
from gaugemill.schemas import SERIES_KEYS
from gaugemill.session import truncate_lineage

# Prevents rounding error from clipping a value that lies exactly on the threshold.
_TOLERANCE = 1e-6

_STAT_COLUMNS = ("n_points", "n_kept", "rounds", "mean", "stddev")


def fit_clipped_baselines(
    samples: DataFrame,
    max_deviations: float = 3.0,
    max_points_per_task: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Compute the sigma-clipped mean and population standard deviation of each series.

    Each iteration permanently removes points more than ``max_deviations`` standard deviations from
    the mean of the remaining points; ``rounds`` counts the iterations that removed any. A series
    that fits in one task is clipped locally. Longer ones stay distributed and need one aggregation
    per iteration.
    """
    short_series, long_series = split_series_by_length(samples, max_points_per_task)
    baselines = _sigma_clip_local(short_series, max_deviations)
    if long_series is None:
        return baselines
    return baselines.unionByName(_sigma_clip_distributed(long_series, max_deviations))


def _sigma_clip_local(points: DataFrame, max_deviations: float) -> DataFrame:
    @F.pandas_udf("n_points long, n_kept long, rounds int, mean double, stddev double")
    def clip(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(values, max_deviations) for values in series],
            columns=_STAT_COLUMNS,
        )

    grouped = points.groupBy(*SERIES_KEYS).agg(F.collect_list("value").alias("values"))
    return grouped.select(*SERIES_KEYS, clip("values").alias("fit")).select(
        *SERIES_KEYS, "fit.*"
    )


def _sigma_clip(
    values: np.ndarray, max_deviations: float
) -> tuple[int, int, int, float, float]:
    inliers, iterations = np.sort(values), 0
    while inliers[0] < inliers[-1]:
        mean, stddev = inliers.mean(), inliers.std()
        in_bounds = np.abs(inliers - mean) <= max_deviations * stddev + _TOLERANCE
        if in_bounds.all():
            return len(values), len(inliers), iterations, mean, stddev
        inliers = inliers[in_bounds]
        iterations = iterations + 1
    return len(values), len(inliers), iterations, inliers[0], 0.0


def _sigma_clip_distributed(points: DataFrame, max_deviations: float) -> DataFrame:
    """Sigma-clip each series, tracking only the lower and upper bounds that define its inliers."""
    value, mean = F.col("value"), F.col("mean")
    threshold = max_deviations * F.col("stddev") + _TOLERANCE
    has_outliers = (F.col("low") < mean - threshold) | (
        F.col("high") > mean + threshold
    )
    is_constant = F.min(value) == F.max(value)

    converged = []
    bounds = truncate_lineage(
        points.groupBy(*SERIES_KEYS).agg(
            F.count("*").alias("n_points"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    while not converged or not bounds.isEmpty():
        stats = truncate_lineage(
            join_null_safe(points, broadcast_if_small(bounds), SERIES_KEYS)
            .where(value.between(F.col("low"), F.col("high")))
            .groupBy(*SERIES_KEYS, "n_points")
            .agg(
                F.count("*").alias("n_kept"),
                F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("mean"),
                F.when(is_constant, 0.0).otherwise(F.stddev_pop(value)).alias("stddev"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
            .withColumn("rounds", F.lit(len(converged)))
        )
        converged.append(
            stats.where(~has_outliers).select(*SERIES_KEYS, *_STAT_COLUMNS)
        )
        bounds = stats.where(has_outliers).select(
            *SERIES_KEYS,
            "n_points",
            F.greatest("low", mean - threshold).alias("low"),
            F.least("high", mean + threshold).alias("high"),
        )
    return reduce(DataFrame.unionByName, converged)
