"""Model each host's joint distribution of CPU and memory usage, and flag anomalous hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugemill.operators.samples import (
    hour_start,
    is_host_cpu_total,
    filter_valid_measurements,
)
from gaugemill.schemas import VALUE

# The 99th percentile of the chi-squared distribution with two degrees of freedom.
ANOMALY_THRESHOLD = 9.21

# Added to both variances, so that a host with a steady load is not flagged for a tiny change.
_VARIANCE_FLOOR = 1.0


def compute_hourly_loads(samples: DataFrame) -> DataFrame:
    """Compute hourly ``cpu_avg`` and ``mem_avg`` per host; each is null if it has no samples."""
    is_cpu = is_host_cpu_total()
    is_memory = F.col("name") == "host_mem"
    return (
        filter_valid_measurements(samples)
        .filter(F.col("source").isNotNull() & (is_cpu | is_memory))
        .groupBy("source", hour_start())
        .agg(
            F.avg(F.when(is_cpu, F.col(VALUE))).alias("cpu_avg"),
            F.avg(F.when(is_memory, F.col(VALUE))).alias("mem_avg"),
        )
    )


def fit_load_models(samples: DataFrame, cutoff: int, min_hours: int = 48) -> DataFrame:
    """Fit the mean and covariance of each host's hourly loads before an hour-aligned ``cutoff``."""
    return (
        compute_hourly_loads(samples.filter(F.col("timestamp") < cutoff))
        .dropna()
        .groupBy("source")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("cpu_avg").alias("cpu_mean"),
            F.avg("mem_avg").alias("mem_mean"),
            (F.var_pop("cpu_avg") + _VARIANCE_FLOOR).alias("cpu_variance"),
            (F.var_pop("mem_avg") + _VARIANCE_FLOOR).alias("mem_variance"),
            F.covar_pop("cpu_avg", "mem_avg").alias("covariance"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )


def score_loads(
    samples: DataFrame,
    models: DataFrame,
    start: int,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score the hourly loads of each modelled host by squared Mahalanobis distance.

    Scoring begins at ``start``, which must be hour-aligned.
    """
    cpu_diff = F.col("cpu_avg") - F.col("cpu_mean")
    mem_diff = F.col("mem_avg") - F.col("mem_mean")
    cpu_var = F.col("cpu_variance")
    mem_var = F.col("mem_variance")
    cov = F.col("covariance")
    score = (
        cpu_diff * cpu_diff * mem_var
        - 2 * cpu_diff * mem_diff * cov
        + mem_diff * mem_diff * cpu_var
    ) / (cpu_var * mem_var - cov * cov)
    return (
        compute_hourly_loads(samples.filter(F.col("timestamp") >= start))
        .dropna()
        .join(models, "source")
        .select("source", "hour_start", "cpu_avg", "mem_avg", score.alias("score"))
        .withColumn("unusual", F.col("score") > threshold)
    )
