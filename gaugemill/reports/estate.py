"""Dashboard aggregates across sites and clusters, computed from flattened samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.functions.epochs import DAY, hour_of_day, utc_date
from gaugemill.functions.figures import merge_stats_aggs, stats_aggs, stats_mean
from gaugemill.functions.sketches import distinct_sketch
from gaugemill.operators.samples import (
    covers_all_cores,
    filter_valid_timestamps,
    hour_start,
    filter_valid_measurements,
)
from gaugemill.schemas import LOAD_METRICS, VALUE

# The infrastructure hierarchy, from site down to host.
TOPOLOGY_LEVELS = ("vcenter", "dcname", "clustername", "esxhostname")

_NEAR_ZERO = 1e-6


def topology_rollup(samples: DataFrame) -> DataFrame:
    """Compute hourly statistics per metric at every ``depth``, from 0 (all sites) to 4 (one host).

    Samples are pre-aggregated per host, so the grouping sets expand only the partial aggregates.
    """
    group_keys = ["name", "hour_start"]
    host_stats = (
        filter_valid_measurements(samples)
        .groupBy("name", hour_start(), *TOPOLOGY_LEVELS)
        .agg(*stats_aggs(F.col(VALUE)))
    )
    grouping_sets = [
        [*group_keys, *TOPOLOGY_LEVELS[:depth]]
        for depth in range(len(TOPOLOGY_LEVELS) + 1)
    ]
    depth = len(TOPOLOGY_LEVELS) - F.bit_count(F.grouping_id())
    return (
        host_stats.groupingSets(grouping_sets, *group_keys, *TOPOLOGY_LEVELS)
        .agg(depth.alias("depth"), *merge_stats_aggs())
        .select(
            *group_keys,
            "depth",
            *TOPOLOGY_LEVELS,
            "n",
            "min",
            "max",
            stats_mean().alias("avg"),
        )
    )


def usage_heatmap(samples: DataFrame, band_width: int = 10) -> DataFrame:
    """Compute histograms of CPU and memory usage percentages per cluster and hour of day."""
    percent = F.greatest(F.lit(0.0), F.least(F.lit(99.0), F.col(VALUE))).cast("int")
    group_keys = ["clustername", "name", "hour_of_day"]
    return (
        filter_valid_measurements(samples)
        .filter(F.col("name").isin(*LOAD_METRICS) & covers_all_cores())
        .withColumn("hour_of_day", hour_of_day(F.col("timestamp")))
        .groupBy(*group_keys, (percent - percent % band_width).alias("band"))
        .agg(F.count("*").alias("n"))
        .withColumn(
            "share", F.col("n") / F.sum("n").over(Window.partitionBy(*group_keys))
        )
    )


def compare_day_over_day(samples: DataFrame) -> DataFrame:
    """Compare each cluster's hourly mean per metric with the same hour of the previous day."""
    hour = F.col("hour_start")
    same_hour_window = Window.partitionBy(
        "clustername", "name", hour_of_day(hour)
    ).orderBy(hour)
    previous_day_avg = F.when(
        F.lag(hour).over(same_hour_window) == hour - DAY,
        F.lag("avg").over(same_hour_window),
    )
    baseline = F.col("previous_avg")
    return (
        filter_valid_measurements(samples)
        .groupBy("clustername", "name", hour_start())
        .agg(F.avg(VALUE).alias("avg"))
        .withColumn("previous_avg", previous_day_avg)
        .withColumn(
            "ratio", F.when(F.abs(baseline) > _NEAR_ZERO, F.col("avg") / baseline)
        )
    )


def compute_hourly_percentiles(
    samples: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and tail percentiles per metric and hour using mergeable sketches."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        VALUE, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        filter_valid_measurements(samples)
        .groupBy("name", hour_start())
        .agg(
            F.count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def build_source_sketches(samples: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of distinct sources per cluster and day."""
    return (
        filter_valid_timestamps(samples)
        .filter(F.col("source").isNotNull())
        .groupBy("clustername", utc_date(F.col("timestamp")).alias("day"))
        .agg(F.count("*").alias("n"), distinct_sketch(F.col("source")).alias("sources"))
    )


def estimate_active_sources(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct sources per cluster-day, cluster, day and overall."""
    scope = F.lit(["cluster_day", "cluster", "day", "all"])[F.grouping_id().cast("int")]
    return (
        sketches.cube("clustername", "day")
        .agg(
            scope.alias("scope"),
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("n_sources"),
        )
        .select("scope", "clustername", "day", "n", "n_sources")
    )
