"""Host load and capacity reports. All functions take flattened samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.functions.epochs import utc_date
from gaugemill.functions.figures import finite_or_null
from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.inventory import with_inventory_entry
from gaugemill.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    compute_values_at_ranks,
)
from gaugemill.operators.samples import (
    filter_valid_timestamps,
    host_cpu,
    hour_start,
    compute_hourly_host_cpu,
    is_host_cpu_total,
)
from gaugemill.schemas import VALUE
from gaugemill.session import truncate_lineage


def busiest_hosts(samples: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hosts per cluster and day by exact 95th percentile of CPU usage."""
    daily_cpu_stats = compute_values_at_ranks(
        host_cpu(samples).withColumn("day", utc_date(F.col("timestamp"))),
        ["clustername", "day", "source"],
        VALUE,
        {"p95": percentile_rank(95), "max": percentile_rank(100)},
    )
    rank_window = Window.partitionBy("clustername", "day").orderBy(
        F.desc("p95"), "source"
    )
    return (
        daily_cpu_stats.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select("clustername", "day", "rank", "source", "n", "p95", "max")
    )


def pivot_hourly_host_usage(samples: DataFrame) -> DataFrame:
    """Pivot CPU, memory, network and disk usage to one row per host and hour, with guest counts."""
    metric_name = F.col("name")
    source = F.col("source")

    def value_if(condition: Column) -> Column:
        return F.when(condition, finite_or_null(F.col(VALUE)))

    return (
        filter_valid_timestamps(samples)
        .filter(F.col("esxhostname").isNotNull())
        .groupBy("esxhostname", hour_start())
        .agg(
            F.avg(value_if(is_host_cpu_total())).alias("cpu_avg"),
            F.avg(value_if(metric_name == "host_mem")).alias("mem_avg"),
            F.avg(value_if(metric_name == "host_net")).alias("net_avg"),
            F.avg(value_if(metric_name == "host_disk")).alias("disk_avg"),
            F.max(
                value_if((metric_name == "host_cpu") & (F.col("cpu") != "total"))
            ).alias("core_max"),
            F.count_distinct(F.when(source != F.col("esxhostname"), source)).alias(
                "n_guests"
            ),
        )
    )


def compute_cluster_capacity(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute cores in use per cluster and hour, using the inventory as of the start of the hour.

    A host is unsized if its latest scan has no valid core count, or if it has not been scanned yet.
    """
    enriched_hosts = with_inventory_entry(
        truncate_lineage(compute_hourly_host_cpu(samples)),
        "source",
        F.timestamp_seconds("hour_start"),
        inventory,
        ["clustername", "cores"],
    )
    cores = F.when(F.col("entry.cores") >= 1, F.col("entry.cores"))
    return (
        enriched_hosts.groupBy(
            F.col("entry.clustername").alias("clustername"), "hour_start"
        )
        .agg(
            F.count("*").alias("n_hosts"),
            F.count_if(cores.isNull()).alias("n_unsized"),
            F.sum(cores).alias("cores"),
            F.sum(cores * F.col("avg") / 100).alias("used_cores"),
        )
        .withColumn("usage", 100 * F.col("used_cores") / F.col("cores"))
    )


def compute_peer_deviation(
    samples: DataFrame, max_deviation: float = 20.0, min_hosts: int = 3
) -> DataFrame:
    """Compare each host's hourly CPU usage with its cluster's exact median to detect imbalance."""
    group_keys = ["clustername", "hour_start"]
    cluster_samples = samples.filter(F.col("clustername").isNotNull())
    hourly_cpu = truncate_lineage(
        compute_hourly_host_cpu(cluster_samples, ["clustername", "source"])
    )
    median_ranks = {"lower": percentile_rank(50), "upper": upper_middle_rank}
    medians = compute_values_at_ranks(
        hourly_cpu, group_keys, "avg", median_ranks
    ).select(
        *group_keys,
        F.col("n").alias("n_hosts"),
        ((F.col("lower") + F.col("upper")) / 2).alias("cluster_median"),
    )
    deviation = F.round(F.abs(F.col("avg") - F.col("cluster_median")), 6)
    is_outlier = (F.col("n_hosts") >= min_hosts) & (deviation > max_deviation)
    return (
        join_null_safe(hourly_cpu, medians, group_keys)
        .select(
            "clustername", "source", "hour_start", "avg", "n_hosts", "cluster_median"
        )
        .withColumn("outlier", is_outlier)
    )
