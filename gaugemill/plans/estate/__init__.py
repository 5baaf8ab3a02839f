"""Plans for load, capacity and placement reports across sites, clusters, hosts and guests."""

from pyspark.sql import DataFrame, SparkSession

from gaugemill.reports import correlation, estate, guests, hosts
from gaugemill.session import new_work_dir
from gaugemill.sinks.folders import save
from gaugemill.sources.tables import (
    read_archived_samples,
    read_table,
    read_samples_for_shuffle,
)


def topology_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly statistics per metric at every level, from all sites down to single hosts."""
    return estate.topology_rollup(read_archived_samples(spark, data_dir))


def usage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of CPU and memory usage per cluster and hour of day."""
    return estate.usage_heatmap(read_archived_samples(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cluster's hourly usage with the same hour of the previous day."""
    return estate.compare_day_over_day(read_archived_samples(spark, data_dir))


def approx_active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch per cluster and day, then estimate active source counts from the sketches."""
    sketches = estate.build_source_sketches(read_archived_samples(spark, data_dir))
    return estate.estimate_active_sources(
        save(sketches, new_work_dir(spark, "source-sketches"))
    )


def busiest_hosts(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the top hosts per cluster and day, ranked by 95th-percentile CPU usage."""
    return hosts.busiest_hosts(read_archived_samples(spark, data_dir), top)


def host_hourly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot CPU, memory, network and disk usage into one row per host and hour."""
    return hosts.pivot_hourly_host_usage(read_archived_samples(spark, data_dir))


def cluster_capacity_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cores in use per cluster and hour from point-in-time host inventory."""
    inventory = read_table(spark, data_dir, "host_inventory")
    return hosts.compute_cluster_capacity(
        read_archived_samples(spark, data_dir), inventory
    )


def host_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's hourly CPU usage with its cluster's median."""
    return hosts.compute_peer_deviation(read_archived_samples(spark, data_dir))


def correlated_hosts(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Find each host's most correlated peers in the same cluster by CPU load."""
    return correlation.correlated_hosts(read_archived_samples(spark, data_dir), top)


def guest_placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table of guest-to-host placements."""
    history = guests.build_placement_history(read_archived_samples(spark, data_dir))
    return save(history, new_work_dir(spark, "placement-history"))


def guest_rightsizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify idle and under-provisioned guests from exact CPU and memory usage percentiles."""
    return guests.classify_guest_sizing(read_samples_for_shuffle(spark, data_dir))


def object_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each host and guest to a stable identity across renames and object ID changes."""
    return guests.resolve_object_identities(read_archived_samples(spark, data_dir))
