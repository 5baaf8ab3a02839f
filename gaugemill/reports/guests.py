"""Guest placement history, sizing and identity resolution. All functions take flattened samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.components import find_component_roots
from gaugemill.operators.ordered import runs
from gaugemill.operators.quantiles import percentile_rank, compute_values_at_ranks
from gaugemill.operators.samples import (
    covers_all_cores,
    filter_valid_timestamps,
    series_points,
)
from gaugemill.session import truncate_lineage


def build_placement_history(samples: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each guest's host placements, each valid until the next.

    If samples with the same timestamp conflict, the first host in code-point order is used.
    """
    placements = (
        filter_valid_timestamps(samples)
        .filter(F.col("source") != F.col("esxhostname"))
        .groupBy("timestamp", "source")
        .agg(F.min("esxhostname").alias("esxhostname"))
    )
    return runs(placements, ["source"], "esxhostname").select(
        "source",
        F.col("start_ts").alias("valid_from"),
        "esxhostname",
        F.col("end_ts").alias("last_seen"),
        F.col("next_ts").alias("valid_to"),
        F.col("previous_state").alias("previous_host"),
    )


def classify_guest_sizing(
    samples: DataFrame,
    starved_threshold: float = 90.0,
    idle_threshold: float = 10.0,
    min_samples: int = 24,
) -> DataFrame:
    """Classify each guest as starved, unknown, idle or fit based on exact usage percentiles."""
    metric_name = F.col("name")
    group_keys = ["name", "source"]
    usage_samples = samples.filter(
        metric_name.isin("guest_cpu", "guest_mem") & covers_all_cores()
    )
    ranks = {"p50": percentile_rank(50), "p95": percentile_rank(95)}

    def get_metric_stat(metric: str, column: str) -> Column:
        return F.max(F.when(metric_name == metric, F.col(column)))

    verdict = (
        F.when(F.greatest("cpu_p95", "mem_p95") >= starved_threshold, "starved")
        .when(F.col("n_cpu") < min_samples, "unknown")
        .when(F.col("cpu_p95") < idle_threshold, "idle")
        .otherwise("fit")
    )
    return (
        compute_values_at_ranks(
            series_points(usage_samples, group_keys), group_keys, "value", ranks
        )
        .groupBy("source")
        .agg(
            F.coalesce(get_metric_stat("guest_cpu", "n"), F.lit(0)).alias("n_cpu"),
            F.coalesce(get_metric_stat("guest_mem", "n"), F.lit(0)).alias("n_mem"),
            get_metric_stat("guest_cpu", "p50").alias("cpu_p50"),
            get_metric_stat("guest_cpu", "p95").alias("cpu_p95"),
            get_metric_stat("guest_mem", "p95").alias("mem_p95"),
        )
        .withColumn("verdict", verdict)
    )


def resolve_object_identities(samples: DataFrame) -> DataFrame:
    """Group the aliases of each host and guest transitively across renames and object id changes.

    An alias is a (source, object id) pair within a site. Aliases that share either value resolve
    to the same object, whose canonical name is its first source in code-point order.
    """
    alias_keys = ["vcenter", "source", "moid"]
    aliases = truncate_lineage(
        samples.dropna(subset=alias_keys).groupBy(*alias_keys).count()
    )
    node = F.struct("vcenter", "source")

    # An edge from each source to its object id's first source connects them without all-pairs edges.
    first_sources = aliases.groupBy("vcenter", "moid").agg(F.min(node).alias("b"))
    edges = join_null_safe(aliases, first_sources, ["vcenter", "moid"]).select(
        node.alias("a"), "b"
    )
    resolved_aliases = (
        aliases.withColumn("node", node)
        .join(find_component_roots(edges), "node", "left")
        .withColumn("object_source", F.coalesce("root.source", "source"))
    )
    object_counts = resolved_aliases.groupBy("vcenter", "object_source").agg(
        F.count("*").alias("n_aliases"), F.sum("count").alias("n_rows")
    )
    return join_null_safe(
        resolved_aliases, object_counts, ["vcenter", "object_source"]
    ).select(*alias_keys, "object_source", "n_aliases", "n_rows")
