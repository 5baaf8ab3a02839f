"""Balanced label propagation: partition a graph to reduce the edge cut under a shard capacity limit.

In each pass, nodes propose moving to the shard that holds most of their neighbours. Proposals are
aggregated into one flow per source and target shard, and each flow gets a quota that is filled by
the nodes with the highest gain.
See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.llm.frames import materialize
from gaugemill.operators.partitions import broadcast_if_small

_LANE_NODES = 200_000


def propagate_labels(
    nodes: DataFrame, edges: DataFrame, shards: int, capacity: int, max_passes: int
) -> DataFrame:
    """Assign a shard ``label`` to each node that has an edge to another node.

    ``nodes`` has ``node`` and ``weight``, and ``edges`` has the endpoints ``a`` and ``b``. Nodes are
    initially hash-partitioned. No move raises a shard's weight above ``capacity``. Iteration stops
    when no node can move, or after ``max_passes``.
    """
    both_directions = F.explode(F.create_map("a", "b", "b", "a")).alias(
        "node", "neighbour"
    )
    adjacency = materialize(
        edges.filter(F.col("a") != F.col("b")).select(both_directions).distinct()
    )
    initial_label = F.pmod(F.xxhash64("node"), shards).cast("int")
    labels = materialize(
        nodes.join(adjacency.select("node").distinct(), "node").withColumn(
            "label", initial_label
        )
    )

    idle_passes = 0
    for pass_index in range(max_passes):
        proposals = materialize(
            _propose_moves(adjacency, labels, follow_lower=pass_index % 2 == 0)
        )
        if proposals.isEmpty():
            break
        moves = _select_moves(proposals.filter("may_move"), labels, capacity)
        idle_passes = idle_passes + 1 if moves.isEmpty() else 0
        if idle_passes == 2:
            break
        with_targets = labels.join(moves.select("node", "target"), "node", "left")
        labels = materialize(
            with_targets.withColumn("label", F.coalesce("target", "label")).drop(
                "target"
            )
        )
    return labels.select("node", "label")


def _propose_moves(
    adjacency: DataFrame, labels: DataFrame, follow_lower: bool
) -> DataFrame:
    """Return the nodes that would have ``gain`` more co-located neighbours in shard ``target``.

    Two neighbours moving simultaneously would swap shards indefinitely. To prevent this,
    ``may_move`` allows moves only towards lower-id or higher-id neighbours on alternating passes.
    """
    can_follow = (F.col("neighbour") < F.col("node")) == F.lit(follow_lower)
    neighbours = adjacency.join(
        labels.withColumnRenamed("node", "neighbour"), "neighbour"
    )
    neighbours = neighbours.select(
        "node", "label", F.lit(1).alias("votes"), can_follow.alias("leads")
    )
    vote_counts = (
        neighbours.unionByName(
            labels.withColumn("votes", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("node", "label")
        .agg(F.sum("votes"), F.bool_or("leads"), F.max("weight"))
        .toDF("node", "label", "votes", "leads", "weight")
    )
    is_current_shard = F.col("weight").isNotNull()
    best = F.max(F.struct("votes", "leads", F.xxhash64("node", "label"), "label"))
    return (
        vote_counts.groupBy("node")
        .agg(
            F.max("weight").alias("weight"),
            F.max(F.when(is_current_shard, F.col("label"))).alias("label"),
            best["label"].alias("target"),
            (best["votes"] - F.max(F.when(is_current_shard, F.col("votes")))).alias(
                "gain"
            ),
            best["leads"].alias("may_move"),
        )
        .filter(F.col("gain") > 0)
    )


def _select_moves(proposals: DataFrame, labels: DataFrame, capacity: int) -> DataFrame:
    """Select the proposals that fit their flow's quota, highest gain per unit weight first.

    Large flows are salted into buckets that share the quota and are ranked independently.
    """
    quotas = materialize(_compute_quotas(proposals, labels, capacity))
    if quotas.filter(F.col("quota") < F.col("demand")).isEmpty():
        return proposals
    salt = F.pmod(F.xxhash64("node", "target"), F.ceil(F.col("demand") / _LANE_NODES))
    bucket_window = Window.partitionBy("label", "target", salt)
    running_window = bucket_window.orderBy(
        F.desc(F.col("gain") / F.col("weight")), "node"
    )
    bucket_quota = F.col("quota") * (
        F.sum("weight").over(bucket_window) / F.col("demand")
    )
    return materialize(
        proposals.join(broadcast_if_small(quotas), ["label", "target"])
        .withColumn("fits", F.sum("weight").over(running_window) <= bucket_quota)
        .filter("fits")
        .select("node", "target")
    )


def _compute_quotas(
    proposals: DataFrame, labels: DataFrame, capacity: int
) -> DataFrame:
    """Compute each flow's ``demand`` and ``quota``.

    The quota is the weight freed by the reverse flow plus a share of the target's spare capacity.
    """
    flows = proposals.groupBy("label", "target").agg(F.sum("weight").alias("demand"))
    reverse_flows = flows.toDF("target", "label", "opposite")
    loads = labels.groupBy("label").agg(F.sum("weight")).toDF("target", "load")

    def zero_if_null(column_name: str) -> Column:
        return F.coalesce(column_name, F.lit(0))

    swap_weight = F.least("demand", zero_if_null("opposite"))
    net_demand = F.col("demand") - swap_weight
    target_window = Window.partitionBy("target").orderBy(net_demand, "label")
    spare_capacity = (
        capacity
        - zero_if_null("load")
        - (F.sum(net_demand).over(target_window) - net_demand)
    )
    quota = swap_weight + F.greatest(F.least(net_demand, spare_capacity), F.lit(0))
    return (
        flows.join(reverse_flows, ["label", "target"], "left")
        .join(loads, "target", "left")
        .select("label", "target", "demand", quota.alias("quota"))
    )
