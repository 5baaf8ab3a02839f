"""Partition documents into shards with equal row counts, co-locating linked documents.

Balanced label propagation assigns each linked document to a shard. Unlinked documents can go
anywhere at no cost, so they fill each shard to its exact target size, along with any linked
documents that overflowed their shard. Only built-in Spark functions are used.
"""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.llm.frames import digest, materialize
from gaugemill.llm.label_propagation import propagate_labels
from gaugemill.operators.partitions import broadcast_if_small, split_off_large_groups
from gaugemill.session import get_shuffle_partition_count

_UNLINKED = -1
_ROWS_PER_TASK = 100_000


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Link each duplicate ``a`` to ``b``, the lowest id with the same text. Null counts as empty."""
    digests = materialize(
        documents.select(F.col("doc_id").alias("a"), digest("text").alias("digest"))
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    duplicate_groups = materialize(id_ranges.filter(F.col("b") != F.col("last")))
    return (
        digests.join(duplicate_groups, "digest")
        .filter(F.col("a") != F.col("b"))
        .select("a", "b")
    )


def assign_shards(
    documents: DataFrame, links: DataFrame, shards: int = 16, max_passes: int = 10
) -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot``, its zero-based position within the shard.

    ``links`` holds the ids ``a`` and ``b`` of documents to co-locate. Shard row counts differ by at
    most one, so a group larger than a shard is split. Slots are assigned in pseudo-random order,
    with linked documents first.

    Only ``doc_id`` is interpreted, so null, empty and long texts need no special handling. Rows
    with the same id get separate slots and are treated as a single node in the link graph. Links
    with a null or unknown endpoint are ignored. Ties are broken by hash. Empty input produces
    empty output.
    """
    rows = documents.drop("shard", "slot")
    rows = rows.select(F.col("doc_id").alias("node"), F.struct("*").alias("row"))
    sizes = _compute_shard_sizes(rows, shards)

    nodes = rows.groupBy("node").agg(F.count("*").alias("weight"))
    labels = propagate_labels(nodes, links, shards, sizes[0], max_passes)
    return _assign_slots(_attach_labels(_add_salt(rows), labels), sizes)


def assign_shards_by_text(
    documents: DataFrame, shards: int = 16, max_passes: int = 10
) -> DataFrame:
    """Like :func:`assign_shards`, but treat each row as a node linked to rows with identical text.

    Duplicates are co-located whether their ids are equal, different or null. Null text counts as
    empty. A group is split only if no shard has capacity for it alongside the intact groups.
    """
    rows = documents.drop("shard", "slot")
    rows = rows.select(digest("text").alias("node"), F.struct("*").alias("row"))
    sizes = _compute_shard_sizes(rows, shards)
    rows = materialize(reduce(DataFrame.union, _add_salt(rows)))
    rows = rows.withColumnRenamed("node", "digest").withColumn("node", F.col("ticket"))

    groups = rows.groupBy("digest").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    groups = materialize(groups.filter(F.col("size") > 1))
    members = materialize(rows.join(groups, "digest").select("node", "first", "size"))
    nodes = members.select("node", F.lit(1).alias("weight"))
    links = members.select(F.col("node").alias("a"), F.col("first").alias("b"))
    labels = propagate_labels(nodes, links, shards, sizes[0], max_passes)
    labels = _colocate_split_groups(materialize(members.join(labels, "node")), sizes)
    return _assign_slots(_attach_labels([rows], broadcast_if_small(labels)), sizes)


def _compute_shard_sizes(rows: DataFrame, shards: int) -> list[int]:
    if shards < 1:
        raise ValueError("There must be at least one shard")
    num_rows = rows.count()
    return [(num_rows + shards - 1 - shard) // shards for shard in range(shards)]


def _colocate_split_groups(members: DataFrame, sizes: list[int]) -> DataFrame:
    """Reassign each group split by a full shard as a unit, and return each ``node``'s ``label``.

    Label propagation moves individual nodes, so it cannot move a group out of a shard that lacks
    capacity for it. ``members`` holds ``node`` and ``label``, plus the group's ``first`` node and
    ``size``. A group that fits in no shard is left unlabelled, so its rows fill the free slots.
    """
    shard_counts = members.groupBy("label").count().collect()
    overfull_shards = [
        label for label, num_rows in shard_counts if num_rows > sizes[label]
    ]
    is_split = (F.min("label") != F.max("label")) | F.min("label").isin(overfull_shards)
    groups = members.groupBy("first", "size").agg(is_split.alias("split"))
    groups = materialize(groups.filter("split").select("first", "size"))
    if groups.isEmpty():
        return members.select("node", "label")
    intact_members = members.join(groups, "first", "anti")
    used_slots = dict(intact_members.groupBy("label").count().collect())
    free_slots = [size - used_slots.get(shard, 0) for shard, size in enumerate(sizes)]
    ranked, counts = _rank_within_labels(
        groups.toDF("ticket", "label"), _get_lane_count(members, sizes)
    )

    # First-fit decreasing bin packing. Groups of equal size fill successive shards in rank order.
    map_entries = []
    for size, count in sorted(counts.items(), reverse=True):
        groups_per_shard = []
        for shard, capacity in enumerate(free_slots):
            groups_per_shard.append(min(count, capacity // size))
            count -= groups_per_shard[-1]
            free_slots[shard] -= groups_per_shard[-1] * size
        map_entries += F.lit(size).cast("long"), _table(
            list(accumulate(groups_per_shard))
        )
    rank_bounds = F.create_map(*map_entries)[F.col("label")]
    target_shard = F.size(F.filter(rank_bounds, lambda bound: bound <= F.col("rank")))
    assignments = (
        ranked.select("ticket", target_shard)
        .toDF("first", "home")
        .filter(F.col("home") < len(sizes))
    )
    reassigned = members.join(materialize(assignments), "first").select("node", "home")
    return materialize(intact_members.select("node", "label").union(reassigned))


def _get_lane_count(rows: DataFrame, sizes: list[int]) -> int:
    return max(
        get_shuffle_partition_count(rows.sparkSession), sum(sizes) // _ROWS_PER_TASK
    )


def _assign_slots(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Assign each ``row`` a ``shard`` and ``slot`` by ``label``, falling back to a free slot."""
    ranked, label_counts = _rank_within_labels(rows, _get_lane_count(rows, sizes))
    used_slots = [
        min(label_counts.get(shard, 0), size) for shard, size in enumerate(sizes)
    ]
    overflow = [
        label_counts.get(_UNLINKED, 0),
        *(label_counts.get(s, 0) - n for s, n in enumerate(used_slots)),
    ]
    free_slots = [size - n for size, n in zip(sizes, used_slots, strict=True)]

    # Unlinked rows followed by overflow rows form one queue that fills the free slots in order.
    label = F.col("label")
    rank = F.col("rank")
    queue_pos = F.col("turn")
    overflow_rank = rank - _table([0, *used_slots])[label + 1]
    fallback_shard = (
        F.size(
            F.filter(
                _table(_exclusive_prefix_sums(free_slots)),
                lambda start: start <= queue_pos,
            )
        )
        - 1
    )
    fallback_slot = (
        queue_pos
        - _table(_exclusive_prefix_sums(free_slots))[F.col("shard")]
        + _table(used_slots)[F.col("shard")]
    )
    return (
        ranked.withColumn(
            "turn",
            F.when(
                overflow_rank >= 0,
                overflow_rank + _table(_exclusive_prefix_sums(overflow))[label + 1],
            ),
        )
        .withColumn(
            "shard", F.when(queue_pos.isNull(), label).otherwise(fallback_shard)
        )
        .select("row.*", "shard", F.coalesce(fallback_slot, rank).alias("slot"))
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet partitioned by ``shard``.

    Each ``part`` of a shard is one file of consecutive slots, so no task writes a whole shard.
    """
    parts = assigned.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _add_salt(rows: DataFrame) -> list[DataFrame]:
    """Add a salted hash, ``ticket``, that differs between duplicates. Return one or two parts."""
    regular_rows, skewed_rows = split_off_large_groups(rows, ["node"], _ROWS_PER_TASK)
    node_window = Window.partitionBy("node").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    parts = [(regular_rows, F.row_number().over(node_window))]
    if skewed_rows is not None:
        parts.append((skewed_rows, F.monotonically_increasing_id()))
    return [part.withColumn("ticket", F.xxhash64("node", salt)) for part, salt in parts]


def _attach_labels(parts: list[DataFrame], labels: DataFrame) -> DataFrame:
    """Join each part to ``labels`` and union the results as ``row``, ``label`` and ``ticket``."""
    label = F.coalesce("label", F.lit(_UNLINKED)).alias("label")
    joined = (
        part.join(labels, "node", "left").select("row", label, "ticket")
        for part in parts
    )
    return materialize(reduce(DataFrame.union, joined))


def _rank_within_labels(
    rows: DataFrame, num_buckets: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the rows with a zero-based ``rank`` within each label, and the row count per label.

    Ranks are computed per hash bucket (``lane``), then offset by the preceding buckets' counts.
    """
    rows = rows.withColumn("lane", F.pmod("ticket", num_buckets))
    counts = rows.groupBy("label", "lane").count()
    running_count = F.sum("count").over(Window.partitionBy("label").orderBy("lane"))
    offsets = materialize(counts.withColumn("offset", running_count - F.col("count")))
    label_counts = dict(offsets.groupBy("label").sum("count").collect())
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("label", "lane").orderBy("ticket")
    )
    ranked = rows.join(broadcast_if_small(offsets), ["label", "lane"])
    return ranked.withColumn("rank", F.col("offset") + rank_in_bucket - 1), label_counts


def _exclusive_prefix_sums(counts: list[int]) -> list[int]:
    return list(accumulate(counts[:-1], initial=0))


def _table(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")
