"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree recursively splits a label's vectors by random hyperplanes, and a vector near a plane
goes to both sides. Vectors that share a leaf are compared exactly. A pair is counted only in the
shared leaf with the lowest id, so links can be counted without materializing the edge list.

Hyperplanes cannot split a large cluster of near duplicates. However, vectors within half the
threshold angle of a centroid form a *clique*. Its internal links are counted from its size, and
its members are compared only with nearby vectors outside it.

See Dasgupta and Sinha, "Randomized Partition Trees for Nearest Neighbor Search" (2015).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.llm.arrays import GOLDEN_GAMMA, mix64, union_sets
from gaugemill.llm.frames import find_connected_components, materialize
from gaugemill.llm.tiles import Tiles, map_tiles, with_main_root
from gaugemill.operators.partitions import broadcast_if_small, scanned_bytes

_LEVELS_PER_PASS = 6
_MAX_PASSES = 10
# A node whose vectors lie within this many link distances of their centroid is not worth splitting.
_TIGHTNESS_FACTOR = 1.5
_MAX_BATCH_ELEMENTS = 1 << 16
# Rounding tolerance in radians, applied when an angle is used to skip a comparison.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ForestConfig:
    """Spill forest settings. Increasing ``trees`` or ``spill`` improves recall at a higher cost."""

    trees: int = 8
    spill: float = 0.4
    """The margin on either side of a hyperplane, as a fraction of the maximum link distance."""
    leaf_rows: int = 256
    """The target number of rows per leaf."""
    block_rows: int = 1024
    """A leaf above this size is split again or, if too tightly clustered, compared in tiles."""
    copies_at_once: float = 2.0
    """Leaves are compared in waves, each of which shuffles about this many copies of the table."""
    least_wave_bytes: int = 64 << 20
    """The minimum wave size. Smaller waves cost more in scheduling than they save in disk space."""
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster rows per ``label`` whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (directly linked rows), ``component_id`` (lowest id
    in its connected component) and ``kept`` (whether it has that id). Other columns are ignored.

    No pair below the threshold is linked; a pair above it is missed only if every tree splits it.
    Identical vectors always link, as do duplicate rows. A row has no links if its label is null
    or its vector is null, empty, zero or has non-finite values. Vectors of different dimensions
    never link. A null id is never the lowest. Empty input returns no rows.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    is_valid = F.coalesce(is_valid, F.lit(False))

    points = materialize(_deduplicate_vectors(rows.filter(is_valid)))
    assignments = materialize(
        _assign_leaves(points, _build_forest(points, forest, min_cosine))
    )
    clique_matches = assignments.dropna(subset="root").select("node", "fellows", "root")
    matches = reduce(
        DataFrame.union,
        _compare_within_leaves(assignments, forest, min_cosine),
        clique_matches,
    )
    matches = matches.toDF("node", "partners", "anchor")

    link_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = find_connected_components(
        points, matches.select("node", "anchor").toDF("a", "b")
    )
    linked_nodes = materialize(link_counts.join(components, "node"))
    results = points.join(linked_nodes, "node", "left").select(
        "label",
        "vector",
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("lowest", "first").alias("component_id"),
    )
    return (
        rows.filter(is_valid)
        .join(results, ["label", "vector"])
        .select("vec_id", "n_links", "component_id")
        .union(rows.filter(~is_valid).select("vec_id", F.lit(0), "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Collapse identical vectors within a label into one node to avoid redundant comparisons."""
    # Dividing by the largest component keeps the squares from overflowing.
    max_abs = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    scale = F.col("largest")
    sum_squares = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (x / scale) ** 2
    )
    return (
        rows.groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("largest", max_abs)
        .withColumn("norm", F.col("largest") * F.sqrt(sum_squares))
        .withColumn("scope", F.xxhash64("label", F.size("vector")))
        .withColumn("node", F.monotonically_increasing_id())
        .drop("largest")
    )


def _build_forest(
    points: DataFrame, forest: ForestConfig, min_cosine: float
) -> DataFrame:
    """Return every ``leaf`` assignment of each ``node``, with its ``clique`` in that leaf, if any.

    Each pass splits the oversized leaves by up to ``_LEVELS_PER_PASS`` more levels.
    """
    max_distance = math.sqrt(2 - 2 * min_cosine)
    vectors = points.select("node", "vector", "norm")
    members = points.select(
        F.xxhash64("scope", F.lit(forest.seed)).alias("leaf"), *vectors.columns
    )
    splits = materialize(_compute_splits(members, forest))
    finalized = []
    for pass_number in range(1, _MAX_PASSES + 1):
        trees = forest.trees if pass_number == 1 else 1
        descend = partial(_descend, trees=trees, margin=forest.spill * max_distance)
        to_split = members.join(broadcast_if_small(splits), "leaf")
        assignments = materialize(to_split.mapInArrow(descend, "leaf long, node long"))
        oversized = _find_oversized_leaves(assignments, forest)
        if pass_number == _MAX_PASSES or oversized.isEmpty():
            break
        members = assignments.join(oversized, "leaf", "semi").join(vectors, "node")
        clique_leaves, remaining = _extract_cliques(
            members, forest, math.acos(min_cosine)
        )
        finalized += assignments.join(oversized, "leaf", "anti"), clique_leaves
        assignments = remaining
        members = assignments.join(
            _find_oversized_leaves(assignments, forest), "leaf", "semi"
        ).join(vectors, "node")
        splits = materialize(
            _compute_splits(members, forest).filter(
                F.col("variance") > (_TIGHTNESS_FACTOR * max_distance) ** 2
            )
        )
        if splits.isEmpty():
            break
        finalized.append(assignments.join(splits, "leaf", "anti"))
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    null_clique = F.lit(None).cast("struct<count: long, leaf: long>")
    return reduce(
        union_by_name, finalized, assignments.withColumn("clique", null_clique)
    )


def _find_oversized_leaves(members: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return each ``leaf`` with more than ``forest.block_rows`` rows, and its row ``count``."""
    return materialize(
        members.groupBy("leaf").count().filter(F.col("count") > forest.block_rows)
    )


def _extract_cliques(
    members: DataFrame, forest: ForestConfig, max_angle: float
) -> tuple[DataFrame, DataFrame]:
    """Split each leaf with an oversized clique at its centroid in two, preserving all links.

    The first DataFrame has the cliques, each in a leaf with the vectors close enough to link to a
    member. The second has all vectors outside the cliques, including leaves without a clique.
    """
    # Outliers pull the mean away from the cluster, so recompute it from the closer vectors.
    is_inlier = F.col("cosine") >= F.least("mean_cosine", F.lit(math.cos(max_angle)))
    inliers = _with_cosines(members, _compute_splits(members, forest)).filter(is_inlier)
    members = _with_cosines(members, _compute_splits(inliers, forest))
    angle = F.acos(F.least(F.greatest("cosine", F.lit(-1)), F.lit(1)))
    members = materialize(members.select("leaf", "node", angle.alias("angle")))

    in_clique = F.col("angle") < max_angle / 2 - _ANGLE_TOLERANCE
    out_of_range = F.col("angle") > 1.5 * max_angle
    cliques = _find_oversized_leaves(members.filter(in_clique), forest)
    cliques = cliques.select("leaf", F.struct("count", "leaf").alias("clique"))
    members = members.join(cliques, "leaf", "left")
    has_clique = F.col("clique").isNotNull()
    clique_leaves = members.filter(has_clique & ~out_of_range).withColumn(
        "clique", F.when(in_clique, F.col("clique"))
    )
    return (
        clique_leaves.select(F.xxhash64("leaf").alias("leaf"), "node", "clique"),
        members.filter(~(has_clique & in_clique)).select("leaf", "node"),
    )


def _with_cosines(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each vector's ``cosine`` similarity to its leaf centroid, whose norm is ``mean_cosine``."""

    def dot(left: Column | str, right: str) -> Column:
        products = F.zip_with(left, right, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    centroids = materialize(
        centroids.withColumn("mean_cosine", F.sqrt(dot("centre", "centre")))
    )
    unit_vector = F.transform("vector", lambda x: x / F.col("norm"))
    cosine = F.try_divide(dot(unit_vector, "centre"), "mean_cosine")
    return members.join(broadcast_if_small(centroids), "leaf", "left").withColumn(
        "cosine", cosine
    )


def _assign_leaves(points: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add each point's ``leaves`` and, in a clique, its ``root`` and link count (``fellows``).

    Each tree finds the same clusters independently, so a point keeps only its largest clique.
    """
    memberships = leaves.groupBy("node").agg(
        F.collect_set("leaf").alias("leaves"), F.max("clique").alias("clique")
    )
    assignments = points.join(materialize(memberships), "node")
    cliques = assignments.dropna(subset="clique").groupBy("clique")
    cliques = materialize(
        cliques.agg(F.min("node").alias("root"), F.sum("copies").alias("size"))
    )
    clique_link_count = (F.col("size") - F.col("copies")).alias("fellows")
    return assignments.join(broadcast_if_small(cliques), "clique", "left").select(
        "node", "scope", "vector", "norm", "copies", "leaves", "root", clique_link_count
    )


def _compare_within_leaves(
    assignments: DataFrame, forest: ForestConfig, min_cosine: float
) -> Iterator[DataFrame]:
    """Yield within-leaf matches in waves, releasing each wave's shuffle data before the next."""
    avg_leaves = assignments.agg(F.avg(F.size("leaves"))).first()[0] or 0
    copies_per_wave = max(
        forest.copies_at_once,
        forest.least_wave_bytes / max(scanned_bytes(assignments), 1),
    )
    n_waves = math.ceil(avg_leaves / copies_per_wave)
    members = assignments.drop("fellows").withColumn("leaf", F.explode("leaves"))
    members = with_main_root(members, ["leaf"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    compare = partial(_compare, min_cosine=min_cosine)
    schema = "node long, partners long, anchor long"
    in_main_clique = F.col("root") == F.col("main_root")
    for wave in range(n_waves):
        wave_members = members.filter(F.pmod("leaf", n_waves) == wave)
        yield materialize(
            map_tiles(
                wave_members,
                ["scope", "leaf"],
                forest.block_rows,
                compare,
                schema,
                in_main_clique,
            )
        )


def _compute_splits(members: DataFrame, forest: ForestConfig) -> DataFrame:
    """Compute each leaf's unit-vector centroid (``centre``), ``variance`` and ``levels`` to add."""
    means = (
        members.select(
            "leaf", "norm", F.posexplode("vector").alias("axis", "x")
        ).groupBy("leaf", "axis")
        # Round so that floating-point summation order does not affect the hyperplanes.
        .agg(
            F.round(F.avg(F.col("x") / F.col("norm")), 6).alias("mean"),
            F.count("*").alias("n"),
        )
    )
    required_levels = F.ceil(F.log2(F.max("n") / forest.leaf_rows))
    centroids = means.groupBy("leaf").agg(
        F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias("centre"),
        F.greatest(F.lit(1), F.least(required_levels, F.lit(_LEVELS_PER_PASS))).alias(
            "levels"
        ),
    )
    variance = F.aggregate("centre", F.lit(1.0), lambda acc, x: acc - x * x)
    return centroids.withColumn("variance", variance)


def _descend(
    batches: Iterable[pa.RecordBatch], trees: int, margin: float
) -> Iterator[pa.RecordBatch]:
    """Route each vector down ``trees`` subtrees, using hyperplanes through its leaf's centroid."""
    for rows in _rebatch_by_length(batches):
        centred = _normalize_vectors(rows) - _to_matrix(rows["centre"])
        levels = rows["levels"].to_numpy()
        nodes = rows["node"].to_numpy()
        for tree in range(trees):
            row_idx = np.arange(len(rows))
            branch_ids = mix64(
                rows["leaf"].to_numpy().view(np.uint64) + np.uint64(tree)
            )
            for level in range(1, levels.max() + 1):
                projection = np.einsum(
                    "ij,ij->i",
                    centred[row_idx],
                    _generate_normals(branch_ids, centred.shape[1]),
                )
                below = projection <= margin
                above = projection > -margin
                row_idx = np.concatenate([row_idx[below], row_idx[above]])
                branch_ids = mix64(
                    np.concatenate([branch_ids[below] + 1, branch_ids[above] + 2])
                )
                is_leaf = levels[row_idx] == level
                leaves = branch_ids[is_leaf].view(np.int64)
                yield pa.record_batch({"leaf": leaves, "node": nodes[row_idx[is_leaf]]})
                row_idx = row_idx[~is_leaf]
                branch_ids = branch_ids[~is_leaf]


def _rebatch_by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths):
            rows, batch_size = batch.filter(lengths == length), max(
                1, _MAX_BATCH_ELEMENTS // length
            )
            yield from (
                rows.slice(start, batch_size)
                for start in range(0, len(rows), batch_size)
            )


def _generate_normals(branch_ids: np.ndarray, n_dims: int) -> np.ndarray:
    """Generate a hyperplane normal per branch, seeded by its id, with unit-variance components."""
    unique_ids, inverse = np.unique(branch_ids, return_inverse=True)
    random_bits = mix64(
        unique_ids[:, None] + GOLDEN_GAMMA * np.arange(1, n_dims + 1, dtype=np.uint64)
    )
    return (random_bits.view(np.int64) * (math.sqrt(3) / 2**63))[inverse]


def _compare(tiles: Tiles, min_cosine: float) -> pa.RecordBatch:
    """Return the new link count and local component root for each node linked in these tiles."""
    copies = tiles.rows["copies"].to_numpy()
    nodes, node_idx = np.unique(tiles.rows["node"].to_numpy(), return_inverse=True)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start, end in zip(tiles.starts, tiles.end[tiles.starts], strict=True):
        tile = tiles.rows.slice(start, end - start)
        left, right = (
            _find_new_links(tile, tiles.first[start:end] - start, min_cosine) + start
        )
        np.add.at(link_counts, node_idx[left], copies[right])
        np.add.at(link_counts, node_idx[right], copies[left])
        roots = union_sets(roots, node_idx[left], node_idx[right])
    matches = pa.record_batch(
        {"node": nodes, "partners": link_counts, "anchor": nodes[roots]}
    )
    return matches.filter(link_counts > 0)


def _find_new_links(
    tile: pa.Table, first_candidate: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the row indices of a tile's similar pairs that share no clique or lower-id leaf."""
    unit_vectors = _normalize_vectors(tile)
    left = np.flatnonzero(first_candidate < len(tile))
    right = np.arange(first_candidate.min(), len(tile))
    is_match = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
        right >= first_candidate[left, None]
    )
    roots = tile["root"].to_numpy()
    is_match &= roots[left, None] != roots[right]
    rows = is_match.any(axis=1)
    columns = is_match.any(axis=0)
    left = left[rows]
    right = right[columns]
    is_match = is_match[np.ix_(rows, columns)]
    if is_match.size:
        lower_leaves = _build_lower_leaf_matrix(
            tile.take(np.concatenate([left, right]))
        )
        is_match &= lower_leaves[: len(left)] @ lower_leaves[len(left) :].T == 0
    rows, columns = np.nonzero(is_match)
    return np.stack([left[rows], right[columns]])


def _build_lower_leaf_matrix(rows: pa.Table) -> np.ndarray:
    """Build a binary row-by-leaf membership matrix for leaf ids below the current leaf's id."""
    leaf_lists = rows["leaves"].combine_chunks()
    leaves = leaf_lists.flatten().to_numpy()
    row_idx = pc.list_parent_indices(leaf_lists).to_numpy()
    is_lower = leaves < rows["leaf"][0].as_py()
    unique_leaves, col_idx = np.unique(leaves[is_lower], return_inverse=True)
    matrix = np.zeros((len(rows), len(unique_leaves)), np.float32)
    matrix[row_idx[is_lower], col_idx] = 1
    return matrix


def _normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _to_matrix(rows["vector"]) / rows["norm"].to_numpy()[:, None]


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
