"""Skew-tolerant pairwise comparison of rows in the same bucket, run inside Spark tasks.

Each bucket is hash-partitioned into bounded-size blocks, and each pair of blocks forms a *tile*.
Every row pair is thus visited once, a hot bucket is spread over many tasks, and pairs are never
materialized as Spark rows. Pairs already known to be in the same component are skipped, so the
cost of a large cluster of near duplicates is linear in its size rather than quadratic.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.llm.arrays import chunk_by_weight, find_run_starts, union_sets
from gaugemill.llm.frames import materialize
from gaugemill.operators.components import find_component_roots
from gaugemill.operators.partitions import broadcast_if_small, split_off_large_groups

_PAIR_BATCH_SIZE = 1 << 15
# Above this many blocks, finding a bucket's largest component is cheaper than tiling all of it.
_LARGE_BUCKET_BLOCKS = 8

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Tiles:
    """A table of complete tiles. Row ``i`` is compared with rows ``first[i]:end[i]``."""

    def __init__(self, rows: pa.Table, starts: np.ndarray):
        self.rows, self.starts = rows, starts
        sizes = np.diff(starts, append=len(rows))
        block, low, high = (rows[name].to_numpy() for name in ("block", "low", "high"))
        in_low_block = block == low
        high_start = np.repeat(
            starts + np.add.reduceat(in_low_block, starts, dtype=np.int64), sizes
        )
        self.end = np.repeat(starts + sizes, sizes)
        cross_block_start = np.where(in_low_block, high_start, self.end)
        self.first = np.where(
            low == high, np.arange(1, len(rows) + 1), cross_block_start
        )

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all pairs in bounded-size batches."""
        pair_counts = self.end - self.first
        for rows in chunk_by_weight(pair_counts, _PAIR_BATCH_SIZE):
            counts = pair_counts[rows]
            left = np.repeat(np.arange(rows.start, rows.stop), counts)
            offsets = np.repeat(self.end[rows] - np.cumsum(counts), counts)
            yield left, np.arange(len(left)) + offsets


def map_tiles(
    rows: DataFrame,
    bucket_cols: Sequence[str],
    block_rows: int,
    compare: Callable[[Tiles], pa.RecordBatch],
    schema: str,
    is_resolved: Column | None = None,
) -> DataFrame:
    """Apply ``compare`` to the tiles of every bucket that has more than one row.

    ``bucket_cols`` and ``node``, which identifies a row within its bucket, must be integer columns.
    Rows matching ``is_resolved`` are compared with the rest of their bucket, but not each other.
    """
    is_resolved = F.lit(False) if is_resolved is None else is_resolved.eqNullSafe(True)
    num_unresolved = F.col("n_open")
    num_resolved = F.col("n_settled")
    bucket_sizes = materialize(
        rows.groupBy(*bucket_cols)
        .agg(
            F.count_if(~is_resolved).alias("n_open"),
            F.count_if(is_resolved).alias("n_settled"),
        )
        .filter((num_unresolved > 0) & (num_unresolved + num_resolved > 1))
    )
    unresolved_blocks = F.ceil(num_unresolved / block_rows)
    resolved_blocks = F.ceil(num_resolved / block_rows)
    node_hash = F.xxhash64("node")
    block = F.when(is_resolved, unresolved_blocks + F.pmod(node_hash, resolved_blocks))
    tiles_per_row = F.when(is_resolved, unresolved_blocks).otherwise(
        unresolved_blocks + resolved_blocks
    )
    tile_cols = [*bucket_cols, "low", "high"]
    tiled = (
        rows.join(bucket_sizes, list(bucket_cols))
        .withColumn("block", block.otherwise(F.pmod(node_hash, unresolved_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles_per_row - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("n_open", "n_settled", "other")
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "block")
    )
    return tiled.mapInArrow(
        lambda batches: map(compare, _rebatch_by_tile(batches, tile_cols)), schema
    )


def find_spanning_links(
    rows: DataFrame,
    bucket_cols: Sequence[str],
    block_rows: int,
    make_predicate: Callable[[pa.Table], PairPredicate],
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all matching pairs within buckets.

    There are fewer edges than tiled rows, and pairs that are already connected are not compared.
    A skewed bucket is first salted twice into small sub-buckets, whose edges connect most of any
    large component. Rows in its largest component are then only compared with the remaining rows.
    """

    def find_tile_edges(tiles: Tiles) -> pa.RecordBatch:
        predicate = make_predicate(tiles.rows)
        nodes, node_indices = np.unique(
            tiles.rows["node"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for left, right in tiles.pairs():
            is_disconnected = roots[node_indices[left]] != roots[node_indices[right]]
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_match = predicate(left, right)
            roots = union_sets(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        is_non_root = nodes[roots] != nodes
        return pa.record_batch(
            {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}
        )

    def find_edges(
        df: DataFrame, keys: Sequence[str], is_resolved: Column | None = None
    ) -> DataFrame:
        return map_tiles(
            df, keys, block_rows, find_tile_edges, "a long, b long", is_resolved
        )

    regular, skewed = split_off_large_groups(
        rows, bucket_cols, _LARGE_BUCKET_BLOCKS * block_rows
    )
    if skewed is None:
        return find_edges(regular, bucket_cols)
    skewed = materialize(skewed)
    initial_roots = find_component_roots(
        find_edges(
            _split_buckets_twice(skewed, bucket_cols, block_rows),
            [*bucket_cols, "hand"],
        )
    )
    remaining_edges = find_edges(
        _with_roots(skewed, bucket_cols, initial_roots),
        bucket_cols,
        F.col("root") == F.col("main_root"),
    )
    return find_edges(regular, bucket_cols).union(remaining_edges).union(initial_roots)


def with_main_root(rows: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Add ``main_root``, the most frequent non-null ``root`` in each bucket."""
    counts = rows.dropna(subset="root").groupBy(*bucket_cols, "root").count()
    main_roots = counts.groupBy(*bucket_cols).agg(
        F.max(F.struct("count", "root"))["root"].alias("main_root")
    )
    return rows.join(
        broadcast_if_small(materialize(main_roots)), list(bucket_cols), "left"
    )


def _split_buckets_twice(
    rows: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Salt each row twice, independently, into sub-buckets (``hand``) of about half a block."""
    bucket_sizes = materialize(rows.groupBy(*bucket_cols).count())
    salt = F.pmod(
        F.xxhash64("node", "deal", *bucket_cols),
        F.ceil(2 * F.col("count") / block_rows),
    )
    return (
        rows.join(broadcast_if_small(bucket_sizes), list(bucket_cols))
        .withColumn("deal", F.explode(F.lit([0, 1])))
        .select(*rows.columns, (2 * salt + F.col("deal")).alias("hand"))
    )


def _with_roots(
    rows: DataFrame, bucket_cols: Sequence[str], roots: DataFrame
) -> DataFrame:
    """Add ``root`` (the row's own node if absent from ``roots``) and ``main_root``."""
    joined = rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return with_main_root(materialize(joined), bucket_cols)


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], tile_cols: Sequence[str]
) -> Iterator[Tiles]:
    """Regroup sorted batches so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        starts = find_run_starts(*(rows[name].to_numpy() for name in tile_cols))
        if len(starts) > 1:
            yield Tiles(rows.slice(0, starts[-1]), starts[:-1])
        pending = rows.slice(starts[-1]).to_batches()
    if pending:
        yield Tiles(pa.Table.from_batches(pending), np.zeros(1, np.int64))
