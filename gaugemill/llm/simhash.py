"""Near-duplicate detection with SimHash, joining on the bit counts of fingerprint segments.

A fingerprint is split into segments, whose bit counts define a point in a grid. A flipped bit
changes one count by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance. A range join on that bound yields candidate pairs, which are then verified exactly.

The range join uses staggered grids instead of probing the thousands of cells around each point.
The boundaries between unit cells are split into groups, and each grid omits ``d`` of the groups.
Points within distance ``d`` are separated by at most ``d`` boundaries, so they share a cell in
some grid, and no match is missed. More groups give finer grids, which a larger corpus needs.
"""

import math
import operator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.llm.frames import digest, find_connected_components, materialize
from gaugemill.llm.tiles import PairPredicate, find_spanning_links

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_MAX_GRIDS = 128


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    The text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words``
    words is hashed with XXH64, and a bit is set if more than half of the hashes have it set. A
    shorter text forms a single shingle. A null text, or one without words, returns zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (_simhash(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def near_duplicate_documents(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Cluster documents by linking fingerprints that differ in at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in the connected
    component) for every row. Null and blank texts have fingerprint zero and are matched like any
    other. Duplicate rows each get a result, and a null id is never the minimum. Other columns are
    ignored, and empty input gives empty output.
    """
    fingerprints = materialize(
        documents.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    groups = materialize(_group_fingerprints(fingerprints, F.col("doc_id"), max_bits))
    return fingerprints.join(groups, "node").select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("lowest").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster of near duplicates.

    The row with the lowest id is kept, with nulls ordered last. Ties are broken by row hash, and
    identical rows are deduplicated. Clusters match those of :func:`near_duplicate_documents`.
    """
    key = digest(F.concat_ws(" ", F.col("doc_id").isNull(), "doc_id", "text")).alias(
        "key"
    )
    fingerprints = documents.select(
        "doc_id", key, fingerprint("text", shingle_words).alias("node")
    )
    groups = _group_fingerprints(
        fingerprints,
        F.struct(F.isnull("doc_id").alias("last"), "doc_id", "key"),
        max_bits,
    )
    keys_to_keep = materialize(
        groups.filter(F.col("first") == F.col("lowest")).select("first.key")
    )
    dedup_window = Window.partitionBy("key").orderBy("tie")
    return (
        documents.select(key, F.struct("*").alias("row"))
        .withColumn("tie", F.xxhash64(F.col("row").cast("string")))
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(keys_to_keep, "key", "semi")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_bits: int,
    num_segments: int = 32,
    block_rows: int = 1024,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all distinct ``node`` fingerprints within ``max_bits``.

    ``num_segments`` and ``block_rows`` only affect performance. Bit counts concentrate around their
    mean, so a large corpus needs many short segments to limit false-positive candidates per cell.
    """
    if num_segments not in (2, 4, 8, 16, 32):
        raise ValueError("A fingerprint divides into 2, 4, 8, 16 or 32 segments")
    grid_masks = _build_grid_masks(fingerprints.count(), max_bits, num_segments)
    cells = F.array(
        *(F.col("counts").bitwiseAND(F.lit(mask).cast("long")) for mask in grid_masks)
    )
    points = fingerprints.select(
        "node", _segment_counts(F.col("node"), num_segments).alias("counts")
    )
    bucketed = points.select("*", F.posexplode(cells).alias("grid", "cell"))
    return find_spanning_links(
        bucketed,
        ["grid", "cell"],
        block_rows,
        partial(_make_hamming_predicate, max_bits),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - width + 1).view(np.int64)[0]


def _group_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_bits: int
) -> DataFrame:
    """Return the minimum sort key of each fingerprint (``first``) and its component (``lowest``)."""
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    components = find_connected_components(nodes, link_fingerprints(nodes, max_bits))
    return nodes.join(components, "node", "left").select(
        "node", "first", F.coalesce("lowest", "first").alias("lowest")
    )


def _segment_counts(bits: Column, num_segments: int) -> Column:
    """Encode each segment's bit count in unary, at the segment's own offset.

    Each bit of the result indicates which side of a cell boundary the point lies on. A cell is
    therefore a masked value, and the Manhattan distance between two points equals the Hamming
    distance between their encodings.
    """
    width = _BITS // num_segments
    unary_counts = []
    for offset in range(0, _BITS, width):
        count = F.bit_count(
            F.shiftrightunsigned(bits, offset).bitwiseAND((1 << width) - 1)
        )
        unary = F.call_function("shiftleft", F.lit(1).cast("long"), count) - 1
        unary_counts.append(F.shiftleft(unary, offset))
    return reduce(lambda acc, x: acc.bitwiseOR(x), unary_counts)


def _build_grid_masks(num_points: int, distance: int, num_segments: int) -> list[int]:
    """Build each grid's boundary mask, with enough groups for about one false positive per cell."""
    width = _BITS // num_segments
    collision_prob = (math.comb(2 * width, width) / 4**width) ** num_segments
    num_groups = distance + 1
    while distance and num_points * collision_prob ** (1 - distance / num_groups) > 1:
        if math.comb(num_groups + 1, distance) > _MAX_GRIDS:
            break
        num_groups += 1
    group_masks = [0] * num_groups
    for bit in range(_BITS):
        segment, level = divmod(bit, width)
        group_masks[(segment + level) % num_groups] |= 1 << bit
    masks = [
        reduce(operator.or_, subset)
        for subset in combinations(group_masks, num_groups - distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _make_hamming_predicate(max_bits: int, rows: pa.Table) -> PairPredicate:
    counts, bits = (
        rows[name].to_numpy().view(np.uint64) for name in ("counts", "node")
    )

    def is_within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = np.bitwise_count(counts[left] ^ counts[right]) <= max_bits
        mask[mask] = np.bitwise_count(bits[left[mask]] ^ bits[right[mask]]) <= max_bits
        return mask

    return is_within_distance
