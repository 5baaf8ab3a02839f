"""Generate candidates for an edit-distance similarity join from the segments that lines share.

Each line is indexed by ``k + 1`` disjoint segments, so ``k`` edits leave at least one intact. Lines
of equal or greater length probe the index with their substrings. Some intact segment ``i`` has at
most ``i`` edits before it and ``k - i`` after it, which bounds the shifts to probe. See Li et al.,
"Pass-Join: A Partition-based Method for Similarity Joins" (VLDB 2011).

In this implementation, lines of similar length share an index, and segment offsets are measured
from the nearer end of the line. One set of probes then covers every length difference: three edits
need 8 probes instead of 26. Short lines have lower edit limits, with a separate index per limit.
Only hashes are shuffled, packed into arrays by shuffle key (``route``).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.llm.arrays import find_run_starts, mix64
from gaugemill.llm.texts import TextBlock, iter_text_blocks
from gaugemill.session import get_shuffle_partition_count

_MAX_BUFFERED_ENTRIES = 1 << 19
_HOT_BUCKET_THRESHOLD = 16
_UNBOUNDED_LENGTH = 1 << 62
# Sentinel meaning that a bucket contains another line. Real line hashes are always odd.
_ANOTHER = 0


def line_hash() -> Column:
    """Hash ``line`` into a join key for looking it up later. A collision only adds a candidate."""
    return F.xxhash64("line").bitwiseOR(1)


def find_shared_keys(
    lines: DataFrame, num_lines: int, max_edits: int, min_length: int
) -> DataFrame:
    """Return the hash (``handle``) and matching ``keys`` of each ``line`` with an index match.

    A key's lowest bit is 1 for a segment and 0 for a probe; the remaining bits identify its bucket.
    ``num_lines`` is used to size the shuffle.
    """
    estimated_entries = num_lines * (max_edits + 2) ** 2 // 2
    routes = max(
        4 * get_shuffle_partition_count(lines.sparkSession),
        estimated_entries // _MAX_BUFFERED_ENTRIES,
    )
    pack = partial(
        _pack_entries, routes=routes, max_edits=max_edits, min_length=min_length
    )
    return (
        lines.select(line_hash().alias("handle"), "line")
        .mapInArrow(pack, "route long, keys array<long>, handles array<long>")
        .groupBy("route")
        .applyInArrow(_find_candidate_entries, "key long, handle long")
        .groupBy("handle")
        .agg(F.collect_set("key").alias("keys"))
    )


def compute_edit_limits(
    lengths: np.ndarray, max_edits: int, min_length: int
) -> np.ndarray:
    """Return a pair's edit limit given its shorter length, scaled linearly below ``min_length``."""
    return np.minimum(lengths * max_edits // min_length, max_edits)


def build_segment_keys(
    block: TextBlock, max_edits: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment and probe keys for a block of lines, and the line index of each key."""
    if not max_edits:
        return _build_keys_for_limit(block, 0, min_length, _UNBOUNDED_LENGTH)
    min_lengths = [
        -(-edits * min_length // max_edits) for edits in range(1, max_edits + 1)
    ]
    length_ranges = enumerate(pairwise([*min_lengths, _UNBOUNDED_LENGTH]), 1)
    parts = [
        _build_keys_for_limit(block, edits, start, end - 1)
        for edits, (start, end) in length_ranges
    ]
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _build_keys_for_limit(
    block: TextBlock, max_edits: int, min_length: int, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build segment keys for lines in a length range, and probe keys for all potential matches."""
    max_probe_length = max_length + max_edits
    line_indices = np.flatnonzero(
        (block.lengths >= min_length) & (block.lengths <= max_probe_length)
    )
    lengths = block.lengths[line_indices]
    base_width = _segment_width(np.minimum(lengths, max_length), max_edits)
    min_width = _segment_width(np.maximum(lengths - max_edits, min_length), max_edits)
    needs_both_widths = min_width != base_width
    is_indexed = np.append(
        lengths <= max_length, np.zeros(needs_both_widths.sum(), bool)
    )[:, None]
    line_indices = np.concatenate([line_indices, line_indices[needs_both_widths]])[
        :, None
    ]
    width = np.concatenate([base_width, min_width[needs_both_widths]])[:, None]

    max_shifts = [min(segment, max_edits - segment) for segment in range(max_edits + 1)]
    probes = [
        (i, shift)
        for i, max_shift in enumerate(max_shifts)
        for shift in range(-max_shift, max_shift + 1)
    ]
    segment, shift = np.array(probes).T
    end_aligned_offset = block.lengths[line_indices] - (max_edits + 1 - segment) * width
    offset = np.where(2 * segment <= max_edits, segment * width, end_aligned_offset)
    starts = block.starts[line_indices] + offset + shift

    segment_salt = mix64(
        (width * (max_edits + 1) + segment + (max_edits << 48)).astype(np.uint64)
    )
    buckets = (block.hashes(starts, starts + width) + segment_salt).view(np.int64)
    return (buckets << 1 | is_indexed & (shift == 0)).ravel(), np.repeat(
        line_indices, len(probes)
    )


def _segment_width(lengths: np.ndarray, max_edits: int) -> np.ndarray:
    """Return the even-split width, truncated to 3 significant bits so similar lengths share it."""
    width = lengths // (max_edits + 1)
    dropped_bits = np.maximum(np.frexp(width)[1] - 3, 0)
    return width >> dropped_bits << dropped_bits


def _pack_entries(
    batches: Iterable[pa.RecordBatch], routes: int, max_edits: int, min_length: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch in batches:
        line_hashes = batch["handle"].to_numpy()
        for rows, lines in iter_text_blocks(batch["line"]):
            keys, line_indices = build_segment_keys(
                TextBlock(lines), max_edits, min_length
            )
            buffer.append(np.stack([keys, line_hashes[rows][line_indices]]))
            num_buffered += len(keys)
            if num_buffered >= _MAX_BUFFERED_ENTRIES:
                yield _route_entries(*np.concatenate(buffer, axis=1), routes)
                buffer, num_buffered = [], 0
    if num_buffered:
        yield _route_entries(*np.concatenate(buffer, axis=1), routes)


def _route_entries(
    keys: np.ndarray, line_hashes: np.ndarray, routes: int
) -> pa.RecordBatch:
    """Deduplicate entries and pack them by their bucket's route.

    A bucket that is already hot in this batch would skew its route. Its lines are known to share a
    bucket with others, so they are routed by line hash instead. Sentinel entries are added to both
    the original and the new routes so that no candidates are lost.
    """
    unique_indices = np.unique(
        mix64(keys.view(np.uint64)) ^ line_hashes.view(np.uint64), True
    )[1]
    order = unique_indices[np.argsort(keys[unique_indices])]
    keys = keys[order]
    line_hashes = line_hashes[order]
    starts = find_run_starts(keys >> 1)
    sizes = np.diff(starts, append=len(keys))
    is_hot = np.repeat(sizes > _HOT_BUCKET_THRESHOLD, sizes)
    hot_keys = keys[starts[sizes > _HOT_BUCKET_THRESHOLD]]

    sentinel_keys = np.concatenate([keys[is_hot], hot_keys]) | 1
    routing_keys = np.concatenate(
        [np.where(is_hot, line_hashes, keys), line_hashes[is_hot], hot_keys]
    )
    keys = np.concatenate([keys, sentinel_keys])
    line_hashes = np.concatenate([line_hashes, np.full(len(sentinel_keys), _ANOTHER)])

    route_ids = (routing_keys >> 1) % routes
    order = np.argsort(route_ids)
    starts = find_run_starts(route_ids[order])
    group_by_route = partial(
        pa.ListArray.from_arrays, np.append(starts, len(order)).astype(np.int32)
    )
    return pa.record_batch(
        [
            route_ids[order[starts]],
            group_by_route(keys[order]),
            group_by_route(line_hashes[order]),
        ],
        ["route", "keys", "handles"],
    )


def _find_candidate_entries(packs: pa.Table) -> pa.Table:
    """Return the entries in one route whose bucket contains a segment and more than one line."""
    keys, line_hashes = (
        pc.list_flatten(packs[name]).to_numpy() for name in ("keys", "handles")
    )
    order = np.argsort(keys)
    keys = keys[order]
    line_hashes = line_hashes[order]
    starts = find_run_starts(keys >> 1)
    sizes = np.diff(starts, append=len(keys))
    has_multiple_lines = np.minimum.reduceat(
        line_hashes, starts
    ) != np.maximum.reduceat(line_hashes, starts)
    has_segment = keys[starts + sizes - 1] & 1 == 1
    is_candidate = np.repeat(has_multiple_lines & has_segment, sizes) & (
        line_hashes != _ANOTHER
    )
    return pa.table({"key": keys[is_candidate], "handle": line_hashes[is_candidate]})
