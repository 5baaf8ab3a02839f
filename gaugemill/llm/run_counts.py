"""Count the distinct pages containing each token shingle across all batches of a host.

Only shingle hashes (``runs``) are shuffled, packed into arrays by shuffle key (``route``). A host
profile of shingle counts per bucket is computed first. A bucket's count is an upper bound on the
page count of any shingle in it, so shingles in low-count buckets can be pruned before the shuffle.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugemill.llm.arrays import GOLDEN_GAMMA, find_run_starts, mix64

PACKS_SCHEMA = (
    "route long, runs array<long>, sizes array<long>, "
    "content array<long>, batch array<long>, least array<double>"
)
TOTALS_SCHEMA = "batch long, runs array<long>, totals array<long>"
HOST_PROFILE_SCHEMA = (
    "host long, part long, unmarked boolean, contents array<long>, counts array<long>"
)
HOST_PROFILE_TOTALS_SCHEMA = (
    "host long, part long, unmarked boolean, pages long, counts array<long>"
)

NUM_BUCKETS = 1 << 13
# Host profiles are aggregated in this many parts, each covering a subset of pages and buckets.
_NUM_PARTS = 16


def hash_shingles(
    tokens: np.ndarray, page_of: np.ndarray, host_ids: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each shingle that ends before its page's last token.

    ``host_ids`` has one value per page and seeds the hash, keeping each host's shingles distinct.
    """
    starts = np.flatnonzero(page_of[:-shingle_size] == page_of[shingle_size:])
    hashes = host_ids[page_of[:-shingle_size]].view(np.uint64)
    for offset in range(shingle_size):
        hashes *= GOLDEN_GAMMA
        hashes += tokens[offset : offset + len(hashes)]
    return starts, mix64(hashes[starts]).view(np.int64)


def assign_buckets(runs: np.ndarray) -> np.ndarray:
    """Return the bucket index of each shingle hash."""
    return (runs >> 48) % NUM_BUCKETS


def pack_host_profile(
    host_id: int, unmarked: bool, content_hashes: np.ndarray, bucket_counts: np.ndarray
) -> pa.RecordBatch:
    """Pack page content hashes and bucket counts into one ``HOST_PROFILE_SCHEMA`` row per part."""
    content_hashes = content_hashes[np.argsort(content_hashes % _NUM_PARTS)]
    part_bounds = np.arange(_NUM_PARTS + 1)
    return pa.record_batch(
        {
            "host": np.full(_NUM_PARTS, host_id),
            "part": part_bounds[:-1],
            "unmarked": np.full(_NUM_PARTS, unmarked),
            "contents": pa.ListArray.from_arrays(
                (content_hashes % _NUM_PARTS).searchsorted(part_bounds), content_hashes
            ),
            "counts": pa.ListArray.from_arrays(
                part_bounds * (NUM_BUCKETS // _NUM_PARTS), bucket_counts
            ),
        }
    )


def outline_totals(outlines: pa.Table) -> pa.Table:
    """Aggregate one part of a host's profile into a single ``HOST_PROFILE_TOTALS_SCHEMA`` row."""
    bucket_counts = (
        flatten_column(outlines, "counts").reshape(len(outlines), -1).sum(axis=0)
    )
    return pa.table(
        {
            "host": outlines["host"][:1],
            "part": outlines["part"][:1],
            "unmarked": [pc.any(outlines["unmarked"]).as_py()],
            "pages": [len(np.unique(flatten_column(outlines, "contents")))],
            "counts": [bucket_counts],
        }
    )


def in_buckets(runs: np.ndarray, page_of: np.ndarray, buckets: pa.Array) -> np.ndarray:
    """Return whether each shingle is in one of its page's ``buckets``. A null list matches all."""
    page_indices = np.repeat(
        np.arange(len(buckets)), pc.list_value_length(buckets).fill_null(0)
    )
    allowed_keys = page_indices * NUM_BUCKETS + pc.list_flatten(buckets).to_numpy()
    matches_all = buckets.is_null().to_numpy(zero_copy_only=False)
    return matches_all[page_of] | np.isin(
        page_of * NUM_BUCKETS + assign_buckets(runs), allowed_keys
    )


def packed_runs(
    runs: np.ndarray, page_of: np.ndarray, pages: Mapping[str, np.ndarray], routes: int
) -> pa.RecordBatch:
    """Pack shingle hashes into one ``PACKS_SCHEMA`` row per route.

    ``pages`` holds the ``content``, ``batch`` and ``least`` values of each page.
    """
    route_ids = ((runs >> 16) % routes).astype(np.min_scalar_type(routes))
    order = np.argsort(route_ids, kind="stable")
    route_ids, runs, page_of = route_ids[order], runs[order], page_of[order]
    page_starts = find_run_starts(route_ids, page_of)

    def group_by_route(sorted_routes: np.ndarray, values: np.ndarray) -> pa.Array:
        offsets = np.append(find_run_starts(sorted_routes), len(sorted_routes)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values)

    page_metadata = {"sizes": np.diff(page_starts, append=len(runs))}
    page_metadata |= {
        name: values[page_of[page_starts]] for name, values in pages.items()
    }
    return pa.record_batch(
        {
            "route": route_ids[find_run_starts(route_ids)].astype(np.int64),
            "runs": group_by_route(route_ids, runs),
        }
        | {
            name: group_by_route(route_ids[page_starts], values)
            for name, values in page_metadata.items()
        }
    )


def run_totals(packs: pa.Table) -> pa.Table:
    """Count the distinct pages for each shingle in one route, returning one row per batch.

    Only shingles that occur in multiple batches and on at least ``least`` pages are included.
    """
    shingles, sizes, content_hashes, batch_ids, min_pages = (
        flatten_column(packs, name)
        for name in ("runs", "sizes", "content", "batch", "least")
    )
    order = np.argsort(shingles)
    shingles, page_of = shingles[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    counts = np.diff(find_run_starts(shingles), append=len(shingles))
    is_frequent = np.repeat(counts, counts) >= min_pages[page_of]
    shingles, page_of = shingles[is_frequent], page_of[is_frequent]
    shingle_ids = np.cumsum(np.diff(shingles, prepend=shingles[:1]) != 0)

    def find_distinct_per_shingle(values: np.ndarray) -> np.ndarray:
        ranks = np.unique(values, return_inverse=True)[1]
        return np.unique(
            ranks[page_of] * len(shingles) + shingle_ids, return_index=True
        )[1]

    totals = np.bincount(shingle_ids[find_distinct_per_shingle(content_hashes)])[
        shingle_ids
    ]
    output_indices = find_distinct_per_shingle(batch_ids)
    batch_counts = np.bincount(shingle_ids[output_indices])[shingle_ids[output_indices]]
    output_indices = output_indices[
        (batch_counts > 1)
        & (totals[output_indices] >= min_pages[page_of[output_indices]])
    ]
    starts = find_run_starts(batch_ids[page_of[output_indices]])
    offsets = np.append(starts, len(output_indices)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[output_indices])
        for values in (shingles, totals)
    )
    return pa.table(
        [batch_ids[page_of[output_indices[starts]]], *list_arrays],
        ["batch", "runs", "totals"],
    )


def lookup_totals(runs: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each shingle's page count in ``TOTALS_SCHEMA`` rows, defaulting to 1 if missing."""
    indices = pc.index_in(runs, pa.array(flatten_column(totals, "runs")))
    return (
        pa.array(flatten_column(totals, "totals")).take(indices).fill_null(1).to_numpy()
    )


def flatten_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()
