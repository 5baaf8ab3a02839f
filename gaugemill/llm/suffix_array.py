"""Find substrings shared across pages using a suffix array over their concatenated tokens."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the sorted suffix positions and an interval id for each. Suffixes in the same interval
    share a common prefix of at least ``depth`` tokens.
    """
    suffixes, interval_ids = _sort_and_rank(tokens)
    prefix_len = 1
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        rank = np.zeros(len(tokens) + step, np.int64)
        rank[suffixes] = interval_ids + 1
        suffixes, interval_ids = _sort_and_rank(
            rank[:-step] * (len(tokens) + 1) + rank[step:]
        )
        prefix_len += step
    return suffixes, interval_ids


def count_sharing_pages(
    tokens: np.ndarray, page_ids: np.ndarray, min_tokens: int
) -> np.ndarray:
    """For each token, return the maximum number of pages sharing a substring that covers it.

    Only substrings of at least ``min_tokens`` tokens count. Longer repeats consist of overlapping
    minimum-length ones, so suffixes only need sorting to that depth. ``page_ids`` gives each
    token's page; duplicate pages share an id. Pages must be separated by unique sentinel tokens.
    """
    suffixes, interval_ids = build_suffix_array(tokens, min_tokens)
    is_repeated = np.bincount(interval_ids)[interval_ids] > 1
    suffixes = suffixes[is_repeated]
    interval_ids = interval_ids[is_repeated]
    num_pages = page_ids.max(initial=0) + 1
    pair_keys = np.sort(interval_ids * num_pages + page_ids[suffixes])
    pages_per_interval = np.bincount(
        pair_keys[np.diff(pair_keys, prepend=-1) != 0] // num_pages
    )

    start_counts = np.ones(len(tokens), np.int32)
    start_counts[suffixes] = pages_per_interval[interval_ids]
    return max_covering_counts(start_counts, min_tokens)


def max_covering_counts(start_counts: np.ndarray, min_tokens: int) -> np.ndarray:
    """Return the maximum count over the windows covering each token, given counts by window start."""
    max_counts = start_counts.copy()
    for offset in range(1, min_tokens):
        np.maximum(max_counts[offset:], start_counts[:-offset], out=max_counts[offset:])
    return max_counts


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
