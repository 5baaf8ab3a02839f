"""NumPy steps for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_MAX_BUFFERED_KEYS = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values mapped one to one onto values that look random."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal keys begins."""
    begins = np.zeros(len(keys[0]), bool)
    begins[:1] = True
    for key in keys:
        begins[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(begins)


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh under ``limit`` without their last item."""
    before = np.cumsum(weights) - weights
    starts = find_run_starts(before // limit).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add links to a union-find forest in which every index points at the lowest of its set."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
    return roots


def combine_by_key(
    parts: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Combine parts of the form ``(keys, *values)`` ahead of a shuffle, in bounded memory.

    A key comes out again whenever the sums have outgrown their room and been handed on.
    """
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part[0])
        if count > _MAX_BUFFERED_KEYS:
            held = [_sum_by_key(held)]
            count = len(held[0][0])
            if count > _MAX_BUFFERED_KEYS // 2:
                yield held.pop()
                count = 0
    if count:
        yield _sum_by_key(held)


def _sum_by_key(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    keys, *values = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    starts = find_run_starts(keys)
    return keys[starts], *(np.add.reduceat(value[order], starts) for value in values)
