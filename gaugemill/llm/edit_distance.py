"""Banded bit-parallel edit distance, vectorized over many pairs of lines.

See Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
One machine word holds the band of diagonals reachable within the edit limit.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gaugemill.llm.texts import TextBlock

MAX_EDITS = 31
_STRIDE = 64


class EditVerifier:
    """Checks whether pairs of lines are within ``max_edits`` single-code-point edits."""

    def __init__(self, lines: Sequence[str], max_edits: int):
        block = TextBlock(lines)
        self.lengths = block.lengths
        self._max_edits = max_edits
        self._codes = np.pad(block.codes, _STRIDE)
        self._starts = block.starts + _STRIDE

    def within(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the line index pairs whose edit distance is at most ``max_edits``."""
        return self.distances(left, right) <= self._max_edits

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the edit distance for each pair of line indices, exact up to ``max_edits``."""
        swap = self.lengths[left] < self.lengths[right]
        longer = np.where(swap, right, left)
        shorter = np.where(swap, left, right)
        long_start = self._starts[longer]
        short_start = self._starts[shorter]
        short_len = self.lengths[shorter]
        len_diff = self.lengths[longer] - short_len

        prefix_len = _common_prefix_lengths(
            self._codes, long_start, short_start, short_len
        )
        reverse_offset = len(self._codes) - short_len
        reversed_codes = self._codes[::-1]
        suffix_len = _common_prefix_lengths(
            reversed_codes,
            reverse_offset - long_start - len_diff,
            reverse_offset - short_start,
            short_len - prefix_len,
        )
        return self._banded(
            long_start + prefix_len,
            short_start + prefix_len,
            short_len - prefix_len - suffix_len,
            len_diff,
        )

    def _banded(
        self,
        long_start: np.ndarray,
        short_start: np.ndarray,
        n_columns: np.ndarray,
        len_diff: np.ndarray,
    ) -> np.ndarray:
        """Compute banded edit distances, stopping early for pairs that exceed ``max_edits``."""
        limit = self._max_edits
        bits = np.uint64(1) << np.arange(2 * limit + 1, dtype=np.uint64)
        band_mask = bits.sum()
        upper_mask = bits[:limit].sum()
        windows = sliding_window_view(self._codes, len(bits))

        # Track the score along the diagonal that ends in the last cell, where it never decreases.
        distance = len_diff.copy()
        active = np.flatnonzero((n_columns > 0) & (distance <= limit))
        vert_pos = np.full(len(active), band_mask ^ upper_mask)
        vert_neg = np.full(len(active), upper_mask)
        column = 0
        while len(active):
            short_codes = self._codes[short_start[active] + column, None]
            match_mask = (
                windows[long_start[active] + column - limit] == short_codes
            ) @ bits
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            ) & band_mask
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
            vert_neg = (diag_zero >> 1) & horiz_pos
            vert_pos = (horiz_neg | ~((diag_zero >> 1) | horiz_pos)) & band_mask
            distance[active] += (diag_zero & bits[limit + len_diff[active]]) == 0
            column += 1
            is_active = (n_columns[active] > column) & (distance[active] <= limit)
            active = active[is_active]
            vert_pos = vert_pos[is_active]
            vert_neg = vert_neg[is_active]
        return distance


def _common_prefix_lengths(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, capped at ``max_lengths``."""
    windows = sliding_window_view(codes, _STRIDE)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        mismatches = (
            windows[left[active] + lengths[active]]
            != windows[right[active] + lengths[active]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] += np.where(all_equal, _STRIDE, first_mismatch)
        active = active[all_equal & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
