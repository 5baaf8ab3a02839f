"""Represent batches of texts as code point arrays for vectorized processing with NumPy."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugemill.llm.arrays import GOLDEN_GAMMA, chunk_by_weight, find_run_starts, mix64

# Sized so that a block's arrays fit in the CPU cache. Texts are never split or truncated to fit.
_BLOCK_BYTES = 1 << 17
MAX_BLOCK_TEXTS = 1 << 12


def iter_text_blocks(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield a non-null Arrow column as small lists of full texts, each with its row slice."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    for rows in chunk_by_weight(sizes + _BLOCK_BYTES // MAX_BLOCK_TEXTS, _BLOCK_BYTES):
        yield rows, texts[rows].to_pylist()


def all_characters() -> np.ndarray:
    """Return all characters by code point, for building lookup tables with ``numpy.strings``."""
    return np.arange(0x110000, dtype="<u4").view("<U1")


class TextBlock:
    """Texts concatenated into ``codes``, with a newline before and after each."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths + 1) - self.lengths
        self._powers = self._sums = None

    def __len__(self) -> int:
        return len(self.starts)

    @staticmethod
    def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the runs in a mask over ``codes`` that excludes newlines."""
        boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        return boundaries[::2], boundaries[1::2]

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count the ascending ``positions`` that fall in each text or on its trailing newline."""
        return np.diff(np.searchsorted(positions, self.starts), append=len(positions))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text id (index within the block) for each of the ascending ``positions``."""
        return np.repeat(np.arange(len(self)), self.counts(positions))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each span that depends only on its characters."""
        if self._sums is None:
            self._powers = np.cumprod(np.full(len(self.codes), GOLDEN_GAMMA))
            self._sums = np.cumsum(self._powers * (self.codes + 1))
        # Multiply by the remaining power to align every span to the end of the block.
        aligned = (self._sums[ends - 1] - self._sums[starts - 1]) * self._powers[
            -starts
        ]
        return mix64(
            aligned * np.uint64(pow(int(GOLDEN_GAMMA), -len(self.codes), 1 << 64))
        )


def distinct_per_text(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct (hash, text id) pairs after :func:`truncate_hashes`, in hash order."""
    pairs = np.sort(truncate_hashes(hashes) | text_ids.astype(np.uint64))
    pairs = pairs[find_run_starts(pairs)]
    return truncate_hashes(pairs), (pairs & np.uint64(MAX_BLOCK_TEXTS - 1)).astype(
        np.int64
    )


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Clear the low bits of each hash to leave room for a text id."""
    return hashes & ~np.uint64(MAX_BLOCK_TEXTS - 1)
