"""Language-independent statistics describing the structure of a text."""

import numpy as np
import pyarrow as pa

from gaugemill.llm.arrays import GOLDEN_GAMMA
from gaugemill.llm.texts import (
    TextBlock,
    distinct_per_text,
    all_characters,
    iter_text_blocks,
)

STATISTICS = (
    "log_length",
    "space_share",
    "small_letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "log_word_length",
    "log_line_length",
    "distinct_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)

_SPACE, _SMALL_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
# Punctuation used in ordinary prose. Other marks count as symbols.
_PROSE_PUNCTUATION = ".,;:!?'\"()-–—…‘’“”«»¿¡。、"


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` over each full text. An empty text gives zeros."""
    char_class_table = _build_char_class_table()
    stats = np.zeros((len(texts), len(STATISTICS)))
    for rows, block_texts in iter_text_blocks(texts):
        block = TextBlock(block_texts)
        stats[rows] = _compute_block_statistics(
            block, char_class_table.take(block.codes)
        )
    return stats


def _compute_block_statistics(block: TextBlock, char_classes: np.ndarray) -> np.ndarray:
    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(block))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_ratio(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        total = count_per_text(text_ids)
        return safe_divide(
            total - count_per_text(distinct_per_text(hashes, text_ids)[1]), total
        )

    char_counts = [
        np.add.reduceat(char_classes == char_class, block.starts, dtype=np.int32)
        for char_class in _KINDS
    ]
    char_counts[_SPACE] -= 1

    starts, ends = block.runs(
        (char_classes >= _SMALL_LETTER) & (char_classes <= _DIGIT)
    )
    word_hashes = block.hashes(starts, ends)
    text_ids = block.owners(starts)
    word_count = count_per_text(text_ids)
    repeats_previous = (word_hashes[1:] == word_hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    trigrams = (
        word_hashes[:-2] * GOLDEN_GAMMA + word_hashes[1:-1]
    ) * GOLDEN_GAMMA + word_hashes[2:]
    in_same_text = text_ids[:-2] == text_ids[2:]

    line_starts, line_ends = block.runs(block.codes != ord("\n"))
    line_text_ids = block.owners(line_starts)
    ends_with_punct = char_classes[line_ends - 1] == _PUNCTUATION

    return np.column_stack(
        [
            np.log1p(block.lengths),
            *(safe_divide(count, block.lengths) for count in char_counts),
            np.log1p(
                safe_divide(sum(char_counts[_SMALL_LETTER:_PUNCTUATION]), word_count)
            ),
            np.log1p(safe_divide(block.lengths, count_per_text(line_text_ids))),
            safe_divide(
                count_per_text(distinct_per_text(word_hashes, text_ids)[1]), word_count
            ),
            safe_divide(count_per_text(text_ids[1:][repeats_previous]), word_count),
            duplicate_ratio(trigrams[in_same_text], text_ids[2:][in_same_text]),
            duplicate_ratio(block.hashes(line_starts, line_ends), line_text_ids),
            safe_divide(
                count_per_text(line_text_ids[ends_with_punct]),
                count_per_text(line_text_ids),
            ),
        ]
    )


def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    char_classes = np.full(len(characters), _SYMBOL, np.uint8)
    char_classes[np.strings.isspace(characters)] = _SPACE
    char_classes[np.strings.isalpha(characters)] = _SMALL_LETTER
    char_classes[np.strings.isupper(characters)] = _CAPITAL
    char_classes[np.strings.isdigit(characters)] = _DIGIT
    char_classes[list(map(ord, _PROSE_PUNCTUATION))] = _PUNCTUATION
    return char_classes
