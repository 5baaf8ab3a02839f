"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are interleaved, with
one bit per language in every slot, so the AND of an n-gram's slots is a bitmask of all matching
languages. A text's hits are counted per language and corrected for each filter's false positive
rate. The language with the highest score is predicted.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.llm.arrays import GOLDEN_GAMMA, find_run_starts, mix64, combine_by_key
from gaugemill.llm.frames import sanitize_text, materialize
from gaugemill.llm.texts import TextBlock, all_characters, iter_text_blocks

UNDETERMINED = "und"

# Slots come from the high bits of an n-gram's hash, leaving the low bits for a language id.
_NUM_HASHES = 2
_LANGUAGE_BITS = 9
_MAX_LANGUAGES = 1 << _LANGUAGE_BITS
_MAX_SLOT_BITS = (64 - _LANGUAGE_BITS) // _NUM_HASHES
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """A fitted model. Language ``i`` is bit ``i % 8`` of the slots in ``slices[i // 8]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        fill_ratios = [
            np.bincount(row, minlength=256) @ _BITS_OF_BYTE / len(row)
            for row in self.slices
        ]
        return np.ravel(fill_ratios)[: len(self.languages)] ** _NUM_HASHES

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``, based only on each row's full ``text``.

        The score is the fraction of the text's n-grams that match the language, corrected for false
        positives. Null texts and texts without letters get ``und`` with score 0, as do all texts if
        the model has no languages. Ties go to the language with more training documents, then by
        name. Rows are scored independently, so duplicates agree and empty input gives empty output.
        """
        broadcast_slices = documents.sparkSession.sparkContext.broadcast(self.slices)
        labels = np.array([*self.languages, UNDETERMINED], object)
        orders = self.orders
        fp_rates = self.false_positive_rates()

        @F.arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            language_ids = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            letter_table = _build_letter_table()
            for rows, chunk in iter_text_blocks(texts) if len(fp_rates) else ():
                hits, ngram_counts = _count_filter_hits(
                    _to_lowercase_block(chunk),
                    letter_table,
                    orders,
                    broadcast_slices.value,
                )
                hit_rates = (
                    hits[:, : len(fp_rates)] / np.maximum(ngram_counts, 1)[:, None]
                )
                corrected = np.maximum(hit_rates - fp_rates, 0) / np.maximum(
                    1 - fp_rates, 1e-9
                )
                language_ids[rows] = np.where(
                    ngram_counts > 0, corrected.argmax(axis=1), -1
                )
                scores[rows] = corrected.max(axis=1)
            columns = [pa.array(labels[language_ids], pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        prediction = identify_language(sanitize_text("text"))
        return documents.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )


def fit_language_filters(
    documents: DataFrame,
    orders: Sequence[int] = (2, 4),
    min_freq: float = 2e-6,
    min_freq_ratio: float = 0.2,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Fit the filters on the full ``text`` of every row with a non-null ``lang``.

    N-grams of the given ``orders`` (each at least 2) are extracted from lowercased words, including
    word boundaries. A language's filter includes an n-gram if its relative frequency is at least
    ``min_freq``, which bounds the load on the ``2 ** slot_bits`` slots. Large corpora quote other
    languages, so that frequency must also be at least ``min_freq_ratio`` times the n-gram's highest
    frequency in any language.
    """
    if min(orders) < 2 or slot_bits > _MAX_SLOT_BITS:
        raise ValueError(f"Orders start at 2, and slot_bits ends at {_MAX_SLOT_BITS}")
    labelled = documents.filter(F.col("lang").isNotNull())
    doc_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = tuple(row.lang for row in doc_counts.take(_MAX_LANGUAGES + 1))
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"There are more than {_MAX_LANGUAGES} languages")
    slices = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    if languages:
        language_id = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
        texts = labelled.select(
            language_id.alias("language"), sanitize_text("text").alias("text")
        )
        ngrams = _select_language_ngrams(texts, tuple(orders), min_freq, min_freq_ratio)
        nonzero_slots = _compute_filter_slots(ngrams, slot_bits).toArrow()
        row, slot, mask = (column.to_numpy() for column in nonzero_slots.columns)
        slices[row, slot] = mask
    return LanguageFilters(languages, tuple(orders), slices)


def _select_language_ngrams(
    texts: DataFrame, orders: tuple[int, ...], min_freq: float, min_freq_ratio: float
) -> DataFrame:
    """Return the (``gram``, ``language``) pairs that meet both frequency thresholds."""
    counts = materialize(
        texts.mapInArrow(partial(_count_ngrams, orders=orders), "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .select(
            F.col("key").bitwiseAND(-_MAX_LANGUAGES).alias("gram"),
            F.col("key").bitwiseAND(_MAX_LANGUAGES - 1).cast("int").alias("language"),
            "n",
        )
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    return (
        counts.join(F.broadcast(totals), "language")
        .withColumn("share", F.col("n") / F.col("total"))
        .filter(F.col("share") >= min_freq)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_freq_ratio * F.col("highest"))
    )


def _compute_filter_slots(ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Return the row, slot and bitmask of each nonzero byte in the filters."""
    shifted = (F.shiftrightunsigned("gram", shift) for shift in _slot_shifts(slot_bits))
    slots = F.array(
        *(bits.bitwiseAND((1 << slot_bits) - 1).cast("int") for bits in shifted)
    )
    return (
        ngrams.select(
            F.shiftright("language", 3).alias("row"), "language", F.explode(slots)
        )
        .groupBy("row", "col")
        .agg(F.bit_or(F.expr("shiftleft(1, language % 8)")))
    )


def _slot_shifts(slot_bits: int) -> list[int]:
    return [64 - slot_bits * i for i in range(1, _NUM_HASHES + 1)]


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], orders: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, packing the n-gram hash and language id into one key."""
    letter_table = _build_letter_table()

    def iter_partial_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            language_ids = batch["language"].to_numpy().astype(np.uint64)
            for rows, texts in iter_text_blocks(batch["text"]):
                for ngrams, counts in _hash_ngrams(
                    _to_lowercase_block(texts), letter_table, orders
                ):
                    ngram_languages = np.repeat(language_ids[rows], counts)
                    keys = np.sort(
                        ngrams & ~np.uint64(_MAX_LANGUAGES - 1) | ngram_languages
                    )
                    starts = find_run_starts(keys)
                    yield keys[starts], np.diff(starts, append=len(keys))

    for keys, counts in combine_by_key(iter_partial_counts()):
        yield pa.record_batch({"key": keys.view(np.int64), "n": counts})


def _count_filter_hits(
    block: TextBlock,
    letter_table: np.ndarray,
    orders: tuple[int, ...],
    slices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit count per filter and its total n-gram count."""
    hits = np.zeros((len(block), len(slices), 8))
    totals = np.zeros(len(block), np.int64)
    num_slots = slices.shape[1]
    shifts = _slot_shifts(num_slots.bit_length() - 1)
    for ngrams, counts in _hash_ngrams(block, letter_table, orders):
        totals += counts
        bin_offsets = np.repeat(np.arange(len(block)) * 256, counts)
        slots = [(ngrams.view(np.int64) >> shift) & (num_slots - 1) for shift in shifts]
        for slice_index, row in enumerate(slices):
            masks = np.bitwise_and.reduce([row.take(slot) for slot in slots])
            mask_counts = np.bincount(bin_offsets + masks, minlength=len(block) * 256)
            hits[:, slice_index] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
    return hits.reshape(len(block), -1), totals


def _hash_ngrams(
    block: TextBlock, letter_table: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield hashed within-word n-grams (boundaries included) and counts per text."""
    is_letter = letter_table.take(block.codes)
    codes = (block.codes * is_letter).astype(np.uint64) + 1
    hashes = codes
    within_word = np.ones(len(codes) - 1, bool)
    for order in range(2, max(orders) + 1):
        hashes = hashes[:-1] * GOLDEN_GAMMA + codes[order - 1 :]
        if order > 2:
            within_word = within_word[:-1] & is_letter[order - 2 : -1]
        if order in orders:
            starts = np.flatnonzero(
                within_word if order > 2 else is_letter[:-1] | is_letter[1:]
            )
            yield mix64(hashes.take(starts)), block.counts(starts + 1)


def _to_lowercase_block(texts: list[str]) -> TextBlock:
    return TextBlock([text.lower() for text in texts])


def _build_letter_table() -> np.ndarray:
    return np.strings.isalpha(all_characters())
