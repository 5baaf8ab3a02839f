"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

A segment index generates candidates among the distinct lines. Only the candidates' texts are
shuffled and verified by edit distance. Matching lines form clusters, and the first line of each
cluster is kept.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.llm.edit_distance import MAX_EDITS, EditVerifier
from gaugemill.llm.frames import digest, find_connected_components, materialize
from gaugemill.llm.segment_index import compute_edit_limits, line_hash, find_shared_keys
from gaugemill.llm.tiles import PairPredicate, find_spanning_links
from gaugemill.operators.columns import join_null_safe


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 3,
    min_length: int = 15,
    block_rows: int = 512,
) -> DataFrame:
    """Keep only the first line in each cluster of exact or near-duplicate lines.

    Text is split on line feeds. Two lines match if they are equal, or if both have at least
    ``min_length`` code points and are within ``max_edits`` insertions, deletions and substitutions.
    Shorter lines get a proportionally lower edit limit: by default one edit from 5 code points and
    two from 10, so at least 80% of the line is unchanged. Matching has no false negatives. The
    first line is chosen by lowest ``doc_id`` (nulls first), then by position in the text.

    Returns every row with the cleaned ``text``, and adds or replaces ``n_lines``, ``n_removed`` and
    ``removed``. The latter lists each removed zero-based ``line_no`` with the ``kept_doc_id`` and
    ``kept_line_no`` of its cluster. Blank lines are always kept, null text stays null and has no
    lines, and lines are compared without truncation. Rows with the same id and text count as one
    document and get the same result. Empty input produces empty output.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_length <= max_edits:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, and below min_length"
        )
    lines = _explode_lines(documents)
    occurrences = materialize(lines.select(digest("line").alias("digest"), "place"))
    near_duplicates = _cluster_near_duplicates(
        lines, occurrences.count(), max_edits, min_length, block_rows
    )
    clusters = materialize(
        occurrences.union(near_duplicates)
        .groupBy("digest")
        .agg(F.min("place").alias("kept"), F.count("*").alias("claims"))
        .filter(F.col("claims") > 1)
    )
    removal = F.struct(
        "place.line_no",
        F.col("kept.doc_id").alias("kept_doc_id"),
        F.col("kept.line_no").alias("kept_line_no"),
    )
    removals = (
        occurrences.join(clusters, "digest")
        .filter(F.col("place") != F.col("kept"))
        .groupBy("place.doc_id", "place.version")
        .agg(F.sort_array(F.collect_set(removal)).alias("removed"))
    )
    return _remove_lines(documents, materialize(removals))


def _text_version() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return F.xxhash64("text").alias("version")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position in the corpus as ``place``."""
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    return (
        documents.select("doc_id", _text_version(), "text")
        .select("doc_id", "version", numbered_lines)
        .filter(F.btrim("line", F.lit(" \t\r")) != "")
        .select(F.struct("doc_id", "version", "line_no").alias("place"), "line")
    )


def _cluster_near_duplicates(
    lines: DataFrame, num_lines: int, max_edits: int, min_length: int, block_rows: int
) -> DataFrame:
    """Return the ``digest`` of each near-duplicate line and the first position in its cluster."""
    shared_keys = materialize(find_shared_keys(lines, num_lines, max_edits, min_length))
    candidates = materialize(
        lines.withColumn("handle", line_hash())
        .join(shared_keys, "handle")
        .groupBy("line")
        .agg(F.min("place").alias("first"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    entries = candidates.select("node", "line", F.explode("keys").alias("key"))
    entries = entries.withColumn("bucket", F.shiftright("key", 1))
    predicate_factory = partial(_make_edit_distance_predicate, max_edits, min_length)
    links = materialize(
        find_spanning_links(entries, ["bucket"], block_rows, predicate_factory)
    )
    clustered = candidates.join(find_connected_components(candidates, links), "node")
    return clustered.select(digest("line"), "lowest")


def _make_edit_distance_predicate(
    max_edits: int, min_length: int, entries: pa.Table
) -> PairPredicate:
    verifier = EditVerifier(entries["line"].to_pylist(), max_edits)
    is_segment = entries["key"].to_numpy() & 1 == 1
    edit_limits = compute_edit_limits(verifier.lengths, max_edits, min_length)

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length_diff = verifier.lengths[right] - verifier.lengths[left]
        is_candidate = is_segment[left] & (length_diff >= 0) | is_segment[right] & (
            length_diff <= 0
        )
        pair_limits = np.minimum(edit_limits[left], edit_limits[right])
        is_match = is_candidate & (np.abs(length_diff) <= pair_limits)
        is_match[is_match] = (
            verifier.distances(left[is_match], right[is_match]) <= pair_limits[is_match]
        )
        return is_match

    return is_near_duplicate


def _remove_lines(documents: DataFrame, removals: DataFrame) -> DataFrame:
    rows = documents.drop("n_lines", "n_removed", "removed")
    rows = rows.select("doc_id", _text_version(), F.struct("*").alias("row"))
    lines, removed = F.col("lines"), F.col("removed")
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed["line_no"]
    )
    cleaned_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    text = F.when(removed.isNull(), F.col("row.text")).otherwise(cleaned_text)
    return (
        join_null_safe(rows, removals, ["doc_id", "version"], "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("row", F.col("row").withField("text", text))
        .select(
            "row.*",
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(removed), F.lit(0)).cast("long").alias("n_removed"),
            F.coalesce(removed, F.array()).alias("removed"),
        )
    )
