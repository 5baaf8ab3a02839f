"""Detect and remove benchmark contamination in training text, using only built-in Spark functions.

The benchmark's word windows (n-grams) are hashed and broadcast to the executors. Each corpus window
is looked up by hash during the scan, and matches are verified word by word. The search does not
shuffle any corpus text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's
windows are its runs of ``window_words`` words; a shorter item is one window, unless it has no words.
A document word is contaminated (a *hit*) if it lies within a match of a benchmark window.

Null text has no words, and long text is not truncated. Results depend only on the text, so
duplicate rows get the same result and null ids are safe. An item with a null id still matches but
is not listed. An empty benchmark matches nothing, and an empty corpus returns no rows.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.llm.frames import digest, materialize
from gaugemill.operators.partitions import broadcast_if_small

# Non-alphanumeric ASCII characters.
_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Long texts are scanned in chunks of this many words, plus overlap, to bound the row size.
_CHUNK_WORDS = 256
_MAX_BROADCAST_BYTES = 64 << 20
_CONTAMINATION_COLUMNS = ("n_words", "n_hit", "spans", "item_ids")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Add or replace ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` on every row.

    ``benchmark`` has ``item_id`` and ``text``. ``spans`` are the zero-based ranges of contaminated
    words, from ``start`` (inclusive) to ``end`` (exclusive). ``item_ids`` are sorted and distinct.
    """
    contamination = materialize(
        _compute_contamination(documents, benchmark, window_words, with_clean=True)
    )
    keyed_documents = _key_by_digest(documents.drop(*_CONTAMINATION_COLUMNS))
    return keyed_documents.join(contamination, "digest").select(
        "row.*", *_CONTAMINATION_COLUMNS
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows that have no contaminated words, unchanged."""
    contaminated = materialize(
        _compute_contamination(documents, benchmark, window_words).select("digest")
    )
    return (
        _key_by_digest(documents)
        .join(broadcast_if_small(contaminated), "digest", "anti")
        .select("row.*")
    )


def cut_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, keeping every row."""
    contaminated = materialize(
        _compute_contamination(documents, benchmark, window_words).select(
            "digest", "spans"
        )
    )
    spans, tokens = F.col("spans"), F.col("pieces")
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.size(tokens)),
        lambda start, end: F.array_join(F.slice(tokens, start + 1, end - start), ""),
    )
    clean_text = F.concat(
        F.regexp_extract("row.text", f"^{_SEPARATOR}*", 0),
        F.array_join(clean_segments, ""),
    )
    words_with_separators = F.regexp_extract_all(
        "row.text", F.lit(f"{_WORD}{_SEPARATOR}*"), 0
    )
    return (
        _key_by_digest(documents)
        .join(broadcast_if_small(contaminated), "digest", "left")
        .withColumn("pieces", F.when(spans.isNotNull(), words_with_separators))
        .select(
            F.col("row")
            .withField("text", F.coalesce(clean_text, "row.text"))
            .alias("row")
        )
        .select("row.*")
    )


def _key_by_digest(documents: DataFrame) -> DataFrame:
    return documents.select(digest("text").alias("digest"), F.struct("*").alias("row"))


def _words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the distinct windows (``wanted``, ``hash``, ``items``) and the window widths in use.

    The DataFrame gets a broadcast hint if its measured size allows; otherwise it is shuffle-joined.
    """
    last_start = F.greatest(F.size("words") - window_words, F.lit(0)) + 1
    starts = F.sequence(F.lit(1), last_start)
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window_words))
    windows = materialize(
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.size("words") > 0)
        .select("item_id", F.explode(ngrams).alias("wanted"))
        .groupBy("wanted")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("hash", F.xxhash64("wanted"))
    )
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 16 * F.size("wanted")
    total_bytes, widths = windows.agg(
        F.sum(row_bytes), F.collect_set(F.size("wanted"))
    ).first()
    can_broadcast = (total_bytes or 0) <= _MAX_BROADCAST_BYTES
    return F.broadcast(windows) if can_broadcast else windows, sorted(widths) or [
        window_words
    ]


def _build_corpus_windows(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return a ``window`` of each width at every ``start``, truncated at the end of the text.

    A text without words gets one empty window, so that every text has a row.
    """
    words = F.col("words")
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(_CHUNK_WORDS)
    )
    chunks = F.transform(
        offsets, lambda offset: F.slice(words, offset + 1, _CHUNK_WORDS + widths[-1])
    )
    last_start = F.least(F.size("stretch") - widths[0], F.lit(_CHUNK_WORDS - 1))
    width = F.lit(widths[0]) if len(widths) == 1 else F.explode(F.lit(widths))
    return (
        documents.select(digest("text").alias("digest"), _words().alias("words"))
        .withColumn("n_words", F.size(words).cast("long"))
        .select("digest", "n_words", F.posexplode(chunks).alias("number", "stretch"))
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.greatest(last_start, F.lit(0))))
        )
        .withColumn("width", width)
        .select(
            "digest",
            "n_words",
            (F.col("number") * _CHUNK_WORDS + F.col("at")).alias("start"),
            F.slice("stretch", F.col("at") + 1, F.col("width")).alias("window"),
        )
    )


def _compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    with_clean: bool = False,
) -> DataFrame:
    """Compute contamination per text ``digest``, including clean texts only if ``with_clean``."""
    benchmark_windows, widths = _build_benchmark_windows(benchmark, window_words)
    corpus_windows = _build_corpus_windows(documents, widths)
    # Expressing equality as two inequalities keeps the word arrays out of the join key: the lookup
    # uses only the hash, and words are compared only when the hash matches.
    words_match = (F.col("window") <= F.col("wanted")) & (
        F.col("window") >= F.col("wanted")
    )
    join_condition = (F.xxhash64("window") == F.col("hash")) & words_match
    is_hit = F.col("hash").isNotNull()
    hit_span = F.struct("start", (F.col("start") + F.size("wanted")).alias("end"))
    lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    return (
        corpus_windows.join(
            benchmark_windows, join_condition, "left" if with_clean else "inner"
        )
        .filter(is_hit | (F.col("start") == 0))
        .groupBy("digest", "n_words")
        .agg(
            F.sort_array(F.collect_set(F.when(is_hit, hit_span))).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "item_ids"
            ),
        )
        .transform(_with_spans)
        .withColumn(
            "n_hit", F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)
        )
        .select("digest", *_CONTAMINATION_COLUMNS)
    )


def _with_spans(rows: DataFrame) -> DataFrame:
    """Merge sorted ``hits`` into ``spans``, splitting only at gaps that no interval covers."""
    starts, ends = F.col("starts"), F.col("ends")
    span_starts = F.filter(
        starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
    )
    span_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    boundaries = {"starts": F.col("hits.start"), "ends": F.sort_array("hits.end")}
    return rows.withColumns(boundaries).withColumn("spans", spans)
