import random
import re

import pytest

from gaugemill.llm import decontamination
from gaugemill.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from gaugemill.session import session_settings
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import documents, random_text, with_clashing_columns

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_search(text, items, ngram_size):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(ngram_size, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_find_contamination_matches_reference_search(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_text(n_words):
        words = rng.choices(["a", "A", "b", "é", "É", "𝄞7"], k=n_words)
        return "".join(word + rng.choice([" ", "_", ", ", "\n"]) for word in words)

    items = [(i, generate_text(size)) for i, size in enumerate([0, 2, 3, 4, 9, 30, 30])]
    items += [
        (9, None),
        (10, items[4][1]),
        items[5],
        (None, "lone"),
        (11, "last, FEW words here"),
    ]
    texts = [generate_text(size) for size in [*range(40), 255, 256, 257, 259, 1100]]
    texts += [
        None,
        "...",
        "Lone",
        random_text(1, 195 * 256 - 2, "xyz") + " last few words here",
    ]
    rows = [*enumerate(texts), (39, texts[39]), (39, texts[38]), (None, texts[37])]

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs = with_clashing_columns(documents(spark, rows))
        result = find_contamination(
            docs, make_df(spark, items, ITEM_SCHEMA), window_words=4
        )
    expected = [(doc_id, *reference_search(text, items, 4)) for doc_id, text in rows]
    assert_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_removes_contaminated_spans_or_documents(spark):
    benchmark = make_df(
        spark, [(1, "one two three four"), (2, "five six")], ITEM_SCHEMA
    )
    clean = [(1, "One, two and three."), (2, None), (3, ""), (None, "five")]
    contaminated = [
        (4, "- So ONE two\nthree four, five six! Né: two three four")
    ] * 2 + [(5, "five six")]
    docs = with_clashing_columns(documents(spark, clean + contaminated))

    filtered_docs = drop_contaminated(docs, benchmark, window_words=3)
    redacted_docs = cut_contaminated_spans(docs, benchmark, window_words=3)
    assert filtered_docs.dtypes == redacted_docs.dtypes == docs.dtypes
    assert_rows(filtered_docs.select("doc_id", "text"), clean)
    assert_rows(
        redacted_docs.select("doc_id", "text"),
        clean + [(4, "- So Né: ")] * 2 + [(5, "")],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result = find_contamination(
        documents(spark, [(1, "a b")]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert_rows(result, [(1, "a b", 2, 0, [], [])])
    assert_rows(
        drop_contaminated(
            documents(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ),
        [],
    )
