import numpy as np
import pytest

from gaugemill.llm.language_id import fit_language_filters
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import documents, random_text, with_clashing_columns

LABELLED_SCHEMA = "text string, lang string"

# Ten synthetic languages with overlapping alphabets, enough to need a multi-byte bitmask.
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzäöüßéçжш"[3 * i : 3 * i + 6] for i in range(10)
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (random_text(i, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(20)
    ]
    rows += [(random_text(1, 500, "αβγ"), None), (None, "l3")]
    foreign_quotes = [(random_text(0, 100, ALPHABETS["l9"]), "l3")]
    return fit_language_filters(
        with_clashing_columns(make_df(spark, rows + foreign_quotes, LABELLED_SCHEMA))
    )


def collect_predictions(spark, filters, texts):
    result_df = filters.predict(
        with_clashing_columns(documents(spark, enumerate(texts)))
    )
    return [
        row[1:]
        for row in sorted(result_df.select("doc_id", "lang_pred", "score").collect())
    ]


def test_identifies_language_of_held_out_texts(spark, filters):
    texts = [
        random_text(100 + i, 8, alphabet)
        for alphabet in ALPHABETS.values()
        for i in range(10)
    ]
    predictions = collect_predictions(spark, filters, texts)
    assert [lang for lang, _ in predictions] == [
        lang for lang in ALPHABETS for _ in range(10)
    ]
    assert all(0.8 < score <= 1 for _, score in predictions)


def test_edge_case_rows(spark, filters):
    mostly_l2 = (
        random_text(1, 20_000, ALPHABETS["l7"])
        + " "
        + random_text(2, 30_000, ALPHABETS["l2"])
    )
    predictions = collect_predictions(
        spark, filters, [None, "", "12 + 3\n", "αβγ", "ABBA", "abba", mostly_l2]
    )
    assert predictions[:4] == [("und", 0.0)] * 3 + [("l3", 0.0)]
    assert predictions[4] == predictions[5]
    assert [lang for lang, _ in predictions[5:]] == ["l0", "l2"]


def test_saturated_filter_false_positives_do_not_bias_predictions(spark):
    rows = [(random_text(1, 400), "varied"), (random_text(2, 25, "αβγδ"), "plain")]
    small_filters = fit_language_filters(
        make_df(spark, rows, LABELLED_SCHEMA), slot_bits=11
    )
    fp_rates = dict(
        zip(small_filters.languages, small_filters.false_positive_rates(), strict=True)
    )
    assert fp_rates["varied"] > 0.7 > 0.05 > fp_rates["plain"]
    predictions = collect_predictions(
        spark, small_filters, [random_text(seed, 300, "αβγδε") for seed in range(3, 13)]
    )
    assert {lang for lang, _ in predictions} == {"plain"}
    assert np.mean([score for _, score in predictions]) < fp_rates["varied"]


def test_empty_input(spark, filters):
    assert_rows(filters.predict(documents(spark, [])), [])
    untrained_filters = fit_language_filters(make_df(spark, [], LABELLED_SCHEMA))
    assert collect_predictions(spark, untrained_filters, ["abc"]) == [("und", 0.0)]
