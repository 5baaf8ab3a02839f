"""All toxic content in these tests is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gaugemill.llm.label_model import fit_label_model
from gaugemill.llm.toxicity import fit_toxicity_model
from gaugemill.llm.voters import LEXICONS, PATTERNS, Voters, hash_words
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import documents, random_text, with_clashing_columns

LABEL_SCHEMA = "doc_id long, label int"
NEUTRAL_WORDS = random_text("vocabulary", 300, "aeilnprt").split()
KNOWN_INSULTS = ["idiot", "Moron", "loser", "scum", "disgusting"]
UNKNOWN_INSULTS = ["zorkface", "zorkbrain", "wuggler"]


def example(seed, insults=(KNOWN_INSULTS, UNKNOWN_INSULTS)):
    rng = random.Random(seed)
    is_toxic = rng.random() < 0.2
    words = rng.choices(NEUTRAL_WORDS, k=40) + rng.sample(
        rng.choice(insults), 2 * is_toxic
    )
    return " ".join(rng.sample(words, len(words))), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data where duplicates spuriously correlate the benign word ``okapi`` with toxicity."""
    rows = (
        [example(i) for i in range(1200)]
        + [("okapi idiot", 1)] * 30
        + [(None, 0), ("", None)]
    )
    labels = [(i, label) for i, (_, label) in enumerate(rows) if i >= 700] + [
        (None, 1),
        (1201, 1),
    ]
    docs_df = documents(
        spark, [(i, text) for i, (text, _) in enumerate(rows)] + [(None, "okapi")]
    )
    return fit_toxicity_model(
        with_clashing_columns(docs_df), make_df(spark, labels, LABEL_SCHEMA)
    )


def collect_predictions(spark, model, texts):
    result_df = model.score(with_clashing_columns(documents(spark, enumerate(texts))))
    rows = sorted(result_df.select("doc_id", "score", "predicted").collect())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    return [row.predicted for row in rows]


def test_voters_match_whole_words_and_patterns():
    voters = Voters(
        {name: hash_words(words) for name, words in LEXICONS.items()}, PATTERNS
    )
    texts = ["SCUM, shut up", "a scummy pond", "", "f**k this Crétin"]
    [(_, _, ballots)] = voters.ballots(pa.array(texts))
    matched_voters = [
        set(np.array(voters.names)[votes]) for votes in voters.votes(ballots)
    ]
    assert matched_voters == [
        {"worth", "dismissal"},
        set(),
        set(),
        {"masked_word", "french"},
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.15
    vote_rates = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.5], [0.01, 0.02, 0.01, 0.03, 0.15]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    label_model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert label_model.prior == pytest.approx(0.15, abs=0.01)
    assert label_model.accuracies == pytest.approx(
        [is_toxic[v].mean() for v in votes.T], abs=0.03
    )
    assert (
        label_model.correlations[4, 5]
        > 0.9
        > 0.05
        > abs(label_model.correlations[0, 1])
    )
    p_correlated, p_independent = label_model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]], bool)
    )
    assert p_correlated < 0.1 < 0.9 < p_independent


def test_classifies_held_out_texts_with_insults_learned_from_labels(spark, model):
    texts, labels = zip(*map(example, range(5000, 5300)), strict=True)
    assert collect_predictions(spark, model, texts) == list(labels)


def test_trains_without_labels(spark):
    texts, labels = zip(
        *(example(seed, [KNOWN_INSULTS]) for seed in range(1000)), strict=True
    )
    model = fit_toxicity_model(
        documents(spark, enumerate(texts[:800])), make_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        np.mean(np.equal(collect_predictions(spark, model, texts[800:]), labels[800:]))
        >= 0.97
    )


@pytest.mark.parametrize("variants", [False, True])
def test_terms_from_duplicated_text_do_not_displace_rare_insult(spark, variants):
    rows = [example(i, [KNOWN_INSULTS]) for i in range(600)]
    rows += [
        (f"{random_text('copied', 30)} idiot {i * variants}", 1) for i in range(20)
    ]
    rows += [(f"{word} wuggler wuggler", 1) for word in NEUTRAL_WORDS[:10]]
    docs_df = documents(spark, [(i, text) for i, (text, _) in enumerate(rows)])
    labels_df = make_df(
        spark, [(i, label) for i, (_, label) in enumerate(rows)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(docs_df, labels_df, max_terms=12)
    assert collect_predictions(spark, model, ["wuggler wuggler", NEUTRAL_WORDS[0]]) == [
        1,
        0,
    ]


def test_edge_case_rows(spark, model):
    long_text = " ".join(NEUTRAL_WORDS * 500)
    texts = [
        None,
        "",
        "an okapi",
        long_text,
        long_text + " stupid loser",
        "idiot scum",
        "idiot scum",
    ]
    assert collect_predictions(spark, model, texts) == [0, 0, 0, 0, 1, 1, 1]
    docs_df = with_clashing_columns(documents(spark, [(None, None), (1, "idiot scum")]))
    assert model.drop_toxic(docs_df).collect() == docs_df.take(1)


def test_empty_input(spark, model):
    assert_rows(model.score(documents(spark, [])), [])
    untrained_model = fit_toxicity_model(
        documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_predictions(spark, untrained_model, ["a", None]) == [0, 0]
