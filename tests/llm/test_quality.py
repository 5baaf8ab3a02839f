import numpy as np
import pyarrow as pa
import pytest

from gaugemill.llm.quality import FourierFeatures, fit_quality_model, fit_isotonic
from gaugemill.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import documents, random_text, with_clashing_columns

LABEL_SCHEMA = "doc_id long, label int"


def example(seed):
    """Return a synthetic (text, label) pair, labelled 1 for prose and 0 for low-quality text.

    Words can be either too short or too long, so the classes are not linearly separable.
    """
    words = random_text(seed, 60 + seed % 50).split()
    low_quality_texts = {
        0: " ".join("".join(words)),
        1: " ".join("".join(words[i : i + 6]) for i in range(0, len(words), 6)),
        2: " ## ".join(words).upper(),
        3: "\n".join([" ".join(words[:9]) + "."] * 9),
    }
    return low_quality_texts.get(seed % 8, " ".join(words) + "."), int(
        seed % 8 not in low_quality_texts
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(i, example(i)[0]) for i in range(401)] + [(None, "x"), (500, None)]
    )
    labels = [(i, example(i)[1]) for i in [*range(400), 7]] + [
        (400, None),
        (None, 1),
        (999, 1),
    ]
    return fit_quality_model(
        with_clashing_columns(docs_df), make_df(spark, labels, LABEL_SCHEMA)
    )


def collect_scores(spark, model, texts):
    result_df = model.score(with_clashing_columns(documents(spark, enumerate(texts))))
    rows = sorted(result_df.select("doc_id", "score", "predicted").collect())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    return np.array([row.score for row in rows])


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(pa.array(["x", "Ab ab ab.\n7 #\n7 #", ""]))
    char_ratios = np.array([6, 5, 1, 2, 1, 2]) / 17
    log_lengths = np.log1p([17, 8 / 5, 17 / 3])
    repetition_ratios = [0.6, 0.4, 0, 1 / 3]
    assert stats[1] == pytest.approx(
        [log_lengths[0], *char_ratios, *log_lengths[1:], *repetition_ratios, 1 / 3]
    )
    assert stats[2].tolist() == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    fitted_values = fit_isotonic(
        np.array([0.0, 1, 1, 0, 2]), np.array([1.0, 2, 1, 5, 2])
    )
    assert fitted_values.tolist() == [0, 0.25, 0.25, 0.25, 1]


def test_aggregated_normal_equations_match_ridge_solution(model):
    texts, labels = zip(*map(example, range(400)), strict=True)
    design_matrix = model.features(compute_text_statistics(pa.array(texts)))
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 0.1 * np.eye(256), design_matrix.T @ labels
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*map(example, range(1000, 1200)), strict=True)
    assert np.mean((collect_scores(spark, model, texts) - labels) ** 2) < 0.01


def test_edge_case_rows(spark, model):
    prose = example(4)[0]
    scores = collect_scores(
        spark, model, [None, "", prose, prose, prose + " ##" * 200_000]
    )
    assert scores[0] == scores[1]
    assert scores[2] == scores[3] > 0.5 > scores[4]


def test_empty_input(spark, model):
    assert_rows(model.score(documents(spark, [])), [])
    untrained_model = fit_quality_model(
        documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_scores(spark, untrained_model, ["a", None]).tolist() == [0.5, 0.5]
