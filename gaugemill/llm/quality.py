"""Quality classifier using kernel ridge regression on text statistics with isotonic calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), making the fit
linear: each partition computes partial sums of the normal equations, and one small system is
solved. Calibration uses each training row's leave-one-out score, so it needs no holdout set.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugemill.llm.frames import join_labels, sanitize_text, materialize, sum_vectors
from gaugemill.llm.text_statistics import STATISTICS, compute_text_statistics

# Standard deviation floor, so a statistic that is nearly constant in training cannot dominate.
_MIN_SPREAD = 0.05
_CALIBRATION_STEP = 0.001
_PRIOR_SCORE = 0.5


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose dot products approximate a Gaussian kernel on the scaled statistics."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, scales: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample about ``num_features`` features for a kernel with per-axis length ``scales``."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(scales), num_features // 2)
        )
        return cls(samples / scales[:, None])

    @property
    def count(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * np.sqrt(2 / self.count)


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a monotonic calibration curve defined by ``knots`` and ``levels``.

    The regression has no intercept, so out-of-distribution texts tend to score low.
    """

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score`` (probability of label 1) and ``predicted`` (1 if score >= 0.5).

        Only ``text`` is read, without truncation, and null is scored as an empty string. Rows are
        scored independently, so duplicates get the same score. Empty input produces empty output.
        """

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            raw_scores = self.features(compute_text_statistics(texts)) @ self.weights
            return pa.array(np.interp(raw_scores, self.knots, self.levels).round(9))

        scored = documents.withColumn("score", score_quality(sanitize_text("text")))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 4.0,
    ridge_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Null labels are
    ignored, and multiple labels for one id are averaged. With no labels, every score is 0.5.
    """
    labelled = join_labels(documents, labels)
    schema = ", ".join(f"{name} double" for name in (*STATISTICS, "label"))
    examples = materialize(labelled.mapInArrow(_extract_examples, schema))

    stddevs = examples.select(*map(F.stddev_pop, STATISTICS)).first()
    scales = bandwidth * np.array(
        [max(round(stddev or 0, 6), _MIN_SPREAD) for stddev in stddevs]
    )
    feature_map = FourierFeatures.draw(scales, num_features, seed)
    gram, moments = _compute_normal_equations(examples, feature_map)
    gram_inv = np.linalg.inv(gram + ridge_penalty * np.eye(feature_map.count))
    weights = gram_inv @ moments
    return QualityModel(
        feature_map,
        weights,
        *_fit_calibration(examples, feature_map, gram_inv, weights),
    )


def fit_isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression to ordered bin means by pooling adjacent violators (PAVA)."""
    pools = []
    for total, count in zip(sums, counts, strict=True):
        num_bins = 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            total, count, num_bins = np.add(pools.pop(), (total, count, num_bins))
        pools.append((total, count, num_bins))
    return np.array(
        [
            total / count
            for total, count, num_bins in pools
            for _ in range(int(num_bins))
        ]
    )


def _extract_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        statistics = compute_text_statistics(batch["text"])
        yield pa.record_batch([*statistics.T, batch["label"]], [*STATISTICS, "label"])


def _iter_design_matrices(
    batches: Iterable[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = np.column_stack([batch[name].to_numpy() for name in STATISTICS])
        yield feature_map(statistics), batch["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix ``X.T @ X`` and moment vector ``X.T @ y`` over all examples."""
    shape = feature_map.count, feature_map.count + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for design, labels in _iter_design_matrices(batches, feature_map):
            total += design.T @ np.column_stack([design, labels])
        if total.any():
            yield pa.record_batch({"sums": pa.array([total.ravel()])})

    partial_sums = examples.mapInArrow(sum_partition, "sums array<double>")
    total = sum_vectors(partial_sums, shape[0] * shape[1]).reshape(shape)
    return total[:, :-1], total[:, -1]


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatures,
    gram_inv: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit knots and levels from a fine histogram of all leave-one-out scores, clipped to [-1, 2]."""

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for design, labels in _iter_design_matrices(batches, feature_map):
            leverage = np.einsum("ij,ij->i", design @ gram_inv, design)
            raw_scores = (design @ weights - leverage * labels) / (1 - leverage)
            bins = np.rint(raw_scores.clip(-1, 2) / _CALIBRATION_STEP).astype(np.int64)
            yield pa.record_batch({"step": bins, "label": labels})

    scores = examples.mapInArrow(score_leave_one_out, "step long, label double")
    histogram = sorted(
        scores.groupBy("step").agg(F.sum("label"), F.count("*")).collect()
    )
    bins, sums, counts = np.array(histogram or [(0, _PRIOR_SCORE, 1)], float).T
    return bins * _CALIBRATION_STEP, fit_isotonic(sums, counts)
