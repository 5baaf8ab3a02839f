"""A generative label model for weakly supervised classification of toxic and clean texts.

The model is fitted to the votes of labelling functions (LFs) and does not require ground truth.
Given the latent class, the LFs form a tree: each depends on one parent, chosen by conditional
mutual information (Chow and Liu, 1968). This avoids double-counting correlated LFs.
Expectation-maximisation (EM) jointly learns the class prior, the tree and the firing rates. It needs
only the count of each vote pattern, and patterns with a known label anchor the classes.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

_INITIAL_TOXIC_PRIOR = 0.1
_LABEL_WEIGHTS = (1, 10, 100)
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``rates[c, v, p]`` is the probability that LF ``v`` fires in class ``c``, given parent vote ``p``.
    An LF with no dependency is its own parent and has the same rate for both values of ``p``.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    """Estimated precision of each LF: the fraction of its positive votes that are on toxic texts."""
    correlations: np.ndarray
    """Pairwise within-class correlations between LFs."""

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, given its row of boolean votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), votes[:, self.parents].astype(int)
        ]
        clean_loglik, toxic_loglik = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        return sigmoid(
            toxic_loglik - clean_loglik + np.log(self.prior / (1 - self.prior))
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a model to patterns of ``votes`` seen ``counts`` times. ``labels`` are NaN where unknown.

    Unlabelled texts can pull the latent classes towards an unintended split, such as abuse in one
    language versus everything else. Labelled texts are therefore upweighted, using the smallest
    candidate weight whose squared error on their labels is within 10% of the best.
    """
    is_labelled = ~np.isnan(labels)
    models = [
        _fit_stepwise(votes, counts * np.where(is_labelled, w, 1), labels)
        for w in _LABEL_WEIGHTS
    ]
    errors = [
        counts[is_labelled]
        @ (m.posterior(votes[is_labelled]) - labels[is_labelled]) ** 2
        for m in models
    ]
    return models[np.argmax(np.array(errors) <= 1.1 * min(errors))]


def _fit_stepwise(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model, allowing one more dependency edge at each step.

    Edges added too early would absorb correlation that the class should explain.
    """
    for max_edges in count():
        model, weights = _run_em(votes, counts, labels, max_edges)
        parents = _run_m_step(votes, weights, max_edges + 1).parents
        if np.count_nonzero(parents != np.arange(len(parents))) <= max_edges:
            return model


def _run_em(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_edges: int
) -> tuple[LabelModel, np.ndarray]:
    posterior = np.where(np.isnan(labels), 1 - 0.25 ** votes.sum(axis=1), labels)
    for _ in range(_MAX_ITERATIONS):
        weights = np.stack([1 - posterior, posterior]) * counts
        model = _run_m_step(votes, weights, max_edges)
        previous = posterior
        posterior = np.where(np.isnan(labels), model.posterior(votes), labels)
        if np.abs(posterior - previous).max(initial=0) < _CONVERGENCE_TOLERANCE:
            break
    return model, weights


def _run_m_step(votes: np.ndarray, weights: np.ndarray, max_edges: int) -> LabelModel:
    """Estimate the most likely model from each pattern's weight in the clean and toxic classes."""
    lf_ids = np.arange(votes.shape[1])
    one_hot = np.hstack([~votes, votes]).astype(float)
    # joint[c, a, b, i, j]: the total weight in class c where LF i votes a and LF j votes b.
    joint = (
        ((weights[:, None] * one_hot.T) @ one_hot)
        .reshape(2, 2, len(lf_ids), 2, -1)
        .swapaxes(2, 3)
    )
    class_sizes = weights.sum(axis=1)
    fire_counts = weights @ votes

    pooled_rates = (fire_counts.sum(axis=0) + 0.01) / (class_sizes.sum() + 1)
    class_rates = (fire_counts + pooled_rates) / (class_sizes[:, None] + 1)
    # LFs only vote for the toxic class, so treat one that fires more on clean texts as uninformative.
    is_informative = class_rates[1] > class_rates[0]
    class_rates = np.where(is_informative, class_rates, pooled_rates)

    expected = (
        np.einsum("ci,cj->cij", fire_counts, fire_counts)
        / np.maximum(class_sizes, 1e-9)[:, None, None]
    )
    covariance = (joint[:, 1, 1] - expected).sum(axis=0)
    is_candidate_edge = np.outer(is_informative, is_informative) & (covariance > 0)
    parents = _build_dependency_tree(
        _compute_dependency_gains(joint) * is_candidate_edge,
        class_sizes.sum(),
        max_edges,
    )
    parent_joint = joint[:, :, :, lf_ids, parents].transpose(1, 0, 3, 2)
    rates = (parent_joint[1] + class_rates[:, :, None]) / (parent_joint.sum(axis=0) + 1)
    rates = np.where((parents == lf_ids)[:, None], class_rates[:, :, None], rates).clip(
        1e-12, 1 - 1e-12
    )

    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    return LabelModel(
        prior=(class_sizes[1] + _INITIAL_TOXIC_PRIOR) / (class_sizes.sum() + 1),
        parents=parents,
        rates=rates,
        accuracies=fire_counts[1] / np.maximum(fire_counts.sum(axis=0), 1e-9),
        correlations=covariance / np.outer(std, std),
    )


def _compute_dependency_gains(joint: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from adding an edge between each pair of LFs."""
    joint = joint + 1e-9
    row_totals = joint.sum(axis=2, keepdims=True)
    column_totals = joint.sum(axis=1, keepdims=True)
    expected = row_totals * column_totals / row_totals.sum(axis=1, keepdims=True)
    return (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))


def _build_dependency_tree(
    gain: np.ndarray, num_texts: float, max_edges: int
) -> np.ndarray:
    """Return each LF's parent in the maximum-weight forest with at most ``max_edges`` edges.

    An edge is included only if its gain exceeds the complexity penalty.
    """
    penalty = np.log(num_texts + 1)
    parents = np.arange(len(gain))
    best_gain = np.full(len(gain), penalty)
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gain, -1))
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node, improved]
    pruned = np.argsort(-best_gain, kind="stable")[max_edges:]
    parents[pruned] = pruned
    return parents
