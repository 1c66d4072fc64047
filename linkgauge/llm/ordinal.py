"""A cumulative-link (proportional odds) model on sparse features, fitted with Adagrad.

A single weight vector scores each row, and ordered thresholds map the score to grades:
P(grade > g_k) = sigmoid(score - threshold_k). See McCullagh, "Regression Models for Ordinal Data".
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from linkgauge.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_BATCH_ROWS = 64
_MIN_STEPS = 1000
_LEARNING_RATE = 2.0


class SparseRows(NamedTuple):
    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            self.columns[entries], self.values[entries], lengths_to_offsets(sizes)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sizes = np.diff(self.offsets)
        return np.bincount(
            parent_indices(sizes), weights[self.columns] * self.values, len(sizes)
        )


class OrdinalModel(NamedTuple):
    """An ordinal model with ascending ``grades`` and one threshold between each adjacent pair."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        return -np.diff(
            _tail_probabilities(features.dot(self.weights), self.thresholds), axis=1
        )


def fit(
    features: SparseRows,
    ratings: np.ndarray,
    dimensions: int,
    epochs: int = 4,
    l1: float = 4.0,
) -> OrdinalModel:
    """Fit the model by maximum likelihood, with an L1 penalty to avoid overfitting rare words.

    Uses Adagrad with dual averaging (Duchi, Hazan and Singer, 2011). The result is deterministic
    for the same rows in the same order. Training is skipped if there are fewer than two grades.
    """
    grades, labels, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    cumulative_probs = np.cumsum(counts)[:-1] / max(len(ratings), 1)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    weights = np.zeros(dimensions)
    if len(grades) < 2:
        return OrdinalModel(grades, thresholds, weights)

    grad_sum = np.zeros(dimensions)
    grad_sq_sum = np.zeros(dimensions)
    threshold_grad_sq_sum = 1.0
    # Rare features get higher learning rates, which acts like inverse frequency weighting.
    frequencies = np.ones(dimensions)
    np.add.at(frequencies, features.columns, 1.0)
    learning_rates = _LEARNING_RATE * np.log1p(len(ratings) / frequencies)
    rng = np.random.default_rng(0)
    n_batches = -(-len(ratings) // _BATCH_ROWS)
    for _ in range(max(epochs, _MIN_STEPS // n_batches)):
        for batch_rows in np.array_split(rng.permutation(len(ratings)), n_batches):
            batch = features.take(batch_rows)
            score_grad, threshold_grad = compute_gradients(
                batch.dot(weights), thresholds, labels[batch_rows]
            )
            active, inverse = np.unique(batch.columns, return_inverse=True)
            grad = np.bincount(
                inverse, batch.values * np.repeat(score_grad, np.diff(batch.offsets))
            )
            grad_sum[active] += grad
            grad_sq_sum[active] += grad**2
            shrunk_grad = np.sign(grad_sum[active]) * np.maximum(
                np.abs(grad_sum[active]) - l1, 0
            )
            weights[active] = (
                learning_rates[active]
                * shrunk_grad
                / (0.1 + np.sqrt(grad_sq_sum[active]))
            )
            threshold_grad_sq_sum += threshold_grad**2
            thresholds = _enforce_threshold_order(
                thresholds
                + _LEARNING_RATE * threshold_grad / np.sqrt(threshold_grad_sq_sum)
            )
    return OrdinalModel(grades, thresholds, weights)


def compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients with respect to the scores and the thresholds.

    ``labels`` holds the grade index of each row.
    """
    tail_probs = _tail_probabilities(scores, thresholds)
    rows = np.arange(len(scores))
    upper = tail_probs[rows, labels]
    lower = tail_probs[rows, labels + 1]
    # Factoring P(grade) as upper * (1 - lower) * (1 - exp(-gap)) keeps the gradients stable.
    gap_grad = 1 / np.expm1(np.diff(thresholds, prepend=-np.inf, append=np.inf))[labels]
    grad_below = np.bincount(labels, upper - 1 - gap_grad, len(thresholds) + 1)[1:]
    grad_above = np.bincount(labels, lower + gap_grad, len(thresholds) + 1)[:-1]
    return 1 - upper - lower, grad_below + grad_above


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= g) for each row and grade g, plus a trailing column of zeros."""
    margins = scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh(margins / 2)) / 2


def _enforce_threshold_order(
    thresholds: np.ndarray, min_gap: float = 1e-3
) -> np.ndarray:
    gaps = min_gap * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - gaps) + gaps
