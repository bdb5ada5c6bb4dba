"""Ordinal regression with a cumulative logit link (McCullagh, 1980), on sparse binary features.

All grades share one weight vector: P(grade > k) = sigmoid(weights . features - thresholds[k]). The
thresholds are increasing, so the per-grade probabilities are never negative.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import distinct, offsets_to_parent_indices

# Each selection round adds at most this many features, or half the current feature count if that is larger.
_INITIAL_FEATURE_COUNT = 16


class SparseRows(NamedTuple):
    """A binary matrix in CSR format: ``slots`` holds the feature indices and ``edges`` the row offsets."""

    slots: np.ndarray
    edges: np.ndarray

    def only(self, feature_ids: np.ndarray) -> SparseRows:
        """Select the columns in ``feature_ids`` (sorted ascending), reindexed by their position in that array."""
        positions = np.searchsorted(feature_ids, self.slots)
        matched = np.flatnonzero(np.append(feature_ids, -1)[positions] == self.slots)
        return SparseRows(
            positions[matched].astype(np.int32), np.searchsorted(matched, self.edges)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_parent_indices(self.edges),
            weights[self.slots],
            len(self.edges) - 1,
        )

    def column_sums(self, row_values: np.ndarray, n_features: int) -> np.ndarray:
        """For each feature, sum ``row_values`` over the rows that contain it."""
        return np.bincount(
            self.slots, row_values.repeat(np.diff(self.edges)), n_features
        )


@dataclass(frozen=True)
class OrdinalModel:
    """Sorted ``grades``, the ``thresholds`` between them, sorted feature indices (``slots``) and their ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def chances(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        scores = rows.only(self.slots).dot(self.weights)
        return -np.diff(
            _sigmoid(scores[:, None] - _pad_thresholds(self.thresholds)), axis=1
        )


def fit(
    rows: SparseRows,
    ratings: np.ndarray,
    min_gain: float,
    ridge: float,
    negative_only: bool = False,
) -> OrdinalModel:
    """Fit the model by maximum likelihood, with a ``ridge`` penalty and forward feature selection.

    Small spurious weights on thousands of words would add up in long texts, so features are added in rounds, in order
    of estimated log-likelihood gain, until none exceeds ``min_gain``. This is the "grafting" method of
    Perkins, Lacker and Theiler (2003). With ``negative_only``, a feature is added only if it indicates a lower grade.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(0, int), np.zeros(0))
    feature_ids = distinct(rows.slots)
    rows = rows.only(feature_ids)
    n_features = len(feature_ids)
    selected = np.zeros(0, int)
    weights = np.zeros(n_features)
    gaps = np.zeros(len(grades) - 1)
    while True:
        features = rows.only(selected)
        weights[selected], gaps = _refit(
            features, labels, weights[selected], gaps, ridge
        )
        loss = Loss.of(features.dot(weights[selected]), labels, gaps)
        gradient = rows.column_sums(loss.by_score, n_features).clip(
            0 if negative_only else -np.inf
        )
        # Estimated gain of one Newton step. Adding 1 keeps a word seen in a single outlier text from dominating.
        gains = gradient**2 / (rows.column_sums(loss.curvature, n_features) + 1) / 2
        gains[selected] = 0
        candidates = np.flatnonzero(gains > min_gain)
        if not len(candidates):
            return OrdinalModel(
                grades,
                gaps_to_thresholds(gaps),
                feature_ids[selected],
                weights[selected],
            )
        ranked = candidates[np.argsort(-gains[candidates], kind="stable")]
        selected = np.union1d(
            selected, ranked[: max(_INITIAL_FEATURE_COUNT, len(selected) // 2)]
        )


class Loss(NamedTuple):
    """The negative log-likelihood, its gradients with respect to scores and gaps, and its curvature in each score."""

    value: float
    by_score: np.ndarray
    by_gap: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, scores: np.ndarray, labels: np.ndarray, gaps: np.ndarray) -> Loss:
        """Compute the loss from P(grade) = p_ge * (1 - p_gt) * (1 - exp(-width)), in log space to avoid underflow."""
        thresholds = _pad_thresholds(gaps_to_thresholds(gaps))
        n_grades = len(gaps) + 1
        widths = np.logaddexp(0, gaps[1:])
        logit_ge = scores - thresholds[labels]
        logit_gt = scores - thresholds[labels + 1]
        p_ge = _sigmoid(logit_ge)
        p_gt = _sigmoid(logit_gt)
        interior_counts = np.bincount(labels, minlength=n_grades)[1:-1]
        softplus_grad = _sigmoid(gaps[1:])
        value = np.sum(
            np.logaddexp(0, -logit_ge) + np.logaddexp(0, logit_gt)
        ) + interior_counts @ np.logaddexp(0, -gaps[1:])

        threshold_grad = (
            np.bincount(labels, 1 - p_ge, n_grades)[1:]
            - np.bincount(labels, p_gt, n_grades)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad[1:] = softplus_grad * gap_grad[1:] - interior_counts * np.exp(-widths)
        return cls(
            value, p_ge + p_gt - 1, gap_grad, p_ge * (1 - p_ge) + p_gt * (1 - p_gt)
        )


def gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Map unconstrained gaps to increasing thresholds: start at the first gap and add the softplus of each later one."""
    return np.cumsum(np.append(gaps[0], np.logaddexp(0, gaps[1:])))


def _refit(
    rows: SparseRows,
    labels: np.ndarray,
    weights: np.ndarray,
    gaps: np.ndarray,
    ridge: float,
) -> list:
    n_weights = len(weights)
    # Diagonal preconditioning gives rare and common features roughly the same curvature.
    curvature = Loss.of(rows.dot(weights), labels, gaps).curvature
    scales = (
        1
        + np.append(
            rows.column_sums(curvature, n_weights), np.full(len(gaps), curvature.sum())
        )
    ) ** -0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        trial_weights, trial_gaps = np.split(params * scales, [n_weights])
        loss = Loss.of(rows.dot(trial_weights), labels, trial_gaps)
        gradient = np.append(
            rows.column_sums(loss.by_score, n_weights) + ridge * trial_weights,
            loss.by_gap,
        )
        return loss.value + ridge * trial_weights @ trial_weights / 2, gradient * scales

    return np.split(
        _minimize(objective, np.append(weights, gaps) / scales) * scales, [n_weights]
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until ten steps together improve the objective by under about 1%."""
    (value, gradient), history, recent_values = (
        objective(params),
        deque(maxlen=10),
        deque([np.inf], maxlen=10),
    )
    while recent_values[0] - value > 0.01 * (1 + value):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        while (trial := objective(params + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) > 1e-12:
            history.append((direction, trial[1] - gradient))
        recent_values.append(value)
        params, (value, gradient) = params + direction, trial
    return params


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
