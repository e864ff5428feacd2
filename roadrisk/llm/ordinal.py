"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

All grades share one weight vector: ``P(grade > k) = sigmoid(weights . x - thresholds[k])``, with ascending
thresholds.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.shape[::-1], self.column, self.row, self.value)


class OrdinalModel(NamedTuple):
    """A fitted model: grades in ascending order, shared weights, and thresholds between adjacent grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        exceedance_probs = _sigmoid(
            features.times(self.weights)[:, None] - self.thresholds
        )
        return np.diff(-exceedance_probs, prepend=-1, append=0, axis=1)


def fit_ordinal(
    features: SparseRows,
    labels: np.ndarray,
    penalty: float,
    max_iter: int = 200,
    shares: np.ndarray | None = None,
) -> OrdinalModel:
    """Fit the model by maximum likelihood with an L2 penalty of ``penalty / 2`` times the squared weight norm.

    The grades are the distinct labels, or just 0 for empty input. A single grade is predicted with probability 1.
    ``shares`` holds positive sample weights and defaults to 1 for every row.
    """
    grades, grade_idx = np.unique(labels, return_inverse=True)
    shares = np.ones(len(labels)) if shares is None else shares
    num_features = features.shape[1]
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1, int),
            np.zeros(num_features),
            np.empty(0),
        )

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        # Parameterized as the first threshold and log gaps, so thresholds stay ordered during optimization.
        return np.cumsum([params[num_features], *np.exp(params[num_features + 1 :])])

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        edges = np.array([-np.inf, *decode_thresholds(params), np.inf])
        scores = features.times(weights)
        lower = edges[grade_idx] - scores
        upper = edges[grade_idx + 1] - scores
        gap = np.diff(edges)[grade_idx]
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(-gap)), avoiding cancellation.
        nll = shares @ (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gap))
        )
        grad_gap = np.exp(-gap) / np.expm1(-gap)
        grad_lower = shares * (_sigmoid(lower) - grad_gap)
        grad_upper = shares * (grad_gap - _sigmoid(-upper))
        grad_thresholds = (
            np.bincount(grade_idx, grad_lower)[1:]
            + np.bincount(grade_idx, grad_upper)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(params[num_features + 1 :])
        )
        grad_weights = penalty * weights - features.transposed().times(
            grad_lower + grad_upper
        )
        return nll + penalty / 2 * weights @ weights, np.append(
            grad_weights, grad_threshold_params
        )

    cumulative_probs = np.cumsum(np.bincount(grade_idx, shares))[:-1] / shares.sum()
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    solution = _minimize_lbfgs(
        compute_loss,
        np.concatenate([np.zeros(num_features), logits[:1], np.log(np.diff(logits))]),
        max_iter,
    )
    return OrdinalModel(grades, solution[:num_features], decode_thresholds(solution))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize ``loss_fn`` using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        for _ in range(40):
            next_loss, next_gradient = loss_fn(params + direction)
            if next_loss <= loss + 1e-4 * gradient @ direction:
                break
            direction /= 2
        if not loss - next_loss > 1e-9 * loss:
            break
        if direction @ (next_gradient - gradient) > 0:
            history.append((direction, next_gradient - gradient))
        params = params + direction
        loss = next_loss
        gradient = next_gradient
    return params
