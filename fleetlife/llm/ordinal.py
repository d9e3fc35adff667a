"""Cumulative-link ordinal regression (McCullagh, 1980) on an in-memory sparse matrix.

Given a score ``s = x . weights`` and increasing thresholds, the probability that a row has level
``k`` or higher is ``sigmoid(s - thresholds[k - 1])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np

# Each round runs up to STEPS_PER_ROUND optimiser steps. It grows the active set by up to
# COLUMNS_PER_ROUND columns or the current number of non-zero weights, whichever is larger.
STEPS_PER_ROUND = 30
COLUMNS_PER_ROUND = 300


@dataclass(frozen=True)
class SparseRows:
    """CSR-style sparse matrix: flat ``columns`` and ``values``, with per-row ``lengths``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        terms = weights[self.columns]
        terms *= self.values
        return self._row_sums(terms, np.float64)

    def transposed_times(self, factors: np.ndarray) -> np.ndarray:
        terms = np.repeat(factors, self.lengths)
        terms *= self.values
        return np.bincount(self.columns, terms)

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the matrix restricted to the selected columns, reindexed from 0."""
        mask = column_mask[self.columns]
        columns = np.cumsum(column_mask)[self.columns[mask]] - 1
        return SparseRows(
            self._row_sums(mask, np.intp), columns, self.values[mask].astype(float)
        )

    def _row_sums(self, terms: np.ndarray, dtype: type[np.generic]) -> np.ndarray:
        starts = np.cumsum(self.lengths) - self.lengths
        non_empty = self.lengths > 0
        sums = np.zeros(len(starts), dtype)
        sums[non_empty] = np.add.reduceat(terms, starts[non_empty], dtype=dtype)
        return sums


def fit_cumulative_link(
    rows: SparseRows,
    levels: np.ndarray,
    l1: float,
    l2: float,
    max_steps: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by maximum likelihood with an elastic-net penalty.

    ``levels`` must contain every integer from 0 to its maximum, which must be at least 1. The
    thresholds are parameterised as the first threshold and the log gaps, which keeps them ordered.

    Most weights end up at 0, so this uses an active-set method: each round scans all columns once,
    then optimises only those with a non-zero weight or the largest KKT violations. Fitting stops
    when the loss has converged and no violations remain, or when no step lowers the loss. If
    ``max_steps`` stops it early, ``find_kkt_violations`` returns the columns that were left out.
    """
    gaps = np.zeros(levels.max())
    weights = np.zeros(rows.columns.max() + 1)
    step_limit = np.inf if max_steps is None else max_steps
    converged = False
    for steps_taken in count(0, STEPS_PER_ROUND):
        violations = find_kkt_violations(
            rows, levels, weights, _gaps_to_thresholds(gaps), l1
        )
        if steps_taken >= step_limit or (converged and len(violations) == 0):
            break
        is_active = weights != 0
        is_active[violations[: max(COLUMNS_PER_ROUND, is_active.sum())]] = True
        initial_point = np.concatenate([gaps, weights[is_active]])
        best_point, converged = minimise_owlqn(
            partial(_smooth_loss, rows=rows.only(is_active), levels=levels, l2=l2),
            initial_point,
            np.repeat([0, l1], [len(gaps), is_active.sum()]),
            min(STEPS_PER_ROUND, step_limit - steps_taken),
        )
        if np.array_equal(best_point, initial_point):
            break
        gaps, weights[is_active] = np.split(best_point, [len(gaps)])
    return weights, _gaps_to_thresholds(gaps)


def find_kkt_violations(
    rows: SparseRows,
    levels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    l1: float,
) -> np.ndarray:
    """Return the zero-weight columns whose absolute gradient exceeds ``l1``, largest first."""
    _, score_grad, _ = log_loss(rows.times(weights), thresholds, levels)
    abs_grad = np.abs(rows.transposed_times(score_grad))
    violations = np.flatnonzero((abs_grad > l1) & (weights == 0))
    return violations[np.argsort(-abs_grad[violations], kind="stable")]


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum([gaps[0], *np.exp(np.minimum(gaps[1:], 10))])


def _smooth_loss(
    point: np.ndarray, rows: SparseRows, levels: np.ndarray, l2: float
) -> tuple[float, np.ndarray]:
    """Return the L2-penalised loss and its gradient at ``point`` (gaps followed by weights)."""
    gaps, weights = np.split(point, [levels.max()])
    thresholds = _gaps_to_thresholds(gaps)
    loss, score_grad, threshold_grad = log_loss(rows.times(weights), thresholds, levels)
    gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [1, *np.diff(thresholds)]
    weight_grad = rows.transposed_times(score_grad) + l2 * weights
    return loss + l2 / 2 * weights @ weights, np.concatenate([gap_grad, weight_grad])


def log_loss(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[levels], edges[levels + 1]
    lower_loss = np.logaddexp(0, lower - scores)
    upper_loss = np.logaddexp(0, scores - upper)
    gap_factor = np.maximum(-np.expm1(lower - upper), 1e-300)
    p_below = -np.expm1(-lower_loss)
    p_above = -np.expm1(-upper_loss)
    gap_term = 1 / gap_factor - 1
    edge_grad = np.bincount(levels, p_below + gap_term, len(edges)) - np.bincount(
        levels + 1, p_above + gap_term
    )
    return (
        float(np.sum(lower_loss + upper_loss - np.log(gap_factor))),
        p_above - p_below,
        edge_grad[1:-1],
    )


def minimise_owlqn(
    smooth_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    l1: np.ndarray,
    max_steps: int,
) -> tuple[np.ndarray, bool]:
    """Minimise ``smooth_fn(x) + l1 . abs(x)`` by orthant-wise L-BFGS (Andrew and Gao, 2007).

    Returns the best point and whether the objective converged within ``max_steps``.
    """
    value, gradient = smooth_fn(point)
    value += l1 @ np.abs(point)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        soft_thresholded = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_grad = np.where(
            point == 0, soft_thresholded, gradient + l1 * np.sign(point)
        )
        direction = -_lbfgs_direction(pseudo_grad, history)
        direction[(point == 0) & (direction * pseudo_grad >= 0)] = 0
        for step_size in 0.5 ** np.arange(30):
            trial = point + step_size * direction
            trial[(l1 > 0) & (trial * point < 0)] = 0
            trial_value, trial_gradient = smooth_fn(trial)
            trial_value += l1 @ np.abs(trial)
            if trial_value < value + 1e-4 * min(pseudo_grad @ (trial - point), 0):
                break
        else:
            return point, True
        delta_x = trial - point
        delta_grad = np.where(delta_x == 0, 0, trial_gradient - gradient)
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        converged = value - trial_value < 1e-6 * value
        point = trial
        value = trial_value
        gradient = trial_gradient
        if converged:
            return point, True
    return point, False


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction
