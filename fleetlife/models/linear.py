"""Ordinary least squares in a single pass over the data.

Centred second moments are aggregated per fold. They can be merged for any set of folds, so all
cross-validation fits share one scan.
Unlike MLlib's solver, this one returns the minimum-norm solution when features are collinear.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.models.base import (
    NO_TRAINING_ROWS_MESSAGE,
    Examples,
    HeldOutFolds,
    Regressor,
    get_rows,
)
from fleetlife.models.blocks import Block, reduce_blocks, to_blocks
from fleetlife.operators.frames import drop_incomplete_rows
from fleetlife.stages import Stage

# Eigenvalues below this fraction of the largest are treated as zero (exact collinearity).
RANK_CUTOFF = 1e-12

# (row count, column means, scatter matrix, column minima, column maxima); the label column is last.
Moments = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(eq=False)
class LeastSquares(Regressor):
    """Unregularised least squares with an intercept. Without features it predicts the mean."""

    def fit_folds(self, frame: Examples, held_out: HeldOutFolds) -> list["LinearModel"]:
        rows = drop_incomplete_rows(get_rows(frame), [*self.features, "label"])
        blocks = to_blocks(rows, self.features, held_out)
        fold_moments = reduce_blocks(blocks, _compute_fold_moments, _merge_fold_moments)
        models = []
        for held_out_fold in held_out:
            train_moments = [
                moments
                for fold, moments in sorted(fold_moments.items())
                if fold != held_out_fold
            ]
            if not train_moments:
                raise ValueError(
                    f"outside fold {held_out_fold}, {NO_TRAINING_ROWS_MESSAGE}"
                )
            models.append(
                _solve_least_squares(
                    self.features, reduce(_merge_moments, train_moments)
                )
            )
        return models


@dataclass(eq=False)
class LinearModel(Stage, Model):
    """Predicts ``intercept`` plus ``coefficients`` times features standardised as in training."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    coefficients: Sequence[float]
    intercept: float
    n_rows: int
    train_rmse: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = zip(
            self.features, self.means, self.deviations, self.coefficients, strict=True
        )
        terms = (
            f"(`{name}` - {mean}D) * {weight / scale}D"
            for name, mean, scale, weight in params
        )
        return dataset.withColumn(
            "prediction", F.expr(" + ".join([f"{self.intercept}D", *terms]))
        )


def _compute_fold_moments(block: Block) -> dict[int, Moments]:
    x, y, folds = block
    matrix = np.column_stack([x, y])
    fold_moments = {}
    for fold in np.unique(folds).tolist():
        rows = matrix[folds == fold]
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        centred = rows - mean
        fold_moments[fold] = (
            len(rows),
            mean,
            centred.T @ centred,
            rows.min(axis=0),
            rows.max(axis=0),
        )
    return fold_moments


def _merge_fold_moments(
    a: dict[int, Moments], b: dict[int, Moments]
) -> dict[int, Moments]:
    return (
        a | b | {fold: _merge_moments(a[fold], b[fold]) for fold in a.keys() & b.keys()}
    )


def _merge_moments(a: Moments, b: Moments) -> Moments:
    """Merge moments with the Chan-Golub-LeVeque pairwise update, which avoids cancellation."""
    (n_a, mean_a, scatter_a, min_a, max_a), (n_b, mean_b, scatter_b, min_b, max_b) = (
        a,
        b,
    )
    n, delta = n_a + n_b, mean_b - mean_a
    scatter = scatter_a + scatter_b + np.outer(delta, delta) * (n_a * n_b / n)
    col_min = np.minimum(min_a, min_b)
    col_max = np.maximum(max_a, max_b)
    return n, mean_a + delta * (n_b / n), scatter, col_min, col_max


def _solve_least_squares(features: Sequence[str], moments: Moments) -> LinearModel:
    n, mean, scatter, col_min, col_max = moments
    covariance = scatter / n
    non_constant = np.flatnonzero(col_min[:-1] < col_max[:-1])
    scale = np.sqrt(covariance[non_constant, non_constant])
    correlation = covariance[np.ix_(non_constant, non_constant)] / np.outer(
        scale, scale
    )
    label_cov = covariance[non_constant, -1] / scale
    weights = np.linalg.pinv(correlation, rcond=RANK_CUTOFF, hermitian=True) @ label_cov
    deviations = np.ones(len(features))
    coefficients = np.zeros(len(features))
    deviations[non_constant], coefficients[non_constant] = scale, weights
    return LinearModel(
        features=list(features),
        means=mean[:-1].tolist(),
        deviations=deviations.tolist(),
        coefficients=coefficients.tolist(),
        intercept=float(mean[-1]),
        n_rows=n,
        train_rmse=float(np.sqrt(max(0.0, covariance[-1, -1] - weights @ label_cov))),
    )
