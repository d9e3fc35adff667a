"""Remaining useful life (RUL) regressors and their validation.

Each estimator takes named feature columns and learns to predict ``label`` from rows with no missing
features. Each model adds a ``prediction`` column, which is null if and only if a feature is null.
"""

from fleetlife.models.base import TrainingSet
from fleetlife.models.forest import ForestModel, RandomForest
from fleetlife.models.linear import LeastSquares, LinearModel

__all__ = [
    "ForestModel",
    "LeastSquares",
    "LinearModel",
    "RandomForest",
    "TrainingSet",
]
