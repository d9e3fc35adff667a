"""Sensor selections and model hyperparameters for the three standard studies."""

from fleetlife.models import GradientBoosting, KernelSVR, LeastSquares, RandomForest
from fleetlife.operators.scaling import Standardizer, polynomial_terms
from fleetlife.schema import derived_names, sensor_names

# Smoothed study: the sensors that vary in one operating condition, and the two that are smoothed.
STEADY_SENSORS = sensor_names(2, 3, 4, 6, 7, 8, 9, 11, 12, 13, 14, 15, 17, 20, 21)
TREND_SENSORS = sensor_names(11, 4)
TREND_MEANS = derived_names("roll", TREND_SENSORS)
TREND_FEATURES = (*TREND_MEANS, *polynomial_terms(TREND_MEANS))
SMOOTHED_FEATURES = (*STEADY_SENSORS, *TREND_FEATURES)
SMOOTHED_SCALER = Standardizer(SMOOTHED_FEATURES, inexact=TREND_FEATURES)
SMOOTHED_MODELS = {
    "linear": LeastSquares(SMOOTHED_FEATURES),
    "forest": RandomForest(SMOOTHED_FEATURES, max_depth=13, max_features="sqrt"),
    "svr": KernelSVR(SMOOTHED_FEATURES, cost=10, epsilon=0.5, gamma=0.05),
    "boosted": GradientBoosting(SMOOTHED_FEATURES, max_depth=3, learning_rate=0.3),
}

# Multi-regime study: the sensors normalised per regime, and the subsets used directly or smoothed.
REGIME_SENSORS = sensor_names(4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 17, 20, 21)
REGIME_LEVEL_SENSORS = sensor_names(8, 9, 13, 14)
REGIME_TREND_SENSORS = sensor_names(4, 7, 11, 12, 15, 17, 20, 21)
REGIME_INPUTS = REGIME_LEVEL_SENSORS + REGIME_TREND_SENSORS
REGIME_FEATURES = (
    *derived_names("z", REGIME_LEVEL_SENSORS),
    *derived_names("roll", REGIME_TREND_SENSORS),
)
REGIME_MODELS = {
    "linear": LeastSquares(REGIME_FEATURES),
    "forest": RandomForest(REGIME_FEATURES, max_depth=15, max_features="sqrt"),
    "boosted": GradientBoosting(
        REGIME_FEATURES, max_depth=6, learning_rate=0.05, l1=0.1
    ),
}

# Tuned-forest study: the screened sensors, the search grid, and the parameters it usually selects.
SCREENED_SENSORS = sensor_names(2, 3, 4, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 17, 20, 21)
FOREST_GRID = {"max_depth": (8, 10, 11, 12, 15), "max_features": ("sqrt", "all")}
UNTUNED_FOREST = RandomForest(SCREENED_SENSORS)
TUNED_FOREST = RandomForest(SCREENED_SENSORS, max_depth=12, max_features="sqrt")
