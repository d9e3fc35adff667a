"""Feature pipelines for the studies. Each is fitted on train and can be applied to any readings.

Functions that take both splits and the ground truth deduplicate the readings.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from fleetlife.operators.frames import filter_split
from fleetlife.operators.labels import label_rul, label_splits
from fleetlife.operators.regimes import RegimeNormalizer
from fleetlife.operators.rolling import RollingMean, deduplicate_readings
from fleetlife.operators.scaling import PolynomialTerms, Standardizer
from fleetlife.plans import presets
from fleetlife.schema import derived_names, get_reading_keys
from fleetlife.storage import materialize


def build_smoothing_pipeline() -> PipelineModel:
    """Build a pipeline that adds the two trend sensors' rolling means and their quadratic terms."""
    return PipelineModel(
        [RollingMean(presets.TREND_SENSORS), PolynomialTerms(presets.TREND_MEANS)]
    )


def build_regime_smoothing_pipeline() -> Pipeline:
    """Build a pipeline that adds per-regime z-scores, then their rolling means across regimes."""
    trend_cols = derived_names("z", presets.REGIME_TREND_SENSORS)
    return Pipeline(
        stages=[RegimeNormalizer(presets.REGIME_INPUTS), RollingMean(trend_cols)]
    )


def select_model_input(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the key columns, the label and ``features``."""
    return labelled.select(*get_reading_keys(labelled), "label", *features)


def build_smoothed_training_table(train: DataFrame) -> DataFrame:
    """Materialize the label and the 20 unscaled smoothed features of run-to-failure readings."""
    smoothed = build_smoothing_pipeline().transform(label_rul(train))
    return materialize(select_model_input(smoothed, presets.SMOOTHED_FEATURES))


def smoothed_features(
    readings: DataFrame, truth: DataFrame
) -> tuple[DataFrame, PipelineModel]:
    """Return the 20 standardised features of a single-regime fleet, and the fitted pipeline.

    ``readings`` holds both splits. No reading is dropped; missing inputs produce nulls.
    """
    smoother = build_smoothing_pipeline()
    smoothed = smoother.transform(_label_and_deduplicate(readings, truth))
    features_df = materialize(select_model_input(smoothed, presets.SMOOTHED_FEATURES))
    scaler = presets.SMOOTHED_SCALER.fit(filter_split(features_df, "train"))
    return scaler.transform(features_df), PipelineModel([*smoother.stages, scaler])


def multi_regime_features(
    readings: DataFrame, truth: DataFrame
) -> tuple[DataFrame, PipelineModel]:
    """Return the 12 features of a multi-regime fleet, and the fitted pipeline.

    Test readings in regimes not seen in train are dropped, but only after labelling, since dropping
    a unit's last reading first would understate its lifetime.
    """
    pipeline_model = build_regime_smoothing_pipeline().fit(_train(readings))
    features_df = pipeline_model.transform(_label_and_deduplicate(readings, truth))
    return select_model_input(features_df, presets.REGIME_FEATURES), pipeline_model


def build_screened_features(
    readings: DataFrame, truth: DataFrame
) -> tuple[DataFrame, PipelineModel]:
    """Return the 16 screened sensor columns, standardised in place, and the fitted pipeline."""
    scaler = Standardizer(presets.SCREENED_SENSORS).fit(_train(readings))
    features_df = select_model_input(
        _label_and_deduplicate(readings, truth), presets.SCREENED_SENSORS
    )
    return scaler.transform(features_df), PipelineModel([scaler])


def _label_and_deduplicate(readings: DataFrame, truth: DataFrame) -> DataFrame:
    return deduplicate_readings(label_splits(readings, truth))


def _train(readings: DataFrame) -> DataFrame:
    return deduplicate_readings(filter_split(readings, "train"))
