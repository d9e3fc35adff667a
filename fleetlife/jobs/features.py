"""Feature engineering jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.jobs import sql
from fleetlife.operators import frames, rolling
from fleetlife.operators.labels import label_rul
from fleetlife.operators.scaling import Standardizer, polynomial_terms
from fleetlife.plans import features, presets
from fleetlife.schema import SENSORS, derived_name, derived_names, sensor_names
from fleetlife.sources.tables import load_fleet, load_readings, load_table
from fleetlife.stages import store
from fleetlife.storage import resolve_output_dir, write_table

_POLYNOMIAL_TERMS_SQL = "roll_11 * roll_11 AS roll_11_sq, roll_11 * roll_4 AS roll_11_x_4, roll_4 * roll_4 AS roll_4_sq"
_STANDARDISED_ON_TRAIN_SQL = """
    ({c} - avg({c}) FILTER (split = 'train') OVER ())
    / CASE WHEN count(DISTINCT {c}) FILTER (split = 'train') OVER () = 1 THEN 1
        ELSE stddev_pop({c}) FILTER (split = 'train') OVER () END
"""


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the screened sensors of complete training readings into labelled feature arrays."""
    labelled_df = label_rul(load_readings(spark, data_dir, "steady_train"))
    return frames.training_frame(labelled_df, presets.SCREENED_SENSORS)


TRAINING_FRAME_SQL = f"""
    SELECT unit_nr, cycle, label, [{sql.format_columns("{c}", presets.SCREENED_SENSORS)}] AS features
    FROM {sql.labelled("steady_train")} WHERE list_count(features) = len(features)
"""


def align_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw and smoothed feature sets to separate tables, then join them on unit and cycle."""
    output_dir = resolve_output_dir(spark, output, "feature-sets")
    readings_df = load_readings(spark, data_dir, "steady_train")

    def write_feature_set(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
        complete_df = frames.drop_incomplete_rows(df, columns).select(
            "unit_nr", "cycle", *columns
        )
        return write_table(complete_df, f"{output_dir}/{name}")

    smoothed_df = rolling.rolling_mean(readings_df, sensor_names(4, 11))
    return frames.align_features(
        write_feature_set("raw", readings_df, ["sns_9", "sns_14"]),
        write_feature_set("smoothed", smoothed_df, ["roll_4", "roll_11"]),
    )


ALIGN_FEATURES_SQL = f"""
    SELECT unit_nr, cycle, sns_9, sns_14, roll_4, roll_11
    FROM {sql.smoothed(sql.distinct("steady_train"), presets.TREND_SENSORS)}
    WHERE sns_9 + sns_14 + roll_4 + roll_11 IS NOT NULL
"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-reading rolling means per unit for eight raw sensors of the varied fleet."""
    sensors = presets.REGIME_TREND_SENSORS
    readings_df = rolling.deduplicate_readings(
        load_table(spark, data_dir, "varied_train")
    )
    smoothed_df = rolling.rolling_mean(readings_df, sensors)
    return smoothed_df.select("unit_nr", "cycle", *derived_names("roll", sensors))


ROLLING_MEAN_SQL = f"""
    SELECT unit_nr, cycle, {sql.format_columns("{roll}", presets.REGIME_TREND_SENSORS)}
    FROM {sql.smoothed(sql.distinct("varied_train"), presets.REGIME_TREND_SENSORS)}
"""


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of the steady fleet's two trend sensors and their quadratic terms."""
    readings_df = rolling.deduplicate_readings(
        load_table(spark, data_dir, "steady_train")
    )
    features_df = features.build_smoothing_pipeline().transform(readings_df)
    mean_cols = presets.TREND_MEANS
    return features_df.select(
        "unit_nr", "cycle", *mean_cols, *polynomial_terms(mean_cols)
    )


POLYNOMIAL_FEATURES_SQL = f"""
    SELECT unit_nr, cycle, roll_11, roll_4, {_POLYNOMIAL_TERMS_SQL}
    FROM {sql.smoothed(sql.distinct("steady_train"), presets.TREND_SENSORS)}
"""


def scaler_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a standard scaler on the steady fleet and return its per-sensor statistics."""
    scaler = Standardizer(SENSORS).fit(load_readings(spark, data_dir, "steady_train"))
    saved_scaler = store(scaler, resolve_output_dir(spark, output, "scaler"))
    return frames.arrange_columns(saved_scaler.stats, rename={"feature": "sensor"})


SCALER_STATS_SQL = f"""
    SELECT sensor, count(x) AS n_values, avg(x) AS mean_value,
        if(min(x) = max(x), 0, stddev_pop(x)) AS std_value,
        if(std_value = 0, 1, std_value) AS divisor
    FROM {sql.unpivot(sql.distinct("steady_train"), SENSORS, "sensor")} GROUP BY sensor
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tuned forest's labelled input: 16 sensors standardised with training statistics."""
    features_df, _ = features.build_screened_features(
        *load_fleet(spark, data_dir, "steady")
    )
    column_mapping = {
        sensor: derived_name("z", sensor) for sensor in presets.SCREENED_SENSORS
    }
    return frames.arrange_columns(features_df, rename=column_mapping)


STANDARD_SCALE_SQL = f"""
    SELECT split, unit_nr, cycle, label,
        {sql.format_columns(_STANDARDISED_ON_TRAIN_SQL + " AS {z}", presets.SCREENED_SENSORS)}
    FROM {sql.labelled_splits("steady")}
"""


def smoothed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the steady fleet's labelled train/test table of 20 standardised features."""
    features_df, _ = features.smoothed_features(*load_fleet(spark, data_dir, "steady"))
    return features_df


SMOOTHED_FEATURES_SQL = f"""
    SELECT split, unit_nr, cycle, label,
        {sql.format_columns(_STANDARDISED_ON_TRAIN_SQL + " AS {c}", presets.SMOOTHED_FEATURES)}
    FROM (
        SELECT *, {_POLYNOMIAL_TERMS_SQL}
        FROM {sql.smoothed(sql.labelled_splits("steady"), presets.TREND_SENSORS, "split, unit_nr")})
"""


def multi_regime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the varied fleet's labelled train/test table of 12 regime-normalised features."""
    features_df, _ = features.multi_regime_features(
        *load_fleet(spark, data_dir, "varied")
    )
    return features_df


_NORMALISED_SPLITS_SQL = sql.with_regime_zscores(
    sql.labelled_splits("varied"), presets.REGIME_SENSORS
)
_TREND_SCORES = derived_names("z", presets.REGIME_TREND_SENSORS)
MULTI_REGIME_FEATURES_SQL = f"""
    SELECT split, unit_nr, cycle, label, {sql.format_columns("{c}", presets.REGIME_FEATURES)}
    FROM {sql.smoothed(_NORMALISED_SPLITS_SQL, _TREND_SCORES, "split, unit_nr")}
"""
