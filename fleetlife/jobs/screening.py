"""Feature screening jobs that identify the measures predictive of remaining useful life (RUL)."""

from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.jobs import sql
from fleetlife.operators import correlation, profiles, ranks
from fleetlife.operators.labels import label_rul
from fleetlife.plans import studies
from fleetlife.plans.presets import REGIME_SENSORS
from fleetlife.schema import MEASURES, SENSORS, derived_names, sensor_names
from fleetlife.sources.tables import load_readings
from fleetlife.storage import materialize, resolve_output_dir, write_table

_MATRIX_COLUMNS = ("cycle", "rul", *MEASURES)
_STEADY_SQL = sql.labelled("steady_train")


def _load_steady_with_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_rul(load_readings(spark, data_dir, "steady_train"))


def constant_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the steady fleet's constant settings and sensors."""
    return profiles.constant_sensors(
        load_readings(spark, data_dir, "steady_train"), MEASURES
    )


CONSTANT_SENSORS_SQL = f"""
    SELECT feature, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value,
        count(DISTINCT x) < 2 AS is_constant
    FROM {sql.unpivot(sql.distinct("steady_train"), MEASURES, "feature")} GROUP BY feature
"""


def flat_sensors_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensors that are constant within every regime and so cannot be normalised per regime."""
    return profiles.flat_sensors_by_regime(
        load_readings(spark, data_dir, "varied_train"), SENSORS
    )


FLAT_SENSORS_BY_REGIME_SQL = f"""
    SELECT sensor, count(width) AS n_regimes, count(*) FILTER (width = 0) AS flat_regimes,
        max(width) AS widest_range, flat_regimes = n_regimes AS is_flat
    FROM (
        SELECT sensor, CASE WHEN count(x) >= 2 THEN max(x) - min(x) END AS width
        FROM {sql.unpivot(sql.with_regime(sql.distinct("varied_train")), SENSORS, "sensor")}
        WHERE os_1 + os_2 + os_3 IS NOT NULL GROUP BY sensor, regime)
    GROUP BY sensor
"""


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors 4 and 17 across the varied fleet and within each unit, averaging tied ranks."""
    sensors = sensor_names(4, 17)
    readings = load_readings(spark, data_dir, "varied_train").select(
        "unit_nr", "cycle", *sensors
    )
    unit_ranks = ranks.add_average_ranks(
        materialize(readings), sensors, by=["unit_nr"], prefix="unit_rank"
    )
    return ranks.add_average_ranks(unit_ranks, sensors).select(
        "unit_nr",
        "cycle",
        *derived_names("rank", sensors),
        *derived_names("unit_rank", sensors),
    )


AVERAGE_RANK_SQL = f"""
    SELECT unit_nr, cycle,
        {sql.mean_rank("sns_4", "true")} AS rank_4, {sql.mean_rank("sns_17", "true")} AS rank_17,
        {sql.mean_rank("sns_4", "unit_nr")} AS unit_rank_4,
        {sql.mean_rank("sns_17", "unit_nr")} AS unit_rank_17
    FROM {sql.distinct("varied_train")}
"""


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations between cycle, RUL, settings and sensors."""
    return correlation.spearman_matrix(
        _load_steady_with_rul(spark, data_dir), _MATRIX_COLUMNS
    )


_FIRSTS, _SECONDS = zip(*combinations(_MATRIX_COLUMNS, 2), strict=True)
_COLUMN_PAIRS_SQL = f"""(
    SELECT unnest({list(_FIRSTS)}) AS feature_a, unnest([{sql.format_columns("{c}", _FIRSTS)}]) AS x,
        unnest({list(_SECONDS)}) AS feature_b, unnest([{sql.format_columns("{c}", _SECONDS)}]) AS y
    FROM {_STEADY_SQL})"""
SPEARMAN_MATRIX_SQL = f"""
    SELECT * FROM {sql.spearman(_COLUMN_PAIRS_SQL, "y", "feature_a, feature_b")}
"""


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cycle, settings and sensors by their signed Spearman correlation with RUL."""
    return studies.rank_measures(load_readings(spark, data_dir, "steady_train"))


RANK_FEATURES_SQL = f"""
    SELECT *, (row_number() OVER (ORDER BY round(rho, 6) NULLS LAST, feature))::INT AS rank_nr
    FROM {sql.spearman(sql.unpivot(_STEADY_SQL, ("cycle", *MEASURES), "feature"), "rul", "feature")}
"""


def rank_normalised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the varied fleet's regime-normalised measures by correlation with percentage RUL."""
    return studies.rank_normalised_measures(
        load_readings(spark, data_dir, "varied_train")
    )


_NORMALISED_MEASURES_SQL = f"""(
    SELECT 100 * (rul / nullif(life, 0)) AS rul_percent, * REPLACE (
        {", ".join(f"{value} AS {name}" for name, value in sql.ROUNDED_SETTINGS.items())},
        {sql.format_columns("round({z}, 6) AS {c}", REGIME_SENSORS)})
    FROM {sql.with_regime_zscores(sql.labelled("varied_train"), REGIME_SENSORS)})"""
RANK_NORMALISED_FEATURES_SQL = f"""
    WITH measures AS {sql.unpivot(_NORMALISED_MEASURES_SQL, MEASURES, "feature")}
    SELECT *, (row_number() OVER (ORDER BY round(rho, 4) DESC NULLS LAST, feature))::INT AS rank_nr
    FROM {sql.spearman("measures", "rul_percent", "feature")}
"""


def _compute_unit_correlations(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    # Within a unit, the negated cycle has the same ranks as RUL, so using it avoids a join.
    readings = load_readings(spark, data_dir, "steady_train").withColumn(
        "youth", -F.col("cycle")
    )
    return correlation.spearman_by_unit(readings, columns, "youth")


def spearman_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's Spearman correlation with RUL per unit of the steady fleet."""
    return _compute_unit_correlations(spark, data_dir, MEASURES)


SPEARMAN_BY_UNIT_SQL = f"""
    SELECT *
    FROM {sql.spearman(sql.unpivot(_STEADY_SQL, MEASURES, "feature"), "rul", "unit_nr, feature")}
"""


def spearman_unit_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum of each sensor's per-unit correlations."""
    unit_correlations = _compute_unit_correlations(spark, data_dir, SENSORS)
    return correlation.average_over_units(unit_correlations).withColumnRenamed(
        "feature", "sensor"
    )


SPEARMAN_UNIT_AVERAGE_SQL = f"""
    SELECT feature AS sensor, count(rho) AS n_units, avg(rho) AS mean_rho, min(rho) AS min_rho,
        max(rho) AS max_rho
    FROM ({SPEARMAN_BY_UNIT_SQL}) WHERE feature LIKE 'sns%' GROUP BY feature
"""


def select_by_correlation(
    spark: SparkSession, data_dir: str, output: str | None = None, min_abs: float = 0.5
) -> DataFrame:
    """Select the sensors correlated with RUL and write the training table without the others."""
    train = _load_steady_with_rul(spark, data_dir).select(
        "unit_nr", "cycle", "rul", *SENSORS
    )
    selected_features, reduced_df = correlation.select_by_correlation(
        train, SENSORS, "rul", min_abs
    )
    write_table(reduced_df, resolve_output_dir(spark, output, "selected"))
    return selected_features.select(F.col("feature").alias("sensor"), "rho")


SENSOR_CORRELATIONS_SQL = f"""
    SELECT * FROM {sql.spearman(sql.unpivot(_STEADY_SQL, SENSORS, "sensor"), "rul", "sensor")}
"""
SELECT_BY_CORRELATION_SQL = f"""
    SELECT sensor, rho FROM ({SENSOR_CORRELATIONS_SQL}) WHERE abs(rho) >= 0.5
"""


def life_half_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sensors with RUL in each half of a unit's life to find late degradation signals."""
    life_half = F.when(F.col("cycle") > F.col("rul"), "late").otherwise("early")
    readings = _load_steady_with_rul(spark, data_dir).withColumn("life_half", life_half)
    correlations = correlation.spearman(readings, SENSORS, "rul", by=["life_half"])
    expected_keys = product(SENSORS, ("early", "late"))
    filled_df = correlation.fill_absent(
        correlations, ["feature", "life_half"], expected_keys
    )
    return filled_df.withColumnRenamed("feature", "sensor")


_HALVES_SQL = (
    f"(SELECT *, if(2 * cycle > life, 'late', 'early') AS life_half FROM {_STEADY_SQL})"
)
LIFE_HALF_CORRELATION_SQL = f"""
    SELECT *
    FROM {sql.spearman(sql.unpivot(_HALVES_SQL, SENSORS, "sensor"), "rul", "sensor, life_half")}
"""


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's Spearman correlation with RUL to within 0.02, without a global sort."""
    correlations = correlation.approx_spearman(
        _load_steady_with_rul(spark, data_dir), SENSORS, "rul"
    )
    return correlations.withColumnRenamed("feature", "sensor")
