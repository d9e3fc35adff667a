"""Jobs that identify the varied fleet's operating regimes and normalise sensors per regime."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.jobs import sql
from fleetlife.operators import regimes
from fleetlife.plans.presets import REGIME_SENSORS
from fleetlife.schema import SETTINGS, derived_names
from fleetlife.sources.tables import load_readings
from fleetlife.stages import store
from fleetlife.storage import resolve_output_dir

_Z_SCORES = derived_names("z", REGIME_SENSORS)


def regime_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each training reading's settings and derive its regime key from them."""
    keyed_df = regimes.add_regime_key(load_readings(spark, data_dir, "varied_train"))
    return keyed_df.select("unit_nr", "cycle", *SETTINGS, "regime")


REGIME_KEY_SQL = f"""
    SELECT unit_nr, cycle,
        {", ".join(f"{value} AS {name}" for name, value in sql.ROUNDED_SETTINGS.items())}, regime
    FROM {sql.with_regime(sql.distinct("varied_train"))}
"""


def regime_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a normalizer, and return its mean and standard deviation per regime and sensor."""
    train = load_readings(spark, data_dir, "varied_train")
    normalizer = regimes.RegimeNormalizer(REGIME_SENSORS).fit(train)
    saved_normalizer = store(
        normalizer, resolve_output_dir(spark, output, "normalizer")
    )
    return regimes.list_regime_stats(saved_normalizer.stats)


def regime_stats_sql(table: str) -> str:
    """Build the query for statistics per regime and sensor over the distinct rows of ``table``."""
    return f"""
        SELECT regime, sensor, count(x) AS n_values, avg(x) AS mean_value, stddev(x) AS std_value
        FROM {sql.unpivot(sql.with_regime(sql.distinct(table)), REGIME_SENSORS, "sensor")}
        GROUP BY regime, sensor"""


REGIME_STATS_SQL = regime_stats_sql("varied_train")


def regime_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training sensors within each regime."""
    train = load_readings(spark, data_dir, "varied_train")
    return regimes.regime_zscore(train, REGIME_SENSORS).select(
        "unit_nr", "cycle", *_Z_SCORES
    )


REGIME_ZSCORE_SQL = f"""
    SELECT unit_nr, cycle, {sql.format_columns("{c}", _Z_SCORES)}
    FROM {sql.with_regime_zscores(sql.distinct("varied_train"), REGIME_SENSORS)}
"""


def attach_regime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each test reading to its regime's training means and standard deviations."""
    train = load_readings(spark, data_dir, "varied_train")
    normalizer = regimes.RegimeNormalizer(REGIME_SENSORS, unseen="null").fit(train)
    joined_df = normalizer.attach_stats(load_readings(spark, data_dir, "varied_test"))
    sensor_cols = (
        sensor + suffix for sensor in REGIME_SENSORS for suffix in ("", "_mean", "_std")
    )
    return joined_df.select("unit_nr", "cycle", "regime_seen", *sensor_cols)


ATTACH_REGIME_STATS_SQL = f"""
    SELECT unit_nr, cycle, s.regime IS NOT NULL AS regime_seen,
        {sql.format_columns("{c}, {c}_mean, {c}_std", REGIME_SENSORS)}
    FROM {sql.with_regime(sql.distinct("varied_test"))} LEFT JOIN (
        SELECT regime, {sql.format_columns("avg({c}) AS {c}_mean, stddev({c}) AS {c}_std", REGIME_SENSORS)}
        FROM {sql.with_regime(sql.distinct("varied_train"))} GROUP BY regime) s USING (regime)
"""


def apply_regime_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the test sensors using the training statistics, dropping unseen regimes."""
    train = load_readings(spark, data_dir, "varied_train")
    normalizer = regimes.RegimeNormalizer(REGIME_SENSORS, unseen="drop").fit(train)
    test = load_readings(spark, data_dir, "varied_test")
    return normalizer.transform(test).select("unit_nr", "cycle", *_Z_SCORES)


APPLY_REGIME_ZSCORE_SQL = f"""
    SELECT unit_nr, cycle, {sql.format_columns("{c}", _Z_SCORES)}
    FROM {sql.with_regime_zscores(sql.distinct("varied_test"), REGIME_SENSORS)}
"""


def regime_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train and test coverage per regime, flagging unseen ones that normalisation drops."""
    train = load_readings(spark, data_dir, "varied_train")
    return regimes.compute_regime_coverage(
        train, load_readings(spark, data_dir, "varied_test")
    )


REGIME_COVERAGE_SQL = f"""
    SELECT regime,
        count(*) FILTER (split = 'train') AS train_readings,
        count(DISTINCT unit_nr) FILTER (split = 'train') AS train_units,
        count(*) FILTER (split = 'test') AS test_readings,
        count(DISTINCT unit_nr) FILTER (split = 'test') AS test_units,
        train_readings = 0 AS unseen
    FROM {sql.with_regime(sql.labelled_splits("varied"))} GROUP BY regime
"""
