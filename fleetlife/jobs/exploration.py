"""Exploratory analysis jobs: data previews and aggregates for trend and distribution plots."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetlife.jobs import sql
from fleetlife.operators import frames, profiles
from fleetlife.operators.labels import label_rul
from fleetlife.operators.regimes import format_regime_name, add_regime
from fleetlife.schema import MEASURES, SENSORS
from fleetlife.sources.tables import load_readings, load_table


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each setting and sensor per varied-fleet test unit."""
    return frames.get_latest_values(
        load_table(spark, data_dir, "varied_test"), MEASURES
    )


LAST_OBSERVATION_SQL = f"""
    SELECT unit_nr, max(cycle) AS last_cycle,
        {sql.format_columns("last({c} ORDER BY cycle) FILTER ({c} IS NOT NULL) AS {c}", MEASURES)}
    FROM varied_test GROUP BY unit_nr
"""


def filter_trajectories(
    spark: SparkSession,
    data_dir: str,
    units: Iterable[int] = range(1, 20),
    rul_below: int = 800,
) -> DataFrame:
    """Return the readings of the given steady-fleet units with RUL below ``rul_below``."""
    labelled_df = label_rul(load_readings(spark, data_dir, "steady_train"))
    filtered_df = frames.filter_trajectories(labelled_df, units, rul_below)
    return filtered_df.select("unit_nr", "cycle", "rul", *MEASURES)


FILTER_TRAJECTORIES_SQL = f"""
    SELECT unit_nr, cycle, rul, {sql.format_columns("{c}", MEASURES)} FROM {sql.labelled("steady_train")}
    WHERE unit_nr BETWEEN 1 AND 19 AND rul < 800
"""


def head_rows(
    spark: SparkSession, data_dir: str, sensor: str = "sns_14", n: int = 200
) -> DataFrame:
    """Return the steady fleet's first ``n`` readings of one sensor, ordered by unit and cycle."""
    readings_df = load_readings(spark, data_dir, "steady_train")
    return frames.head_rows(
        frames.select_features(readings_df, ["unit_nr", "cycle", sensor]), n
    )


HEAD_ROWS_SQL = f"""
    SELECT row_number() OVER (ORDER BY unit_nr, cycle) - 1 AS row_pos, unit_nr, cycle, sns_14
    FROM {sql.distinct("steady_train")} QUALIFY row_pos < 200
"""


def sensor_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's degradation curve as its fleet-wide mean per RUL value."""
    return profiles.sensor_curve(
        label_rul(load_readings(spark, data_dir, "steady_train")), SENSORS
    )


SENSOR_CURVE_SQL = f"""
    SELECT sensor, rul, count(*) AS n_values, avg(x) AS mean_value
    FROM {sql.unpivot(sql.labelled("steady_train"), SENSORS, "sensor")}
    WHERE x IS NOT NULL GROUP BY sensor, rul
"""


def sensor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins per sensor of the varied-fleet training data."""
    raw_df = load_table(spark, data_dir, "varied_train")
    readings_df = load_readings(spark, data_dir, "varied_train")
    return profiles.sensor_histograms(readings_df, SENSORS, stored=raw_df)


SENSOR_HISTOGRAM_SQL = sql.histogram(
    sql.unpivot(sql.distinct("varied_train"), SENSORS, "sensor"), "sensor", "n_values"
)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per sensor and regime in one scan, without deduplicating."""
    readings_df = add_regime(load_table(spark, data_dir, "varied_train"))
    return format_regime_name(
        profiles.approx_percentiles(readings_df, SENSORS, by=["regime"])
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each steady-fleet measure to identify near-constant columns."""
    return profiles.approx_distinct_values(
        load_table(spark, data_dir, "steady_train"), MEASURES
    )
