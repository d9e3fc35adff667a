"""Jobs that derive remaining useful life (RUL) labels from trajectories."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.jobs import sql
from fleetlife.operators import labels
from fleetlife.operators.rolling import deduplicate_readings
from fleetlife.sources.tables import load_table


def unit_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure cycle of each varied-fleet training unit."""
    return labels.compute_unit_lifetime(load_table(spark, data_dir, "varied_train"))


UNIT_LIFETIME_SQL = (
    "SELECT unit_nr, max(cycle) AS life FROM varied_train GROUP BY unit_nr"
)


def label_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each run-to-failure reading with RUL in cycles, RUL percentage and capped RUL."""
    labelled_df = deduplicate_readings(
        labels.label_rul(load_table(spark, data_dir, "varied_train"))
    )
    return labels.rul_percent(labelled_df).select(
        "unit_nr", "cycle", "life", "rul", "rul_percent", "label"
    )


LABEL_RUL_SQL = f"""
    SELECT unit_nr, cycle, life, rul, 100 * (rul / nullif(life, 0)) AS rul_percent, label
    FROM {sql.labelled("varied_train")}
"""


def label_rul_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the readings of right-censored units that have a ground-truth RUL record."""
    readings_df = load_table(spark, data_dir, "varied_test")
    labelled_df = labels.label_rul_censored(
        readings_df, load_table(spark, data_dir, "unit_truth")
    )
    return deduplicate_readings(labelled_df).select(
        "unit_nr", "cycle", "life", "rul", "label"
    )


LABEL_RUL_CENSORED_SQL = f"""
    SELECT unit_nr, cycle, max(cycle) OVER (PARTITION BY unit_nr) + rul_last AS life,
        life - cycle AS rul, {sql.LABEL} AS label
    FROM {sql.distinct("varied_test")} JOIN unit_truth USING (unit_nr)
"""
