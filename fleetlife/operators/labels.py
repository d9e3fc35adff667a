"""Remaining useful life (RUL) labels: the number of cycles a unit has left at each reading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.operators.joins import join_on_unit_bucket, get_unit_buckets
from fleetlife.schema import get_unit_keys

# Degradation is only observable near the end of life, so the training label is capped at this RUL.
RUL_CAP = 125


def compute_unit_lifetime(readings: DataFrame) -> DataFrame:
    """Return each run-to-failure unit's max cycle as ``life``. Duplicate rows have no effect."""
    return readings.groupBy(*get_unit_keys(readings)).agg(F.max("cycle").alias("life"))


def add_lifetime(readings: DataFrame) -> DataFrame:
    """Add ``life``, the unit's max cycle, to every reading."""
    return join_on_unit_bucket(readings, _get_max_cycle_by_bucket(readings))


def add_lifetime_from_truth(
    readings: DataFrame, truth: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``life`` to censored readings: the unit's max cycle plus its ``rul_last``.

    Units missing from ``truth`` are dropped, or kept with a null life if ``how`` is ``"left"``.
    """
    unit_keys = get_unit_keys(readings)
    buckets = _get_max_cycle_by_bucket(readings).join(truth, get_unit_keys(truth))
    life = (F.col("life") + F.col("rul_last")).alias("life")
    return join_on_unit_bucket(readings, buckets.select(*unit_keys, "lane", life), how)


def label_rul(readings: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Add ``life``, ``rul`` and the capped ``label`` to run-to-failure readings."""
    return _add_rul_label(add_lifetime(readings), cap)


def label_rul_censored(
    readings: DataFrame, truth: DataFrame, how: str = "inner", cap: int = RUL_CAP
) -> DataFrame:
    """Add ``life``, ``rul`` and the capped ``label`` to readings censored before failure."""
    return _add_rul_label(add_lifetime_from_truth(readings, truth, how), cap)


def label_splits(
    readings: DataFrame, truth: DataFrame, cap: int = RUL_CAP
) -> DataFrame:
    """Label run-to-failure ``train`` units and censored ``test`` units together.

    Test readings without ground truth are kept with null labels.
    """
    unit_keys = get_unit_keys(readings)
    buckets = _get_max_cycle_by_bucket(readings).join(
        truth, get_unit_keys(truth), "left"
    )
    final_rul = F.when(F.col("split") == "train", 0).otherwise(F.col("rul_last"))
    life = (F.col("life") + final_rul).alias("life")
    return _add_rul_label(
        join_on_unit_bucket(readings, buckets.select(*unit_keys, "lane", life)), cap
    )


def clip_rul(df: DataFrame, upper: int = RUL_CAP) -> DataFrame:
    """Add ``label``: ``rul`` capped at ``upper``. Unlike ``least``, this preserves nulls."""
    return df.withColumn(
        "label", F.when(F.col("rul") > upper, upper).otherwise(F.col("rul"))
    )


def rul_percent(df: DataFrame) -> DataFrame:
    """Add ``rul_percent``, the uncapped percentage of life remaining; null if ``life`` is 0."""
    return df.withColumn("rul_percent", 100 * F.try_divide("rul", "life"))


def _get_max_cycle_by_bucket(readings: DataFrame) -> DataFrame:
    """Return the unit's max cycle for each bucket. The window runs over buckets, not readings."""
    unit_keys = get_unit_keys(readings)
    life = F.max("last_cycle").over(Window.partitionBy(*unit_keys))
    return get_unit_buckets(readings).select(*unit_keys, "lane", life.alias("life"))


def _add_rul_label(df: DataFrame, cap: int) -> DataFrame:
    return clip_rul(df.withColumn("rul", F.col("life") - F.col("cycle")), cap)
