"""Operating regimes and per-regime sensor normalization.

A regime is a combination of rounded settings. It is a numeric struct when used as a grouping or
join key, so null settings compare as equal, and is formatted as a string only for display.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product
from typing import Literal, get_args

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.aggregates import moments
from fleetlife.functions.numbers import plain_decimal, round_half_even
from fleetlife.operators.frames import (
    unpivot_summaries,
    union_splits,
    summarize_columns,
)
from fleetlife.operators.joins import lookup_join, measure_table_bytes
from fleetlife.schema import derived_name, get_unit_keys
from fleetlife.stages import Stage
from fleetlife.storage import materialize

Precision = Mapping[str, int | None]
UnseenPolicy = Literal["drop", "null", "error"]

# Decimal places each setting is rounded to when identifying regimes; None keeps full precision.
SETTING_DECIMALS: Precision = {"os_1": 0, "os_2": 1, "os_3": None}


def quantize_settings(
    df: DataFrame, decimals: Precision = SETTING_DECIMALS
) -> DataFrame:
    """Replace the settings with their rounded values."""
    return df.withColumns(_build_rounding_exprs(decimals))


def add_regime(df: DataFrame, decimals: Precision = SETTING_DECIMALS) -> DataFrame:
    """Add ``regime``, a struct of the rounded settings."""
    return df.withColumn("regime", _regime(decimals))


def format_regime_name(df: DataFrame, separator: str = "-") -> DataFrame:
    """Replace the ``regime`` struct by a name such as ``8.0-0.2-100.0`` or ``0.0-nan-92.5``."""
    parts = F.transform(
        F.array("regime.*"),
        lambda setting: F.coalesce(plain_decimal(setting), F.lit("nan")),
    )
    return df.withColumn("regime", F.array_join(parts, separator))


def add_regime_key(df: DataFrame, decimals: Precision = SETTING_DECIMALS) -> DataFrame:
    """Round the settings and add the formatted ``regime`` name."""
    return format_regime_name(
        quantize_settings(df, decimals).withColumn("regime", F.struct(*decimals))
    )


def _build_rounding_exprs(decimals: Precision) -> dict[str, Column]:
    return {
        name: round_half_even(F.col(name), places) for name, places in decimals.items()
    }


def _regime(decimals: Precision) -> Column:
    return F.struct(
        *(value.alias(name) for name, value in _build_rounding_exprs(decimals).items())
    )


def compute_regime_stats(
    readings: DataFrame, sensors: Sequence[str], decimals: Precision = SETTING_DECIMALS
) -> DataFrame:
    """Return one row per regime, with a struct of count, mean and sample stddev for each sensor."""
    summary_fn = partial(moments, sample=True)
    return summarize_columns(
        add_regime(readings, decimals), sensors, summary_fn, by=["regime"]
    )


def list_regime_stats(stats: DataFrame) -> DataFrame:
    """Unpivot ``compute_regime_stats`` output for display: one row per regime name and sensor."""
    sensors = [name for name in stats.columns if name != "regime"]
    return unpivot_summaries(format_regime_name(stats), sensors, "sensor")


def compute_regime_coverage(
    train: DataFrame, test: DataFrame, decimals: Precision = SETTING_DECIMALS
) -> DataFrame:
    """Count readings and units per regime and split; ``unseen`` flags regimes absent from train."""
    readings = add_regime(union_splits(train, test), decimals)
    per_unit = readings.groupBy("regime", *get_unit_keys(readings)).count()
    counts = []
    for split in ("train", "test"):
        in_split = F.col("split") == split
        counts.append(
            F.sum(F.when(in_split, F.col("count")).otherwise(0)).alias(
                f"{split}_readings"
            )
        )
        counts.append(F.count_if(in_split).alias(f"{split}_units"))
    coverage = per_unit.groupBy("regime").agg(*counts)
    return format_regime_name(coverage).withColumn(
        "unseen", F.col("train_readings") == 0
    )


@dataclass(eq=False)
class RegimeNormalizer(Stage, Estimator):
    """Learns each sensor's mean and sample standard deviation per regime from training readings."""

    sensors: Sequence[str]
    unseen: UnseenPolicy = "drop"
    decimals: Precision = field(default_factory=lambda: dict(SETTING_DECIMALS))

    def _fit(self, dataset: DataFrame) -> "RegimeNormalizerModel":
        stats = materialize(compute_regime_stats(dataset, self.sensors, self.decimals))
        params = self.sensors, self.unseen, self.decimals
        return RegimeNormalizerModel(
            stats, *params, stats_bytes=measure_table_bytes(stats)
        )


@dataclass(eq=False)
class RegimeNormalizerModel(Stage, Model):
    """Adds each sensor's z-score within its regime (``sns_4`` gives ``z_4``). Supports streaming.

    A z-score is null if the sensor did not vary in training. ``unseen`` controls the handling of
    readings in regimes absent from training: ``"drop"`` them, raise an ``"error"``, or keep them
    with ``"null"`` scores and an additional ``regime_seen`` column. ``stats_bytes`` is recorded at
    fit time, so that the statistics table need not be measured on each transform.
    """

    stats: DataFrame
    sensors: Sequence[str]
    unseen: UnseenPolicy
    decimals: Precision
    stats_bytes: int | None = None

    def attach_stats(self, readings: DataFrame) -> DataFrame:
        """Add each sensor's training statistics, such as ``sns_4_mean`` and ``sns_4_std``."""
        if self.unseen not in get_args(UnseenPolicy):
            raise ValueError(
                f"unseen must be one of {get_args(UnseenPolicy)}, not {self.unseen!r}"
            )
        stat_exprs = (
            f"{source} AS `{name}`" for name, source in self._stat_columns().items()
        )
        lookup = self.stats.selectExpr(
            "regime AS _regime", "true AS regime_seen", *stat_exprs
        )
        keyed = readings.withColumn("_regime", _regime(self.decimals))
        how = "inner" if self.unseen == "drop" else "left"
        joined = lookup_join(keyed, lookup, ["_regime"], how, self.stats_bytes)
        is_seen = F.col("regime_seen").isNotNull()
        if self.unseen == "null":
            return joined.withColumn("regime_seen", is_seen).drop("_regime")
        if self.unseen == "error":
            error_message = F.concat(
                F.lit("unseen regime "), F.col("_regime").cast("string")
            )
            joined = joined.filter(F.assert_true(is_seen, error_message).isNull())
        return joined.drop("_regime", "regime_seen")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        z_scores = {
            derived_name("z", s): F.try_divide(
                F.col(s) - F.col(f"{s}_mean"), f"{s}_std"
            )
            for s in self.sensors
        }
        return (
            self.attach_stats(dataset).withColumns(z_scores).drop(*self._stat_columns())
        )

    def _stat_columns(self) -> dict[str, str]:
        sensor_stats = product(self.sensors, ("mean", "std"))
        return {
            f"{sensor}_{stat}": f"`{sensor}`.{stat}_value"
            for sensor, stat in sensor_stats
        }


def regime_zscore(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Standardize ``sensors`` within each regime, using statistics fitted on ``readings``."""
    return RegimeNormalizer(sensors).fit(readings).transform(readings)
