"""Streaming aggregation jobs that keep their state in Spark's state store.

Two of them must count each message once however late a duplicate arrives, so they retain every
``message_id``. ``StreamingJob`` keeps that state in RocksDB, where it is not limited by the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.frames import get_latest_values
from fleetlife.operators.regimes import (
    SETTING_DECIMALS,
    RegimeNormalizerModel,
    list_regime_stats,
    compute_regime_stats,
    add_regime,
)
from fleetlife.plans.stores import MESSAGE_ORDER, has_reading_key
from fleetlife.schema import derived_name
from fleetlife.sources.keyed_table import KeyedTable
from fleetlife.streaming.runner import StreamingJob


def track_latest_values(
    messages: DataFrame, base_dir: str, measures: Sequence[str]
) -> StreamingJob:
    """Maintain one row per unit with the latest non-null value of each of ``measures``."""
    latest_df = get_latest_values(
        messages.filter(has_reading_key()), measures, tie_break=MESSAGE_ORDER
    )
    return _build_upsert_job(latest_df, base_dir, key="unit_nr")


def track_regime_stats(
    messages: DataFrame, base_dir: str, sensors: Sequence[str]
) -> StreamingJob:
    """Maintain the count, mean and sample standard deviation of each sensor per regime."""
    stats_df = compute_regime_stats(
        _deduplicate_messages(messages, [*SETTING_DECIMALS, *sensors]), sensors
    )
    return _build_upsert_job(
        stats_df, base_dir, key="regime", present=list_regime_stats
    )


def track_daily_drift(
    messages: DataFrame, base_dir: str, normalizer: RegimeNormalizerModel
) -> StreamingJob:
    """Maintain the unseen-regime message count and each sensor's mean z-score per recording date.

    Within a regime, the mean of the z-scores is the z-score of the mean. The stream therefore only
    stores raw means per day and regime, and no message is joined to the training statistics.
    """
    sensors = normalizer.sensors
    required_cols = ["recorded_at", *normalizer.decimals, *sensors]
    deduped_df = _deduplicate_messages(
        messages.dropna(subset=["recorded_at"]), required_cols
    )
    group_key = F.struct(F.to_date("recorded_at").alias("recorded_on"), "regime")
    means = (
        add_regime(deduped_df, normalizer.decimals)
        .groupBy(group_key.alias("key"))
        .agg(
            F.count("*").alias("n_messages"),
            *(F.count(sensor).alias(f"n_{sensor}") for sensor in sensors),
            *(F.avg(sensor).alias(sensor) for sensor in sensors),
        )
    )
    return _build_upsert_job(
        means, base_dir, "key", partial(_aggregate_daily_drift, normalizer=normalizer)
    )


def _aggregate_daily_drift(
    means: DataFrame, normalizer: RegimeNormalizerModel
) -> DataFrame:
    def weighted_mean_zscore(sensor: str) -> Column:
        z_col = derived_name("z", sensor)
        weight = F.when(F.col(z_col).isNotNull(), F.col(f"n_{sensor}"))
        return (F.sum(weight * F.col(z_col)) / F.sum(weight)).alias(f"mean_{z_col}")

    unseen_count = F.when(F.col("regime_seen"), 0).otherwise(F.col("n_messages"))
    return (
        replace(normalizer, unseen="null")
        .transform(means.select("*", "key.recorded_on", "key.regime.*"))
        .groupBy("recorded_on")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum(unseen_count).alias("unseen_messages"),
            *map(weighted_mean_zscore, normalizer.sensors),
        )
    )


def _deduplicate_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``message_id`` and ``columns``, deduplicated by ``message_id``.

    Streaming deduplication shuffles all duplicates of a message to one task, so each Arrow batch
    is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["message_id"], return_index=True)
            yield batch.take(first_indices)

    projected_df = messages.select("message_id", *columns)
    return projected_df.mapInArrow(
        deduplicate_batches, projected_df.schema
    ).dropDuplicates(["message_id"])


def _build_upsert_job(
    aggregated_df: DataFrame,
    base_dir: str,
    key: str,
    present: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingJob:
    """Build a job that upserts the groups each batch updates; later batches take precedence."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{base_dir}/current", [key], ["revision"]
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert_unique(
            batch_df.withColumn("revision", F.lit(batch_id).cast("bigint"))
        )

    def read_result() -> DataFrame:
        return present(table.read().drop("revision"))

    return StreamingJob(aggregated_df, base_dir, apply_batch, read_result, [table])
