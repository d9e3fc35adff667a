"""Streaming jobs that keep their state in keyed tables, as corrections can be arbitrarily late."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.regimes import RegimeNormalizerModel
from fleetlife.operators.rolling import (
    DEFAULT_WINDOW_SIZE,
    RollingMean,
    recompute_affected_means,
)
from fleetlife.plans.stores import (
    MESSAGE_ORDER,
    LineStore,
    RollingMeanStore,
    has_reading_key,
)
from fleetlife.schema import READING_KEY, STANDARD_LAYOUT, Layout, derived_names
from fleetlife.sources.keyed_table import KeyedTable
from fleetlife.storage import materialize
from fleetlife.streaming.history import FeedHistory
from fleetlife.streaming.runner import StreamingJob


def ingest_lines(
    lines: DataFrame, base_dir: str, layout: Layout = STANDARD_LAYOUT
) -> StreamingJob:
    """Parse incoming lines into a ``LineStore``. Corrections take precedence in any arrival order."""
    store = LineStore(lines.sparkSession, base_dir, layout)
    tables = store.readings, store.quarantine
    return StreamingJob(
        lines,
        base_dir,
        lambda batch_df, _: store.append(batch_df),
        store.readings.read,
        tables,
    )


def rolling_means(
    messages: DataFrame, base_dir: str, sensors: Sequence[str]
) -> StreamingJob:
    """Maintain trailing means per reading, recomputing windows affected by late or corrected data."""
    history = FeedHistory(
        messages.sparkSession, base_dir, context=DEFAULT_WINDOW_SIZE - 1
    )
    store = RollingMeanStore(messages.sparkSession, base_dir, sensors)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.store(
            recompute_affected_means(
                history.add(batch_df, batch_id), batch_df, sensors
            ),
            revision=batch_id,
        )

    def read_result() -> DataFrame:
        return store.means.read().drop("revision")

    updates_df = messages.filter(has_reading_key()).select(
        *READING_KEY, *MESSAGE_ORDER, *sensors
    )
    return StreamingJob(
        updates_df, base_dir, apply_batch, read_result, [history.readings, store.means]
    )


def track_regime_zscores(
    messages: DataFrame, base_dir: str, normalizer: RegimeNormalizerModel
) -> StreamingJob:
    """Store each message's z-scores, and quarantine messages in regimes not seen in training."""
    spark = messages.sparkSession
    normalized_table = KeyedTable(spark, f"{base_dir}/normalised", ["message_id"])
    quarantine_table = KeyedTable(spark, f"{base_dir}/quarantine", ["message_id"])
    z_cols = derived_names("z", normalizer.sensors)

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        normalized_df = replace(normalizer, unseen="null").transform(batch_df)
        is_seen = F.col("regime_seen")
        normalized_table.upsert(
            normalized_df.filter(is_seen).select("message_id", *READING_KEY, *z_cols)
        )
        quarantine_table.upsert(
            normalized_df.filter(~is_seen).select(*messages.columns)
        )

    return StreamingJob(
        messages,
        base_dir,
        apply_batch,
        normalized_table.read,
        [normalized_table, quarantine_table],
    )


def track_rul_estimates(
    messages: DataFrame,
    base_dir: str,
    normalizer: RegimeNormalizerModel,
    smoother: RollingMean,
    model: Model,
) -> StreamingJob:
    """Maintain each unit's prediction at its latest reading that has all of the model's features.

    A correction can invalidate that reading, so an estimate may also fall back to an earlier cycle
    or be removed.
    """
    spark = messages.sparkSession
    # Keep twice the window size to allow for readings in unseen regimes, which windows skip.
    history = FeedHistory(spark, base_dir, context=2 * smoother.window)
    pipeline = PipelineModel([replace(smoother, among="regime_seen"), model])
    estimates_table = KeyedTable(
        spark, f"{base_dir}/estimates", ["unit_nr"], ["revision"]
    )
    history_cols = [
        *READING_KEY,
        *MESSAGE_ORDER,
        "regime_seen",
        *derived_names("z", normalizer.sensors),
    ]

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        normalized_df = (
            replace(normalizer, unseen="null").transform(batch_df).select(*history_cols)
        )
        recent_df = materialize(history.add(normalized_df, batch_id))
        estimates_df = _compute_estimate_updates(
            recent_df, history, pipeline, smoother.window
        )
        estimates_table.upsert_unique(
            estimates_df.withColumn("revision", F.lit(batch_id).cast("bigint"))
        )

    def read_result() -> DataFrame:
        return estimates_table.read().dropna(subset=["prediction"]).drop("revision")

    updates_df = messages.filter(has_reading_key())
    return StreamingJob(
        updates_df,
        base_dir,
        apply_batch,
        read_result,
        [history.readings, estimates_table],
    )


def _compute_estimate_updates(
    recent_df: DataFrame,
    history: FeedHistory,
    pipeline: PipelineModel,
    window_size: int,
) -> DataFrame:
    """Return the updated ``cycle`` and ``prediction`` of the units in ``recent_df``.

    Nulls act as a tombstone for the previous estimate. A unit's full history is read only if its
    recent readings are not enough to determine the estimate.
    """
    is_seen = F.col("regime_seen")
    is_new = F.col("cycle") >= F.col("first_change")
    has_context = F.count_if(is_seen & ~is_new) >= window_size - 1
    has_new_estimate = F.count_if(is_new & F.col("prediction").isNotNull()) > 0
    # With at least window_size scored readings, the last one is guaranteed a complete window.
    ends_in_full_window = (F.count("prediction") >= window_size) | (
        has_context & has_new_estimate
    )
    has_no_usable_update = (has_context & ~has_new_estimate) | (
        F.count_if(is_seen & is_new) == 0
    )
    unit_status_df = materialize(
        pipeline.transform(recent_df)
        .groupBy("unit_nr")
        .agg(
            *_build_latest_prediction_exprs(),
            (F.max("is_whole") | ends_in_full_window).alias("is_certain"),
            (~F.max("is_late") & has_no_usable_update).alias("is_unchanged"),
        )
    )
    resolved_df = unit_status_df.filter("is_certain").select(
        "unit_nr", "cycle", "prediction"
    )
    unresolved_df = unit_status_df.filter("NOT (is_certain OR is_unchanged)").select(
        "unit_nr"
    )
    if unresolved_df.isEmpty():
        return resolved_df
    rescored_df = pipeline.transform(materialize(history.of_units(unresolved_df)))
    return resolved_df.unionByName(
        rescored_df.groupBy("unit_nr").agg(*_build_latest_prediction_exprs())
    )


def _build_latest_prediction_exprs() -> tuple[Column, Column]:
    scored_cycle = F.when(F.col("prediction").isNotNull(), F.col("cycle"))
    return F.max(scored_cycle).alias("cycle"), F.max_by(
        "prediction", scored_cycle
    ).alias("prediction")
