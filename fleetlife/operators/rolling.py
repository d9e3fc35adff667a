"""Trailing window aggregates over each unit's readings.

Window size is measured in readings rather than cycles, so a window can span gaps of any length.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlife.operators.frames import union_all
from fleetlife.operators.joins import CYCLES_PER_BLOCK, cycle_block_id, lane
from fleetlife.operators.ranks import add_row_numbers
from fleetlife.schema import (
    derived_name,
    get_reading_keys,
    require_columns,
    get_unit_keys,
)
from fleetlife.stages import Stage
from fleetlife.storage import materialize

DEFAULT_WINDOW_SIZE = 5

# Block widths, in cycles, used to compute windows before falling back to the unit's full history.
BLOCK_WIDTHS = (CYCLES_PER_BLOCK, 2**28)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one row per unit and cycle, using the same partitioning as labels and trailing windows.

    It adds no shuffle when run between those two steps. Running it after labelling is safe because
    duplicates cannot change a label.
    """
    partitioned = readings.repartition(*get_unit_keys(readings), lane())
    previous_cycle = F.lag("cycle").over(
        _build_block_window(readings, CYCLES_PER_BLOCK)
    )
    flagged = partitioned.withColumn(
        "_is_copy", previous_cycle.eqNullSafe(F.col("cycle"))
    )
    return flagged.filter(~F.col("_is_copy")).drop("_is_copy")


def add_rolling_aggregates(
    readings: DataFrame, aggregates: Mapping[str, Column], window: int
) -> DataFrame:
    """Add each of ``aggregates`` over a reading and its unit's ``window - 1`` previous readings.

    No task sorts a unit's full history. Windows are first computed within blocks of cycles, which
    resolves all but the first few readings of each block. Those are recomputed, with each block's
    last few readings as context, in wider blocks and finally across the whole unit. Each pass
    therefore processes hundreds of times fewer rows than the previous one.
    """
    if window < 1:
        raise ValueError(f"a window holds at least one reading, not {window}")
    unit_keys = get_unit_keys(readings)
    lookback = window - 1
    is_unresolved = F.col("_open")
    is_full = F.col("_full")
    pending = readings.withColumn("_open", F.lit(True))
    resolved = []
    for width in BLOCK_WIDTHS:
        block_window = _build_block_window(readings, width)
        flags = {
            "_full": F.lag("cycle", lookback).over(block_window).isNotNull(),
            "_near_end": F.lead("cycle", lookback).over(block_window).isNull(),
        }
        computed = pending.withColumns(
            flags | _build_window_exprs(aggregates, block_window, lookback)
        )
        resolved.append(computed.filter(is_unresolved & is_full).drop(*flags))
        boundary_rows = pending.withColumns(flags).filter(~is_full | F.col("_near_end"))
        pending = boundary_rows.withColumn("_open", is_unresolved & ~is_full).drop(
            *flags
        )
    unit_window = Window.partitionBy(*unit_keys).orderBy("cycle")
    resolved.append(
        pending.withColumns(
            _build_window_exprs(aggregates, unit_window, lookback)
        ).filter(is_unresolved)
    )
    return union_all(resolved).drop("_open")


def _build_block_window(readings: DataFrame, width: int) -> WindowSpec:
    bucket_keys = [lane()] if width == CYCLES_PER_BLOCK else []
    return Window.partitionBy(
        *get_unit_keys(readings), *bucket_keys, cycle_block_id(width)
    ).orderBy("cycle")


def _build_window_exprs(
    aggregates: Mapping[str, Column], window_spec: WindowSpec, lookback: int
) -> dict[str, Column]:
    frame = window_spec.rowsBetween(-lookback, 0)
    return {name: aggregate.over(frame) for name, aggregate in aggregates.items()}


def _build_mean_exprs(columns: Sequence[str]) -> dict[str, Column]:
    return {derived_name("roll", column): F.avg(column) for column in columns}


def rolling_mean(
    readings: DataFrame,
    columns: Sequence[str],
    window: int = DEFAULT_WINDOW_SIZE,
    min_periods: int = 1,
) -> DataFrame:
    """Add each column's trailing mean, skipping nulls: ``sns_4`` gives ``roll_4``.

    The mean is null where a window has fewer than ``min_periods`` non-null values.
    """
    require_columns(readings, columns)
    means = _build_mean_exprs(columns)
    if min_periods <= 1:
        return add_rolling_aggregates(readings, means, window)
    counts = {
        f"_n_{name}": F.count(column)
        for name, column in zip(means, columns, strict=True)
    }
    masked_means = {
        name: F.when(F.col(f"_n_{name}") >= min_periods, F.col(name)) for name in means
    }
    return (
        add_rolling_aggregates(readings, means | counts, window)
        .withColumns(masked_means)
        .drop(*counts)
    )


@dataclass(eq=False)
class RollingMean(Stage, Transformer):
    """Applies ``rolling_mean`` as a pipeline stage.

    If ``among`` names a boolean column, only readings where it is true are included in the windows.
    The other readings are kept with null means.
    """

    columns: Sequence[str]
    window: int = DEFAULT_WINDOW_SIZE
    min_periods: int = 1
    among: str | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.among is None:
            return rolling_mean(dataset, self.columns, self.window, self.min_periods)
        is_included = F.col(self.among).eqNullSafe(True)
        smoothed = replace(self, among=None).transform(dataset.filter(is_included))
        return smoothed.unionByName(
            dataset.filter(~is_included), allowMissingColumns=True
        )


def filter_affected_blocks(
    readings: DataFrame, changed: DataFrame, window: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Return the rows of ``readings`` in blocks that can share a window with a ``changed`` reading.

    Every non-empty block has at least one reading, so ``window - 1`` such blocks on either side are
    sufficient. There may be multiple rows per reading.
    """
    unit_keys = get_unit_keys(readings)
    lookback = window - 1
    block_keys = [*unit_keys, "_block"]
    all_rows, changed_rows = (
        df.withColumn("_block", cycle_block_id()) for df in (readings, changed)
    )
    blocks = add_row_numbers(
        all_rows.select(*block_keys).distinct(), "_place", ["_block"], by=unit_keys
    )
    neighbor_pos = F.explode(
        F.sequence(F.col("_place") - lookback, F.col("_place") + lookback)
    )
    neighbors = blocks.join(changed_rows, block_keys, "semi").select(
        *unit_keys, neighbor_pos.alias("_place")
    )
    affected_blocks = blocks.join(neighbors, [*unit_keys, "_place"], "semi")
    return all_rows.join(affected_blocks, block_keys, "semi").select(*readings.columns)


def add_rolling_means_with_count(
    readings: DataFrame, columns: Sequence[str], window: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Add the ``rolling_mean`` columns and ``n_window``, the number of readings in each window."""
    return add_rolling_aggregates(
        readings, {"n_window": F.count("*"), **_build_mean_exprs(columns)}, window
    )


def recompute_affected_means(
    readings: DataFrame,
    changed: DataFrame,
    columns: Sequence[str],
    window: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Return rolling means and counts for readings whose window contains a ``changed`` reading."""
    keys = get_reading_keys(readings)
    changed_keys = changed.select(*keys).distinct().withColumn("_changed", F.lit(True))
    flagged = materialize(readings.join(changed_keys, keys, "left"))
    aggregates = {
        "n_window": F.count("*"),
        **_build_mean_exprs(columns),
        "_revised": F.max("_changed"),
    }
    return (
        add_rolling_aggregates(flagged, aggregates, window)
        .filter("_revised")
        .drop("_changed", "_revised")
    )
