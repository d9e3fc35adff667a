"""Exact running totals, row numbers and ranks over groups of any size."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.operators.frames import all_not_null
from fleetlife.operators.joins import lookup_join, apply_by_group_size
from fleetlife.schema import derived_name
from fleetlife.storage import materialize

# Groups of up to this many rows are ranked with a regular window function.
MAX_WINDOW_ROWS = 50_000


def add_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of each of ``totals`` within a group, including the current row.

    A regular window would sort a whole group in one task. Instead, rows are range-partitioned, each
    partition is summed independently, and the group's totals from preceding partitions are added as
    offsets. Range boundaries are sampled, so the partitioned rows are checkpointed before reuse.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumns(
            {"_range": F.spark_partition_id(), "_group": F.struct(F.lit(0), *by)}
        )
    )
    preceding = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    amounts = {name: F.zeroifnull(value) for name, value in totals.items()}
    # Only one group can span each partition boundary, so there is at most one row per partition.
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(
            *(
                F.sum(F.sum(amount)).over(preceding).alias(name)
                for name, amount in amounts.items()
            )
        )
        .filter(all_not_null(totals))
    )
    running = (
        Window.partitionBy("_range", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = (
        (F.sum(a).over(running) + F.zeroifnull(name)).alias(name)
        for name, a in amounts.items()
    )
    joined = partitioned.join(F.broadcast(offsets), ["_group", "_range"], "left")
    return joined.select(*df.columns, *sums)


def add_row_numbers(
    df: DataFrame, name: str, order: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a BIGINT column that numbers each group's rows from 1."""
    return add_running_totals(df, {name: F.lit(1)}, order, by)


def mean_rank(cumulative_count: Column, tie_count: Column) -> Column:
    """Return the average rank of ``tie_count`` tied values, given their inclusive running count."""
    return cumulative_count - (tie_count - 1) / 2


def add_average_ranks(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), prefix: str = "rank"
) -> DataFrame:
    """Add each column's rank within ``by``. Ties get their average rank; nulls are not ranked."""
    names = {column: derived_name(prefix, column) for column in columns}
    rank_from_counts = partial(_rank_from_counts, names=names, by=by)
    if not by:
        return rank_from_counts(df)
    rank_with_windows = partial(_rank_with_windows, names=names, by=by)
    return apply_by_group_size(
        df, by, MAX_WINDOW_ROWS, small=rank_with_windows, large=rank_from_counts
    )


def _rank_with_windows(
    df: DataFrame, names: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    def average_rank(value: Column) -> Column:
        window_spec = Window.partitionBy(*by).orderBy(value.asc_nulls_last())
        min_rank = F.rank().over(window_spec)
        max_rank = F.count(value).over(window_spec)
        return F.when(value.isNotNull(), (min_rank + max_rank) / 2)

    return df.withColumns(
        {name: average_rank(F.col(column)) for column, name in names.items()}
    )


def _rank_from_counts(
    df: DataFrame, names: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Rank from value counts. Ties are aggregated before sorting, so skewed values add no cost."""
    group_keys = [*by, "column_nr"]
    counts = (
        df.select(*by, F.posexplode(F.array(*names)).alias("column_nr", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy(*group_keys, "value")
        .count()
    )
    totals = add_running_totals(
        counts, {"at_most": F.col("count")}, order=["value"], by=group_keys
    )
    rank = mean_rank(F.col("at_most"), F.col("count"))
    ranks = materialize(totals.select(*group_keys, "value", rank.alias("rank")))
    ranked = df
    for column_nr, (column, name) in enumerate(names.items()):
        column_ranks = ranks.filter(F.col("column_nr") == column_nr).select(
            *by, F.col("value").alias(column), F.col("rank").alias(name)
        )
        ranked = lookup_join(ranked, column_ranks, [*by, column], "left")
    return ranked.select(*df.columns, *names.values())
