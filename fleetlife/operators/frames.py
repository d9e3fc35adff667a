"""DataFrame helpers for filtering, projecting, reshaping and combining reading tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.schema import get_reading_keys, require_columns, get_unit_keys


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted values, embedded in the query plan."""
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test rows, adding ``split`` to distinguish units with the same number."""
    return union_all(
        df.select(F.lit(split).alias("split"), "*")
        for split, df in (("train", train), ("test", test))
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of the given split."""
    return df.filter(F.col("split") == split)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order_by`` values for each key.

    This uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_winner")).select(*keys, "_winner.*")


def select_features(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` (all columns by default) except ``drop``. Unknown columns raise an error."""
    keep = df.columns if keep is None else keep
    require_columns(df, [*keep, *drop])
    return df.select(*(name for name in keep if name not in drop))


def arrange_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    suffix: str = "",
    order: Sequence[str] = (),
) -> DataFrame:
    """Rename columns, add ``suffix`` to non-key columns, then move ``order`` to the front."""
    rename = dict(rename or {})
    require_columns(df, rename)
    renamed = df.withColumnsRenamed(rename)
    keys = get_reading_keys(renamed)
    suffixed = renamed.toDF(
        *(name if name in keys else name + suffix for name in renamed.columns)
    )
    require_columns(suffixed, order)
    return suffixed.select(
        *order, *(name for name in suffixed.columns if name not in order)
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unknown columns raise an error."""
    require_columns(df, columns)
    # Avoid dropna: its single predicate over many aliased columns makes planning exponentially slow.
    return df.filter(all_not_null(columns))


def training_frame(
    df: DataFrame, features: Sequence[str], label: str = "label"
) -> DataFrame:
    """Select the keys, label and a ``features`` array for readings with no null features."""
    return drop_incomplete_rows(df, features).select(
        *get_reading_keys(df), label, F.array(*features).alias("features")
    )


def align_features(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join two feature sets on the reading keys."""
    keys = get_reading_keys(left)
    duplicate_columns = sorted(set(left.columns) & set(right.columns) - set(keys))
    if duplicate_columns:
        raise ValueError(f"both feature sets have the columns {duplicate_columns}")
    return left.join(right, keys)


def filter_trajectories(
    labelled: DataFrame,
    units: Iterable[int] | None = None,
    rul_below: int | None = None,
) -> DataFrame:
    """Keep the readings of ``units`` whose remaining life is strictly below ``rul_below``."""
    if units is not None:
        labelled = labelled.filter(F.col("unit_nr").isin(list(units)))
    if rul_below is not None:
        labelled = labelled.filter(F.col("rul") < rul_below)
    return labelled


def head_rows(readings: DataFrame, n: int = 200) -> DataFrame:
    """Return the first ``n`` readings by unit and cycle, with their 0-based ``row_pos``."""
    keys = get_reading_keys(readings)
    position = F.row_number().over(Window.orderBy(*keys)).cast("bigint") - 1
    return readings.orderBy(*keys).limit(n).select(position.alias("row_pos"), "*")


def get_latest_values(
    readings: DataFrame, columns: Sequence[str], tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return each unit's ``last_cycle`` and the latest non-null value of each column.

    ``tie_break`` orders multiple versions of the same cycle. Duplicate rows do not affect the
    result, and ``readings`` may be a streaming DataFrame.
    """
    order = F.struct("cycle", *tie_break) if tie_break else F.col("cycle")
    return readings.groupBy(*get_unit_keys(readings)).agg(
        F.max("cycle").alias("last_cycle"),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), order)).alias(name)
            for name in columns
        ),
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    summary_fn: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each of ``columns`` into a struct of its ``summary_fn`` statistics, in one pass."""
    require_columns(df, columns)

    def build_summary_struct(name: str) -> Column:
        fields = (
            value.alias(field) for field, value in summary_fn(F.col(name)).items()
        )
        return F.struct(*fields).alias(name)

    return df.groupBy(*by).agg(*map(build_summary_struct, columns))


def unpivot_summaries(
    summaries: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot struct columns into rows of the column name (``name_col``) and the struct fields."""
    id_columns = [column for column in summaries.columns if column not in columns]
    unpivoted = summaries.unpivot(id_columns, list(columns), name_col, "_summary")
    return unpivoted.select(*id_columns, name_col, "_summary.*")
