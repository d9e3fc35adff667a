"""Exact feature bin edges, computed without shuffling every value.

A small sample provides split points that divide each feature into narrow ranges. The first pass
counts the rows per range to find the ranges that contain a bin boundary. The second pass counts
individual values in those ranges only. The split points affect shuffle size but not the edges.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sample about MIN_MARKS split points per feature, or one per ROWS_PER_MARK rows if that is more.
MIN_MARKS = 4_096
ROWS_PER_MARK = 10_000

# A series is one feature with one fold excluded. ``before`` counts its rows below a value range.
COUNTS_SCHEMA = "series BIGINT, total BIGINT, n_listed BIGINT, before BIGINT, value DOUBLE, n BIGINT"


def compute_exact_edges(
    rows: DataFrame,
    n_rows: int,
    features: Sequence[str],
    n_bins: int,
    folds: Sequence[int | None],
) -> list[np.ndarray | None]:
    """Return per-feature upper bin edges for each held-out fold, or None where no rows remain."""
    columns = [
        F.col(name).cast("double").alias(f"x_{i}") for i, name in enumerate(features)
    ]
    table = rows.select(
        *columns, *(["fold"] if any(f is not None for f in folds) else [])
    )
    counts = count_boundary_values(table, n_rows, len(features), n_bins, folds)
    boundaries = _select_boundary_values(counts, n_bins).toArrow().sort_by("value")
    series, n_listed, values, fills_bin = (
        column.to_numpy() for column in boundaries.columns
    )
    edges = np.full((len(folds) * len(features), n_bins), np.inf)
    for series_id, series_edges in enumerate(edges):
        indices = np.flatnonzero(series == series_id)
        is_bin_end = (fills_bin[indices] | (len(indices) < n_listed[indices]))[:-1]
        midpoints = (values[indices[:-1]] / 2 + values[indices[1:]] / 2)[is_bin_end]
        series_edges[: len(midpoints)] = midpoints
    by_fold = enumerate(np.split(edges, len(folds)))
    return [
        fold_edges if i * len(features) in series else None for i, fold_edges in by_fold
    ]


def count_boundary_values(
    table: DataFrame,
    n_rows: int,
    n_features: int,
    n_bins: int,
    folds: Sequence[int | None],
) -> DataFrame:
    """Return per-partition counts of each value near a bin boundary and each range in between.

    A range is keyed by its minimum value. If a series has so few split points that each value may
    get its own bin, all its values are counted and ``n_listed`` is ``n_bins + 1`` instead of 1.
    """
    iter_series = partial(_iter_series, n_features=n_features, folds=folds)
    fraction = min(1.0, max(MIN_MARKS / n_rows, 1 / ROWS_PER_MARK))
    splits = list(map(np.unique, iter_series(table.sample(fraction, seed=0).toArrow())))

    def iter_sorted_series(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        if buffered := list(batches):
            yield from enumerate(
                map(np.sort, iter_series(pa.Table.from_batches(buffered)))
            )

    def count_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series_id, values in iter_sorted_series(batches):
            up_to = np.append(
                np.searchsorted(values, splits[series_id], "right"), len(values)
            )
            yield pa.record_batch({"series": [series_id], "up_to": [up_to.tobytes()]})

    def sum_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = (
            np.frombuffer(row.as_py(), np.intp)
            for batch in batches
            for row in batch["up_to"]
        )
        yield pa.record_batch(
            {"series": [key[0].as_py()], "up_to": [sum(counts).tobytes()]}
        )

    schema = "series BIGINT, up_to BINARY"
    totals = (
        table.mapInArrow(count_ranges, schema)
        .groupBy("series")
        .applyInArrow(sum_counts, schema)
    )
    merged_ranges = {
        series_id: _merge_ranges(
            splits[series_id], np.frombuffer(up_to, np.intp), n_bins
        )
        for series_id, up_to in totals.collect()
    }

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series_id, values in iter_sorted_series(batches):
            constants, bounds, rows_before, count_by_value = merged_ranges[series_id]
            ends = np.searchsorted(values, bounds, "right")
            sizes = np.diff(ends, prepend=0, append=len(values))
            is_start = np.repeat(count_by_value, sizes)
            is_start[1:] &= values[1:] != values[:-1]
            is_start[np.append(0, ends)[sizes > 0]] = True
            starts = np.flatnonzero(is_start)
            counts = {
                "before": rows_before[np.searchsorted(ends, starts, "right")],
                "value": values[starts],
                "n": np.diff(starts, append=len(values)),
            }
            scalars = {"series": series_id, **constants}.items()
            yield pa.record_batch(
                {name: np.full(len(starts), c) for name, c in scalars} | counts
            )

    return table.mapInArrow(count_values, COUNTS_SCHEMA)


def _iter_series(
    table: pa.Table, n_features: int, folds: Sequence[int | None]
) -> Iterator[np.ndarray]:
    for fold in folds:
        train_mask = None if fold is None else pc.not_equal(table["fold"], fold)
        for column in table.columns[:n_features]:
            yield (
                column if train_mask is None else column.filter(train_mask)
            ).to_numpy()


def _merge_ranges(splits: np.ndarray, up_to: np.ndarray, n_bins: int) -> tuple:
    """Merge adjacent ranges that contain no bin boundary.

    Returns the constant columns for the series, the bounds between merged ranges, the row count
    before each range, and a mask of the ranges whose values are counted individually.
    """
    total = up_to[-1]
    before = np.append(0, up_to[:-1])
    is_low_cardinality = len(splits) <= n_bins
    count_by_value = is_low_cardinality | (
        up_to * n_bins // total > before * n_bins // total
    )
    split_indices = np.flatnonzero(count_by_value[:-1] | count_by_value[1:])
    starts = np.append(0, split_indices + 1)
    constants = {"total": total, "n_listed": n_bins + 1 if is_low_cardinality else 1}
    return constants, splits[split_indices], before[starts], count_by_value[starts]


def _select_boundary_values(counts: DataFrame, n_bins: int) -> DataFrame:
    """Select each bin's last value, its successor, and the first ``n_listed`` values per range."""
    window = Window.partitionBy("series", "before").orderBy("value")
    fills_bin = F.expr(f"up_to * {n_bins} DIV total > (up_to - n) * {n_bins} DIV total")
    is_first_n = F.row_number().over(window) <= F.col("n_listed")
    return (
        counts.groupBy(*counts.drop("n").columns)
        .agg(F.sum("n").alias("n"))
        .withColumn("up_to", F.col("before") + F.sum("n").over(window))
        .withColumn("fills_bin", fills_bin)
        .withColumn(
            "is_kept", is_first_n | F.col("fills_bin") | F.lag("fills_bin").over(window)
        )
        .filter("is_kept")
        .select("series", "n_listed", "value", "fills_bin")
    )
