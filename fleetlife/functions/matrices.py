"""Handing batches of feature rows to NumPy through Arrow."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double_array(columns: Sequence[str]) -> Column:
    """``columns`` as one array of doubles."""
    return F.array(*columns).cast("array<double>")


def to_matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    """A batch of ``row_array`` values as a matrix, with NaN for null."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """One array for each row of ``matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def take_unchecked(values: np.ndarray, places: np.ndarray, axis: int = 0) -> np.ndarray:
    """``values`` at ``places`` that are known to exist. Checking them would double the time."""
    return values.take(places, axis, mode="wrap")


def map_matrix(
    transform: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> Column:
    """Apply a matrix-to-matrix function to batches of rows; each row gets an array of doubles."""
    width = len(columns)

    @F.arrow_udf("array<double>")
    def transform_batch(rows: pa.Array) -> pa.Array:
        return from_matrix(transform(to_matrix(rows, width)))

    return transform_batch(to_double_array(columns))
