"""Helpers for running Python UDFs over a column in size-bounded batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 2**20
BATCH_ROWS = 2**12

BatchFunction = Callable[[pa.Array], pa.Array]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by the empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of UTF-8 ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_list_array(rows: list[np.ndarray], dtype: type[np.generic]) -> pa.ListArray:
    """Convert ``rows`` to an Arrow list array with one list per row."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(rows).astype(dtype, copy=False)
    )


def batch_by_size[Item](
    items: Iterable[Item],
    size: Callable[[Item], int],
    max_size: int,
    max_items: int = BATCH_ROWS,
) -> Iterator[list[Item]]:
    """Batch consecutive items up to a total of ``max_size``. Oversized items get their own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size(item)
        if batch and (batch_size + item_size > max_size or len(batch) == max_items):
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def split_into_chunks[T: (str, bytes)](
    text: T, boundary: "regex.Pattern", chunk_size: int
) -> Iterator[T]:
    """Split ``text`` at the first ``boundary`` match after every ``chunk_size`` characters.

    The matched delimiter is excluded from the chunks. A span without a boundary is never split.
    """
    start = 0
    while len(text) - start > chunk_size and (
        match := boundary.search(text, start + chunk_size)
    ):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def make_batched_udf(
    make_batch_fn: Callable[[], BatchFunction],
    return_type: str,
    max_rows: int = BATCH_ROWS,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes about ``BATCH_BYTES`` text bytes or list elements at a time.

    ``make_batch_fn`` runs once per non-empty task and returns the function to apply to each batch.
    """

    def apply(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for chunk in chunks:
            batch_fn = batch_fn or make_batch_fn()
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(chunk.type)
                else pc.binary_length
            )
            sizes = length_fn(chunk).fill_null(0).to_numpy().tolist()
            for batch in batch_by_size(
                enumerate(sizes), itemgetter(1), BATCH_BYTES, max_rows
            ):
                yield batch_fn(chunk.slice(batch[0][0], len(batch)))

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from inlining it
    # into a filter on its result, which would evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def apply_preserving_columns(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame], input_cols: Sequence[str]
) -> DataFrame:
    """Apply ``operator`` to ``input_cols`` and return exactly the columns of ``df``.

    The other columns pass through under temporary names so the operator cannot overwrite them.
    """
    suffix = uuid.uuid4().hex
    aliases = [
        name if name in input_cols else f"c{i}_{suffix}"
        for i, name in enumerate(df.columns)
    ]
    return operator(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)
