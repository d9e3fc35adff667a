"""Block-wise aggregation of training data for algorithms that MLlib does not provide.

Each task reduces its rows to partial aggregates whose size depends only on the model, and Spark
merges them with ``treeAggregate``. Rows are stored as an RDD of NumPy blocks because an iterative
fit reads them hundreds of times, and a cached DataFrame would be converted to Arrow on every pass.
"""

import gc
import math
from collections.abc import Callable, Iterator, Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetlife.functions.matrices import to_double_array, to_matrix
from fleetlife.models.base import NO_TRAINING_ROWS_MESSAGE, HeldOutFolds

# Approximate maximum number of partial aggregates merged in one tree aggregation step.
FAN_IN = 32

# Threshold for gc.freeze(). Importing NumPy, pandas and Arrow creates several times more objects.
MAX_FROZEN_OBJECTS = 20_000

# Approximate maximum number of rows per task, counting each row once per model.
MAX_CACHED_ROWS = 10_000_000

Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def to_blocks(
    rows: DataFrame,
    features: Sequence[str],
    held_out: HeldOutFolds,
    block_size: int = 10_000,
) -> RDD[Block]:
    """Convert ``rows`` to (features, labels, folds) blocks of at most ``block_size`` rows."""
    if all(fold is None for fold in held_out):
        rows = rows.withColumn("fold", F.lit(0))
    columns = [*features, "label", "fold"]
    n_cols = len(columns)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch[0], n_cols)
            for start in range(0, len(matrix), block_size):
                yield pa.record_batch(
                    {"block": [matrix[start : start + block_size].tobytes()]}
                )

    def deserialize_block(row: Row) -> Block:
        matrix = np.frombuffer(row.block).reshape(-1, n_cols)
        return matrix[:, :-2], matrix[:, -2], matrix[:, -1].astype(np.int16)

    blocks_df = rows.select(to_double_array(columns).alias("row")).mapInArrow(
        serialize_blocks, "block BINARY"
    )
    return blocks_df.rdd.map(deserialize_block)


def coalesce_blocks[Item](blocks: RDD[Item], n_rows: int) -> RDD[Item]:
    """Coalesce ``blocks`` to one partition per core, or several if ``n_rows`` requires it.

    Task launch overhead is paid on every pass and costs as much as a short pass over a million rows.
    """
    cores = blocks.context.defaultParallelism
    n_tasks = cores * math.ceil(n_rows / (cores * MAX_CACHED_ROWS))
    return (
        blocks.coalesce(n_tasks) if 2 * n_tasks <= blocks.getNumPartitions() else blocks
    )


def reduce_blocks[Item, Sums](
    blocks: RDD[Item],
    summarize: Callable[[Item], Sums],
    merge: Callable[[Sums, Sums], Sums] = add,
) -> Sums:
    """Summarize each block and tree-aggregate the results, scaling depth with partition count."""
    depth = math.ceil(math.log(max(2, blocks.getNumPartitions()), FAN_IN))

    def summarize_partition(partition: Iterator[Item]) -> Iterator[Sums]:
        _gc_freeze_imports()
        return map(summarize, partition)

    def combine(a: Sums | None, b: Sums | None) -> Sums | None:
        if a is None or b is None:
            return b if a is None else a
        return merge(a, b)

    result = blocks.mapPartitions(summarize_partition).treeAggregate(
        None, combine, combine, depth
    )
    if result is None:
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)
    return result


def training_mask(folds: np.ndarray, held_out: HeldOutFolds) -> np.ndarray:
    """Return a boolean mask of shape (models, rows) that selects each model's training rows."""
    return np.array(
        [np.full(len(folds), True) if f is None else folds != f for f in held_out]
    )


def _gc_freeze_imports() -> None:
    """Exclude a worker's imported modules from the full garbage collection after each task.

    Scanning them takes about 50 ms, longer than a short pass itself. Frozen objects no longer count
    towards the threshold, so each worker freezes once and later garbage is collected as usual.
    """
    if len(gc.get_objects(generation=2)) > MAX_FROZEN_OBJECTS:
        gc.freeze()
