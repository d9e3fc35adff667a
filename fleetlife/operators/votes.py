"""Forest predictions and feature contributions, computed from a node table.

``feature_nr`` is the 1-based index of a split's feature in the feature list, and a value at or
below the ``threshold`` goes left. A tree casts no vote if its decision path hits a missing value.

A typical forest is broadcast to avoid shuffling the readings. A larger one is broadcast in chunks,
whose partial sums are aggregated once at the end. If a tree is too large for one chunk, only its
root subtree is broadcast, and readings that exit it are shuffled to the subtrees below.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.matrices import (
    from_matrix,
    map_matrix,
    to_double_array,
    to_matrix,
)
from fleetlife.operators.ballots import (
    TreeOutput,
    FeatureContributions,
    FlatForest,
    DepthPredictions,
    tree_output_width,
    counted,
)
from fleetlife.operators.frames import union_all
from fleetlife.operators.joins import lookup_join, apply_by_group_size
from fleetlife.operators.ranks import add_running_totals
from fleetlife.operators.trees import LEAF, tree_pieces
from fleetlife.schema import derived_names
from fleetlife.storage import (
    materialize,
    make_scratch_path,
    write_scratch_table,
    write_table,
)

# At 36 bytes per node, this limits a broadcast to about 100 MB.
MAX_BROADCAST_NODES = 3_000_000

# Readings that reach the same subtree of a large tree are salted into groups of about this size.
MAX_GROUP_READINGS = 200_000

_NODE_COLUMNS = (
    "tree_id",
    "node_pos",
    "left_pos",
    "right_pos",
    "feature_nr",
    "threshold",
    "mean_label",
)
_SUBTREE_KEY = ["tree_id", "piece_pos"]

# ``numbers`` holds a reading's ``counted`` tree outputs once traversal is finished, or its features
# and partial output while ``piece_pos`` points to the next subtree.
_TRAVERSAL_STATE_SCHEMA = (
    "_row BIGINT, tree_id BIGINT, piece_pos BIGINT, numbers ARRAY<DOUBLE>"
)


def score_forest(df: DataFrame, nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``n_votes`` and ``prediction``, the mean tree prediction (null if no tree votes)."""
    return score_forest_at_depths(df, nodes, features, [None]).drop("max_depth")


def score_forest_at_depths(
    df: DataFrame,
    nodes: DataFrame,
    features: Sequence[str],
    depths: Sequence[int | None],
) -> DataFrame:
    """Score with the trees truncated at each ``max_depth``, one row per reading and depth."""
    limits = sorted({math.inf if depth is None else depth for depth in depths})

    def build_prediction_struct(depth: int | None) -> Column:
        index = limits.index(math.inf if depth is None else depth)
        total = F.col("_tally")[index]
        n_votes = F.col("_tally")[len(limits) + index]
        return F.struct(
            F.lit(depth).cast("int").alias("max_depth"),
            n_votes.cast("bigint").alias("n_votes"),
            F.try_divide(total, n_votes).alias("prediction"),
        )

    aggregated = _tally(df, nodes, features, DepthPredictions(limits))
    return aggregated.select(
        *df.columns, F.inline(F.array(*map(build_prediction_struct, depths)))
    )


def explain_forest(
    df: DataFrame, nodes: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``baseline``, ``prediction`` and feature contributions that sum to their difference.

    Each step of a decision path attributes the change in mean label to the split feature (Saabas,
    2014): ``sns_4`` gives ``effect_4``. All values are averaged over the trees that vote, and are
    null if none does.
    """
    names = ["baseline", "prediction", *derived_names("effect", features)]
    totals = F.col("_tally")
    n_votes = F.col("_tally")[len(names)]
    means = (
        F.try_divide(totals[i], n_votes).alias(name) for i, name in enumerate(names)
    )
    return _tally(df, nodes, features, FeatureContributions(len(features))).select(
        *df.columns, *means
    )


def _tally(
    df: DataFrame, nodes: DataFrame, features: Sequence[str], tree_output: TreeOutput
) -> DataFrame:
    """Add ``_tally``: the tree outputs and their vote counts, summed over all trees."""
    if nodes.count() > MAX_BROADCAST_NODES:
        return _aggregate_votes_in_chunks(df, nodes, features, tree_output)
    forest = _broadcast_forest(_assign_single_subtree(nodes))

    def sum_tree_outputs(x: np.ndarray) -> np.ndarray:
        per_tree = (
            counted(outputs)
            for _, outputs, _ in FlatForest(**forest.value).poll(x, tree_output)
        )
        return sum(per_tree, np.zeros((2 * tree_output_width(tree_output), len(x)))).T

    return df.withColumn("_tally", map_matrix(sum_tree_outputs, features))


def _assign_single_subtree(nodes: DataFrame) -> DataFrame:
    subtree_cols = {
        "piece_pos": F.lit(0).cast("bigint"),
        "piece_depth": F.lit(0),
        "is_cut": F.lit(False),
    }
    return nodes.withColumns(subtree_cols)


def _broadcast_forest(nodes: DataFrame) -> Broadcast:
    forest = FlatForest.of(
        nodes.select(*_NODE_COLUMNS, "piece_pos", "is_cut").toArrow()
    )
    return nodes.sparkSession.sparkContext.broadcast(vars(forest))


def _aggregate_votes_in_chunks(
    df: DataFrame, nodes: DataFrame, features: Sequence[str], tree_output: TreeOutput
) -> DataFrame:
    with_row_id = write_scratch_table(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    vectors = with_row_id.select("_row", to_double_array(features).alias("numbers"))
    chunk_size = MAX_BROADCAST_NODES // 2
    subtrees = write_scratch_table(
        apply_by_group_size(
            nodes, ["tree_id"], chunk_size, _assign_single_subtree, tree_pieces
        )
    )
    chunks = _iter_tree_chunks(subtrees.filter(F.col("piece_depth") == 0), chunk_size)
    states = [
        union_all(
            _traverse_root_subtrees(vectors, len(features), chunk, tree_output)
            for chunk in chunks
        )
    ]
    is_done = F.col("piece_pos") == LEAF
    while not (pending := states[-1].filter(~is_done)).isEmpty():
        states.append(_traverse_subtrees(pending, len(features), subtrees, tree_output))
    sums = F.array(
        *(F.sum(F.col("numbers")[i]) for i in range(2 * tree_output_width(tree_output)))
    )
    totals = union_all(states).filter(is_done).groupBy("_row").agg(sums.alias("_tally"))
    return with_row_id.join(totals, "_row").drop("_row")


def _iter_tree_chunks(nodes: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Yield whole trees in chunks of about ``chunk_size`` nodes, each from its own partition."""
    offsets = add_running_totals(
        nodes.groupBy("tree_id").count(), {"end": F.col("count")}, ["tree_id"]
    )
    tree_chunks = materialize(
        offsets.select("tree_id", F.floor(F.col("end") / chunk_size).alias("portion"))
    )
    chunked = lookup_join(
        nodes.select(*_NODE_COLUMNS, "piece_pos", "is_cut"), tree_chunks, ["tree_id"]
    )
    stored = write_table(
        chunked, make_scratch_path(nodes.sparkSession, "scratch"), ["portion"]
    )
    for (chunk_id,) in tree_chunks.select("portion").distinct().collect():
        yield stored.filter(F.col("portion") == chunk_id)


def _traverse_root_subtrees(
    vectors: DataFrame,
    n_features: int,
    root_subtrees: DataFrame,
    tree_output: TreeOutput,
) -> DataFrame:
    """Return one finished row per reading, plus a pending row for each of its unfinished trees."""
    forest = _broadcast_forest(root_subtrees)

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["_row"].to_numpy()
            x = to_matrix(batch["numbers"], n_features)
            totals = np.zeros((2 * tree_output_width(tree_output), len(x)))
            for tree_id, outputs, next_pos in FlatForest(**forest.value).poll(
                x, tree_output
            ):
                totals += counted(outputs) * (next_pos == LEAF)
                if (next_pos != LEAF).any():
                    yield _build_pending_batch(rows, x, outputs, tree_id, next_pos)
            yield _build_state_batch(rows, LEAF, LEAF, totals.T)

    try:
        return write_scratch_table(
            vectors.mapInArrow(traverse, _TRAVERSAL_STATE_SCHEMA)
        )
    finally:
        forest.destroy()


def _traverse_subtrees(
    pending: DataFrame, n_features: int, subtrees: DataFrame, tree_output: TreeOutput
) -> DataFrame:
    """Advance each reading through its next subtree, salting skewed subtrees across tasks."""

    def traverse(key: tuple, readings: pa.Table, nodes: pa.Table) -> pa.Table:
        subtree = FlatForest.of(nodes)
        rows = readings["_row"].to_numpy()
        state = to_matrix(
            readings["numbers"].combine_chunks(),
            n_features + tree_output_width(tree_output),
        )
        x = state[:, :n_features].copy()
        outputs = state[:, n_features:].T.copy()
        next_pos = subtree.walk(
            subtree.roots[0], nodes["piece_depth"][0].as_py(), x, tree_output, outputs
        )
        finished_batch = _build_state_batch(
            rows, LEAF, LEAF, counted(outputs).T
        ).filter(next_pos == LEAF)
        pending_batch = _build_pending_batch(rows, x, outputs, key[0].as_py(), next_pos)
        return pa.Table.from_batches([finished_batch, pending_batch])

    n_groups = F.ceil(F.count("*") / MAX_GROUP_READINGS).alias("n_groups")
    salt_counts = write_scratch_table(pending.groupBy(*_SUBTREE_KEY).agg(n_groups))
    with_salt_counts = lookup_join(
        pending, salt_counts.filter(F.col("n_groups") > 1), _SUBTREE_KEY, "left"
    )
    readings = with_salt_counts.withColumn(
        "salt", F.zeroifnull(F.pmod(F.xxhash64("_row"), "n_groups"))
    )
    salts = F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1))
    replicas = subtrees.join(salt_counts, _SUBTREE_KEY).withColumn("salt", salts)
    left, right = (
        side.drop("n_groups").groupBy(*_SUBTREE_KEY, "salt")
        for side in (readings, replicas)
    )
    return write_scratch_table(
        left.cogroup(right).applyInArrow(traverse, _TRAVERSAL_STATE_SCHEMA)
    )


def _build_pending_batch(
    rows: np.ndarray,
    x: np.ndarray,
    outputs: np.ndarray,
    tree_id: int,
    next_pos: np.ndarray,
) -> pa.RecordBatch:
    is_pending = next_pos != LEAF
    return _build_state_batch(
        rows[is_pending],
        tree_id,
        next_pos[is_pending],
        np.hstack([x[is_pending], outputs.T[is_pending]]),
    )


def _build_state_batch(
    rows: np.ndarray, tree_id: int, subtree_pos: np.ndarray | int, state: np.ndarray
) -> pa.RecordBatch:
    key_arrays = [
        np.full(len(rows), value, np.int64) for value in (tree_id, subtree_pos)
    ]
    return pa.record_batch(
        [rows, *key_arrays, from_matrix(state)], ["_row", *_SUBTREE_KEY, "numbers"]
    )
