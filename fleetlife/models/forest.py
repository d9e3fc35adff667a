"""Random forests, trained on the executors and written directly to a node table.

Large nodes are split level by level, using histograms aggregated across all tasks. Once a node's
rows fit in one task, they are shuffled to it and the whole subtree is grown locally (Panda et al.,
2009). Both strategies choose the same splits. Only the few top nodes are collected to the driver,
so, unlike with MLlib, driver memory does not limit the size of a tree.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.models import growth
from fleetlife.models.base import (
    Examples,
    HeldOutFolds,
    Regressor,
    TrainingSet,
    with_prediction,
    exclude_fold,
)
from fleetlife.models.growth import NODE_FIELDS, BinnedRows, TreeGrower
from fleetlife.operators.frames import union_all
from fleetlife.operators.trees import LEAF
from fleetlife.operators.votes import score_forest_at_depths
from fleetlife.parallel import run_concurrently
from fleetlife.stages import Stage
from fleetlife.storage import materialize, make_scratch_path, write_table

# Maximum supported tree depth, also used when max_depth is None.
DEEPEST = 30

# A subtree is grown in a single task once its root has at most this many sampled rows.
MAX_SUBTREE_ROWS = 1_000_000

# Target rows per binned block. A block is closed after the batch that exceeds this count.
BLOCK_ROWS = 2**20

# Maximum total sampled rows per group of trees grown together. A group has at least one tree.
MAX_GROUP_ROWS = 10**11

NODE_TABLE_SCHEMA = (
    "tree_id BIGINT, node_pos BIGINT, left_pos BIGINT, right_pos BIGINT, feature_nr INT, "
    "threshold DOUBLE, weight DOUBLE, impurity DOUBLE, mean_label DOUBLE"
)

# Shuffle record from one task for one node. The payload is serialised histograms or rows.
SHARES_SCHEMA = "tree_id BIGINT, node_pos BIGINT, sender BIGINT, share BINARY"

# Target node positions, keyed by tree ID.
TargetNodes = Mapping[int, Sequence[int]]

# The subset of a saved MLlib forest's schema needed to build a node table.
SAVED_NODES_SCHEMA = """
    treeID INT,
    nodeData STRUCT<
        id: INT, prediction: DOUBLE, impurityStats: ARRAY<DOUBLE>, leftChild: INT, rightChild: INT,
        split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>>>
"""


@dataclass(eq=False)
class RandomForest(Regressor):
    """Squared-error random forest. ``max_features`` per split is ``"all"``, ``"sqrt"`` or an int.

    Each tree depends only on the data, the hyperparameters and its tree ID, not on the cluster.
    """

    trees: int = 100
    max_depth: int | None = None
    max_features: str | int = "all"
    bootstrap: bool = True
    max_bins: int = 32
    seed: int = 42

    @property
    def features_per_split(self) -> int:
        """Resolve ``max_features`` to a feature count, rounding the square root down."""
        n_features = len(self.features)
        presets = {"all": n_features, "sqrt": math.isqrt(n_features)}
        count = presets.get(self.max_features, self.max_features)
        if count not in range(1, n_features + 1):
            raise ValueError(
                f"cannot try {self.max_features!r} of {n_features} features per split"
            )
        return count

    def fit_folds(self, frame: Examples, held_out: HeldOutFolds) -> list["ForestModel"]:
        training = TrainingSet.of(frame, self.features)
        spark = training.rows.sparkSession
        features = list(self.features)
        depth = DEEPEST if self.max_depth is None else self.max_depth
        if not 0 <= depth <= DEEPEST:
            raise ValueError(f"max_depth must be between 0 and {DEEPEST}")
        group_size = max(1, MAX_GROUP_ROWS // training.n_rows)
        groups = [
            range(self.trees)[i : i + group_size]
            for i in range(0, self.trees, group_size)
        ]
        params = (
            self.features_per_split,
            depth,
            self.bootstrap,
            self.seed,
            training.label_type,
        )
        edges = dict(
            zip(held_out, training.edges_per_fold(features, self.max_bins, held_out))
        )

        def fit_fold(fold: int | None) -> ForestModel:
            grower = TreeGrower(edges[fold], *params)
            rows = exclude_fold(training.rows, fold).select(
                "row_hash", "label", *features
            )
            blocks = _build_binned_blocks(_coalesce_rows(rows, training), grower)
            if training.n_rows > MAX_SUBTREE_ROWS:
                blocks = materialize(blocks)
            node_dfs = (
                _grow_trees(blocks, training.n_rows, grower, trees) for trees in groups
            )
            saved_dfs = [
                write_table(df, make_scratch_path(spark, "forest")) for df in node_dfs
            ]
            return ForestModel(union_all(saved_dfs), features)

        return run_concurrently(spark, fit_fold, held_out, training.fits_at_once)


@dataclass(eq=False)
class ForestModel(Stage, Model):
    """A fitted forest stored as a node table. ``feature_nr`` is a 1-based ``features`` index."""

    nodes: DataFrame
    features: Sequence[str]

    def transform_at_depths(
        self, dataset: DataFrame, depths: Sequence[int | None]
    ) -> DataFrame:
        """Predict once per ``max_depth``, with the trees truncated to that depth."""
        scored = score_forest_at_depths(dataset, self.nodes, self.features, depths)
        return with_prediction(scored, self.features, F.col("prediction")).drop(
            "n_votes"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.transform_at_depths(dataset, [None]).drop("max_depth")


def load_saved_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Load the MLlib regression forest saved at ``path`` as a node table."""
    node = F.col("nodeData")
    split = node["split"]
    is_leaf = node["leftChild"] == LEAF
    # MLlib marks the impurity of some leaves as invalid, so recompute it from the label sums.
    weight, label_sum, sum_squares = (node["impurityStats"][i] for i in range(3))
    variance = F.try_divide(
        sum_squares - F.try_divide(label_sum * label_sum, weight), weight
    )
    threshold = F.get(split["leftCategoriesOrThreshold"], 0)
    return (
        spark.read.schema(SAVED_NODES_SCHEMA)
        .parquet(f"{path}/data")
        .select(
            F.col("treeID").cast("bigint").alias("tree_id"),
            node["id"].cast("bigint").alias("node_pos"),
            node["leftChild"].cast("bigint").alias("left_pos"),
            node["rightChild"].cast("bigint").alias("right_pos"),
            F.when(is_leaf, LEAF)
            .otherwise(split["featureIndex"] + 1)
            .alias("feature_nr"),
            F.when(is_leaf, LEAF).otherwise(threshold).alias("threshold"),
            weight.alias("weight"),
            F.greatest(variance, F.lit(0.0)).alias("impurity"),
            node["prediction"].alias("mean_label"),
        )
    )


def _coalesce_rows(rows: DataFrame, training: TrainingSet) -> DataFrame:
    """Coalesce ``rows`` into fewer partitions that fill whole blocks while keeping all cores busy.

    Every block emits a shuffle record for every node, so that overhead dominates for small blocks.
    Floating-point label sums depend on summation order, so fractional labels keep their original
    partitioning, which is the same on any cluster.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(training.n_rows / (n_cores * BLOCK_ROWS))
    should_coalesce = (
        training.label_type != "f8" and 2 * n_partitions <= training.n_tasks
    )
    return rows.coalesce(n_partitions) if should_coalesce else rows


def _build_binned_blocks(rows: DataFrame, grower: TreeGrower) -> DataFrame:
    """Bin ``rows`` (``row_hash``, ``label``, then the features) and serialise them into blocks."""

    def read_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        n_rows = 0
        for batch in filter(len, batches):
            hashes, labels, *features = map(np.asarray, batch.columns)
            yield hashes.copy(), labels.astype(grower.label_type), grower.binned(
                features
            )
            if (n_rows := n_rows + len(hashes)) > BLOCK_ROWS:
                return

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunks := list(read_block(batches)):
            packed = [
                [np.concatenate(field).tobytes()] for field in zip(*chunks, strict=True)
            ]
            yield pa.record_batch(packed, ["hashes", "labels", "bins"])

    return rows.mapInArrow(pack_blocks, "hashes BINARY, labels BINARY, bins BINARY")


def _grow_trees(
    blocks: DataFrame, n_rows: int, grower: TreeGrower, trees: range
) -> DataFrame:
    """Grow the trees with the given IDs and return their node table."""
    top_nodes = np.empty(0, NODE_FIELDS)
    large_nodes = {}
    subtree_roots = {}
    (large_nodes if n_rows > MAX_SUBTREE_ROWS else subtree_roots).update(
        {tree_id: [0] for tree_id in trees}
    )
    while large_nodes:
        level = _split_large_nodes(blocks, grower, top_nodes, large_nodes)
        top_nodes = np.concatenate([top_nodes, level])
        large_nodes = {}
        splits = level[level["feature"] != LEAF][
            ["tree_id", "node_pos", "weight", "left_weight"]
        ]
        for tree_id, position, total_weight, left_weight in splits.tolist():
            for child, weight in enumerate(
                (left_weight, total_weight - left_weight), 2 * position + 1
            ):
                queue = large_nodes if weight > MAX_SUBTREE_ROWS else subtree_roots
                queue.setdefault(tree_id, []).append(child)

    spark = blocks.sparkSession
    min_partitions = min(2 * len(trees), 2 * spark.sparkContext.defaultParallelism)
    n_partitions = max(min_partitions, n_rows * len(trees) // (8 * MAX_SUBTREE_ROWS))
    nodes = _grow_subtrees(blocks, grower, top_nodes, subtree_roots, n_partitions)
    return (
        nodes.unionByName(spark.createDataFrame(grower.node_table(top_nodes)))
        if len(top_nodes)
        else nodes
    )


def _split_large_nodes(
    blocks: DataFrame,
    grower: TreeGrower,
    top_nodes: np.ndarray,
    large_nodes: TargetNodes,
) -> np.ndarray:
    """Find the best split for each of ``large_nodes`` in one pass over the data."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_id, block_id, binned, node_rows in _route_rows(
            batches, grower, top_nodes, large_nodes
        ):
            nodes = zip(
                node_rows.values(),
                grower.summed_features(tree_id, [*node_rows]),
                strict=True,
            )
            sums = (binned.node_sums(*node, grower.edges.shape[1]) for node in nodes)
            yield _build_shuffle_batch(
                tree_id, [*node_rows], block_id, [s.tobytes() for s in sums]
            )

    def find_best_split(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_id, position = (field.as_py() for field in key)
        total = sum(
            np.frombuffer(payload.as_py())
            for batch in batches
            for payload in batch["share"]
        )
        node = growth.leaves(tree_id, [position], total[:3, None])
        yield pa.record_batch({"node": [grower.split(node, total[3:]).tobytes()]})

    by_node = blocks.mapInArrow(build_histograms, SHARES_SCHEMA).groupBy(
        "tree_id", "node_pos"
    )
    packed_nodes = by_node.applyInArrow(find_best_split, "node BINARY").toArrow()[
        "node"
    ]
    return np.frombuffer(b"".join(packed_nodes.to_pylist()), NODE_FIELDS)


def _grow_subtrees(
    blocks: DataFrame,
    grower: TreeGrower,
    top_nodes: np.ndarray,
    roots: TargetNodes,
    n_partitions: int,
) -> DataFrame:
    """Shuffle rows by subtree root, grow each subtree in one task and return the node table."""

    def pack_node_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_id, block_id, binned, node_rows in _route_rows(
            batches, grower, top_nodes, roots
        ):
            payloads = [_pack_rows(*binned.fields(rows)) for rows in node_rows.values()]
            yield _build_shuffle_batch(tree_id, [*node_rows], block_id, payloads)

    def grow_subtree(group: pa.Table) -> pa.Table:
        tree_id = group["tree_id"][0].as_py()
        position = group["node_pos"][0].as_py()
        chunks = [
            _unpack_rows(payload.as_buffer(), grower) for payload in group["share"]
        ]
        sorted_chunks = (
            chunks[i] for i in np.argsort(group["sender"].to_numpy(), kind="stable")
        )
        bins, labels, draws = map(np.concatenate, zip(*sorted_chunks, strict=True))
        binned = BinnedRows(bins, growth.to_feature_major(bins), labels, draws)
        return grower.node_table(grower.subtree(tree_id, position, binned))

    shuffled = blocks.mapInArrow(pack_node_rows, SHARES_SCHEMA).repartition(
        n_partitions, "tree_id", "node_pos"
    )
    return shuffled.groupBy("tree_id", "node_pos").applyInArrow(
        grow_subtree, NODE_TABLE_SCHEMA
    )


def _pack_rows(bins: np.ndarray, labels: np.ndarray, draws: np.ndarray) -> bytes:
    """Serialise rows for the shuffle: row count, labels, then the used bits of bins and draws.

    Bit-plane encoding stores the same bit of a feature contiguously for all rows, so constant bits
    compress well.
    """
    columns = np.vstack([growth.to_feature_major(bins), draws])
    bits = reversed(range(int(columns.max()).bit_length()))
    planes = (np.packbits(columns & 1 << bit, axis=1) for bit in bits)
    return b"".join([len(draws).to_bytes(8), labels, *planes])


def _unpack_rows(
    payload: pa.Buffer, grower: TreeGrower
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialise the output of ``_pack_rows`` into bins, labels and draws."""
    n_rows = int.from_bytes(payload[:8])
    n_columns = len(grower.edges) + 1
    labels = np.frombuffer(payload, grower.label_type, n_rows, offset=8)
    planes = np.frombuffer(payload, np.uint8, offset=8 + labels.nbytes)
    columns, *lower_planes = np.unpackbits(planes).reshape(
        -1, n_columns, 8 * math.ceil(n_rows / 8)
    )
    for plane in lower_planes:
        columns += columns
        columns += plane
    return columns[:-1, :n_rows].T.copy(), labels, columns[-1, :n_rows].copy()


def _route_rows(
    batches: Iterator[pa.RecordBatch],
    grower: TreeGrower,
    top_nodes: np.ndarray,
    targets: TargetNodes,
) -> Iterator[tuple[int, int, BinnedRows, dict[int, np.ndarray]]]:
    """Yield (tree ID, block ID, binned rows, row indices by target node) per block and tree."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        hashes = np.frombuffer(block["hashes"], np.int64)
        labels = np.frombuffer(block["labels"], grower.label_type)
        bins = np.frombuffer(block["bins"], np.uint8).reshape(len(hashes), -1)
        columns = growth.to_feature_major(bins)
        for tree_id, positions in targets.items():
            draws = grower.draws(tree_id, hashes)
            tree_nodes = top_nodes[top_nodes["tree_id"] == tree_id]
            if node_rows := growth.route(tree_nodes, positions, columns, draws > 0):
                yield tree_id, hashes[0], BinnedRows(
                    bins, columns, labels, draws
                ), node_rows


def _build_shuffle_batch(
    tree_id: int, positions: list[int], block_id: int, payloads: list[bytes]
) -> pa.RecordBatch:
    tree_ids, block_ids = (
        np.full(len(positions), value, np.int64) for value in (tree_id, block_id)
    )
    names = ["tree_id", "node_pos", "sender", "share"]
    return pa.record_batch(
        [tree_ids, positions, block_ids, pa.array(payloads, pa.binary())], names
    )
