"""Diagnostics over node tables of regression trees.

A node table has one row per ``tree_id`` and ``node_pos``, with the root at position 0. ``left_pos``
and ``right_pos`` reference the children and are -1 for a leaf. ``weight`` is the node's training
row count; ``mean_label`` and ``impurity`` are the mean and variance of those rows' labels. An
optional ``forest_id`` column is passed through.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.operators.frames import union_all
from fleetlife.operators.joins import lookup_join, apply_by_group_size
from fleetlife.operators.profiles import HISTOGRAM_BINS, histogram
from fleetlife.storage import materialize, write_scratch_table

LEAF = -1

# Trees up to this many nodes are traversed inside one task; larger ones level by level with joins.
MAX_IN_MEMORY_NODES = 1_000_000

# A large tree can be split into subtrees of this many levels, which bounds their size.
SUBTREE_LEVELS = 16


def is_split() -> Column:
    """Return whether a node has children."""
    return F.col("left_pos") != LEAF


def node_cost() -> Column:
    """Return a node's contribution to its tree's MSE if it were a leaf. Needs ``root_weight``."""
    return F.col("weight") * F.col("impurity") / F.col("root_weight")


def tree_keys(nodes: DataFrame) -> list[str]:
    """Return the columns of ``nodes`` that identify a tree."""
    return [name for name in ("forest_id", "tree_id") if name in nodes.columns]


def join_child_stats(nodes: DataFrame) -> DataFrame:
    """Join each split node with the weight and impurity of its left and right children."""
    splits = nodes.filter(is_split())
    for side in ("left", "right"):
        child_stats = nodes.select(
            "tree_id",
            F.col("node_pos").alias(f"{side}_pos"),
            F.col("weight").alias(f"{side}_weight"),
            F.col("impurity").alias(f"{side}_impurity"),
        )
        splits = splits.join(child_stats, ["tree_id", f"{side}_pos"])
    return splits


def add_impurity_decrease(nodes: DataFrame) -> DataFrame:
    """Return ``join_child_stats`` plus ``decrease``, each split's reduction in its tree's MSE."""

    def squared_error(prefix: str) -> Column:
        return F.col(f"{prefix}weight") * F.col(f"{prefix}impurity")

    roots = nodes.filter(F.col("node_pos") == 0).select(
        "tree_id", F.col("weight").alias("root_weight")
    )
    sse_decrease = squared_error("") - squared_error("left_") - squared_error("right_")
    splits = lookup_join(join_child_stats(nodes), materialize(roots), ["tree_id"])
    return splits.withColumn("decrease", sse_decrease / F.col("root_weight")).drop(
        "root_weight"
    )


def compute_decrease_histogram(
    nodes: DataFrame, by: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of the splits' impurity decreases per forest or tree."""
    decreases = materialize(add_impurity_decrease(nodes).select(by, "decrease"))
    bin_counts = histogram(decreases, "decrease", [by], bins, center_constant=True)
    return bin_counts.withColumnRenamed("n_values", "n_splits")


def compute_feature_importance(
    nodes: DataFrame, feature_col: str = "feature_nr"
) -> DataFrame:
    """Compute split count, total decrease and normalised importance per forest and feature."""
    forest_keys = tree_keys(nodes)[:-1]
    per_tree = (
        add_impurity_decrease(nodes)
        .groupBy(*forest_keys, "tree_id", feature_col)
        .agg(F.count("*").alias("n_splits"), F.sum("decrease").alias("decrease"))
    )
    totals = per_tree.groupBy(*forest_keys, feature_col).agg(
        F.sum("n_splits").alias("n_splits"),
        F.count("*").alias("n_trees"),
        F.sum("decrease").alias("total_decrease"),
    )
    forest_total = F.sum("total_decrease").over(Window.partitionBy(*forest_keys))
    return totals.withColumn("importance", F.try_divide("total_decrease", forest_total))


def compute_depth_profile(nodes: DataFrame) -> DataFrame:
    """Compute node and leaf counts per tree and ``depth``, and the impurity if truncated there."""
    keys = tree_keys(nodes)
    levels = (
        apply_by_tree_size(nodes, _compute_depths_in_memory, _compute_depths_by_level)
        .groupBy(*keys, "depth")
        .agg(
            F.count("*").alias("n_nodes"),
            F.count_if(~is_split()).alias("n_leaves"),
            F.sum(F.when(is_split(), node_cost()).otherwise(0.0)).alias("split_cost"),
            F.sum(F.when(is_split(), 0.0).otherwise(node_cost())).alias("leaf_cost"),
        )
    )
    cumulative_leaf_cost = F.sum("leaf_cost").over(
        Window.partitionBy(*keys).orderBy("depth")
    )
    impurity = (F.col("split_cost") + cumulative_leaf_cost).alias("impurity")
    return levels.select(*keys, "depth", "n_nodes", "n_leaves", impurity)


def _compute_depths_by_level(nodes: DataFrame) -> DataFrame:
    return union_all(iter_tree_levels(nodes)).drop("piece_pos")


def _compute_depths_in_memory(nodes: DataFrame) -> DataFrame:
    def add_depths(rows: pa.Table) -> pa.Table:
        tree = LocalTree.of(rows)
        positions = tree.rows["node_pos"].to_pylist()
        depths = [0]
        for parent in tree.parent[1:]:
            depths.append(depths[parent] + 1)
        parents = [LEAF, *(positions[parent] for parent in tree.parent[1:])]
        return (
            tree.rows.append_column("parent_pos", pa.array(parents, pa.int64()))
            .append_column("depth", pa.array(depths, pa.int32()))
            .append_column(
                "root_weight", pa.repeat(tree.rows["weight"][0], len(depths))
            )
        )

    schema = f"{nodes.schema.toDDL()}, parent_pos BIGINT, depth INT, root_weight DOUBLE"
    return nodes.groupBy("tree_id").applyInArrow(add_depths, schema)


def apply_by_tree_size(
    nodes: DataFrame,
    in_memory: Callable[[DataFrame], DataFrame],
    by_level: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``in_memory`` to the trees that fit in one task and ``by_level`` to all others."""
    return apply_by_group_size(
        nodes, ["tree_id"], MAX_IN_MEMORY_NODES, in_memory, by_level
    )


def iter_tree_levels(nodes: DataFrame) -> Iterator[DataFrame]:
    """Yield each level's nodes, roots first, with ``parent_pos``, ``depth`` and ``root_weight``.

    ``piece_pos`` is the nearest ancestor on a subtree boundary, or null for a root.
    """
    level = nodes.filter(F.col("node_pos") == 0).select(
        "*",
        F.lit(LEAF).cast("bigint").alias("parent_pos"),
        F.lit(0).alias("depth"),
        F.col("weight").alias("root_weight"),
        F.lit(None).cast("bigint").alias("piece_pos"),
    )
    while not (level := write_scratch_table(level)).isEmpty():
        yield level
        children = level.filter(is_split()).select(
            "tree_id",
            F.col("node_pos").alias("parent_pos"),
            (F.col("depth") + 1).alias("depth"),
            "root_weight",
            F.coalesce(
                F.when(_is_subtree_boundary(), F.col("node_pos")), "piece_pos"
            ).alias("piece_pos"),
            F.explode(F.array("left_pos", "right_pos")).alias("child_pos"),
        )
        level = nodes.join(
            children.withColumnRenamed("child_pos", "node_pos"), ["tree_id", "node_pos"]
        )


def tree_pieces(nodes: DataFrame) -> DataFrame:
    """Assign nodes to subtrees, adding ``piece_pos``, ``piece_depth`` and ``is_cut``.

    ``piece_pos`` and ``piece_depth`` locate the subtree's root. A split on a boundary appears
    twice: as the root of its own subtree, and with ``is_cut`` set in the parent subtree.
    """
    with_depth = union_all(iter_tree_levels(nodes))
    depth = F.col("depth")
    roots = with_depth.filter(
        (depth == 0) | (_is_subtree_boundary() & is_split())
    ).withColumns(
        {"piece_pos": F.col("node_pos"), "piece_depth": depth, "is_cut": F.lit(False)}
    )
    descendants = with_depth.filter(depth > 0).withColumns(
        {
            "piece_depth": depth - 1 - (depth - 1) % SUBTREE_LEVELS,
            "is_cut": _is_subtree_boundary() & is_split(),
        }
    )
    return roots.unionByName(descendants).select(
        *nodes.columns, "piece_pos", "piece_depth", "is_cut"
    )


def _is_subtree_boundary() -> Column:
    return F.col("depth") % SUBTREE_LEVELS == 0


@dataclass(frozen=True)
class LocalTree:
    """An in-memory tree within one task. Nodes are indexed by row, in breadth-first order."""

    rows: pa.Table
    parent: list[int]
    children: list[tuple[int, ...]]
    cost: list[float]

    @classmethod
    def of(cls, rows: pa.Table) -> "LocalTree":
        row_by_pos = {
            position: row for row, position in enumerate(rows["node_pos"].to_pylist())
        }
        left = rows["left_pos"].to_pylist()
        right = rows["right_pos"].to_pylist()
        order = [row_by_pos[0]]
        parent = [LEAF]
        children = []
        for node, row in enumerate(order):
            if left[row] == LEAF:
                children.append(())
                continue
            children.append((len(order), len(order) + 1))
            order += [row_by_pos[left[row]], row_by_pos[right[row]]]
            parent += [node, node]
        ordered = rows.take(order)
        weight = ordered["weight"].to_numpy()
        impurity = ordered["impurity"].to_numpy()
        return cls(ordered, parent, children, (weight * impurity / weight[0]).tolist())
