"""Tests for diagnostics, pruning and scoring of node tables, in memory and level by level."""

import numpy as np
import pandas as pd
import pytest

from fleetlife.jobs import diagnostics, training
from fleetlife.operators import trees
from fleetlife.schema import SENSORS
from fleetlife.sources.tables import NODES_SCHEMA
from tests import brute_force as brute
from tests.awkward_fleet import make_random_tree
from tests.compare import assert_same_rows, rows

NODE_COLUMNS = [field.split()[0] for field in NODES_SCHEMA.split(",")]


@pytest.fixture(scope="module")
def four_leaves(spark):
    """Return a tree with one leaf for each of the labels 0, 2, 10 and 14."""
    splits = [(0, 0, 1, 4, 4.0, 32.75), (0, 1, 2, 3, 2.0, 1.0), (0, 4, 5, 6, 2.0, 4.0)]
    leaves = [(0, position, -1, -1, 1.0, 0.0) for position in (2, 3, 5, 6)]
    columns = ["tree_id", "node_pos", "left_pos", "right_pos", "weight", "impurity"]
    return spark.createDataFrame(splits + leaves, columns)


@pytest.fixture(scope="module")
def mixed_sizes():
    """Return trees both below and above the size limits set by ``as_if_huge``."""
    rng = np.random.default_rng(3)
    forest = [
        make_random_tree(rng, rng.integers(20, size=n), 4)
        for n in (1, 2, 3, 3, 6, 150, 300)
    ]
    assert max(map(len, forest)) > 16
    nodes = pd.concat(
        tree.assign(forest_id=1, tree_id=i) for i, tree in enumerate(forest)
    )
    return nodes[NODE_COLUMNS]


def test_impurity_decrease_of_small_tree(four_leaves):
    actual = rows(trees.add_impurity_decrease(four_leaves), "node_pos", "decrease")
    assert actual == [(0, 30.25), (1, 0.5), (4, 2.0)]


def test_pruning_paths_of_saved_trees_match_reference(spark, data_dir):
    expected = brute.compute_pruning_paths(brute.table(data_dir, "forest_nodes"))
    assert_same_rows(diagnostics.pruning_path(spark, data_dir), expected)


def make_tree_with_gains(gains):
    """Build a balanced tree whose splits have the given gains, in breadth-first order."""
    costs = {}
    for position, gain in reversed(
        list(enumerate([*gains, *[0.0] * (len(gains) + 1)]))
    ):
        costs[position] = (
            costs.get(2 * position + 1, 0) + costs.get(2 * position + 2, 0) + gain
        )
    nodes = pd.DataFrame({"node_pos": list(costs)})
    nodes["weight"] = [2.0 ** (1 - (position + 1).bit_length()) for position in costs]
    nodes["impurity"] = list(costs.values()) / nodes.weight
    for offset, child_col in enumerate(("left_pos", "right_pos"), 1):
        nodes[child_col] = (2 * nodes.node_pos + offset).where(
            nodes.node_pos < len(gains), -1
        )
    return nodes


def reference_explanation(tree, sensor_values):
    """Return a tree's baseline, prediction and contributions; NaN if a split value is missing."""
    node = tree.nodes[0]
    contributions = np.zeros(len(sensor_values))
    while node.left_pos != -1:
        value = sensor_values[node.sensor_nr - 1]
        if np.isnan(value):
            return [np.nan] * (2 + len(sensor_values))
        child = tree.nodes[node.left_pos if value <= node.threshold else node.right_pos]
        contributions[node.sensor_nr - 1] += child.mean_label - node.mean_label
        node = child
    return [tree.nodes[0].mean_label, node.mean_label, *contributions]


def compute_holdout_score(data_dir, nodes, depth=None):
    test = brute.labelled(data_dir, "steady_test")
    forest = [brute.Tree(tree) for _, tree in nodes.groupby("tree_id")]
    tree_preds = [
        [tree.vote(x, depth) for tree in forest] for x in test[list(SENSORS)].to_numpy()
    ]
    scored = test.assign(prediction=pd.DataFrame(tree_preds).mean(axis=1))
    return {
        "n_rows": (scored.prediction - scored.label).count(),
        "rmse": brute.rmse(scored),
    }


def get_latest_forest(data_dir):
    nodes = brute.table(data_dir, "forest_nodes")
    return nodes[nodes.forest_id == nodes.forest_id.max()]


def test_holdout_by_depth_covers_all_depths_and_scorable_rows(
    spark, awkward_dir, tmp_path
):
    depth = 18
    splits = [
        (2 * d, 2 * d + 1, 2 * d + 2, 4, 198 + d / 4, 1.0, 0.0, 99.0)
        for d in range(depth)
    ]
    leaves = [(p, -1, -1, -1, -1.0, 1.0, 0.0, 3.0 * p) for p in (*range(1, 37, 2), 36)]
    deep_tree = pd.DataFrame(
        [(1, 1, *node) for node in splits + leaves], columns=NODE_COLUMNS
    )
    spark.createDataFrame(deep_tree, NODES_SCHEMA).write.parquet(
        f"{tmp_path}/forest_nodes.parquet"
    )
    for name in ("steady_train", "steady_test", "unit_truth"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward_dir}/{name}.parquet")
    expected = pd.DataFrame(
        {
            "max_depth": max_depth,
            **compute_holdout_score(awkward_dir, deep_tree, max_depth),
        }
        for max_depth in (*range(depth + 1), None)
    )
    n_complete = len(
        brute.labelled(awkward_dir, "steady_test").dropna(subset=[*SENSORS, "label"])
    )
    assert expected.n_rows.min() > n_complete
    assert_same_rows(training.holdout_by_depth(spark, str(tmp_path)), expected)


def test_holdout_by_alpha(spark, awkward_dir):
    actual = rows(training.holdout_by_alpha(spark, awkward_dir))
    assert [alpha for alpha, *_ in actual] == [0, 0.5, 2, 10, 50]
    for alpha, *metrics in actual:
        pruned = brute.prune_trees(get_latest_forest(awkward_dir), alpha)
        assert metrics == pytest.approx(
            [len(pruned), *compute_holdout_score(awkward_dir, pruned).values()]
        )
