"""Tests that tree-growing optimisations reduce work without changing the resulting trees."""

import numpy as np
import pytest

from fleetlife.models import RandomForest, TrainingSet, forest, growth
from fleetlife.models.growth import Drawn, TreeGrower
from tests.compare import assert_same_rows

EDGES = np.tile([*range(15), np.inf], (4, 1))


@pytest.fixture(scope="module")
def drawn():
    rng = np.random.default_rng(1)
    bins = rng.integers(16, size=(40_000, 4), dtype=np.uint8)
    labels = (
        3 * bins[:, 0] + bins[:, 1] + rng.integers(9, size=len(bins), dtype=np.uint8)
    )
    return bins, labels, rng.integers(1, 4, size=len(bins), dtype=np.uint8)


@pytest.mark.parametrize("features_per_split", [2, 4])
def test_packed_and_unpacked_sums_produce_same_tree(drawn, features_per_split):
    bins, labels, weights = drawn
    grower = TreeGrower(EDGES, features_per_split, 12, True, 0)
    packed, unpacked = (
        Drawn.of(bins, y, weights) for y in (labels, labels.astype(float))
    )
    assert (len(packed.terms), len(unpacked.terms)) == (2, 3)
    actual, expected = (
        grower.node_table(grower.grow(0, 0, rows)) for rows in (packed, unpacked)
    )
    assert actual.equals(expected)


def test_sums_are_not_packed_when_too_large():
    n_rows = 3_000
    labels = np.full(n_rows, 65_535, np.uint16)
    weights = np.full(n_rows, 255, np.uint8)
    rows = Drawn.of(np.zeros((n_rows, 4), np.uint8), labels, weights)
    sums = rows.label_sums(np.zeros(n_rows, int), 1)[:2, 0]
    assert (rows.scale, sums.tolist()) == (None, [255 * n_rows, 255 * 65_535 * n_rows])


def test_histograms_scan_only_smaller_child_when_using_all_features(drawn, monkeypatch):
    row_counts = []
    original_histograms = TreeGrower.histograms

    def histograms_spy(self, nodes, slots, rows):
        row_counts.append(len(slots))
        return original_histograms(self, nodes, slots, rows)

    monkeypatch.setattr(TreeGrower, "histograms", histograms_spy)
    TreeGrower(EDGES, 4, 5, True, 0).grow(0, 0, Drawn.of(*drawn))
    assert len(row_counts) == 5
    assert max(row_counts[1:]) < 0.51 * row_counts[0]


def test_rows_are_routed_only_to_target_nodes(drawn):
    columns = drawn[0].T.copy()
    top_nodes = growth.leaves(0, np.arange(3), np.ones((3, 3)))
    top_nodes["feature"], top_nodes["last_left_bin"] = [0, 1, 2], [7, 3, 9]
    routed = growth.route(top_nodes, [5], columns, np.arange(columns.shape[1]))
    assert list(routed) == [5]
    assert (
        routed[5].tolist()
        == np.flatnonzero((columns[0] > 7) & (columns[2] <= 9)).tolist()
    )


def test_integer_labels_produce_same_trees_when_split_across_tasks(spark, monkeypatch):
    df = spark.range(2_500).selectExpr(
        "id % 7 a", "id % 11 b", "id % 7 * 50 + id % 13 label"
    )
    training_set = TrainingSet.of(df, "ab")
    estimator = RandomForest(["a", "b"], trees=2)
    expected = estimator.fit(training_set).nodes.toArrow()
    monkeypatch.setattr(forest, "MAX_SUBTREE_ROWS", 900)
    assert training_set.label_type == "u2"
    assert_same_rows(estimator.fit(training_set).nodes, expected, tolerance=0)
