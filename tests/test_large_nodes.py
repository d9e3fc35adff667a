"""Tests that aggregating large nodes individually produces the same trees as batching them."""

from unittest.mock import Mock

import numpy as np
import pytest

from fleetlife.models.growth import BinnedRows, Drawn, TreeGrower

EDGES = np.tile([*range(31), np.inf], (5, 1))


def fields(n_rows, label_type="u1", n_bins=32):
    rng = np.random.default_rng(2)
    bins = rng.integers(n_bins, size=(n_rows, 5), dtype=np.uint8)
    labels = np.minimum(
        5.0 * bins[:, 0] + bins[:, 3] + rng.integers(9, size=n_rows), 125
    )
    return (
        bins,
        labels.astype(label_type),
        rng.integers(1, 5, size=n_rows, dtype=np.uint8),
    )


def binned(bins, labels, weights):
    return BinnedRows(bins, bins.T.copy(), labels, weights)


@pytest.mark.parametrize("label_type", ["u1", "u2", "f8"])
@pytest.mark.parametrize("features_per_split", [1, 3, 5])
@pytest.mark.parametrize(("position", "depth"), [(0, 0), (0, 3), (5, 11)])
def test_per_node_splits_match_batched_splits(
    label_type, features_per_split, position, depth
):
    rows = fields(70_000, label_type)
    grower = TreeGrower(EDGES, features_per_split, depth, True, 0)
    per_node = grower.node_table(grower.subtree(3, position, binned(*rows)))
    batched = grower.node_table(grower.grow(3, position, Drawn.of(*rows)))
    assert per_node.sort_by("node_pos").equals(batched.sort_by("node_pos"))


def test_large_nodes_skip_batched_histograms(monkeypatch):
    monkeypatch.setattr(TreeGrower, "histograms", Mock())
    assert (
        len(TreeGrower(EDGES, 5, 2, True, 0).subtree(0, 0, binned(*fields(70_000))))
        == 7
    )
    TreeGrower.histograms.assert_not_called()
