"""Tests for tree traversal in a flattened forest."""

import numpy as np
import pyarrow as pa

from fleetlife.operators.ballots import FlatForest, DepthPredictions


def test_predictions_are_written_only_at_depth_limits():
    position = np.arange(2**9 - 1)
    is_split = position < 2**8 - 1
    constants = {
        "tree_id": 0,
        "piece_pos": 0,
        "is_cut": False,
        "feature_nr": 1,
        "threshold": 0.0,
    }
    nodes = {
        name: np.full(len(position), value) for name, value in constants.items()
    } | {
        "node_pos": position,
        "left_pos": np.where(is_split, 2 * position + 1, -1),
        "right_pos": np.where(is_split, 2 * position + 2, -1),
        "mean_label": position.astype(float),
    }
    writes = []

    class WriteTrackingArray(np.ndarray):
        def __setitem__(self, index, values):
            writes.append(index)
            super().__setitem__(index, values)

    x = np.array([[-1.0], [1.0], [1.0], [np.nan]])
    predictions = np.zeros((2, 4))
    FlatForest.of(pa.table(nodes)).walk(
        0, 0, x, DepthPredictions([2, np.inf]), predictions.view(WriteTrackingArray)
    )
    np.testing.assert_array_equal(
        predictions, [[3, 6, 6, np.nan], [255, 510, 510, np.nan]]
    )
    assert len(writes) == 2
