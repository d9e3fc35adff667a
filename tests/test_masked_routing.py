"""Tests for routing rows with a boolean mask through the large nodes at the top of a tree."""

import numpy as np
import pytest

from fleetlife.models import growth


@pytest.mark.parametrize("drawn_share", [0.0, 0.05, 0.3, 1.0])
def test_masked_routing_returns_row_indices_per_target_node(drawn_share):
    rng = np.random.default_rng(3)
    columns = rng.integers(16, size=(3, 2_000), dtype=np.uint8)
    (a, b, c), is_sampled = columns, rng.random(2_000) < drawn_share
    top_nodes = growth.leaves(0, np.arange(3), np.ones((3, 3)))
    top_nodes["feature"], top_nodes["last_left_bin"] = [0, 1, 2], [2, 3, 15]
    masks = {3: (a <= 2) & (b <= 3), 5: (a > 2) & (c <= 15), 6: (a > 2) & (c > 15)}
    expected = {
        pos: np.flatnonzero(is_sampled & mask).tolist() for pos, mask in masks.items()
    }
    routed = growth.route(top_nodes, masks, columns, is_sampled)
    assert {pos: indices.tolist() for pos, indices in routed.items()} == {
        pos: indices for pos, indices in expected.items() if indices
    }
