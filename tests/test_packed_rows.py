"""Tests for bit-packing the rows that are shuffled to subtree tasks."""

import numpy as np
import pyarrow as pa
import pytest

from fleetlife.models import forest
from fleetlife.models.growth import TreeGrower
from tests.test_large_nodes import EDGES, fields


@pytest.mark.parametrize("n_rows", [1, 8, 1_003])
@pytest.mark.parametrize(("label_type", "n_bins"), [("u1", 32), ("u2", 256), ("f8", 1)])
def test_pack_unpack_round_trip(n_rows, label_type, n_bins):
    rows = fields(n_rows, label_type, n_bins)
    grower = TreeGrower(EDGES, 5, 2, True, 0, label_type)
    unpacked = forest._unpack_rows(pa.py_buffer(forest._pack_rows(*rows)), grower)
    for actual, expected in zip(unpacked, rows, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_32_bins_are_packed_into_five_bits_per_value():
    assert len(forest._pack_rows(*fields(800))) == 8 + 800 + 800 * 6 * 5 // 8
