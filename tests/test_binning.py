"""Tests that bin edges are exact even though most values are never shuffled."""

import numpy as np
import pyarrow as pa
import pytest

from fleetlife.models import TrainingSet, binning

FEATURES = ["fine", "tied", "rare"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(2)
    row_ids = np.arange(9_000)
    continuous = rng.normal(size=len(row_ids))
    columns = {
        "fine": continuous,
        "tied": np.maximum(continuous.round(1), 0),
        "rare": row_ids * (row_ids < 9),
    }
    return columns | {"label": row_ids, "fold": row_ids % 3}


@pytest.fixture
def training(spark, table):
    return TrainingSet.of(spark.createDataFrame(pa.table(table)), FEATURES)


def reference_bin_edges(column, n_bins):
    values, counts = np.unique(column, return_counts=True)
    is_bin_boundary = np.diff(counts.cumsum() * n_bins // len(column), prepend=0) > 0
    edges = (values[:-1] / 2 + values[1:] / 2)[
        is_bin_boundary[:-1] | (len(values) <= n_bins)
    ]
    return [*edges, *[np.inf] * (n_bins - len(edges))]


@pytest.mark.parametrize("marks", [0, 200])
def test_edges_match_sort_based_reference_regardless_of_min_marks(
    training, table, monkeypatch, marks
):
    monkeypatch.setattr(binning, "MIN_MARKS", marks)
    folds = [None, 0, 2]
    for fold, edges in zip(
        folds, training.edges_per_fold(FEATURES, 8, folds), strict=True
    ):
        train_mask = table["fold"] != fold
        assert edges.tolist() == [
            reference_bin_edges(table[name][train_mask], 8) for name in FEATURES
        ]


def test_few_values_are_shuffled_and_every_row_is_counted(training):
    counts = binning.count_boundary_values(
        training.rows.select("fine"), 9_000, 1, 8, [None]
    ).toPandas()
    assert counts.n.sum() == 9_000
    assert len(counts) < 200
