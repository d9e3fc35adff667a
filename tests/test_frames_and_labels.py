"""Tests for projections, filters and RUL labels on small DataFrames."""

import pytest

from fleetlife.operators import frames, labels, rolling
from tests.compare import rows


@pytest.fixture(scope="module")
def readings(spark):
    values = {1: [1.0, 2.0, 2.0, 4.0, 5.0, 10.0], 2: [3.0, 6.0, 4.0]}
    data = [
        (u, c, x, 0.1, None)
        for u, xs in values.items()
        for c, x in enumerate(xs, start=1)
    ]
    schema = "unit_nr LONG, cycle LONG, x DOUBLE, flat DOUBLE, gone DOUBLE"
    return spark.createDataFrame(data, schema)


def test_projections_reject_unknown_columns(readings):
    assert (
        frames.select_features(readings, drop=["flat", "gone"]).columns
        == readings.columns[:3]
    )
    assert frames.select_features(readings, keep=["x", "cycle"]).columns == [
        "x",
        "cycle",
    ]
    with pytest.raises(ValueError, match="sns_99"):
        frames.select_features(readings, drop=["sns_99"])
    with pytest.raises(ValueError, match="sns_99"):
        frames.training_frame(labels.label_rul(readings), ["x", "sns_99"])


def test_columns_are_renamed_suffixed_and_reordered(readings):
    arranged = frames.arrange_columns(
        readings, {"x": "y"}, suffix="_mean", order=["flat_mean"]
    )
    assert arranged.columns == ["flat_mean", "unit_nr", "cycle", "y_mean", "gone_mean"]


def test_align_features_rejects_overlapping_columns(readings):
    with pytest.raises(ValueError, match="flat"):
        frames.align_features(readings, readings.drop("x", "gone"))


def test_rul_filter_upper_bound_is_exclusive(readings):
    filtered = frames.filter_trajectories(
        labels.label_rul(readings), units=[1, 9], rul_below=2
    )
    assert rows(filtered, "unit_nr", "cycle", "rul") == [(1, 5, 1), (1, 6, 0)]


def test_censored_labels_add_ground_truth_rul_and_are_capped(spark, readings):
    truth_df = spark.createDataFrame([(1, 122), (2, 7)], "unit_nr LONG, rul_last LONG")
    labelled = rows(
        labels.label_rul_censored(readings, truth_df), "unit_nr", "cycle", "label"
    )
    assert [row[-1] for row in labelled] == [125, 125, 125, 124, 123, 122, 9, 8, 7]


def test_missing_ground_truth_produces_null_labels(spark, readings):
    truth_df = spark.createDataFrame([(2, None)], "unit_nr LONG, rul_last LONG")
    assert rows(labels.label_rul_censored(readings, truth_df), "label") == 3 * [(None,)]
    assert rows(
        labels.label_rul_censored(readings, truth_df, how="left"), "label"
    ) == 9 * [(None,)]
