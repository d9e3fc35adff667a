"""Tests that labels use the narrowest lossless dtype, as they are shuffled once per tree."""

import pytest

from fleetlife.models import TrainingSet


@pytest.mark.parametrize(
    ("label", "expected"),
    [(255, "u1"), (256, "u2"), (65_536, "f8"), (-1, "f8"), (0.5, "f8")],
)
def test_single_label_can_widen_dtype(spark, label, expected):
    df = spark.range(3, numPartitions=1).selectExpr(f"IF(id = 2, {label}, id) label")
    assert TrainingSet(df, 3, 1).label_type == expected
