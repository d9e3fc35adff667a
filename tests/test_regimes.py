"""Tests for rounding, regime keys and per-regime normalisation."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fleetlife.functions.numbers import plain_decimal, round_half_even
from fleetlife.operators.regimes import RegimeNormalizer, add_regime_key
from fleetlife.stages import store
from tests.compare import rows

SCHEMA = "os_1 DOUBLE, os_2 DOUBLE, os_3 DOUBLE, sns_4 DOUBLE"


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame([(float(value),) for value in values], "x DOUBLE")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_rounding_matches_numpy_on_ties(spark, decimals):
    ties = np.arange(-505, 505, 10) / 10 ** (decimals + 1)
    assert evaluate(spark, lambda x: round_half_even(x, decimals), ties) == [
        *ties.round(decimals)
    ]


def test_plain_decimal_uses_shortest_positional_notation(spark):
    rng = np.random.default_rng(0)
    cases = [
        0,
        100,
        -92.5,
        1e7,
        1.25e7,
        12345678.5,
        1e-4,
        -1.25e-5,
        2e23,
        0.1 + 0.2,
        1.7e308,
    ]
    values = [*cases, *(rng.normal(size=300) * 10.0 ** rng.integers(-12, 15, 300))]
    expected = [np.format_float_positional(float(value), trim="0") for value in values]
    assert evaluate(spark, plain_decimal, values) == expected


def test_regime_keys_normalise_negative_zero_and_format_null_as_nan(spark):
    settings = [
        (-0.3, -0.0004, -0.0),
        (8.5, 0.25, 100.0),
        (9.5, 0.35, 92.5),
        (None, 0.2501, None),
    ]
    keyed_df = add_regime_key(
        spark.createDataFrame([(*row, None) for row in settings], SCHEMA)
    )
    expected = ["0.0-0.0-0.0", "8.0-0.2-100.0", "10.0-0.4-92.5", "nan-0.3-nan"]
    assert [row.regime for row in keyed_df.collect()] == expected


@pytest.fixture(scope="module")
def train(spark):
    """Return three regimes: varying with a null setting, constant, and single-reading."""
    varying = [(1.2, None, 9.0, value) for value in (1.0, 3.0, 5.0, None)]
    constant = 7 * [(2.0, 0.0, 9.0, 0.1)]
    single = [(3.0, 0.0, 9.0, 4.0)]
    return spark.createDataFrame(varying + constant + single, SCHEMA)


@pytest.fixture(scope="module")
def later(spark):
    settings = [(0.9, None), (2.0, 0.0), (3.0, 0.0), (4.0, 0.0)]
    return spark.createDataFrame([(*pair, 9.0, 7.0) for pair in settings], SCHEMA)


def test_unseen_regimes_are_dropped_by_default(train, later):
    result = RegimeNormalizer(["sns_4"]).fit(train).transform(later)
    assert rows(result, "os_1", "z_4") == [(0.9, 2.0), (2.0, None), (3.0, None)]


def test_unseen_regimes_are_kept_in_null_mode(train, later):
    result = RegimeNormalizer(["sns_4"], unseen="null").fit(train).transform(later)
    assert rows(result, "os_1", "z_4", "regime_seen")[2:] == [
        (3, None, True),
        (4, None, False),
    ]


def test_unseen_regimes_raise_in_error_mode(train, later):
    normalizer = RegimeNormalizer(["sns_4"], unseen="error").fit(train)
    assert normalizer.transform(train).count() == 12
    with pytest.raises(SparkRuntimeException, match="unseen regime {4.0"):
        normalizer.transform(later).collect()


def test_saved_normalizer_preserves_rounding_precision(train, later, tmp_path):
    normalizer = RegimeNormalizer(["sns_4"], decimals={"os_3": 0, "os_1": -1}).fit(
        train
    )
    loaded = store(normalizer, str(tmp_path / "normalizer"))
    assert len(rows(loaded.transform(later))) == 4
    assert rows(loaded.transform(later)) == rows(normalizer.transform(later))
