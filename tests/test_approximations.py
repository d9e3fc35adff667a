"""Tests that sketch-based jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd

from fleetlife.jobs import exploration, screening, sql
from fleetlife.schema import MEASURES, SENSORS
from fleetlife.sources.tables import get_table_path
from tests.compare import assert_same_rows, rows, run_sql


def test_approx_spearman_is_within_tolerance(spark, data_dir):
    exact = run_sql(screening.SENSOR_CORRELATIONS_SQL, data_dir)
    assert_same_rows(screening.approx_spearman(spark, data_dir), exact, tolerance=0.005)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    unpivot_sql = sql.unpivot(sql.with_regime("varied_train"), SENSORS, "sensor")
    values = run_sql(
        f"SELECT regime, sensor, x FROM {unpivot_sql} WHERE x IS NOT NULL", data_dir
    )
    groups = {
        key: x.to_numpy()
        for key, x in values.to_pandas().groupby(["regime", "sensor"]).x
    }
    actual = exploration.approx_sensor_quantiles(spark, data_dir).collect()
    assert sorted((row.regime, row.sensor) for row in actual) == sorted(groups)
    for regime, sensor, n, *quantiles in actual:
        x = groups[regime, sensor]
        assert n == len(x) and quantiles == sorted(quantiles)
        for probability, value in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            assert value in x
            assert (x < value).sum() <= (probability + 0.002) * n + 1
            assert (x <= value).sum() >= (probability - 0.002) * n - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    table = pd.read_parquet(get_table_path(data_dir, "steady_train"))
    actual = exploration.approx_distinct_values(spark, data_dir).collect()
    assert sorted(row.feature for row in actual) == sorted(MEASURES)
    for feature, n_values, n_distinct in actual:
        assert n_values == table[feature].count()
        assert (
            abs(n_distinct - table[feature].nunique())
            <= 0.03 * table[feature].nunique()
        )
