"""Tests that the skew-resistant window operators match a plain window over each whole group."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlife.operators import ranks, rolling
from fleetlife.operators.joins import CYCLES_PER_BLOCK
from tests import brute_force as brute
from tests.awkward_fleet import LONG_HISTORY_CYCLES
from tests.compare import assert_same_rows, rows


def to_spark(spark, pdf):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf.sample(frac=1), preserve_index=False)
    )


@pytest.fixture(scope="module")
def histories():
    rng = np.random.default_rng(1)
    two_per_block = range(1, 10**6, CYCLES_PER_BLOCK // 2)
    cycles = {
        1: LONG_HISTORY_CYCLES,
        2: [5],
        3: range(-6000, 6000, 900),
        4: two_per_block,
    }
    pdf = pd.DataFrame(
        [(u, c) for u in cycles for c in cycles[u]], columns=["unit_nr", "cycle"]
    )
    values = pd.Series(rng.integers(6, size=len(pdf)) / 2)
    return pdf.assign(x=values.mask(rng.random(len(pdf)) < 0.4))


@pytest.mark.parametrize(("window", "min_periods"), [(1, 1), (2, 2), (5, 1), (12, 4)])
def test_rolling_means_span_block_boundaries_and_gaps(
    spark, histories, window, min_periods
):
    expected = histories.assign(
        roll_x=brute.trailing_mean(histories, "x", window, min_periods)
    )
    smoothed = rolling.rolling_mean(
        to_spark(spark, histories), ["x"], window, min_periods
    )
    assert_same_rows(smoothed, expected)


def test_incremental_update_prunes_blocks_and_recomputes_all_affected_windows(
    spark, histories
):
    is_changed = histories.index.isin([3, 203, 400, 401, 700, len(histories) - 1])
    changes = to_spark(spark, histories[is_changed])
    affected = rolling.filter_affected_blocks(to_spark(spark, histories), changes)
    assert affected.where("unit_nr = 4").count() < 60
    assert affected.where("unit_nr IN (2, 3)").isEmpty()
    window_has_change = (
        brute.trailing_mean(histories.assign(changed=is_changed), "changed") > 0
    )
    expected = histories.assign(roll_x=brute.trailing_mean(histories, "x"))[
        window_has_change
    ]
    assert_same_rows(
        rolling.recompute_affected_means(affected, changes, ["x"]).drop("n_window"),
        expected,
    )


def test_running_totals_continue_across_range_partitions(spark, many_partitions):
    groups = [None] * 300 + ["big"] * 600 + list("abcabc")
    pdf = pd.DataFrame({"group": groups, "step": range(len(groups))})
    totals = ranks.add_running_totals(
        to_spark(spark, pdf), {"total": F.col("step")}, [F.desc("step")], by=["group"]
    )
    expected = pdf[::-1].groupby("group", dropna=False).step.cumsum()
    assert_same_rows(totals, pdf.assign(total=expected))
