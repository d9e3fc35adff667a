"""Tests that forest training runs over a small number of bounded-size blocks."""

import numpy as np
import pytest

from fleetlife.models import TrainingSet, forest
from fleetlife.models.growth import TreeGrower


@pytest.mark.parametrize(("label", "tasks_a_core"), [("id % 9", 1), ("id / 7", 3)])
def test_small_partitions_are_coalesced_when_sums_are_order_independent(
    spark, label, tasks_a_core
):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 900, 1, 3 * cores).selectExpr(f"{label} label")
    coalesced_df = forest._coalesce_rows(df, TrainingSet(df, 900, 3 * cores))
    assert (coalesced_df.rdd.getNumPartitions(), coalesced_df.count()) == (
        tasks_a_core * cores,
        900,
    )


def test_large_partition_is_split_into_blocks_without_losing_rows(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(forest, "BLOCK_ROWS", 25)
    df = spark.range(0, 70, 1, 1).selectExpr("id row_hash", "id label", "id a")
    grower = TreeGrower(np.array([[5, np.inf]]), 1, 1, True, 0, "u1")
    labels = [
        list(block.labels)
        for block in forest._build_binned_blocks(df, grower).collect()
    ]
    assert labels == [[*range(30)], [*range(30, 60)], [*range(60, 70)]]
