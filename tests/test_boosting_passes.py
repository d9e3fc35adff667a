"""Tests for the partitioning used by gradient boosting's many short passes."""

import numpy as np

from fleetlife.models import blocks


def test_coalesce_blocks_uses_one_partition_per_core_unless_row_limit_is_exceeded(
    spark,
):
    cores = spark.sparkContext.defaultParallelism
    rdd = spark.sparkContext.parallelize(range(5 * cores), 5 * cores)
    small_rdd, large_rdd = (
        blocks.coalesce_blocks(rdd, n) for n in (1, 2 * cores * blocks.MAX_CACHED_ROWS)
    )
    assert (small_rdd.getNumPartitions(), large_rdd.getNumPartitions()) == (
        cores,
        2 * cores,
    )
    assert sorted(small_rdd.collect()) == list(range(5 * cores))
