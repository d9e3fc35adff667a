"""Partition documents into size-balanced shards with similar metadata.

The shards are the leaves of a k-d tree (Bentley, 1975). Rows are processed only with built-in
column functions, and the tree itself takes just a few numbers per shard.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetlife.llm.joins import apply_edits, skew_join
from fleetlife.operators.ranks import add_row_numbers
from fleetlife.storage import write_scratch_table

# A row's sort key along a dimension is its quantised coordinate followed by a tie-breaking hash.
COORDINATE_BITS = 22
TIE_BITS = 40

# Each pass over the rows narrows the key range around a median by this factor.
MEDIAN_BINS = 256

# As fractions of one shard's bytes: the allowed split error, and the largest co-located group.
SPLIT_TOLERANCE = 0.002
MAX_GROUP_SHARE = 0.01


def assign_shards(
    docs: DataFrame,
    size: str,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
    together: str | None = None,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``shard`` and ``slot`` (0-based rank by id within it).

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. Each node is split at
    the ``size``-weighted median of its widest dimension, relative to the whole table, until each
    leaf holds one shard's bytes. A shard deviates from that target by at most about the size of its
    largest document, or by under 1% if documents are small. With too few documents, some shards
    are empty.

    Numeric ``dimensions`` keep their order, with null and non-finite values first; other types are
    ordered by hash. A value that is too frequent for one shard is split across shards. Null or
    negative sizes count as 0. Documents with the same value of ``together`` are co-located in one
    shard, unless their total size exceeds both the largest document and 1% of a shard.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or positive target_bytes"
        )
    if not dimensions:
        raise ValueError("give at least one dimension")
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    rows = write_scratch_table(
        docs.filter(F.col("doc_id").isNotNull())
        .select(
            "doc_id",
            F.greatest(F.col(size).cast("bigint"), F.lit(0)).alias("bytes"),
            F.xxhash64(together or "doc_id").alias("tie"),
            *(
                _dimension_value(docs, name).alias(axes[i])
                for i, name in enumerate(dimensions)
            ),
        )
        .dropDuplicates(["doc_id"])
    )
    stats = rows.agg(
        F.zeroifnull(F.sum("bytes")).alias("bytes"),
        F.zeroifnull(F.max("bytes")).alias("largest"),
        *(F.array(F.min(axis), F.max(axis)).alias(axis) for axis in axes),
    ).first()
    shards = shards or max(math.ceil(stats["bytes"] / target_bytes), 1)
    shard_bytes = stats["bytes"] / shards

    points = rows.withColumns(
        {axis: _quantise_coordinate(axis, *stats[axis]) for axis in axes}
    )
    if together:
        max_group_bytes = max(stats["largest"], MAX_GROUP_SHARE * shard_bytes)
        points = _colocate_groups(points, axes, max_group_bytes)
    assigned = _partition_by_kd_tree(
        points, axes, shards, SPLIT_TOLERANCE * shard_bytes
    ).select("doc_id", "shard")
    numbered = add_row_numbers(assigned, "slot", order=["doc_id"], by=["shard"])
    return numbered.withColumn("slot", F.col("slot") - 1)


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with files and rows sorted by ``slot``.

    ``assignments`` is the output of ``assign_shards``. Unmatched documents go to the null shard.
    """
    positions = assignments.select("doc_id", F.struct("shard", "slot"))
    assigned = apply_edits(docs, positions, lambda position: position)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _dimension_value(docs: DataFrame, name: str) -> Column:
    if not isinstance(docs.schema[name].dataType, NumericType):
        return F.hash(name).cast("double")
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _quantise_coordinate(
    axis: str, min_value: float | None, max_value: float | None
) -> Column:
    if min_value == max_value:
        return F.lit(0).cast("bigint")
    scaled = (F.col(axis) / 2 - min_value / 2) / (max_value / 2 - min_value / 2)
    return F.zeroifnull(F.floor(scaled * (2**COORDINATE_BITS - 1)))


def _colocate_groups(
    points: DataFrame, axes: list[str], max_group_bytes: float
) -> DataFrame:
    """Give each small group the coordinates of its first document.

    Groups over ``max_group_bytes`` get a per-document tie-breaker instead, so they can be split.
    """
    groups = write_scratch_table(
        points.groupBy("tie").agg(
            F.count("*").alias("occurrences"),
            (F.sum("bytes") <= max_group_bytes).alias("is_light"),
            *(F.min_by(axis, "doc_id").alias(f"first_{axis}") for axis in axes),
        )
    )
    is_small = F.col("is_light")
    updates = {
        axis: F.when(is_small, F.col(f"first_{axis}")).otherwise(F.col(axis))
        for axis in axes
    }
    updates["tie"] = F.when(is_small, F.col("tie")).otherwise(F.xxhash64("doc_id"))
    joined = skew_join(points, groups, ["tie"])
    return write_scratch_table(joined.withColumns(updates).select(*points.columns))


def _partition_by_kd_tree(
    points: DataFrame, axes: list[str], shards: int, tolerance: float
) -> DataFrame:
    """Add ``shard`` by splitting all nodes of a level at once. A node's id is its first shard."""
    assigned = points.withColumn("shard", F.lit(0))
    leaf_counts = {0: shards}
    while max(leaf_counts.values(), default=1) > 1:
        widths = F.array(*(F.max(axis) - F.min(axis) for axis in axes))
        nodes = assigned.groupBy("shard").agg(F.sum("bytes"), widths).collect()
        leaf_counts = {node: leaf_counts[node] for node, _, _ in nodes}
        nodes = [row for row in nodes if leaf_counts[row["shard"]] > 1]
        split_axes = {node: spans.index(max(spans)) for node, _, spans in nodes}
        left_counts = {node: leaf_counts[node] // 2 for node in split_axes}
        targets = {
            node: size * left_counts[node] / leaf_counts[node]
            for node, size, _ in nodes
        }

        coordinate = F.array(*axes)[_lookup_by_node(split_axes).cast("int")]
        key = F.shiftleft(coordinate, TIE_BITS) + F.pmod("tie", F.lit(2**TIE_BITS))
        keyed = assigned.withColumn("key", key)
        is_right = F.col("key") >= _lookup_by_node(
            _find_weighted_medians(keyed, targets, tolerance)
        )
        shard_offset = F.when(is_right, _lookup_by_node(left_counts)).otherwise(0)
        assigned = keyed.withColumn(
            "shard", (F.col("shard") + shard_offset).cast("int")
        )
        for node, count in left_counts.items():
            leaf_counts[node], leaf_counts[node + count] = (
                count,
                leaf_counts[node] - count,
            )
    return assigned


def _find_weighted_medians(
    keyed: DataFrame, targets: dict[int, float], tolerance: float
) -> dict[int, int]:
    """Find each node's split key, with about ``targets[node]`` bytes below it, without sorting rows.

    Each pass builds a histogram of bytes by key and narrows the search to the bin in which the
    cumulative sum reaches the target.
    """
    ranges = dict.fromkeys(targets, (0, 2 ** (COORDINATE_BITS + TIE_BITS) - 1))
    split_keys = {}
    while ranges:
        min_key = _lookup_by_node({node: low for node, (low, _) in ranges.items()})
        widths = {
            node: (high - low) // MEDIAN_BINS for node, (low, high) in ranges.items()
        }
        raw_bin = F.call_function(
            "div", F.col("key") - min_key, _lookup_by_node(widths) + 1
        )
        bin_nr = F.when(F.col("key") < min_key, -1).otherwise(
            F.least(raw_bin, F.lit(MEDIAN_BINS))
        )
        is_pending = _lookup_by_node(dict.fromkeys(ranges, 1)) == 1
        bins = keyed.groupBy("shard", F.when(is_pending, bin_nr).alias("bin")).agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("bytes").alias("bytes"),
        )
        running_total = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bin"))
        target = _lookup_by_node({node: math.ceil(targets[node]) for node in ranges})
        median_bins = (
            bins.withColumn("so_far", running_total)
            .filter(F.col("so_far") >= target)
            .groupBy("shard")
            .agg(F.min(F.struct("low", "high", "bytes", "so_far")))
        )
        for node, (low, high, bin_bytes, cum_bytes) in median_bins.collect():
            if ranges.pop(node, None) is None:
                continue
            deficit = targets[node] - (cum_bytes - bin_bytes)
            excess = cum_bytes - targets[node]
            if low < high and min(deficit, excess) > tolerance:
                ranges[node] = low, high
            else:
                split_keys[node] = low if deficit < excess else high + 1
    return split_keys


def _lookup_by_node(values: Mapping[int, int]) -> Column:
    """Look up each row's node (its ``shard`` column) in ``values``, defaulting to 0."""
    entries = (f"{values.get(node, 0)}L" for node in range(max(values, default=0) + 1))
    return F.expr(f"coalesce(get(array({', '.join(entries)}), shard), 0L)")
