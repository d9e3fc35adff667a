"""Data quality checks for the assumptions that labelling and smoothing make about their input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.functions import text
from fleetlife.operators.frames import all_not_null
from fleetlife.operators.rolling import add_rolling_aggregates
from fleetlife.schema import MEASURES, get_reading_keys, get_unit_keys


def trajectory_audit(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Report duplicate rows, cycle gaps and incomplete readings per unit of a table as stored."""
    readings = rows.groupBy(*get_reading_keys(rows)).agg(
        F.count("*").alias("n_rows"),
        F.bool_or(~all_not_null(measures)).alias("incomplete"),
    )
    lagged = add_rolling_aggregates(
        readings, {"previous_cycle": F.min("cycle")}, window=2
    )
    gap_size = F.greatest(F.col("cycle") - F.col("previous_cycle") - 1, F.lit(0))
    return lagged.groupBy(*get_unit_keys(rows)).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_readings"),
        F.min("cycle").alias("first_cycle"),
        F.max("cycle").alias("last_cycle"),
        F.count_if(gap_size > 0).alias("n_gaps"),
        F.max(gap_size).alias("longest_gap"),
        F.count_if("incomplete").alias("incomplete_readings"),
    )


def delivery_audit(
    lines: DataFrame, truth: DataFrame, expected: DataFrame
) -> DataFrame:
    """Report unusable lines, unit counts and whether ground truth matches test units, per delivery.

    Every ``delivery_id`` in ``expected`` is reported, even if it has no lines.
    """
    truth_lines = truth.withColumns({"split": F.lit("test"), "truth_line": F.lit(True)})
    units = (
        _count_lines_per_unit(lines)
        .join(truth_lines, ["delivery_id", "split", "unit_nr"], "full")
        .unionByName(expected.select("delivery_id"), allowMissingColumns=True)
    )
    has_readings = F.coalesce("n_readings", F.lit(0)) > 0
    is_test_unit = has_readings & (F.col("split") == "test")
    n_lines = F.col("n_lines")
    return units.groupBy("delivery_id").agg(
        _sum_or_zero(n_lines).alias("n_lines"),
        _sum_or_zero(F.col("n_blank")).alias("blank_lines"),
        _sum_or_zero(F.when(~has_readings, n_lines - F.col("n_blank"))).alias(
            "rejected_lines"
        ),
        _sum_or_zero(F.when(has_readings, n_lines - F.col("n_readings"))).alias(
            "replaced_lines"
        ),
        F.count_if(has_readings & (F.col("split") == "train")).alias("train_units"),
        F.count_if(is_test_unit).alias("test_units"),
        F.count("truth_line").alias("truth_lines"),
        F.count_if(is_test_unit & F.col("rul_last").isNull()).alias("unlabelled_units"),
        F.bool_and(is_test_unit == F.col("truth_line").isNotNull()).alias("aligned"),
    )


def _count_lines_per_unit(lines: DataFrame) -> DataFrame:
    """Count lines and readings per unit. Blank and malformed lines fall under a null unit."""
    line = F.col("line")
    fields = F.when(text.is_reading(line), text.split_fields(line, 2))
    per_reading = (
        lines.withColumn("fields", fields)
        .groupBy(
            "delivery_id",
            "split",
            F.get("fields", 0).cast("bigint").alias("unit_nr"),
            F.get("fields", 1).cast("bigint").alias("cycle"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(text.is_blank(line)).alias("n_blank"),
        )
    )
    return per_reading.groupBy("delivery_id", "split", "unit_nr").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_blank").alias("n_blank"),
        F.count("cycle").alias("n_readings"),
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
