"""Aggregate expressions that are exact and well defined on constant columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def moments(value: Column, sample: bool) -> dict[str, Column]:
    """Return the count, mean and sample or population standard deviation of non-null values.

    Summing identical values introduces floating-point error, which a z-score would amplify. A
    constant group therefore uses its value as the mean and exactly 0 as the standard deviation.
    """
    has_variance = F.min(value) < F.max(value)
    stddev = F.stddev_samp(value) if sample else F.stddev_pop(value)
    return {
        "n_values": F.count(value),
        "mean_value": F.when(has_variance, F.avg(value)).otherwise(F.min(value)),
        "std_value": F.when(has_variance, stddev).when(stddev.isNotNull(), 0.0),
    }


def correlation_from_sums(
    n: Column,
    sum_x: Column,
    sum_y: Column,
    sum_xx: Column,
    sum_yy: Column,
    sum_xy: Column,
) -> Column:
    """Compute Pearson correlation from sums, clamped to [-1, 1]; null if either variance is 0."""
    variance_product = (n * sum_xx - sum_x * sum_x) * (n * sum_yy - sum_y * sum_y)
    correlation = F.try_divide(n * sum_xy - sum_x * sum_y, F.sqrt(variance_product))
    return F.when(
        variance_product > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    )


def root_mean_square(error: Column) -> Column:
    """Compute the root mean square of ``error``, ignoring nulls."""
    return F.sqrt(F.avg(error * error))
