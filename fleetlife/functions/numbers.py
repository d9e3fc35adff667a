"""Column expressions for rounding and formatting doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int | None) -> Column:
    """Scale, round half to even and rescale, matching NumPy; ``decimals=None`` skips rounding.

    Spark's ``bround`` rounds the decimal representation instead and differs on ties such as 0.545.
    Negative zero is normalised to zero so that both produce the same grouping key.
    """
    if decimals is None:
        return value + 0.0
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def plain_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest round-trip string with a decimal point and no exponent."""
    text = value.cast("string")
    sign = F.when(value < 0, "-").otherwise("")
    fixed_point = F.transform(
        _lossless_scientific_strings(F.abs(value)), _scientific_to_decimal
    )[0]
    return F.when(text.contains("E"), F.concat(sign, fixed_point)).otherwise(text)


def _lossless_scientific_strings(magnitude: Column) -> Column:
    """Return the 15-, 16- and 17-digit scientific strings that round-trip, shortest first."""
    candidates = F.array(
        *(F.format_string(f"%.{places}e", magnitude) for places in (14, 15, 16))
    )
    return F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == magnitude
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    """Convert ``1.2500e-04`` to ``0.000125`` and ``1.2500e+07`` to ``12500000.0``."""
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    point_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), point_pos + 1), "0")
    at_least_one = F.concat(
        F.left(padded, point_pos), F.lit("."), F.substr(padded, point_pos + 1)
    )
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
    return F.when(point_pos > 0, at_least_one).otherwise(below_one)
