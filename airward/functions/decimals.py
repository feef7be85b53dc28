"""Deterministic means and rounding with decimal semantics.

Floating-point sums depend on row order, so a mean at a rounding tie or a threshold could differ
between runs. Decimal sums give the same result regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide

_HIGH_PRECISION_DECIMAL = "decimal(28,18)"


def exact_mean(column: str) -> Column:
    """Return the double nearest to a column's decimal mean, ignoring nulls.

    Values are summed as decimals with scale 18. Any residual that the decimal cannot represent (zero for
    real readings) is summed separately as a double, so an outlier does not affect how other values are summed.
    """
    value, count = col(column), F.count(column)
    decimal_value = value.try_cast(_HIGH_PRECISION_DECIMAL)
    residual = value - coalesce(decimal_value.cast("double"), lit(0.0))
    return try_divide(coalesce(F.sum(decimal_value), lit(0)), count).cast(
        "double"
    ) + try_divide(F.sum(residual), count)


def rounded_mean(column: str, scale: int) -> Column:
    """Return the exact mean of a column, rounded half away from zero."""
    return F.round(exact_mean(column), scale)


def round_half_up(value: Column, scale: int) -> Column:
    """Round a sum, difference or product half away from zero, after removing floating-point error."""
    return F.round(rint(value * 1e9) / 1e9, scale)


def format_decimal(value: Column, scale: int) -> Column:
    """Format a number as a string with exactly `scale` decimal places."""
    return value.try_cast(f"decimal(38,{scale})").cast("string")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)
