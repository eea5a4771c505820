"""Exact arithmetic for reports. Monetary amounts and percentages never use floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

TOTAL_TYPE = "decimal(38,2)"


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def total(amount: Column | str) -> Column:
    """Sum a decimal column of scale 2, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a decimal column of scale 2, returning 0 if there are no non-null values."""
    return coalesce(total(amount), lit(0).cast(TOTAL_TYPE))


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide and round once, half away from zero. Return null unless the denominator is positive.

    Decimal division rounds to its own scale, so casting the result would cause double rounding. Truncating to one
    extra digit keeps exactly what the final rounding needs.
    """
    digits = scale + 1
    truncated = call_function(
        "div", numerator * lit(10**digits).cast("bigint"), denominator
    )
    quotient = truncated * lit(Decimal(1).scaleb(-digits))
    return when(denominator > 0, quotient.cast(f"decimal({precision},{scale})"))


def percentage(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null unless ``denominator`` is positive."""
    return rounded_ratio(numerator * 100, denominator, 5, scale)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if ``denominator`` is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
