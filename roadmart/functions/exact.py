"""Means and rates rounded with exact integer arithmetic.

Floating-point error can round ties the wrong way: 23/80 is 28.75 percent, yet `round(100 * avg(...), 1)`
returns 28.7. To avoid this, rows are summed as integers and each group's quotient is rounded in integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """Divide two integers, rounding half away from zero. Return null unless the denominator is positive."""
    scale = 10**places
    dividend = numerator.cast(WIDE_INTEGER) * (2 * scale)
    divisor = F.when(denominator > 0, denominator.cast(WIDE_INTEGER))
    adjusted_dividend = F.when(numerator < 0, dividend - divisor).otherwise(
        dividend + divisor
    )
    return integer_divide(adjusted_dividend, divisor * 2) / float(scale)


def safe_rate(part: Column, total: Column, places: int = 6) -> Column:
    """Return `part` as a fraction of `total`, rounding half to even. An empty total (0/0) yields 0."""
    scale = 10**places
    dividend = part.cast(WIDE_INTEGER) * scale
    divisor = F.greatest(total, F.lit(1))
    quotient = integer_divide(dividend, divisor)
    midpoint_offset = dividend % divisor * 2 - divisor
    should_round_up = (midpoint_offset > 0) | (
        (midpoint_offset == 0) & (quotient % 2 == 1)
    )
    return (quotient + should_round_up.cast("int")) / float(scale)


def exact_median(values: Column | str, frequency: Column | int = 1) -> Column:
    """Return the exact median of a group, averaging the two middle values when the count is even.

    Spark keeps one counter per distinct value and partially aggregates before the shuffle, so this suits
    columns with a bounded range, such as validated volumes, regardless of group size.
    """
    return F.percentile(values, 0.5, frequency)
