"""Exact decimal arithmetic for means and ratios.

Spark's decimal ``avg`` keeps only four digits beyond the input scale, so
rounding its result to two decimals rounds twice and can be off by one unit.
These helpers divide the exact sum by the count instead; Spark's decimal
division keeps at least twenty fractional digits for the operand sizes used
here, and ``round`` on a decimal rounds half away from zero. Divisions go
through ``try_divide`` so an empty group yields null instead of an error
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def dec(precision: int, scale: int) -> DecimalType:
    return DecimalType(precision, scale)


def _as_decimal_sum(total: Column, integral: bool) -> Column:
    # An integral sum divided by a count would give a double; keep it decimal.
    return total.cast(DecimalType(20, 0)) if integral else total


def quotient(total: Column, number: Column, scale: int, precision: int, integral: bool = False) -> Column:
    """``total / number``, exact and rounded half away from zero to ``scale`` decimals."""
    return F.round(F.try_divide(_as_decimal_sum(total, integral), number), scale).cast(dec(precision, scale))


def exact_mean(
    col: str | Column, scale: int, precision: int = 10, integral: bool = False
) -> Column:
    """Mean of the non-null values, rounded half away from zero to ``scale`` decimals.

    Null when there is no value. Set ``integral`` for integer inputs such as
    the 0/1 flags.
    """
    c = F.col(col) if isinstance(col, str) else col
    return quotient(F.sum(c), F.count(c), scale, precision, integral)


def ratio_of_counts(numerator: Column, denominator: Column, scale: int = 4, precision: int = 5) -> Column:
    """Ratio of two integer counts, exact and rounded half away from zero."""
    return F.round(
        F.try_divide(numerator.cast(DecimalType(20, 0)), denominator.cast(DecimalType(20, 0))),
        scale,
    ).cast(dec(precision, scale))


def ratio_of_decimals(
    numerator: Column, denominator: Column, scale: int = 4, precision: int = 5
) -> Column:
    """Ratio of two decimal sums, exact and rounded half away from zero."""
    return F.round(F.try_divide(numerator, denominator), scale).cast(dec(precision, scale))


def sum_or_zero(col: str | Column, precision: int, scale: int) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(dec(precision, scale))


