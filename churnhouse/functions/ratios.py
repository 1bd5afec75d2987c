"""Rates and means computed with exact arithmetic and rounded once.

In floating point, 23 / 160 rounds to 14.37 percent, but the exact 14.375 rounds to 14.38. Decimal division rounds
implicitly, so the quotient is instead truncated to three decimal places and the third digit determines the rounding.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, nullifzero, zeroifnull

BinEdges = Sequence[int | Decimal]


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the ratio as `decimal(digits, 2)`, rounding half away from zero. Division by zero returns null."""
    thousandths = call_function("div", numerator * 1000, nullifzero(denominator))
    return (thousandths * lit(Decimal("0.001"))).cast(f"decimal({digits},2)")


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` to two decimal places, or null if `total` is 0."""
    return rounded_ratio(part * 100, total, digits=9)


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return zeroifnull(F.sum(amount)).cast("decimal(24,2)")


def band(measure_col: str, edges: BinEdges) -> Column:
    """Return the 0-based bin index of a measure. A value equal to an edge falls in the higher bin."""
    value = col(measure_col)
    return sum(((value >= edge).cast("int") for edge in edges), lit(0))
