"""Exact arithmetic helpers for score sums and ratios.

Floating-point sums depend on the order rows arrive in, so two engines (or two
runs with different partitioning) can disagree in the last bit and break a tie
differently. Scores are therefore summed as fixed-point integers: each term is
rounded to ``decimals`` places, scaled to a long, summed exactly, and divided
once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_point(col: Column, decimals: int = 6) -> Column:
    """``col`` rounded half-up to ``decimals`` places, as a scaled long."""
    scale = 10**decimals
    return F.round(F.round(col, decimals) * F.lit(float(scale))).cast("long")


def exact_sum(col: Column, decimals: int = 6) -> Column:
    """Exact sum of the rounded terms as a scaled long; 0 when nothing is summed."""
    return F.coalesce(F.sum(fixed_point(col, decimals)), F.lit(0).cast("long"))


def from_fixed_point(col: Column, decimals: int = 6) -> Column:
    return col.cast("double") / F.lit(float(10**decimals))


def guarded_ratio(numerator: Column, denominator: Column, factor: Column) -> Column:
    """0 when either side is 0, else (numerator / denominator) * factor.

    A null factor gives null; the zero guard applies before it.
    """
    either_zero = (numerator == 0) | (denominator == 0)
    return F.when(either_zero, F.lit(0.0)).otherwise(F.try_divide(numerator.cast("double"), denominator) * factor)
