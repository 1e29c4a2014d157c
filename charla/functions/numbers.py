"""Exact decimal arithmetic for reported ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(x: Column, m: Column) -> Column:
    """Exact integer division of non-negative longs (no floating rounding)."""
    return ((x - F.pmod(x, m)) / m).cast("bigint")


def ratio_half_up(numerator: Column, denominator: Column, scale: int, type_: str) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``scale``.

    Computed in integers, so there is no double rounding: with
    ``q = |n| * 10^scale``, the rounded magnitude is ``(2q + d) div (2d)``.
    NULL when the denominator is 0 or NULL.
    """
    factor = 10**scale
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    magnitude = _floor_div(F.abs(n) * (2 * factor) + d, d * 2)
    units = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, (units.cast("decimal(38,0)") / F.lit(factor)).cast(type_))


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator`` as DECIMAL(27,2), rounded half up."""
    return ratio_half_up(numerator * 100, denominator, 2, "decimal(27,2)")
