"""Exact rounding helpers on integer and decimal columns.

They use integral division (``div``, truncating toward zero) on exact integers, so no
binary floating-point or rounded decimal quotient is ever rounded a second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def percent_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half-up to 2 decimals, as double; NULL when whole is 0.
    For non-negative counts: (20000 * part + whole) div (2 * whole) hundredths."""
    p = part.cast("decimal(38,0)")
    w = whole.cast("decimal(38,0)")
    hundredths = int_div(p * F.lit(20000) + w, w * F.lit(2))
    return F.when(whole > 0, (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("double"))


def mean_half_away(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean of a decimal column with ``scale`` places, from its exact ``total`` and
    ``count``, rounded half away from zero to a whole number (decimal(16,0)); NULL when
    count is 0."""
    units = (total * F.lit(10**scale)).cast("decimal(38,0)")
    denom = count.cast("decimal(38,0)") * F.lit(10**scale)
    magnitude = int_div(F.abs(units) * F.lit(2) + denom, denom * F.lit(2))
    return F.when(count > 0, (F.signum(units).cast("long") * magnitude).cast("decimal(16,0)"))


def trunc_div(total: Column, count: Column) -> Column:
    """total / count truncated toward zero, as int; NULL when count is 0."""
    return F.when(count > 0, int_div(total, count).cast("int"))
