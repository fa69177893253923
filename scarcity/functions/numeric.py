"""Exact rounding. Ratios and means are rounded half away from zero from their
integer numerator and denominator, so no intermediate decimal or float rounding
can move a value across a rounding boundary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as a
    double; null when ``den`` is 0 or null. Both inputs are integral.

    With ``a = 2 * |num| * 10**scale + den`` and ``b = 2 * den`` the rounded
    magnitude is ``floor(a / b)``, computed in integers."""
    factor = 10**scale
    n = num.cast("long")
    d = den.cast("long")
    a = F.abs(n) * (2 * factor) + d
    b = d * 2
    magnitude = F.call_function("div", a, F.nullif(b, F.lit(0)))
    value = F.when(magnitude == 0, F.lit(0.0)).otherwise(
        F.signum(n) * magnitude.cast("double") / F.lit(float(factor))
    )
    return F.when(d > 0, value)


def percent(num: Column, den: Column, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; null when ``den`` is 0."""
    return rounded_ratio(num * 100, den, scale)


def rounded_mean(col: Column, scale: int = 0) -> Column:
    """Mean of the non-null integral values, rounded half away from zero; null
    when there are none. An aggregate expression."""
    return rounded_ratio(F.sum(col), F.count(col), scale)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds; 0, not null, when there are none."""
    return F.count_if(cond)
