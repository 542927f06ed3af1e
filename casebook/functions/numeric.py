"""Exact arithmetic for reported ratios.

Reported percentages and means are rounded half up.  Computing them in
floating point, or with a fixed intermediate decimal scale, can round a value
that lies exactly on a half the wrong way; these helpers work in integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def half_up_ratio(num: Column | str, den: Column | str, scale: int, precision: int = 18) -> Column:
    """``round(num / den, scale)`` with halves rounded away from zero, exactly.

    ``num`` and ``den`` must be integral.  NULL when ``den`` is 0 or NULL.
    The result is ``decimal(precision, scale)``.
    """
    n = _c(num).cast("decimal(38,0)") * F.lit(10**scale).cast("decimal(38,0)")
    d = _c(den).cast("decimal(38,0)")
    a = (F.abs(n) * 2 + F.abs(d)).cast("decimal(38,0)")
    b = (F.abs(d) * 2).cast("decimal(38,0)")
    # Integer quotient: a - a % b is an exact multiple of b.
    whole = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(F.signum(n) * F.signum(d) < 0, -whole).otherwise(whole)
    value = (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)


def exact_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as ``decimal(38,18)``, for sums of fractions that are rounded later."""
    return F.when(
        _c(den) != 0, _c(num).cast("decimal(38,18)") / _c(den).cast("decimal(20,0)")
    )
