"""Date expressions: short text dates, Sunday-first week numbers, month keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_short_date(col: Column | str) -> Column:
    """Unpadded ``d/M/yy`` text as a date; years 00-69 are 20xx and 70-99 are 19xx.

    Text that is not a valid date gives NULL.
    """
    c = F.trim(_c(col))
    parsed = F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), F.try_to_date(c, "d/M/yy"))
    return F.when(F.year(parsed) >= 2070, F.add_months(parsed, -1200)).otherwise(parsed)


def sunday_week(col: Column | str) -> Column:
    """Week of the year counted from Sunday, 0-53; days before the first Sunday are week 0."""
    c = _c(col)
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_c(col).cast("date"), "month")


def month_index(col: Column | str) -> Column:
    """Months since year 0 (year x 12 + month - 1): consecutive months differ by 1."""
    c = _c(col)
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def month_from_index(col: Column | str) -> Column:
    """The first day of the month with the given :func:`month_index`."""
    c = _c(col)
    return F.make_date(F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))
