"""Text cleaning expressions: missing-value placeholders, unit suffixes, id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value once trimmed and lower-cased.
NULL_TOKENS = ("", "null")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_placeholder(col: Column | str) -> Column:
    """True when a text value is missing: NULL, blank after trimming, or 'null' in any case."""
    c = _c(col)
    return c.isNull() | F.lower(F.trim(c)).isin(*NULL_TOKENS)


def clean_text(col: Column | str) -> Column:
    """NULL for a placeholder, otherwise the value unchanged."""
    c = _c(col)
    return F.when(~is_placeholder(c), c)


def leading_decimal(col: Column | str, dtype: str = "decimal(9,2)") -> Column:
    """The leading decimal number of a text such as '12.4km', '12.4 km', '13KM' or '13'."""
    c = F.trim(_c(col).cast("string"))
    return F.regexp_extract(c, r"^(\d+(\.\d+)?)", 1).try_cast(dtype)


def leading_integer(col: Column | str) -> Column:
    """The leading whole number of a text such as '25mins', '25 minute' or '25'."""
    c = F.trim(_c(col).cast("string"))
    return F.regexp_extract(c, r"^(\d+)", 1).try_cast("int")


def parse_timestamp(col: Column | str) -> Column:
    """Text in ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone; NULL if it does not parse."""
    c = F.trim(_c(col).cast("string"))
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), c.try_cast("timestamp_ntz")
    )


def id_list(col: Column | str) -> Column:
    """A comma-separated id list as ``array<int>``.

    Entries are trimmed; blank entries and entries that are not whole numbers
    are dropped; order and repeats are kept.  NULL, blank or 'null' give an
    empty array, never NULL.
    """
    c = _c(col)
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: F.trim(x))
    numeric = F.filter(parts, lambda x: x.rlike(r"^[0-9]+$"))
    ids = F.filter(F.transform(numeric, lambda x: x.try_cast("int")), lambda x: x.isNotNull())
    return F.when(is_placeholder(c), F.array().cast("array<int>")).otherwise(ids)
