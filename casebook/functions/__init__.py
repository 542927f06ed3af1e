"""Column expressions shared by the jobs."""

from casebook.functions.text import (
    clean_text,
    id_list,
    is_placeholder,
    leading_decimal,
    leading_integer,
    parse_timestamp,
)
from casebook.functions.dates import month_index, month_start, parse_short_date, sunday_week
from casebook.functions.numeric import exact_div, half_up_ratio

__all__ = [
    "clean_text",
    "id_list",
    "is_placeholder",
    "leading_decimal",
    "leading_integer",
    "parse_timestamp",
    "month_index",
    "month_start",
    "parse_short_date",
    "sunday_week",
    "exact_div",
    "half_up_ratio",
]
