"""Column expressions shared by the operators; all are built-in Spark functions."""

from salesmarts.functions.dates import days_between, month_start, month_text, utc_date, year_month_number
from salesmarts.functions.money import line_amount, mean_of, to_double
from salesmarts.functions.text import (
    blank_to_null,
    canonical_region,
    is_blank,
    parse_digits,
    parse_iso_date,
    parse_plain_decimal,
    parse_prefixed_number,
)

__all__ = [
    "blank_to_null",
    "canonical_region",
    "days_between",
    "is_blank",
    "line_amount",
    "mean_of",
    "month_start",
    "month_text",
    "parse_digits",
    "parse_iso_date",
    "parse_plain_decimal",
    "parse_prefixed_number",
    "to_double",
    "utc_date",
    "year_month_number",
]
