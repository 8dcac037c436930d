"""Parsing expressions for all-text feeds.

Each parser accepts one well-defined form and gives NULL for anything else;
values are never guessed. Trimming removes surrounding spaces only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four sales regions, in their canonical spelling.
REGIONS = ["North America", "EMEA", "APAC", "LATAM"]

# Patterns end in \z (end of text): $ would also match before a final line break.
_DIGITS = r"^[0-9]+\z"
_PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# yyyy-MM-dd, optionally followed by T and a time of day.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: str | Column) -> Column:
    """Trimmed text, with empty text as NULL."""
    return F.nullif(F.trim(_c(col)), F.lit(""))


def is_blank(col: str | Column) -> Column:
    """True for non-NULL text that is empty after trimming."""
    return F.trim(_c(col)) == F.lit("")


def parse_digits(text: Column) -> Column:
    """A bigint from plain decimal digits; NULL otherwise or on overflow."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_prefixed_number(text: Column, prefix: str) -> Column:
    """``n`` from ``<prefix><digits>``; NULL for any other form."""
    digits = F.regexp_extract(text, "^" + prefix.replace("-", r"\-") + r"([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """A date from ``yyyy-MM-dd`` or ``yyyy-MM-ddT<time>``; impossible dates give NULL."""
    return F.when(text.rlike(_ISO_DATE), F.substring(text, 1, 10).try_cast("date"))


def parse_plain_decimal(text: Column, precision: int, scale: int) -> Column:
    """A decimal from plain digits with an optional leading minus and point."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def canonical_region(text: Column) -> Column:
    """A known region in its canonical spelling, matched case-insensitively; other text as given."""
    upper = F.upper(text)
    expr = None
    for name in REGIONS:
        cond = upper == F.lit(name.upper())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(text)
