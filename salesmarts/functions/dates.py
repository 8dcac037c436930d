"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    day_number = F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day_number)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in whole days as an int; NULL if either is NULL."""
    return F.datediff(_c(later), _c(earlier))


def month_start(d: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_c(d), "month")


def month_text(d: str | Column) -> Column:
    """The month as ``yyyy-MM`` text."""
    return F.date_format(_c(d), "yyyy-MM")


def year_month_number(d: str | Column) -> Column:
    """The month as the integer ``yyyyMM`` (202403 for March 2024)."""
    c = _c(d)
    return (F.year(c) * 100 + F.month(c)).cast("int")
