"""The feed parsers against plain-Python reference parsers, on generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmarts.functions.text import parse_digits, parse_iso_date, parse_plain_decimal

PIECES = ["0", "1", "7", "9", "12", "2025", "-", ".", ",", " ", "T", ":", "a", "%", "$", "\n", "00", "30", "31", "02"]
texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=1, max_size=60)
dates = st.lists(
    st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", "T00:00:00", "T23:59", "T24:00", "x"])),
    min_size=1,
    max_size=60,
).map(lambda xs: [f"{y:04d}-{m:02d}-{d:02d}{t}" for y, m, d, t in xs])


def ref_decimal(s: str, scale: int, precision: int):
    if not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    try:
        d = Decimal(s).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** (precision - scale) else None


def ref_digits(s: str):
    return int(s) if re.fullmatch(r"[0-9]+", s) and int(s) < 2**63 else None


def ref_date(s: str):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _parse(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["p"] for r in df.select("i", expr(F.col("s")).alias("p")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(texts)
def test_plain_decimals(spark, values):
    assert _parse(spark, values, lambda c: parse_plain_decimal(c, 12, 2)) == [ref_decimal(v, 2, 12) for v in values]


@settings(max_examples=5, deadline=None)
@given(texts)
def test_plain_digits(spark, values):
    assert _parse(spark, values, parse_digits) == [ref_digits(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(dates)
def test_iso_dates(spark, values):
    assert _parse(spark, values, parse_iso_date) == [ref_date(v) for v in values]
