"""Typing of the all-text regional feed, on values made up for the test."""

import datetime as dt
from decimal import Decimal

from salesmarts import schemas
from salesmarts.operators import quality, staging


def _feed(spark, rows):
    full = [r + (None,) * (8 - len(r)) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_SALES_DATA)


def test_each_column_parses_one_form(spark):
    feed = _feed(
        spark,
        [
            ("ORD-17", " 5000 ", "2025-03-04", " emea ", "20.50", "0.08", "save10", " Completed "),
            ("ORD-18", "5001", "2025-03-04T00:00:00", "north america", "-3.5", "8%", "", "PENDING"),
            ("X-19", "50a", "2025-02-30", "", "1,204.50", "0,08", "welcome", "unknown"),
            ("ORD-", "-5", "31/12/2025", "Mars", "$99.90", "N/A", None, None),
            ("  ", None, "2025-3-04", None, "N/A", ".5", "   ", ""),
        ],
    )
    got = [r.asDict() for r in staging.clean_regional_orders(feed).collect()]
    assert [r["order_number"] for r in got] == [17, 18, None, None, None]
    assert [r["order_id"] for r in got] == ["ORD-17", "ORD-18", "X-19", "ORD-", None]
    assert [r["customer_id"] for r in got] == [5000, 5001, None, None, None]
    assert [r["order_date"] for r in got] == [dt.date(2025, 3, 4), dt.date(2025, 3, 4), None, None, None]
    assert [r["region"] for r in got] == ["EMEA", "North America", None, "Mars", None]
    assert [r["gross_amount"] for r in got] == [Decimal("20.50"), Decimal("-3.50"), None, None, None]
    assert [r["tax_rate"] for r in got] == [Decimal("0.0800"), None, None, None, Decimal("0.5000")]
    assert [r["discount_code"] for r in got] == ["SAVE10", None, "WELCOME", None, None]
    assert [r["order_status"] for r in got] == ["completed", "pending", "unknown", None, None]


def test_profile_counts_nulls_blanks_distincts_and_untyped(spark):
    feed = _feed(spark, [("ORD-1", "7"), ("ORD-1", " "), ("bad", None), ("ORD-2", "x")])
    prof = {r["column_name"]: r for r in quality.regional_feed_profile(feed).collect()}
    assert [r for r in prof] == schemas.REGIONAL_COLUMNS
    assert (prof["order_id"]["distinct_values"], prof["order_id"]["untyped_values"]) == (3, 1)
    c = prof["customer_id"]
    assert (c["null_values"], c["blank_values"], c["distinct_values"], c["untyped_values"]) == (1, 1, 3, 1)
    assert prof["region"]["null_values"] == 4 and prof["region"]["untyped_values"] == 0


def test_id_collisions_ignore_pure_repeats(spark):
    feed = _feed(spark, [("ORD-1", "5"), ("ORD-1", "5"), ("ORD-2", "5"), ("ORD-2", "6"), ("ORD-2", "6")])
    got = [(r["order_id"], r["rows_count"], r["distinct_rows"]) for r in quality.regional_id_collisions(feed).collect()]
    assert got == [("ORD-2", 3, 2)]


def test_line_breaks_are_not_trimmed_away(spark):
    # made-up values with a trailing line break, which only spaces-trimming would keep
    feed = _feed(spark, [("ORD-5\n", "7\n", "2025-03-04\n", None, "20.50\n", "0.08\n")])
    got = staging.clean_regional_orders(feed).collect()[0]
    assert (got["order_number"], got["customer_id"], got["order_date"], got["gross_amount"], got["tax_rate"]) == (None,) * 5
