"""The session settings the marts rely on, and dates cut in UTC whatever the session zone."""

import datetime as dt

from salesmarts.functions import utc_date


def test_session_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.ui.enabled") == "false"


def test_landing_dates_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(utc_date("ts").alias("d")).collect()[0]["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2025, 1, 1)
