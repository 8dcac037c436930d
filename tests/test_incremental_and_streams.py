"""Incremental loads and streams: restarts, late rows and repeats give the full-rebuild result."""

import datetime as dt
import os
import time
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmarts import schemas
from salesmarts.operators import periods, staging
from salesmarts.plans import incremental
from tests.conftest import rows

T0 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def landed(spark):
    """Lines landing over ten hours: repeats, a redelivery, late rows for old days, and dirty rows."""
    lines = []
    for h in range(10):
        at = T0 + dt.timedelta(hours=h)
        lines.append((100 + h, 1 + h % 3, 501 + h % 2, 2, Decimal("10.50"), dt.date(2024, 12, 20 + h % 5), at))
    lines.append(lines[3])  # exact repeat within one landing
    lines.append(lines[4][:6] + (T0 + dt.timedelta(hours=8, minutes=5),))  # redelivered later
    lines.append((200, 7, 503, 1, Decimal("99.99"), dt.date(2023, 6, 1), T0 + dt.timedelta(hours=9)))  # late row
    lines.append((201, None, 503, 1, None, None, T0 + dt.timedelta(hours=6)))  # NULL price and date
    lines.append((202, 7, None, 0, Decimal("5.00"), dt.date(2024, 12, 21), T0 + dt.timedelta(hours=7)))  # zero quantity
    return spark.createDataFrame(lines, schemas.RAW_SALES)


def _state(scratch, label):
    return os.path.join(scratch, f"{label}_{uuid.uuid4().hex[:8]}")


def test_incremental_load_with_a_stopped_run(spark, scratch, landed):
    state = _state(scratch, "load")
    for j, hours in enumerate([3, 6, 9]):
        seen = landed.where(F.col("extracted_at") < F.lit(T0 + dt.timedelta(hours=hours)))
        if j == 1:
            incremental.incremental_sales_load(spark, seen, state, stop_before_commit=True)
        out = incremental.incremental_sales_load(spark, seen, state)
        assert rows(out) == rows(seen)
    assert rows(incremental.incremental_sales_load(spark, landed, state)) == rows(landed)
    assert rows(incremental.incremental_sales_load(spark, landed, state)) == rows(landed)


def test_daily_refresh_tracks_full_rebuild(spark, scratch, landed):
    state = _state(scratch, "daily")
    for j, hours in enumerate([2, 5, 8, 10]):
        seen = landed.where(F.col("extracted_at") < F.lit(T0 + dt.timedelta(hours=hours)))
        if j == 2:
            incremental.refresh_daily_summary(spark, seen, state, stop_before_commit=True)
        out = incremental.refresh_daily_summary(spark, seen, state)
        assert rows(out) == rows(periods.daily_sales_summary(staging.stage_sales_strict(seen)))
    final = incremental.refresh_daily_summary(spark, landed, state)
    assert rows(final) == rows(periods.daily_sales_summary(staging.stage_sales_strict(landed)))
    assert any(r["sale_date"] == dt.date(2023, 6, 1) for r in final.collect())


def _land(df, source_dir, name):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(source_dir, name))


def test_repeated_autumn_hour_loads_every_row_once(spark, scratch, landed, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        first = dt.datetime(2025, 10, 26, 0, 30, tzinfo=dt.timezone.utc)  # 02:30 local time, which comes again an hour later
        at = lambda when: landed.limit(1).withColumn("extracted_at", F.timestamp_seconds(F.lit(int(when.timestamp()))))
        source, copy, days = at(first), _state(scratch, "autumn_copy"), _state(scratch, "autumn_days")
        for rows_landed in (1, 2, 3, 3):
            assert incremental.incremental_sales_load(spark, source, copy).count() == rows_landed
            incremental.refresh_daily_summary(spark, source, days)
            assert sum(r["rows_loaded"] for r in incremental.committed_runs(spark, days)) == rows_landed
            if rows_landed < 3:
                source = source.unionByName(at(first + dt.timedelta(minutes=30 * rows_landed)))
    finally:
        monkeypatch.undo()
        time.tzset()


def test_one_commit_per_run_number(spark, scratch):
    state = _state(scratch, "commit")
    incremental._commit(spark, state, 1, 5, 1, "a")
    with pytest.raises(Exception, match="exists"):
        incremental._commit(spark, state, 1, 6, 1, "b")
    assert [r["output"] for r in incremental.committed_runs(spark, state)] == ["a"]
