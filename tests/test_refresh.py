"""Appends followed by a refresh of the warehouse marts. The sales lines are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmarts import schemas
from salesmarts.plans import refresh
from salesmarts.plans.warehouse import run_warehouse_job
from salesmarts.sources import append, catalog
from tests.conftest import rows

DAY = dt.date(2025, 3, 30)
LANDED = dt.datetime(2025, 6, 1)


def sales(spark, lines):
    full = [(i, *line[:4], line[4], LANDED) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(full, schemas.RAW_SALES)


def line(customer, product, quantity, price, days=0):
    from decimal import Decimal

    return customer, product, quantity, None if price is None else Decimal(price), None if days is None else DAY + dt.timedelta(days=days)


OLD = [line(1, 10, 1, "5.00"), line(1, 11, 2, "1.00", 1), line(2, 10, 1, "7.50", 2), line(3, 12, 1, "100.00", 40), line(None, 13, 1, "2.00"), line(4, 14, 9, "9.00", None)]
NEW = [line(1, 12, 3, "4.00", 2), line(9, 14, 1, "900.00", 3), line(2, 10, 0, "7.50"), line(5, 11, 1, None), line(6, None, 1, "1.00", None), line(None, 10, 1, "1.25", 40)]


@pytest.fixture
def warehouse(spark):
    db = catalog.scratch_database(spark, "refresh")
    run_warehouse_job(spark, sales(spark, OLD), db, report=False)
    return db


def pending(spark, lines):
    return spark.createDataFrame([(1, i, *line) for i, line in enumerate(lines, 1)], schemas.PENDING_SALES)


def rebuilt(spark, lines):
    db = catalog.scratch_database(spark, "whole")
    run_warehouse_job(spark, sales(spark, lines), db, report=False)
    return marts(spark, db)


def marts(spark, db):
    return {name: rows(spark.table(f"{db}.{name}")) for name in refresh.warehouse_marts()}


def test_refresh_equals_a_rebuild(spark, warehouse):
    before = marts(spark, warehouse)
    report = {r.table_name: r for r in refresh.append_and_refresh(spark, pending(spark, NEW), warehouse, "first").collect()}
    after = marts(spark, warehouse)
    assert after == rebuilt(spark, OLD + NEW)
    assert {name: r.row_count for name, r in report.items()} == {name: len(found) for name, found in after.items()}
    assert {name: r.changed_rows for name, r in report.items()} == {name: len(set(after[name]) - set(before[name])) for name in after}
    assert report["customer_product_affinity"].total_revenue == 5 + 2 + 7.5 + 100 + 81 + 12 + 900
    again = refresh.append_and_refresh(spark, pending(spark, NEW), warehouse, "first")
    assert again.count() == 5 and marts(spark, warehouse) == after and spark.table(f"{warehouse}.raw_sales").count() == len(OLD + NEW)


def test_lines_that_staging_drops_change_nothing(spark, warehouse):
    before = marts(spark, warehouse)
    report = refresh.append_and_refresh(spark, pending(spark, NEW[2:4]), warehouse, "dropped").collect()
    assert marts(spark, warehouse) == before and {r.changed_rows for r in report} == {0}
    empty = refresh.append_and_refresh(spark, pending(spark, NEW).limit(0), warehouse, "empty").collect()
    assert marts(spark, warehouse) == before and {r.changed_rows for r in empty} == {0}


def test_stopped_run_keeps_the_marts_and_appends_once(spark, warehouse, monkeypatch):
    before = marts(spark, warehouse)
    write = refresh.write_version

    def fail(df, db, name):
        if name == "monthly_sales_summary":
            raise OSError("disk lost")
        return write(df, db, name)

    monkeypatch.setattr(refresh, "write_version", fail)
    with pytest.raises(OSError):
        refresh.append_and_refresh(spark, pending(spark, NEW), warehouse, "stopped")
    assert marts(spark, warehouse) == before
    monkeypatch.undo()
    refresh.append_and_refresh(spark, pending(spark, NEW), warehouse, "stopped")
    assert marts(spark, warehouse) == rebuilt(spark, OLD + NEW)


def test_named_batches_are_appended_once(spark, warehouse):
    table = f"{warehouse}.raw_sales"
    first = rows(append.append_sales_batch(table, pending(spark, NEW), LANDED, "a"))
    assert rows(append.append_sales_batch(table, pending(spark, NEW), LANDED, "a")) == first
    second = append.append_sales_batch(table, pending(spark, NEW), LANDED, "b")
    assert second.agg(F.min("order_id")).first()[0] == len(OLD + NEW) + 1
    assert spark.table(table).count() == len(OLD + NEW + NEW)


@pytest.mark.parametrize("most", [0, 3, 100])
def test_keys_are_found_however_many_are_sent(spark, monkeypatch, most):
    monkeypatch.setattr(refresh, "MOST_SENT_KEYS", most)
    held = spark.createDataFrame([(a, b) for a in range(6) for b in range(4)] * 2, "a long, b long")
    keys = spark.createDataFrame([(1, 1), (1, 2), (2, 9), (5, 0)], "a long, b long")
    wanted = {(1, 1), (1, 2), (5, 0)}
    assert rows(refresh.of_keys(held, keys)) == sorted([*wanted] * 2)
    assert rows(refresh.of_keys(held, keys, among=False)) == sorted((a, b) for a in range(6) for b in range(4) if (a, b) not in wanted for _ in "12")


def test_refresh_moves_no_lines_to_find_touched_keys(spark, warehouse):
    lines = sales(spark, OLD).repartition(2).checkpoint()  # of unknown size, as large tables without statistics are
    keys = spark.createDataFrame([(1,), (4,)], "customer_id int").repartition(2).checkpoint()
    mart = refresh.warehouse_marts()["customer_metrics"]
    staged = refresh.staging.stage_sales_strict(lines)
    new_lines = staged.join(keys, "customer_id", "left_semi").checkpoint()
    after = refresh.refresh_mart(mart, spark.table(f"{warehouse}.customer_metrics"), staged, new_lines)
    joins = [step for step in after._jdf.queryExecution().sparkPlan().toString().splitlines() if "LeftSemi" in step]
    assert joins and all("BroadcastHashJoin" in step for step in joins)
