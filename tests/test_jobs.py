"""Jobs and sinks: versioned rebuilds, gates, verification, reports, serving tables and appends."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmarts import schemas
from salesmarts.operators import periods, quality, staging, topk
from salesmarts.plans.model import run_model_job
from salesmarts.plans.report import summary_report
from salesmarts.plans.warehouse import run_warehouse_job
from salesmarts.sources import append, catalog, partitioned, serving, sync
from salesmarts.sources.tables import load_csv_seed, read_table, write_csv_seed
from tests.conftest import rows


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "raw_sales")


def test_failed_rebuild_keeps_previous_version(spark):
    db = catalog.scratch_database(spark, "t")
    catalog.materialize_table(spark.range(3), db, "m")
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 2)).cast("int").alias("id"))
    with pytest.raises(Exception):
        catalog.materialize_table(bad, db, "m")
    assert rows(spark.table(f"{db}.m")) == [(0,), (1,), (2,)]
    catalog.materialize_table(spark.range(2), db, "m")
    assert rows(spark.table(f"{db}.m")) == [(0,), (1,)]


def test_warehouse_rerun_gives_identical_marts(spark, raw):
    db = catalog.scratch_database(spark, "wh")
    first = rows(run_warehouse_job(spark, raw, db, report=False))
    snapshot = {m: rows(spark.table(f"{db}.{m}")) for m, _ in first}
    second = rows(run_warehouse_job(spark, raw, db, report=False))
    assert first == second
    assert {m: rows(spark.table(f"{db}.{m}")) for m, _ in first} == snapshot
    assert [m for m, _ in first] == sorted(["customer_metrics", "product_analysis", "daily_sales_summary", "monthly_sales_summary", "customer_product_affinity"])


def test_warehouse_fails_before_marts_on_empty_input(spark, raw):
    db = catalog.scratch_database(spark, "wh")
    with pytest.raises(quality.EmptyTableError):
        run_warehouse_job(spark, raw.where(F.lit(False)), db)
    assert not spark.catalog.tableExists(f"{db}.customer_metrics")


def test_verify_searches_every_database(spark, raw):
    first, second = catalog.scratch_database(spark, "a"), catalog.scratch_database(spark, "b")
    with pytest.raises(LookupError, match="raw_sales"):
        quality.verify_table(spark, "raw_sales", [first, second, "no_such_database"])
    sync.sync_table(raw, second, "raw_sales")
    found = quality.verify_table(spark, "raw_sales", [first, second]).collect()[0]
    assert found["database"] == second and found["row_count"] == raw.count()
    assert found["columns"] == [f.name for f in schemas.RAW_SALES.fields]
    sync.sync_table(raw.where(F.lit(False)), first, "raw_sales")
    with pytest.raises(quality.EmptyTableError, match="raw_sales"):
        quality.verify_table(spark, "raw_sales", [first, second])


def test_gate_names_first_empty_table(spark):
    tables = {"a": spark.range(2), "b": spark.range(0), "c": spark.range(0)}
    with pytest.raises(quality.EmptyTableError, match="table b is empty"):
        quality.check_not_empty(spark, tables)
    ok = quality.check_not_empty(spark, {"a": spark.range(2), "d": spark.range(1)}).collect()
    assert [(r["table_name"], r["row_count"], r["passed"]) for r in ok] == [("a", 2, True), ("d", 1, True)]


def test_report_skips_absent_marts_and_never_raises(spark, raw):
    db = catalog.scratch_database(spark, "rep")
    sync.sync_table(raw, db, "raw_sales")
    only_raw = summary_report(spark, db, f"{db}.raw_sales").collect()
    assert [(r["section"], r["metric"]) for r in only_raw] == [("raw", "records")]
    broken = summary_report(spark, db, f"{db}.no_such_table").collect()
    assert broken == []


def test_schema_validation_reports_then_fails(spark):
    specs = spark.createDataFrame(
        [("t", "ID", "bigint"), ("t", "amount", "decimal"), ("t", "when", "date"), ("t", "gone", "string")],
        schemas.SCHEMA_SPECS,
    )
    table = spark.createDataFrame([], "id bigint, amount decimal(12,2), when timestamp, extra string")
    report = {r["column_name"]: (r["actual_type"], r["status"]) for r in quality.validate_schema(specs, {"t": table}, fail=False).collect()}
    assert report == {"ID": ("bigint", "ok"), "amount": ("decimal(12,2)", "ok"), "when": ("timestamp", "mismatch"), "gone": (None, "missing")}
    with pytest.raises(quality.SchemaValidationError, match="t.gone") as failed:
        quality.validate_schema(specs, {"t": table})
    assert failed.value.report.count() == 4


def test_publish_creates_once_and_appends_each_time(spark, raw):
    db = catalog.scratch_database(spark, "model")
    serving_db = catalog.scratch_database(spark, "serving")
    counts = {r["table_name"]: r["row_count"] for r in run_model_job(spark, raw, db, as_of=dt.date(2027, 1, 1), publish=True, serving_db=serving_db).collect()}
    published = {n: spark.table(f"{serving_db}.{n}").count() for n in serving.SERVING_TABLES}
    assert published == counts
    serving.publish_marts(spark, {"customer_metrics": spark.table(f"{db}.customer_metrics")}, serving_db)
    assert spark.table(f"{serving_db}.customer_metrics").count() == 2 * counts["customer_metrics"]
    assert dict(spark.table(f"{serving_db}.customer_segments").dtypes)["last_order_date"] == "date"


def test_publish_narrows_timestamps(spark):
    db = catalog.scratch_database(spark, "serving")
    serving.create_serving_tables(spark, db)
    metrics = spark.createDataFrame(
        [(1, 2, 3.0, 1.5, dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 2, 1, 0, 1))],
        "customer_id bigint, total_orders bigint, total_revenue double, avg_order_value double, first_order_date timestamp, last_order_date timestamp",
    )
    serving.publish_table(metrics, f"{db}.customer_metrics", "customer_id")
    got = spark.table(f"{db}.customer_metrics").collect()[0]
    assert (got["first_order_date"], got["last_order_date"]) == (dt.date(2024, 1, 1), dt.date(2024, 2, 1))


def test_sync_reports_rows_and_bytes(spark, raw):
    db = catalog.scratch_database(spark, "sync")
    stats = sync.sync_tables(spark, [("c1", raw, "raw_sales", "raw_copy")], db).collect()[0]
    assert stats["records"] == raw.count() and stats["bytes"] > 0
    assert rows(spark.table(f"{db}.raw_copy")) == rows(raw)


def test_month_partitions_hold_their_months_in_order(spark, raw):
    db = catalog.scratch_database(spark, "part")
    table = partitioned.write_month_partitioned(raw, db, "by_month")
    assert table.count() == raw.count()
    march = spark.table(f"{db}.by_month").where("order_month = 202403")
    want = raw.where((F.year("order_date") == 2024) & (F.month("order_date") == 3))
    assert rows(march.drop("order_month")) == rows(want)
    assert "PartitionFilters: [isnotnull(order_month" in march._jdf.queryExecution().executedPlan().toString()
    assert table.where("order_month IS NULL").count() == raw.where("order_date IS NULL").count()
    partitioned.write_month_partitioned(raw.limit(10), db, "by_month")
    assert spark.table(f"{db}.by_month").count() == 10


def test_sales_append_continues_ids(spark, data_root):
    db = catalog.scratch_database(spark, "land")
    existing = spark.createDataFrame(
        [(5, 1, 1, 1, Decimal("1.00"), dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)), (9, 1, 1, 1, Decimal("1.00"), None, dt.datetime(2024, 1, 1))],
        schemas.RAW_SALES,
    )
    sync.sync_table(existing, db, "raw_sales")
    pending = spark.createDataFrame(
        [(2, 1, 7, 501, 1, Decimal("2.00"), None), (1, 2, 8, None, -1, None, dt.date(2024, 1, 2)), (1, 1, 9, 502, 0, Decimal("0.00"), None)],
        schemas.PENDING_SALES,
    )
    new = append.append_sales_batch(f"{db}.raw_sales", pending, dt.datetime(2025, 1, 1)).collect()
    assert [(r["order_id"], r["customer_id"]) for r in sorted(new, key=lambda r: r["order_id"])] == [(10, 9), (11, 8), (12, 7)]
    assert spark.table(f"{db}.raw_sales").count() == 5


def test_regional_append_uses_largest_plain_number(spark):
    db = catalog.scratch_database(spark, "land")
    existing = spark.createDataFrame([("ORD-41",), ("ORD-9",), (" ORD-99",), ("ORD-7x",)], "order_id string").select(
        "order_id", *[F.lit(None).cast("string").alias(c) for c in schemas.REGIONAL_COLUMNS[1:]]
    )
    sync.sync_table(existing, db, "raw_sales_data")
    pending = spark.createDataFrame([(1, 2, "5"), (1, 1, "6")], "batch_no bigint, line_no int, customer_id string").select(
        "batch_no", "line_no", "customer_id", *[F.lit(None).cast("string").alias(c) for c in schemas.REGIONAL_COLUMNS[2:]]
    )
    new = append.append_regional_batch(f"{db}.raw_sales_data", pending).collect()
    assert sorted((r["order_id"], r["customer_id"]) for r in new) == [("ORD-42", "6"), ("ORD-43", "5")]


def test_csv_seed_round_trip_with_nulls(spark, raw, scratch):
    path = os.path.join(scratch, "seed_csv")
    seed = raw.select(*schemas.SEED_SALES.fieldNames())
    write_csv_seed(seed, path)
    loaded = load_csv_seed(spark, path)
    assert loaded.schema == schemas.SEED_SALES
    assert rows(loaded) == rows(seed)


def test_unfit_values_per_expected_column(spark):
    texts = [" 12 ", "1.50", "-3", "1,204.5", "", None, "2025-02-30", "2025-02-28T23:59:00", "$9"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "Text string, n int")
    specs = [("t", "text", kind) for kind in ("bigint", "decimal", "decimal(3,1)", "date", "string")] + [("t", "N", "bigint"), ("t", "gone", "int")]
    got = [(r.filled_values, r.unfit_values) for r in quality.unfit_value_counts({"t": df}, specs).collect()]
    assert got == [(7, 5), (7, 4), (7, 4), (7, 6), (7, 0), (9, 0), (None, None)]


def test_replaced_table_has_the_new_columns(spark):
    db = catalog.scratch_database(spark, "schema")
    sync.sync_table(spark.createDataFrame([(1, "a")], "id bigint, x string"), db, "t")
    changed = spark.createDataFrame([("7", 2.5)], "id string, y double")
    sync.sync_table(changed, db, "t")
    assert spark.table(f"{db}.t").dtypes == changed.dtypes and rows(spark.table(f"{db}.t")) == [("7", 2.5)]


def test_stopped_append_adds_nothing_and_a_rerun_adds_the_batch_once(spark, monkeypatch):
    db = catalog.scratch_database(spark, "append")
    feed = "order_id string, customer_id string"
    catalog.materialize_table(spark.createDataFrame([("ORD-9", "1"), ("ORD-0" + "0" * 40 + "3", "2")], feed), db, "feed")
    batch = spark.createDataFrame([(1, 2, "b"), (1, 1, "a")], "batch_no bigint, line_no int, customer_id string")

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as stopped:
        stopped.setattr(append, "move_into_place", stop)
        with pytest.raises(RuntimeError):
            append.append_regional_batch(f"{db}.feed", batch)
    assert spark.table(f"{db}.feed").count() == 2
    append.append_regional_batch(f"{db}.feed", batch)
    append.append_regional_batch(f"{db}.feed", batch)
    assert rows(spark.table(f"{db}.feed").where("order_id like 'ORD-1%'")) == [("ORD-10", "a"), ("ORD-11", "b"), ("ORD-12", "a"), ("ORD-13", "b")]
    too_long = spark.createDataFrame([("ORD-1" + "0" * 38, "1")], feed)
    with pytest.raises(Exception, match="38 digits"):
        append.largest_id(too_long, "order_id", "ORD-")


def test_faulty_daily_summary_shows_as_a_mismatch(spark, raw):
    strict = staging.stage_sales_strict(raw)
    daily = periods.daily_sales_summary(strict)
    faulty = daily.withColumn("total_orders", F.col("total_orders") + 1)
    monthly = periods.monthly_sales_summary(strict)
    assert {r.matches for r in periods.daily_monthly_reconciliation(daily, monthly).collect()} == {True}
    assert {r.matches for r in periods.daily_monthly_reconciliation(faulty, monthly).collect()} == {False}


def test_preview_with_order(spark):
    df = spark.range(20).select((F.col("id") * 7 % 20).alias("v"))
    assert [r["v"] for r in topk.preview_table(df, 3, ["v"]).collect()] == [0, 1, 2]


def test_concurrent_writes_raise_and_keep_each_table_whole(spark):
    db = catalog.scratch_database(spark, "conc")
    catalog.materialize_tables({"a": lambda: spark.range(2), "b": lambda: spark.range(3)}, db)
    bad = lambda: spark.range(5).select((F.lit(1) / (F.col("id") - 2)).cast("int").alias("id"))  # divides by zero when the rows are written
    with pytest.raises(Exception):
        catalog.materialize_tables({"a": lambda: spark.range(4), "b": bad}, db)
    assert spark.table(f"{db}.a").count() == 2
    assert spark.table(f"{db}.b").count() == 3


def test_failed_sync_leaves_the_target_as_it_was(spark, raw):
    db = catalog.scratch_database(spark, "sync")
    sync.sync_table(raw, db, "raw_copy")
    # a source whose rows cannot be produced: the order id divides by zero
    broken = raw.withColumn("order_id", (F.col("order_id") / F.lit(0)).cast("bigint"))
    with pytest.raises(Exception):
        sync.sync_table(broken, db, "raw_copy")
    assert rows(spark.table(f"{db}.raw_copy")) == rows(raw)
