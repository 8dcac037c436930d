"""Hand-worked cases: scores, tiers, segments and the two stagings on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmarts import schemas
from salesmarts.operators import customers, periods, products, scoring, staging
from tests.conftest import rows

D = dt.date


def raw_rows(spark, lines):
    """Sales lines (order, customer, product, qty, price, date) as a raw_sales DataFrame."""
    landed = dt.datetime(2024, 6, 1, 12, 0)
    data = [(o, c, p, q, None if pr is None else Decimal(str(pr)), d, landed) for o, c, p, q, pr, d in lines]
    return spark.createDataFrame(data, schemas.RAW_SALES)


def test_rfm_scores_of_five_customers(spark):
    # With five different values each takes one of the five bins.
    data = [
        ("ann", 12, 90.0, D(2025, 3, 1), D(2025, 3, 31)),
        ("bob", 4, 400.0, D(2025, 1, 1), D(2025, 4, 10)),
        ("cleo", 9, 250.0, D(2025, 2, 1), D(2025, 2, 1)),
        ("dora", 1, 15.0, D(2024, 12, 31), D(2025, 1, 10)),
        ("emil", 6, 1000.0, D(2025, 4, 1), D(2025, 5, 1)),
    ]
    metrics = spark.createDataFrame(
        data, "customer_id string, total_orders bigint, total_revenue double, first_order_date date, last_order_date date"
    ).withColumns({"avg_order_value": F.col("total_revenue") / F.col("total_orders"), "note": F.lit("kept")})
    out = scoring.customer_rfm_analysis(metrics, as_of=D(2025, 5, 11))
    got = rows(out, "customer_id", "customer_lifetime_days", "recency_score", "frequency_score", "monetary_score", "rfm_score")
    assert got == [
        ("ann", 30, 3, 5, 2, 10),
        ("bob", 99, 4, 2, 4, 10),
        ("cleo", 0, 2, 4, 3, 9),
        ("dora", 10, 1, 1, 1, 3),
        ("emil", 30, 5, 3, 5, 13),
    ]
    assert "note" in out.columns


def test_product_cohorts_of_two_products(spark):
    data = [
        ("a", "pen", D(2025, 1, 3), 4.0, 2),
        ("b", "pen", D(2025, 1, 30), 6.0, 3),
        ("c", "pen", D(2025, 2, 1), 1.0, 1),
        ("d", "cup", D(2025, 1, 15), 9.0, 1),
        ("e", "cup", D(2025, 3, 15), 2.5, 5),
        ("f", "cup", D(2025, 3, 16), 2.5, 5),
        ("g", None, D(2025, 3, 16), 2.5, 5),
        ("h", "cup", None, 2.5, 5),
    ]
    staged = spark.createDataFrame(data, "order_id string, product_id string, order_date date, total_amount double, quantity bigint")
    assert rows(products.product_cohorts(staged)) == [
        ("cup", "2025-01", 1, 9.0, 1),
        ("cup", "2025-03", 2, 5.0, 10),
        ("pen", "2025-01", 2, 10.0, 5),
        ("pen", "2025-02", 1, 1.0, 1),
    ]


def test_stagings_differ_on_price(spark):
    raw = raw_rows(
        spark,
        [
            (1, 101, 501, 2, 10.0, D(2024, 1, 1)),
            (2, 101, 501, 0, 10.0, D(2024, 1, 1)),  # zero quantity: dropped by both
            (3, 101, 501, -1, 10.0, D(2024, 1, 1)),  # negative quantity: dropped by both
            (4, 101, 501, None, 10.0, D(2024, 1, 1)),  # NULL quantity: dropped by both
            (5, 101, 501, 1, 0.0, D(2024, 1, 1)),  # zero price: lenient only
            (6, 101, 501, 1, -5.0, D(2024, 1, 1)),  # negative price: lenient only
            (7, 101, 501, 1, None, D(2024, 1, 1)),  # NULL price: lenient only
            (8, None, None, 3, 1.5, None),  # NULL ids and date: kept by both
        ],
    )
    strict = staging.stage_sales_strict(raw)
    lenient = staging.stage_sales_lenient(raw)
    assert sorted(r["order_id"] for r in strict.collect()) == [1, 8]
    assert sorted(r["order_id"] for r in lenient.collect()) == [1, 5, 6, 7, 8]
    amounts = {r["order_id"]: r["total_amount"] for r in lenient.collect()}
    assert amounts[1] == Decimal("20.00") and amounts[7] is None and amounts[8] == Decimal("4.50")
    assert strict.columns == ["order_id", "customer_id", "product_id", "sale_date", "quantity", "unit_price", "total_amount"]
    assert lenient.columns == ["order_id", "customer_id", "product_id", "quantity", "price", "total_amount", "order_date"]


def test_order_counts_rows_in_warehouse_and_ids_in_model(spark):
    raw = raw_rows(spark, [(1, 101, 501, 1, 10.0, D(2024, 1, 1)), (1, 101, 502, 1, 30.0, D(2024, 1, 2))])
    w = customers.customer_metrics(staging.stage_sales_strict(raw)).collect()[0]
    m = customers.customer_order_metrics(staging.stage_sales_lenient(raw)).collect()[0]
    assert (w["total_orders"], w["avg_order_value"], w["unique_products"]) == (2, 20.0, 2)
    assert (m["total_orders"], m["avg_order_value"]) == (1, 20.0)


def test_null_keys_are_groups_only_in_model_marts(spark):
    raw = raw_rows(spark, [(1, None, None, 1, 10.0, D(2024, 1, 1)), (2, 101, 501, 1, 10.0, D(2024, 1, 1))])
    strict, lenient = staging.stage_sales_strict(raw), staging.stage_sales_lenient(raw)
    assert rows(customers.customer_metrics(strict), "customer_id") == [(101,)]
    assert rows(customers.customer_order_metrics(lenient), "customer_id") == [(101,), (None,)]
    assert rows(products.product_price_stats(strict), "product_id") == [(501,)]
    assert rows(products.product_order_stats(lenient), "product_id") == [(501,), (None,)]


def test_segment_and_activity_boundaries(spark):
    metrics = spark.createDataFrame(
        [
            (1, 1, 49.99, D(2024, 1, 1)),
            (2, 1, 50.0, D(2024, 1, 1)),
            (3, 1, 99.99, D(2024, 1, 1)),
            (4, 1, 100.0, D(2024, 1, 1)),
            (5, 1, None, None),
            (6, 1, 10.0, D(2024, 3, 2)),
            (7, 1, 10.0, D(2024, 3, 1)),
            (8, 1, 10.0, D(2024, 5, 1)),
        ],
        "customer_id bigint, total_orders bigint, total_revenue double, last_order_date date",
    ).withColumn("avg_order_value", F.lit(None).cast("double")).withColumn("first_order_date", F.col("last_order_date"))
    out = customers.customer_segments(metrics, as_of=D(2024, 4, 1))
    got = {r["customer_id"]: (r["customer_segment"], r["days_since_last_order"], r["is_active"]) for r in out.collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5)] == ["Low Value", "Medium Value", "Medium Value", "High Value", "Low Value"]
    assert got[5][1:] == (None, False)
    assert got[6][1:] == (30, True)
    assert got[7][1:] == (31, False)
    assert got[8][1:] == (-30, True)


def _stats(spark, revenues):
    data = [(i + 1, 1, 1, r, 1.0, 1.0, 1.0, 1) for i, r in enumerate(revenues)]
    return spark.createDataFrame(
        data,
        "product_id bigint, total_orders bigint, total_quantity_sold bigint, total_revenue double, "
        "avg_price double, min_price double, max_price double, unique_customers bigint",
    )


def test_quantile_tiers_and_cut_points(spark):
    stats = _stats(spark, [10.0, 20.0, 30.0, 40.0])
    tiers = [r["product_tier"] for r in products.product_analysis_quantile(stats).orderBy("product_id").collect()]
    assert tiers == ["Bronze", "Silver", "Silver", "Gold"]
    q = products.revenue_quantiles(stats).collect()[0]
    assert q["p33"] == pytest.approx(19.9) and q["p67"] == pytest.approx(30.1)


def test_lone_or_equal_products_are_gold(spark):
    assert [r["product_tier"] for r in products.product_analysis_quantile(_stats(spark, [5.0])).collect()] == ["Gold"]
    equal = products.product_analysis_quantile(_stats(spark, [7.0, 7.0, 7.0]))
    assert {r["product_tier"] for r in equal.collect()} == {"Gold"}


def _order_stats(spark, revenues):
    data = [(i + 1, 1, 1, r, r, None) for i, r in enumerate(revenues)]
    return spark.createDataFrame(
        data,
        "product_id bigint, order_count bigint, total_quantity_sold bigint, total_revenue double, "
        "avg_order_value double, revenue_std double",
    )


def test_percent_rank_tiers(spark):
    out = products.product_analysis_ranked(_order_stats(spark, [10.0, 20.0, 30.0, 40.0])).orderBy("product_id").collect()
    assert [r["product_tier"] for r in out] == ["Bronze", "Silver", "Gold", "Gold"]
    assert [r["revenue_percentile"] for r in out] == pytest.approx([0.0, 100 / 3, 200 / 3, 100.0])


def test_percent_rank_ties_nulls_and_lone_product(spark):
    out = products.product_analysis_ranked(_order_stats(spark, [5.0, 5.0, None, 9.0, None])).orderBy("product_id")
    got = [(r["revenue_percentile"], r["product_tier"]) for r in out.collect()]
    # ranks: 1, 1, 4 (NULL after all), 3, 4
    assert got == [(0.0, "Bronze"), (0.0, "Bronze"), (75.0, "Gold"), (50.0, "Silver"), (75.0, "Gold")]
    lone = products.product_analysis_ranked(_order_stats(spark, [3.0])).collect()[0]
    assert (lone["revenue_percentile"], lone["product_tier"]) == (0.0, "Bronze")


def test_rank_bins_are_not_equal_tiles(spark):
    metrics = spark.createDataFrame([(i, i * 10) for i in range(1, 8)], "customer_id bigint, total_orders bigint")
    scores = [r["score"] for r in scoring.rank_bin_score(metrics, "total_orders").orderBy("customer_id").collect()]
    assert scores == [1, 1, 2, 3, 4, 5, 5]


def test_one_customer_or_one_last_date_scores_recent(spark):
    one = spark.createDataFrame([(1, D(2024, 1, 1))], "customer_id bigint, last_order_date date")
    assert [r["recency_score"] for r in scoring.recency_score(one, as_of=D(2024, 2, 1)).collect()] == [5]
    same = spark.createDataFrame([(i, D(2024, 1, 1)) for i in range(4)], "customer_id bigint, last_order_date date")
    assert {r["recency_score"] for r in scoring.recency_score(same, as_of=D(2024, 2, 1)).collect()} == {5}


def test_ties_break_by_id_with_null_last(spark):
    metrics = spark.createDataFrame([(None, 5), (3, 5), (1, 5)], "customer_id bigint, total_orders bigint")
    got = {r["customer_id"]: r["score"] for r in scoring.rank_bin_score(metrics, "total_orders").collect()}
    assert got == {1: 1, 3: 3, None: 5}


def test_retention_of_two_cohorts(spark):
    raw = raw_rows(spark, [
        (1, 11, 7, 1, 10, D(2024, 11, 30)),
        (2, 11, 7, 2, 10, D(2025, 1, 1)),
        (2, 11, 7, 2, 10, D(2025, 1, 1)),  # delivered twice: only revenue counts it again
        (3, 12, 7, 1, 5, D(2024, 11, 1)),
        (4, 13, 7, 1, 7, D(2025, 1, 31)),
        (5, 13, 7, 1, 0, D(2024, 11, 2)),  # no price: not a purchase
        (6, None, 7, 1, 7, D(2025, 1, 31)),
        (7, 12, 7, 1, 7, None),
    ])
    out = customers.customer_retention_cohorts(staging.stage_sales_strict(raw))
    columns = ("cohort_month", "months_since", "cohort_size", "active_customers", "retention", "revenue")
    assert rows(out, *columns) == [
        (D(2024, 11, 1), 0, 2, 2, 1.0, 15.0),
        (D(2024, 11, 1), 2, 2, 1, 0.5, 40.0),
        (D(2025, 1, 1), 0, 1, 1, 1.0, 7.0),
    ]


def test_late_lines_restate_a_month(spark):
    raw = raw_rows(spark, [(i, 11, 7, 1, price, D(2024, 5, 9)) for i, price in enumerate([30, 50, 20, 0])])
    hours = F.when(F.col("order_id") == 1, 24 * 40).otherwise(0)  # the line of 50 lands 40 days later
    late = raw.withColumn("extracted_at", F.col("extracted_at") + F.make_dt_interval(hours=hours))
    columns = ("sale_month", "landed_month", "landed_lines", "landed_revenue", "revenue_to_date", "share_known")
    assert rows(periods.monthly_revenue_restatement(late), *columns) == [
        (D(2024, 5, 1), D(2024, 6, 1), 2, 50.0, 50.0, 0.5),
        (D(2024, 5, 1), D(2024, 7, 1), 1, 50.0, 100.0, 1.0),
    ]
