"""Daily and monthly sales summaries.

The exact summaries carry two distinct counts, each worked out apart from the
sums: the shuffle carries distinct (period, customer) and (period, product)
pairs and nothing else, and a busy day is spread over many reducers by its second key. The
approximate variant uses HLL sketches instead, which merge per task with no
second grouping at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmarts.functions import line_amount, mean_of, month_start, to_double, utc_date
from salesmarts.operators.distinct import with_distinct_count


def _period_summary(strict: DataFrame, period: str, period_expr) -> DataFrame:
    dated = strict.where(F.col("sale_date").isNotNull()).withColumn(period, period_expr)
    agg = dated.groupBy(period).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("_revenue"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
    )
    agg = with_distinct_count(agg, dated, period, "customer_id", "unique_customers")
    return with_distinct_count(agg, dated, period, "product_id", "unique_products").select(
        period,
        "total_orders",
        to_double("_revenue").alias("total_revenue"),
        mean_of(F.col("_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "total_items_sold",
        "unique_customers",
        "unique_products",
    )


def daily_sales_summary(strict: DataFrame) -> DataFrame:
    """Lines, revenue, mean line amount, units and distinct customers and products per sale date."""
    return _period_summary(strict, "sale_date", F.col("sale_date"))


def monthly_sales_summary(strict: DataFrame) -> DataFrame:
    """The daily measures per calendar month (its first day); distinct counts over the whole month."""
    return _period_summary(strict, "sale_month", month_start("sale_date"))


def daily_measures(strict: DataFrame) -> DataFrame:
    """The additive daily measures only: lines, revenue, mean and units per sale date."""
    agg = (
        strict.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").alias("_revenue"),
            F.sum("quantity").cast("bigint").alias("total_items_sold"),
        )
    )
    return agg.select(
        "sale_date",
        "total_orders",
        to_double("_revenue").alias("total_revenue"),
        mean_of(F.col("_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "total_items_sold",
    )


def daily_monthly_reconciliation(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compare each month's summary with the sum of its days; revenues are compared to the cent.

    Daily revenues are cent values, so they are added as decimals: the sum is
    exact and does not depend on the order days are merged in.
    """
    rolled = daily.groupBy(month_start("sale_date").alias("sale_month")).agg(
        F.sum("total_orders").alias("daily_orders"),
        F.sum(F.col("total_revenue").cast("decimal(38,2)")).cast("double").alias("daily_revenue"),
    )
    m = monthly.select(
        "sale_month",
        F.col("total_orders").alias("monthly_orders"),
        F.col("total_revenue").alias("monthly_revenue"),
    )
    joined = m.join(rolled, "sale_month", "full_outer")
    matches = F.coalesce(
        (F.col("monthly_orders") == F.col("daily_orders"))
        & (F.round("monthly_revenue", 2) == F.round("daily_revenue", 2)),
        F.lit(False),
    )
    return joined.select(
        "sale_month",
        "monthly_orders",
        "monthly_revenue",
        F.col("daily_orders").cast("bigint").alias("daily_orders"),
        "daily_revenue",
        matches.alias("matches"),
    )


def daily_distinct_approx(strict: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers and products per sale date.

    Each day's values go into an HLL sketch (``hll_sketch_agg``): small days
    are kept as exact coupon lists, large ones as ``2^lg_config_k`` registers
    (about 0.8% relative error at 14). Sketches merge across tasks, and with
    ``hll_union_agg`` across days or stream batches, so no distinct values are
    shuffled.
    """
    return (
        strict.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("unique_customers"),
            F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).alias("unique_products"),
        )
    )


def monthly_sales_trend(monthly: DataFrame) -> DataFrame:
    """Monthly lines, revenue and distinct customers and products, newest month first."""
    return monthly.select(
        "sale_month", "total_orders", "total_revenue", "unique_customers", "unique_products"
    ).orderBy(F.col("sale_month").desc())


def monthly_revenue_restatement(raw: DataFrame) -> DataFrame:
    """Each sale month's revenue as it was known after every month in which lines of it landed.

    Counts lines with positive quantity and price, like the warehouse staging,
    and leaves out those without a date. Landing months are in UTC whatever
    the session's time zone. The running sums read one row per pair of months.
    """
    landed = (
        raw.where((F.col("quantity") > 0) & (F.col("price") > 0) & F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("sale_month"), month_start(utc_date("extracted_at")).alias("landed_month"))
        .agg(F.count(F.lit(1)).alias("landed_lines"), F.sum(line_amount()).alias("_revenue"))
    )
    month = Window.partitionBy("sale_month")
    so_far = month.orderBy("landed_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = landed.withColumns({"_known": F.sum("_revenue").over(so_far), "_total": F.sum("_revenue").over(month)})
    return known.select(
        "sale_month",
        "landed_month",
        "landed_lines",
        to_double("_revenue").alias("landed_revenue"),
        to_double("_known").alias("revenue_to_date"),
        (to_double("_known") / to_double("_total")).alias("share_known"),
    )
