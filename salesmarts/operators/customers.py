"""Customer marts.

Each mart is one ``groupBy`` over a staging. Spark aggregates partially on the
map side before the shuffle, so a customer holding a large share of the rows
reaches the final aggregation as one partial row per input task. A distinct
count is a grouping by (customer, value) of its own, which spreads such a
customer over many tasks before it is merged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmarts.functions import days_between, mean_of, month_start, to_double
from salesmarts.operators.distinct import with_distinct_count


def as_of_column(as_of: _dt.date | str | Column | None) -> Column:
    """The run date as a column: a given date, or today when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def customer_metrics(strict: DataFrame) -> DataFrame:
    """Warehouse customer mart over the strict staging; every line counts as an order.

    One row per non-NULL customer: lines, revenue, mean line amount, first and
    last sale date, distinct products and units.
    """
    agg = (
        strict.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").alias("_revenue"),
            F.min("sale_date").alias("first_order_date"),
            F.max("sale_date").alias("last_order_date"),
            F.sum("quantity").cast("bigint").alias("total_items_purchased"),
        )
    )
    return with_distinct_count(agg, strict, "customer_id", "product_id", "unique_products").select(
        "customer_id",
        "total_orders",
        to_double("_revenue").alias("total_revenue"),
        mean_of(F.col("_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "unique_products",
        "total_items_purchased",
    )


def customer_order_metrics(lenient: DataFrame) -> DataFrame:
    """Model customer mart over the lenient staging; the NULL customer is a group.

    Orders are distinct order ids; the mean is over lines with an amount.
    """
    agg = lenient.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("_revenue"),
        F.count("total_amount").alias("_priced_lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return agg.select(
        "customer_id",
        "total_orders",
        to_double("_revenue").alias("total_revenue"),
        mean_of(F.col("_revenue"), F.col("_priced_lines")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )


def customer_segments(
    metrics: DataFrame,
    as_of: _dt.date | str | Column | None = None,
    high: float = 100,
    medium: float = 50,
    active_days: int = 30,
) -> DataFrame:
    """Label customers by revenue and flag recent activity.

    ``High Value`` from ``high`` revenue, ``Medium Value`` from ``medium``,
    else ``Low Value`` (also for NULL revenue). ``is_active`` when the last
    order is at most ``active_days`` before ``as_of``; a NULL date is inactive.
    """
    rev = F.col("total_revenue")
    days = days_between(as_of_column(as_of), F.col("last_order_date"))
    segment = (
        F.when(rev >= F.lit(high), F.lit("High Value"))
        .when(rev >= F.lit(medium), F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )
    return metrics.select(
        "customer_id",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
        segment.alias("customer_segment"),
        days.alias("days_since_last_order"),
        F.coalesce(days <= F.lit(active_days), F.lit(False)).alias("is_active"),
    )


def lifetime_columns() -> list[Column]:
    """Lifetime in days and orders per day of lifetime; NULL when a date is missing."""
    days = days_between(F.col("last_order_date"), F.col("first_order_date"))
    freq = F.try_divide(F.col("total_orders").cast("double"), (days + F.lit(1)).cast("double"))
    return [days.alias("customer_lifetime_days"), freq.alias("order_frequency")]


def customer_lifetime(metrics: DataFrame) -> DataFrame:
    """Days between first and last order, and orders per day of that lifetime."""
    return metrics.select(
        "customer_id", "total_orders", "first_order_date", "last_order_date", *lifetime_columns()
    )


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers and their revenue per value segment and activity flag."""
    # revenues are cent values: summed as decimals they add up exactly
    cents = F.col("total_revenue").cast("decimal(38,2)")
    return segments.groupBy("customer_segment", "is_active").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(cents).cast("double").alias("total_revenue"),
    )


def customer_daily_summary(lenient: DataFrame) -> DataFrame:
    """Revenue and line count per (customer, order date); NULLs form their own groups."""
    agg = lenient.groupBy("customer_id", "order_date").agg(
        F.sum("total_amount").alias("_revenue"),
        F.count(F.lit(1)).alias("daily_orders"),
    )
    return agg.select("customer_id", "order_date", to_double("_revenue").alias("daily_revenue"), "daily_orders")


def customer_product_affinity(strict: DataFrame) -> DataFrame:
    """Purchases, units, spend and first and last date per (customer, product) pair."""
    agg = (
        strict.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("total_amount").alias("_spent"),
            F.min("sale_date").alias("first_purchase_date"),
            F.max("sale_date").alias("last_purchase_date"),
        )
    )
    return agg.select(
        "customer_id",
        "product_id",
        "purchase_count",
        "total_quantity",
        to_double("_spent").alias("total_spent"),
        "first_purchase_date",
        "last_purchase_date",
    )


def segment_transitions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Customers moving between value segments from one run to the next.

    ``previous`` and ``current`` are ``customer_segments`` results of two runs.
    One row per (previous_segment, current_segment) pair present: customers
    and their current revenue. A customer absent from the earlier run has a
    NULL previous segment; the NULL customer matches only itself. Both sides
    are one row per customer, so the join is one-to-one.
    """
    p = previous.select(F.col("customer_id").alias("_pid"), F.col("customer_segment").alias("previous_segment"))
    c = current.select(
        F.col("customer_id").alias("_cid"),
        F.col("customer_segment").alias("current_segment"),
        F.col("total_revenue").cast("decimal(38,2)").alias("_revenue"),
    )
    joined = c.join(p, c["_cid"].eqNullSafe(p["_pid"]), "left")
    return joined.groupBy("previous_segment", "current_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_revenue").cast("double").alias("current_revenue"),
    )


def customer_retention_cohorts(strict: DataFrame) -> DataFrame:
    """Buyers and revenue per month of first purchase and calendar months since then.

    Lines without a customer or date are left out. Lines are first added up
    per customer and month, so finding each customer's first month sorts a
    few rows per customer, however many lines a large reseller has.
    """
    months = (
        strict.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("customer_id", month_start("sale_date").alias("_month"))
        .agg(F.sum("total_amount").alias("_spent"))
        .withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    )
    since = 12 * (F.year("_month") - F.year("cohort_month")) + F.month("_month") - F.month("cohort_month")
    active = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_spent").alias("_revenue")
    )
    # Every customer of a cohort bought in its first month.
    first = F.when(F.col("months_since") == 0, F.col("active_customers"))
    sized = active.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month")))
    return sized.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        to_double("_revenue").alias("revenue"),
    )


def customer_survival_curve(segments: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Share of customers who go on buying beyond each lifetime (Kaplan-Meier estimate).

    ``segments`` says who is still active, ``lifetimes`` how long each customer
    has been buying. A customer no longer active is lost at the end of their
    lifetime; an active one has lasted at least that long. The NULL customer and
    NULL lifetimes are left out. The running figures read one row per lifetime
    in days, so their single window is bounded by the calendar.
    """
    known = lifetimes.where("customer_id IS NOT NULL AND customer_lifetime_days IS NOT NULL").select("customer_id", "customer_lifetime_days")
    ended = known.join(segments.select("customer_id", "is_active"), "customer_id").groupBy(F.col("customer_lifetime_days").alias("lifetime_days"))
    counts = ended.agg(F.count_if(~F.col("is_active")).alias("lost_customers"), F.count_if("is_active").alias("active_customers"))
    longer = Window.orderBy("lifetime_days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shorter = Window.orderBy("lifetime_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("lost_customers") + F.col("active_customers")).over(longer))
    survival = F.product(1 - F.col("lost_customers") / F.col("at_risk")).over(shorter)
    return at_risk.select("lifetime_days", "at_risk", "lost_customers", "active_customers", survival.alias("survival"))


def daily_customer_sketches(lenient: DataFrame) -> DataFrame:
    """One sketch per order date of the customers who bought on it: (order_date, customers)."""
    known = lenient.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    return known.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", 14).alias("customers"))


def active_customers_by_day(sketches: DataFrame, active_days: int = 30) -> DataFrame:
    """Estimated customers who bought on each day or at most ``active_days`` days before it, from daily sketches.

    Each day's sketch is handed to the days that count it, so the work depends
    on the number of days and not on sales. Days without sales have no row.
    """
    span = F.explode(F.sequence("order_date", F.date_add("order_date", active_days))).alias("day")
    counted = sketches.select("customers", span).join(sketches.select(F.col("order_date").alias("day")), "day")
    return counted.groupBy(F.col("day").alias("order_date")).agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))
