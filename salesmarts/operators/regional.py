"""Summaries of the typed regional order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmarts.functions import month_start, to_double


def regional_order_summary(orders: DataFrame) -> DataFrame:
    """Rows, distinct orders and customers and gross amount per (region, order month, status).

    ``orders`` is the typed feed (see ``clean_regional_orders``); NULL values
    form their own groups.
    """
    agg = orders.groupBy(
        "region", month_start("order_date").alias("order_month"), "order_status"
    ).agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("gross_amount").alias("_gross"),
    )
    return agg.select(
        "region", "order_month", "order_status", "rows_count", "orders", "customers", to_double("_gross").alias("gross_amount")
    )


def regional_daily_summary(orders: DataFrame) -> DataFrame:
    """Rows, distinct orders and customers, gross amount and tax per (region, order date).

    ``orders`` is the typed feed; rows without a date are left out, a NULL
    region forms its own group. ``tax_amount`` is the sum of gross amount times
    tax rate over rows that have both, exact in decimals before it becomes a double.
    """
    agg = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("region", "order_date")
        .agg(
            F.count(F.lit(1)).alias("rows_count"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("gross_amount").alias("_gross"),
            F.sum(F.col("gross_amount") * F.col("tax_rate")).alias("_tax"),
        )
    )
    return agg.select(
        "region",
        "order_date",
        "rows_count",
        "orders",
        "customers",
        to_double("_gross").alias("gross_amount"),
        to_double("_tax").alias("tax_amount"),
    )
