"""Ordered listings and top-k rows for reports and dashboards.

``orderBy`` is a range-partitioned distributed sort; ``orderBy().limit(k)``
plans as a top-k that keeps k rows per task, so neither gathers the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_leaderboard(metrics: DataFrame) -> DataFrame:
    """All customers by revenue, highest first; ties by customer id."""
    return metrics.orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc())


def top_customers(metrics: DataFrame, k: int = 1) -> DataFrame:
    """Id and revenue of the ``k`` customers with the highest revenue; ties go to the smaller id."""
    return customer_leaderboard(metrics).select("customer_id", "total_revenue").limit(k)


def top_products(products: DataFrame, k: int = 1) -> DataFrame:
    """Id, tier and revenue of the ``k`` products with the highest revenue; ties go to the smaller id."""
    return (
        products.orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
        .select("product_id", "product_tier", "total_revenue")
        .limit(k)
    )


def products_in_tier(products: DataFrame, tier: str = "Gold") -> DataFrame:
    """One tier's products (exact, case-sensitive match) by revenue, highest first."""
    return (
        products.where(F.col("product_tier") == F.lit(tier))
        .select("product_id", "product_tier", "total_revenue", "total_quantity_sold", "unique_customers")
        .orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
    )


def preview_table(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows of a table, for a look after a run.

    Without ``order_by`` which rows is not fixed; with it, the first ``n`` in
    that order (a top-k that keeps ``n`` rows per task).
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)
