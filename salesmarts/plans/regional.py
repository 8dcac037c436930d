"""The regional run: land the all-text feed, verify it, and write the typed orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmarts.operators import quality, staging
from salesmarts.sources.catalog import materialize_table, written_rows
from salesmarts.sources.sync import sync_table


def run_regional_job(spark: SparkSession, feed: DataFrame, db: str, source_table: str = "raw_sales_data") -> DataFrame:
    """Land ``feed`` unchanged, fail if it is missing or empty, then write ``regional_orders``.

    Returns one row count per written table; both equal the feed's rows.
    """
    sync_table(feed, db, source_table)
    quality.verify_table(spark, source_table, [db]).collect()
    landed = spark.table(f"{db}.{source_table}")
    materialize_table(staging.clean_regional_orders(landed), db, "regional_orders")
    counts = [(source_table, written_rows(f"{db}.{source_table}")), ("regional_orders", written_rows(f"{db}.regional_orders"))]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
