"""Serving tables: typed, id-clustered tables that model marts are appended to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmarts.operators.staging import timestamps_to_dates
from salesmarts.sources.catalog import _check_name, run_concurrently

# Serving table -> (clustering key, column definitions).
SERVING_TABLES = {
    "customer_metrics": (
        "customer_id",
        "customer_id BIGINT, total_orders BIGINT, total_revenue DOUBLE, avg_order_value DOUBLE, "
        "first_order_date DATE, last_order_date DATE",
    ),
    "customer_segments": (
        "customer_id",
        "customer_id BIGINT, total_orders BIGINT, total_revenue DOUBLE, avg_order_value DOUBLE, "
        "first_order_date DATE, last_order_date DATE, customer_segment STRING, days_since_last_order INT, "
        "is_active BOOLEAN",
    ),
    "product_analysis": (
        "product_id",
        "product_id BIGINT, order_count BIGINT, total_quantity_sold BIGINT, total_revenue DOUBLE, "
        "avg_order_value DOUBLE, revenue_std DOUBLE, revenue_percentile DOUBLE, product_tier STRING",
    ),
}


def create_serving_tables(spark: SparkSession, db: str) -> None:
    """Create the serving database and its tables if they are absent; existing ones are kept."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(db)}")
    for name, (_, columns) in SERVING_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} ({columns}) USING parquet")


def publish_table(df: DataFrame, table: str, cluster_by: str) -> int:
    """Append ``df`` to an existing serving table; return the rows appended.

    Timestamps become dates first, columns are matched to the table by name and
    cast to its types, and rows are range-partitioned and sorted by the key so
    each written file holds one narrow key range. Appending twice appends twice.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    narrowed = timestamps_to_dates(df)
    shaped = narrowed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    clustered = shaped.repartitionByRange(cluster_by).sortWithinPartitions(cluster_by)
    clustered.write.insertInto(table)
    return spark.table(table).count()


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], db: str) -> DataFrame:
    """Create the serving tables if absent, append each mart (concurrently), and count each table after."""
    create_serving_tables(spark, db)
    steps = {
        name: (lambda name=name, df=df: publish_table(df, f"{db}.{name}", SERVING_TABLES[name][0]))
        for name, df in marts.items()
    }
    counts = run_concurrently(steps)
    return spark.createDataFrame([(name, counts[name]) for name in marts], "table_name string, row_count bigint")
