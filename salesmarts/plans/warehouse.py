"""The daily warehouse run.

Land the raw sales as a full copy, check that it is there and not empty,
stage it strictly, rebuild the five warehouse marts (written concurrently),
count them and report.
Each mart is written to a new folder and switched in only after its write
commits, so a failed run leaves the previous marts readable, and a rerun on
the same input writes identical marts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from salesmarts.operators import customers, periods, products, quality, staging
from salesmarts.plans.report import WAREHOUSE_MARTS, summary_report
from salesmarts.sources.catalog import materialize_tables, register_view, written_rows
from salesmarts.sources.sync import sync_table

log = logging.getLogger(__name__)


def warehouse_mart_builders(strict: DataFrame) -> dict:
    """Functions building the five warehouse marts over a strict staging, by table name."""
    return {
        "customer_metrics": lambda: customers.customer_metrics(strict),
        "product_analysis": lambda: products.product_analysis_quantile(products.product_price_stats(strict)),
        "daily_sales_summary": lambda: periods.daily_sales_summary(strict),
        "monthly_sales_summary": lambda: periods.monthly_sales_summary(strict),
        "customer_product_affinity": lambda: customers.customer_product_affinity(strict),
    }


def build_warehouse_marts(strict: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse marts over a strict staging, by table name."""
    return {name: build() for name, build in warehouse_mart_builders(strict).items()}


def run_warehouse_job(
    spark: SparkSession, source: DataFrame, db: str, source_table: str = "raw_sales", report: bool = True
) -> DataFrame:
    """Run the warehouse job from ``source`` into database ``db``; return rows written per mart."""
    sync_table(source, db, source_table)
    quality.verify_table(spark, source_table, [db]).collect()
    landed = spark.table(f"{db}.{source_table}")
    strict = register_view(staging.stage_sales_strict(landed), "stg_sales")
    builders = warehouse_mart_builders(strict)
    materialize_tables(builders, db)
    counts = [(name, written_rows(f"{db}.{name}")) for name in builders]
    result = spark.createDataFrame(counts, "table_name string, row_count bigint")
    if report:
        try:
            summary_report(spark, db, f"{db}.{source_table}", known_counts=dict(counts))
        except Exception as exc:  # the report never fails the run
            log.warning("summary report failed: %s", exc)
    return result


__all__ = ["WAREHOUSE_MARTS", "build_warehouse_marts", "run_warehouse_job", "warehouse_mart_builders"]
