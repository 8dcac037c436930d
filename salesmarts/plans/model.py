"""The model run: seed, lenient staging, customer and product model marts, publish, preview."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession

from salesmarts.operators import customers, products, staging, topk
from salesmarts.sources.catalog import materialize_table, run_concurrently, written_rows
from salesmarts.sources.serving import publish_marts

log = logging.getLogger(__name__)

MODEL_TABLES = ["customer_metrics", "customer_segments", "product_analysis"]


def run_model_job(
    spark: SparkSession,
    seed: DataFrame,
    db: str,
    as_of: _dt.date | None = None,
    publish: bool = False,
    serving_db: str | None = None,
) -> DataFrame:
    """Build the three model marts in ``db`` and optionally append them to the serving tables.

    The customer tables and the product table are built concurrently.
    Segments read the written customer metrics, so the two agree row for row.
    Returns one row count per built table, and logs five rows of the segments.
    """
    lenient = staging.stage_sales_lenient(seed)

    def customer_tables() -> dict[str, DataFrame]:
        metrics = materialize_table(customers.customer_order_metrics(lenient), db, "customer_metrics")
        segments = materialize_table(customers.customer_segments(metrics, as_of=as_of), db, "customer_segments")
        return {"customer_metrics": metrics, "customer_segments": segments}

    def product_table() -> dict[str, DataFrame]:
        ranked = products.product_analysis_ranked(products.product_order_stats(lenient))
        return {"product_analysis": materialize_table(ranked, db, "product_analysis")}

    built: dict[str, DataFrame] = {}
    for tables in run_concurrently({"customers": customer_tables, "products": product_table}).values():
        built.update(tables)
    if publish:
        publish_marts(spark, built, serving_db or f"{db}_serving")
    for row in topk.preview_table(built["customer_segments"], 5).collect():
        log.info("preview customer_segments: %s", row.asDict())
    counts = [(n, written_rows(f"{db}.{n}")) for n in MODEL_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
