"""The scoring run: RFM scores and product cohorts as tables, then the quality gate."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from salesmarts.operators import products, quality, scoring, staging
from salesmarts.sources.catalog import materialize_table, run_concurrently

GATED_TABLES = ["customer_segments", "product_analysis", "customer_rfm_analysis", "product_cohorts"]


def build_rfm_table(metrics: DataFrame, db: str, as_of: _dt.date | None = None) -> DataFrame:
    """Write ``customer_rfm_analysis`` from model customer metrics and return the table."""
    return materialize_table(scoring.customer_rfm_analysis(metrics, as_of=as_of), db, "customer_rfm_analysis")


def build_cohort_table(seed: DataFrame, db: str) -> DataFrame:
    """Write ``product_cohorts`` from the lenient staging of ``seed`` and return the table."""
    return materialize_table(products.product_cohorts(staging.stage_sales_lenient(seed)), db, "product_cohorts")


def run_scoring_job(spark: SparkSession, seed: DataFrame, db: str, as_of: _dt.date | None = None) -> DataFrame:
    """Score customers and build cohorts next to the model marts in ``db``, then gate on emptiness.

    Reads ``db.customer_metrics`` (from the model run), writes
    ``customer_rfm_analysis`` and ``product_cohorts`` concurrently, and counts the four
    gated tables in order; raises ``EmptyTableError`` naming the first empty one.
    """
    run_concurrently(
        {
            "customer_rfm_analysis": lambda: build_rfm_table(spark.table(f"{db}.customer_metrics"), db, as_of),
            "product_cohorts": lambda: build_cohort_table(seed, db),
        }
    )
    return quality.check_not_empty(spark, {name: spark.table(f"{db}.{name}") for name in GATED_TABLES})
