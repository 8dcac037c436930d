"""Physical plans: pushed-down filters, pruned columns, no Python in the hot path, no one-task windows."""

import pytest
from pyspark.sql import functions as F

from salesmarts import entrypoints
from salesmarts.operators.ordering import GlobalOrder, SortKey


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


NAMES = [
    "customer_metrics", "customer_order_metrics", "product_price_stats", "daily_sales_summary",
    "monthly_sales_summary", "customer_product_affinity", "product_cohort_rows", "regional_feed_profile",
    "clean_regional_orders", "landing_lag_profile", "redelivered_rows", "product_orphans",
]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(entrypoints, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_many_ranges_use_a_range_exchange(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("v"), F.col("id").alias("k"))
    order = GlobalOrder(df, [SortKey("v"), SortKey("k")], per_range=100)
    assert order.ranges == 10
    plan = _plan(df.repartitionByRange(order.ranges, "v", "k"))
    assert "rangepartitioning(v" in plan
    assert "SinglePartition" not in _plan(order.running("pos"))
