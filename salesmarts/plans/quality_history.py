"""A history of the landed table's quality, one row for each day on which rows landed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmarts.functions import utc_date
from salesmarts.sources.catalog import cut_lineage, materialize_table, table_exists

TABLE = "sales_quality_history"
HISTORY = (
    "run_date date, landed_rows bigint, total_rows bigint, null_customers bigint, duplicate_rows bigint, "
    "min_order_date date, max_order_date date"
)


def extend_quality_history(history: DataFrame, raw: DataFrame, last: _dt.date | None, until: _dt.date) -> DataFrame:
    """``history``, whose last day is ``last``, with a row for each later day up to ``until`` on which rows of ``raw`` landed.

    Each row describes all rows landed by the end of its day (UTC). The rows of
    the new days are read in full and added to the last day's figures. Of older
    rows only the order ids are read, to tell which new rows repeat one.
    """
    landed = raw.withColumn("run_date", utc_date("extracted_at")).where(F.col("run_date") <= F.lit(until))
    new = landed if last is None else landed.where(F.col("run_date") > F.lit(last))
    firsts = new.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("run_date").alias("run_date"))
    if last is not None:
        # Few old rows share an order with new ones, so they are picked out before anything is compared.
        known = landed.where(F.col("run_date") <= F.lit(last)).select("order_id").join(firsts.select("order_id"), "order_id", "left_semi")
        firsts = firsts.join(known, "order_id", "left_anti")
    orders = firsts.groupBy("run_date").agg(F.count(F.lit(1)).alias("new_orders"))
    days = new.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
    )
    changes = days.join(orders, "run_date", "left").select(
        "run_date",
        "landed_rows",
        F.col("landed_rows").alias("total_rows"),
        "null_customers",
        (F.col("landed_rows") - F.coalesce("new_orders", F.lit(0))).alias("duplicate_rows"),
        "min_order_date",
        "max_order_date",
    )
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    summed = changes.unionByName(history.where(F.col("run_date") == F.lit(last))).select(
        "run_date",
        "landed_rows",
        *[F.sum(c).over(so_far).alias(c) for c in ("total_rows", "null_customers", "duplicate_rows")],
        F.min("min_order_date").over(so_far).alias("min_order_date"),
        F.max("max_order_date").over(so_far).alias("max_order_date"),
    )
    return history.unionByName(summed if last is None else summed.where(F.col("run_date") > F.lit(last)))


def record_quality(spark: SparkSession, raw: DataFrame, db: str, until: _dt.date) -> DataFrame:
    """Bring ``db.sales_quality_history`` up to the day ``until``, which must be over, and return it.

    Days missed by earlier runs are added too, in the same pass. Days already in
    the history stay as they are, so a repeated run changes nothing. The table
    switches to its new rows when all are written: a run that stops leaves it as it was.
    """
    history = spark.table(f"{db}.{TABLE}") if table_exists(spark, db, TABLE) else spark.createDataFrame([], HISTORY)
    last = history.agg(F.max("run_date")).first()[0]
    if last is None or last < until:
        materialize_table(extend_quality_history(cut_lineage(history), raw, last, until), db, TABLE)
    return spark.table(f"{db}.{TABLE}")
