"""A dated history of the customers' value segments, which later runs extend."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmarts.functions import line_amount
from salesmarts.operators import customers
from salesmarts.sources.catalog import cut_lineage, materialize_table, table_exists

TABLE = "customer_segment_history"
HISTORY = "customer_id bigint, customer_segment string, is_active boolean, valid_from date, valid_to date"
_STATE = ["customer_segment", "is_active"]


def totals_by_run(raw: DataFrame, run_dates: list[_dt.date]) -> DataFrame:
    """What each customer's lines add to revenue and last order date, per run that is the first to see them.

    A run sees the lines landed before 00:00 UTC of its date; like the model
    staging it counts those with a quantity above 0. Lines that no run sees are
    left out. However many runs there are, the lines are read once.
    """
    midnight = lambda day: int(_dt.datetime.combine(day, _dt.time(), _dt.timezone.utc).timestamp())
    first_run = F.coalesce(*[F.when(F.col("extracted_at") < F.timestamp_seconds(F.lit(midnight(d))), F.lit(d)) for d in sorted(run_dates)])
    lines = raw.where(F.col("quantity") > 0).select("customer_id", first_run.alias("run_date"), "order_date", line_amount().alias("amount"))
    return (
        lines.where(F.col("run_date").isNotNull())
        .groupBy("customer_id", "run_date")
        .agg(F.sum("amount").alias("revenue"), F.max("order_date").alias("last_order_date"))
    )


def segments_at(totals: DataFrame, run_date: _dt.date) -> DataFrame:
    """Value segment and activity per customer, the NULL customer included, as the run of ``run_date`` saw them."""
    metrics = (
        totals.where(F.col("run_date") <= F.lit(run_date))
        .groupBy("customer_id")
        .agg(F.sum("revenue").cast("double").alias("total_revenue"), F.max("last_order_date").alias("last_order_date"))
    )
    unused = {name: F.lit(None) for name in ("total_orders", "avg_order_value", "first_order_date")}
    return customers.customer_segments(metrics.withColumns(unused), as_of=run_date).select("customer_id", *_STATE)


def extend_history(history: DataFrame, segments: DataFrame, run_date: _dt.date) -> DataFrame:
    """``history`` after a run that found ``segments`` (customer_id, customer_segment, is_active).

    A customer whose segment and activity are as before keeps the open stretch.
    Otherwise it is closed at ``run_date`` and a new one opened; a customer
    without segment any more gets none. What an earlier attempt of the same run
    did is taken back first, so repeating the last run changes nothing.
    """
    day = F.lit(run_date)
    past = history.where(F.col("valid_from") < day).withColumn("valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    now = segments.select(F.col("customer_id").alias("id"), F.struct(*_STATE).alias("now"), F.lit(True).alias("found"))
    still = past.where("valid_to IS NULL").withColumn("was", F.struct(*_STATE)).join(now, F.col("customer_id").eqNullSafe(F.col("id")), "full_outer")
    same = F.coalesce(F.col("was") == F.col("now"), F.lit(False))
    kept = still.where("valid_from IS NOT NULL").select("customer_id", *_STATE, "valid_from", F.when(~same, day).alias("valid_to"))
    opened = still.where(F.col("found") & ~same).select(
        F.col("id").alias("customer_id"), "now.*", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    return past.where("valid_to IS NOT NULL").unionByName(kept).unionByName(opened)


def record_segments(spark: SparkSession, raw: DataFrame, db: str, run_dates: list[_dt.date]) -> DataFrame:
    """Extend ``db.customer_segment_history`` by the runs of ``run_dates`` over ``raw`` and return it.

    Dates are taken in order. Every run writes the table anew and switches to it
    when it is complete, so a run that stops leaves the history as it was. A date
    before the last one that changed something is already part of the history
    and is passed over.
    """
    totals = cut_lineage(totals_by_run(raw, run_dates))
    for run_date in sorted(run_dates):
        history = spark.table(f"{db}.{TABLE}") if table_exists(spark, db, TABLE) else spark.createDataFrame([], HISTORY)
        last = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if last is None or last <= run_date:
            materialize_table(extend_history(history, segments_at(totals, run_date), run_date), db, TABLE)
    return spark.table(f"{db}.{TABLE}")
