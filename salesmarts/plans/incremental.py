"""Incremental loads that survive restarts.

Both jobs keep a run log in a state folder: one small Parquet row per
committed run with its sequence number, its high-water mark (the largest
landing time, ``extracted_at``, loaded so far, in microseconds since 1970 so
that no clock change or time zone shifts it) and the folders it wrote. A run
reads the log, takes the source rows landed after the mark, writes its output
to new folders of its own, and only then adds its log row. Readers follow the
log, so a run that stops before its log row leaves folders nobody reads; started
again it takes the same sequence number and mark and writes fresh folders.
Nothing is lost or counted twice, and no folder is ever removed. The cursor is the landing time, not the order date,
so late rows for old days are picked up; it assumes rows land with increasing
``extracted_at``, as a sync appends them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmarts.operators import staging
from salesmarts.sources.catalog import move_into_place, path_exists, run_id

CURSOR = "extracted_at"
_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("high_water", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("output", T.StringType()),
        T.StructField("pairs", T.StringType()),
    ]
)


def _log_path(state_dir: str) -> str:
    return f"{state_dir}/log"


def committed_runs(spark: SparkSession, state_dir: str) -> list:
    """The committed runs of a state folder, oldest first (one small row per run)."""
    if not path_exists(spark, _log_path(state_dir)):
        return []
    log = spark.read.schema(_LOG_SCHEMA).parquet(_log_path(state_dir) + "/*")
    return sorted(log.collect(), key=lambda r: r["seq"])


def _next_run(spark: SparkSession, state_dir: str):
    runs = committed_runs(spark, state_dir)
    seq = runs[-1]["seq"] + 1 if runs else 1
    mark = max((r["high_water"] for r in runs if r["high_water"] is not None), default=None)
    return seq, mark, runs


def _fresh(state_dir: str, kind: str, seq: int) -> str:
    """A folder no earlier attempt has used, for one attempt of run ``seq``."""
    return f"{state_dir}/{kind}/{seq:09d}_{run_id()}"


def _commit(
    spark: SparkSession, state_dir: str, seq: int, high_water: int | None, rows: int, output: str, pairs: str | None = None
) -> None:
    """Add the log row of run ``seq``; raises if another run has committed that number meanwhile."""
    row = [(seq, high_water, rows, output, pairs)]
    written = _fresh(state_dir, "uncommitted", seq)
    spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(written)
    move_into_place(spark, written, f"{_log_path(state_dir)}/{seq:09d}")


def _new_rows(source: DataFrame, mark) -> DataFrame:
    return source if mark is None else source.where(F.col(CURSOR) > F.timestamp_micros(F.lit(mark)))


# -- raw copy ----------------------------------------------------------------
def loaded_rows(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """The rows of all committed loads of ``state_dir``."""
    paths = [r["output"] for r in committed_runs(spark, state_dir)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def incremental_sales_load(spark: SparkSession, source: DataFrame, state_dir: str, stop_before_commit: bool = False) -> DataFrame:
    """Copy the source rows landed since the last committed load; return the whole copy.

    The filter on the landing time reaches the Parquet scan, so row groups
    landed before the mark are skipped; rows and the new mark are counted while
    the rows are written. Repeated rows are copied as often as they occur.
    ``stop_before_commit`` writes the data but not the log row, as a run killed
    at that point would.
    """
    seq, mark, _ = _next_run(spark, state_dir)
    obs = Observation(f"load_{seq}_{uuid.uuid4().hex[:6]}")
    new = _new_rows(source, mark).observe(obs, F.count(F.lit(1)).alias("n"), F.max(F.unix_micros(CURSOR)).alias("hw"))
    output = _fresh(state_dir, "data", seq)
    new.write.mode("errorifexists").parquet(output)
    stats = obs.get
    if not stop_before_commit:
        _commit(spark, state_dir, seq, stats["hw"] if stats["hw"] is not None else mark, stats["n"], output)
    return loaded_rows(spark, state_dir, source.schema)


# -- daily summary -------------------------------------------------------------
_DISTINCT_KEYS = {"customers": "customer_id", "products": "product_id"}


def current_daily_summary(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The daily summary of the last committed refresh, or None before the first."""
    runs = committed_runs(spark, state_dir)
    if not runs:
        return None
    return _summary_columns(spark.read.parquet(runs[-1]["output"]))


def _summary_columns(days: DataFrame) -> DataFrame:
    return days.select(
        "sale_date",
        "total_orders",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.try_divide(F.col("revenue").cast("double"), F.col("total_orders").cast("double")).alias("avg_order_value"),
        "total_items_sold",
        "unique_customers",
        "unique_products",
    )


def refresh_daily_summary(spark: SparkSession, source: DataFrame, state_dir: str, stop_before_commit: bool = False) -> DataFrame:
    """Bring the daily sales summary up to date with rows landed since the last refresh.

    Only days that new rows touch change. Lines, revenue and units are added
    to the day totals. Distinct customers and products cannot be added, so the
    state also keeps every (day, customer) and (day, product) pair at the run
    that first saw it; a run keeps the pairs of its new rows that no committed
    run has, and adds their count per day. A run therefore reads its new rows,
    the stored pairs of the days it touches (pushed into the scan as an IN
    filter of at most one value per calendar day), and the one-row-per-day
    totals; never the older sales lines. Revenue stays decimal in the state.
    """
    seq, mark, runs = _next_run(spark, state_dir)
    landed = _new_rows(source, mark)
    kept = (F.col("quantity") > 0) & (F.col("price") > 0) & F.col("order_date").isNotNull()
    # One pass over the new rows: per kept day its additive totals, plus the
    # landing count and high-water mark of all new rows (one row per calendar day).
    per_day = (
        landed.groupBy(F.when(kept, F.col("order_date")).alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.max(F.unix_micros(CURSOR)).alias("hw"),
            F.count_if(kept).alias("add_orders"),
            F.sum(F.when(kept, F.col("quantity") * F.col("price"))).cast("decimal(38,2)").alias("add_revenue"),
            F.sum(F.when(kept, F.col("quantity"))).cast("bigint").alias("add_items"),
        )
        .collect()
    )
    n = sum(r["landed"] for r in per_day)
    hw = max((r["hw"] for r in per_day if r["hw"] is not None), default=None)
    totals = [r for r in per_day if r["sale_date"] is not None]
    touched = sorted(r["sale_date"] for r in totals)
    added = spark.createDataFrame(
        [(r["sale_date"], r["add_orders"], r["add_revenue"], r["add_items"]) for r in totals],
        "sale_date date, add_orders bigint, add_revenue decimal(38,2), add_items bigint",
    )
    new = staging.stage_sales_strict(landed).where(F.col("sale_date").isNotNull())
    candidates = None
    for kind, key in _DISTINCT_KEYS.items():
        pairs = new.where(F.col(key).isNotNull()).select("sale_date", F.lit(kind).alias("kind"), F.col(key).alias("id"))
        candidates = pairs if candidates is None else candidates.unionByName(pairs)
    candidates = candidates.distinct()
    known_paths = [r["pairs"] for r in runs]
    if known_paths and touched:
        known = spark.read.parquet(*known_paths).where(F.col("sale_date").isin(touched)).select("sale_date", "kind", "id")
        candidates = candidates.join(known, ["sale_date", "kind", "id"], "left_anti")
    pairs_path = _fresh(state_dir, "pairs", seq)
    candidates.sortWithinPartitions("sale_date").write.mode("errorifexists").parquet(pairs_path)
    fresh = (
        spark.read.parquet(pairs_path)
        .groupBy("sale_date")
        .agg(*[F.count_if(F.col("kind") == k).alias(f"add_{k}") for k in _DISTINCT_KEYS])
    )
    delta = added.join(fresh, "sale_date", "left")
    previous = spark.read.parquet(runs[-1]["output"]) if runs else None
    zero = F.lit(0).cast("bigint")
    if previous is None:
        merged = delta.select(
            "*",
            *[zero.alias(c) for c in ("total_orders", "total_items_sold", "unique_customers", "unique_products")],
            F.lit(0).cast("decimal(38,2)").alias("revenue"),
        )
    else:
        merged = previous.join(delta, "sale_date", "full_outer")

    def plus(old: str, add: str):
        return (F.coalesce(F.col(old), zero) + F.coalesce(F.col(add), zero)).cast("bigint")

    days = merged.select(
        "sale_date",
        plus("total_orders", "add_orders").alias("total_orders"),
        (F.coalesce(F.col("revenue"), F.lit(0)) + F.coalesce(F.col("add_revenue"), F.lit(0))).cast("decimal(38,2)").alias("revenue"),
        plus("total_items_sold", "add_items").alias("total_items_sold"),
        plus("unique_customers", "add_customers").alias("unique_customers"),
        plus("unique_products", "add_products").alias("unique_products"),
    )
    days_path = _fresh(state_dir, "days", seq)
    days.write.mode("errorifexists").parquet(days_path)
    if stop_before_commit:
        # a run killed here leaves its folders uncommitted; readers keep the last committed version
        current = current_daily_summary(spark, state_dir)
        return current if current is not None else _summary_columns(days.where(F.lit(False)))
    _commit(spark, state_dir, seq, hw if hw is not None else mark, n, days_path, pairs_path)
    return _summary_columns(spark.read.parquet(days_path))
