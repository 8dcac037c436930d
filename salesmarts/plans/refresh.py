"""Appending new sales lines and bringing the warehouse marts up to date with them.

A mart row depends only on the lines of its key: a customer, a product, a pair
of both, a day or a month. After an append, the keys that the new lines touch
are worked out anew from all their lines, and the other rows are taken over as
they are. Nothing is added to old totals, so a run that stopped can be started
again at any point and ends with the same marts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmarts.functions import month_start
from salesmarts.operators import customers, periods, products, staging
from salesmarts.sources.append import append_sales_batch
from salesmarts.sources.catalog import publish_version, run_concurrently, write_version

#: Keys that are held in the memory of every executor at a time, up to about 250 MB.
MOST_SENT_KEYS = 4_000_000


@dataclass(frozen=True)
class Mart:
    """A warehouse mart: how staged lines make it up, and which column of a line each key is."""

    build: Callable[[DataFrame], DataFrame]
    keys: dict[str, Column]
    revenue: str = "total_revenue"
    #: Applied to all rows after the touched ones were worked out.
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows


def warehouse_marts() -> dict[str, Mart]:
    customer, product, day = F.col("customer_id"), F.col("product_id"), F.col("sale_date")
    tiers = lambda stats: products.product_analysis_quantile(stats.drop("product_tier"))
    return {
        "customer_metrics": Mart(customers.customer_metrics, {"customer_id": customer}),
        "product_analysis": Mart(products.product_price_stats, {"product_id": product}, finish=tiers),
        "daily_sales_summary": Mart(periods.daily_sales_summary, {"sale_date": day}),
        "monthly_sales_summary": Mart(periods.monthly_sales_summary, {"sale_month": month_start(day)}),
        "customer_product_affinity": Mart(customers.customer_product_affinity, {"customer_id": customer, "product_id": product}, "total_spent"),
    }


def touched_keys(mart: Mart, new_lines: DataFrame) -> DataFrame:
    """The keys of ``mart`` that staged ``new_lines`` fall on; lines that lack one are in no row of the mart."""
    return new_lines.select(*[column.alias(name) for name, column in mart.keys.items()]).dropna().distinct()


def of_keys(rows: DataFrame, keys: DataFrame, among: bool = True) -> DataFrame:
    """The ``rows`` whose key is among the distinct ``keys``, or with ``among`` false the others.

    Up to ``MOST_SENT_KEYS`` keys are sent to the tasks that scan the rows, so
    no row moves. Of more keys in several columns, those of the first column
    are sent, and only rows that share one of them are joined by the whole key.
    """
    names, how = keys.columns, "left_semi" if among else "left_anti"
    if keys.count() <= MOST_SENT_KEYS:
        return rows.join(F.broadcast(keys), names, how)
    leading = keys.select(names[0]).distinct()
    if len(names) == 1 or leading.count() > MOST_SENT_KEYS:
        return rows.join(keys, names, how)
    found = rows.join(F.broadcast(leading), names[0], "left_semi").join(keys, names, how)
    return found if among else found.unionByName(rows.join(F.broadcast(leading), names[0], "left_anti"))


def refresh_mart(mart: Mart, before: DataFrame, lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The rows of ``mart`` over staged ``lines``, which include ``new_lines``; ``before`` are its rows without those.

    Only lines of touched keys are aggregated.
    """
    keys = touched_keys(mart, new_lines)
    own = {f"_{name}": column for name, column in mart.keys.items()}
    wanted = keys.select(*[F.col(name).alias(f"_{name}") for name in mart.keys])
    again = mart.build(of_keys(lines.withColumns(own), wanted).drop(*own))
    untouched = of_keys(before, keys, among=False)
    return mart.finish(untouched.unionByName(again, allowMissingColumns=True))


def _within_dates(lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """``lines`` of the months that ``new_lines`` reach from and to, a range that the scan can skip files by."""
    reach = new_lines.agg(month_start(F.min("sale_date")), F.last_day(F.max("sale_date"))).first()
    return lines.where(F.lit(False) if reach[0] is None else F.col("sale_date").between(*reach))


def _changed_rows(mart: Mart, before: DataFrame, after: DataFrame, new_lines: DataFrame) -> int:
    """Rows of ``after`` that are new or differ: those of touched keys, and products whose tier moved."""
    touched = touched_keys(mart, new_lines)
    if "product_tier" not in after.columns:
        return touched.count()
    moved = after.select(*mart.keys, "product_tier").exceptAll(before.select(*mart.keys, "product_tier")).select(*mart.keys)
    return touched.union(moved).distinct().count()


def append_and_refresh(
    spark: SparkSession,
    pending: DataFrame,
    db: str,
    batch_name: str,
    source_table: str = "raw_sales",
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Append ``pending`` sales lines to ``db.source_table`` and bring the five warehouse marts of ``db`` up to date.

    ``batch_name`` names the lines: they are appended once, however often the
    run is started with that name. All marts are written before the first one
    is switched to its new rows, so a run that fails leaves the previous ones.
    Returns one row per mart: its rows, their revenue, and how many of them are
    new or changed.
    """
    appended = append_sales_batch(f"{db}.{source_table}", pending, run_time, batch_name)
    lines = staging.stage_sales_strict(spark.table(f"{db}.{source_table}"))
    new_lines = staging.stage_sales_strict(appended)
    recent = _within_dates(lines, new_lines)
    marts = warehouse_marts()

    def write(name: str):
        mart, before = marts[name], spark.table(f"{db}.{name}")
        after = refresh_mart(mart, before, recent if "_sales_summary" in name else lines, new_lines).select(*before.columns)
        version = write_version(after, db, name)
        rows = spark.read.schema(version.schema).parquet(version.path)
        revenue = rows.agg(F.sum(F.col(mart.revenue).cast("decimal(38,2)")).cast("double")).first()[0]
        return version, (name, version.rows, revenue, _changed_rows(mart, before, rows, new_lines))

    written = run_concurrently({name: (lambda name=name: write(name)) for name in marts})
    for version, _ in written.values():
        publish_version(spark, version)
    found = [row for _, row in written.values()]
    return spark.createDataFrame(found, "table_name string, row_count bigint, total_revenue double, changed_rows bigint")
