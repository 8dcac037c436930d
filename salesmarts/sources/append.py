"""Appending new batches to landed tables with ids that continue the existing ones."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmarts.operators.ordering import GlobalOrder, SortKey
from salesmarts.sources.catalog import cut_lineage, move_into_place, path_exists, run_id

ARRIVAL_ORDER = [SortKey("batch_no"), SortKey("line_no")]


def largest_id(existing: DataFrame, id_col: str, prefix: str | None = None):
    """The largest id in use: a plain maximum, or the largest n of ids exactly ``<prefix><digits>``.

    Prefixed numbers are read as decimal(38,0); a longer one raises, since no
    id could continue it. Ids of any other form are ignored. 0 when there is none.
    """
    if prefix is None:
        found = existing.agg(F.max(id_col).alias("m")).collect()[0]["m"]
    else:
        pattern = "^" + re.escape(prefix) + r"([0-9]+)\z"
        digits = F.regexp_extract(id_col, pattern, 1)
        too_long = F.raise_error(F.concat(F.lit("id has more than 38 digits: "), id_col)).cast("decimal(38,0)")
        number = F.when(digits != "", F.coalesce(digits.try_cast("decimal(38,0)"), too_long))
        found = existing.agg(F.max(number).alias("m")).collect()[0]["m"]
    return found or 0


def number_batch(
    existing: DataFrame, batch: DataFrame, order_by: list[SortKey], id_col: str = "order_id", prefix: str | None = None
) -> DataFrame:
    """``batch`` with new ids ``m + i``: ``m`` the largest id in use, ``i`` the 1-based place in ``order_by``.

    Places come from ``GlobalOrder``, so numbering a large batch is spread over
    ranges rather than one task. The result has the id, then the batch's
    columns that the existing table has, in the table's order.
    """
    m = largest_id(existing, id_col, prefix)
    positioned = GlobalOrder(batch, order_by).running("_pos")
    if prefix is None:
        new_id = F.lit(m).cast("bigint") + F.col("_pos")
    else:
        number = (F.lit(m).cast("decimal(38,0)") + F.col("_pos")).cast("decimal(38,0)")
        new_id = F.concat(F.lit(prefix), number.cast("string"))
    kept = [c for c in existing.columns if c != id_col and c in batch.columns]
    return positioned.select(new_id.alias(id_col), *kept)


def append_with_ids(
    existing_table: str,
    batch: DataFrame,
    order_by: list[SortKey],
    id_col: str = "order_id",
    prefix: str | None = None,
    extra: dict[str, Column] | None = None,
    batch_name: str | None = None,
) -> DataFrame:
    """Append ``batch`` to ``existing_table`` with ids continuing the largest one; return the numbered rows.

    The numbered rows, with ``extra`` columns (such as a landing time) added,
    are written to a folder beside the table's and then renamed into it in one
    step. A run that stops before leaves the table as it was, and the next one
    gives the same ids. Nothing is filtered and existing rows are untouched.

    A batch with a ``batch_name`` is appended once: if the table already holds
    one of that name, its rows are returned and nothing is written.
    """
    spark = batch.sparkSession
    existing = spark.table(existing_table)
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {existing_table}").where("col_name = 'Location'").first()
    location, batch_id = described["data_type"].rstrip("/"), batch_name or run_id()
    if batch_name and path_exists(spark, f"{location}/appended_{batch_id}"):
        return spark.read.schema(existing.schema).parquet(f"{location}/appended_{batch_id}").drop(*(extra or {}))
    rows = cut_lineage(number_batch(existing, batch, order_by, id_col, prefix))
    out = rows
    for name, value in (extra or {}).items():
        out = out.withColumn(name, value)
    typed = [F.col(f.name).cast(f.dataType) for f in existing.schema.fields]
    attempt = f"{location}_appending/{run_id()}"
    out.select(*typed).write.mode("errorifexists").parquet(attempt)
    # Batches are folders inside the table's own, so the table has to read those too.
    spark.sql(f"ALTER TABLE {existing_table} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")
    move_into_place(spark, attempt, f"{location}/appended_{batch_id}")
    spark.catalog.refreshTable(existing_table)
    return rows


def append_sales_batch(
    existing_table: str, pending: DataFrame, run_time: _dt.datetime | None = None, batch_name: str | None = None
) -> DataFrame:
    """Append pending sales lines in (batch_no, line_no) order with order ids after the largest one.

    Returns the appended lines without their landing time, which is the run
    time. Lines with a ``batch_name`` are appended only once.
    """
    landed = F.lit(run_time or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    return append_with_ids(existing_table, pending, ARRIVAL_ORDER, "order_id", None, {"extracted_at": landed}, batch_name)


def append_regional_batch(existing_table: str, pending: DataFrame) -> DataFrame:
    """Append pending regional rows in (batch_no, line_no) order with ids ``ORD-<n>`` after the largest one."""
    return append_with_ids(existing_table, pending, ARRIVAL_ORDER, "order_id", "ORD-")
