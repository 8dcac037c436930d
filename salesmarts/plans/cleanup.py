"""Cleaning of the landed sales lines: every line once, unusable ones set aside with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmarts.schemas import SEED_SALES
from salesmarts.sources.catalog import cut_lineage, materialize_tables

CLEAN, QUARANTINE = "sales_lines", "sales_lines_quarantine"


def merge_deliveries(raw: DataFrame) -> DataFrame:
    """One row per sales line of ``raw``, however often it was delivered.

    Rows that agree in everything but their landing time are one line; NULLs
    agree with each other. ``first_extracted_at`` is its earliest landing,
    ``deliveries`` the number of its rows. ``reason`` names what makes it
    unusable to the warehouse staging: a quantity or price that is missing or
    not above 0. Copies are merged on the map side before the shuffle.
    """
    unusable = [F.when(F.coalesce(F.col(c) > 0, F.lit(False)), None).otherwise(F.lit(c)) for c in ("quantity", "price")]
    lines = raw.groupBy(*SEED_SALES.fieldNames()).agg(
        F.min("extracted_at").alias("first_extracted_at"), F.count(F.lit(1)).alias("deliveries")
    )
    return lines.withColumn("reason", F.nullif(F.concat_ws(", ", *unusable), F.lit("")))


def clean_sales(raw: DataFrame, db: str) -> dict[str, DataFrame]:
    """Write the usable lines of ``raw`` to ``db.sales_lines`` and the others to ``db.sales_lines_quarantine``.

    Both tables are replaced, each line is in exactly one of them, and a rerun
    over the same rows gives the same tables. The landed rows are read once.
    """
    lines = cut_lineage(merge_deliveries(raw))
    return materialize_tables({CLEAN: lambda: lines.where("reason IS NULL"), QUARANTINE: lambda: lines.where("reason IS NOT NULL")}, db)
