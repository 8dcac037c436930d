"""Replicating source tables into the warehouse as full copies."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmarts.sources.catalog import materialize_table, written_rows


def table_size_bytes(spark: SparkSession, table: str) -> int:
    """Total size of a table's files, from the catalog statistics (no data scan)."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Statistics").collect()
    if not rows:
        return 0
    match = re.search(r"(\d+)\s+bytes", rows[0]["data_type"])
    return int(match.group(1)) if match else 0


def sync_table(source: DataFrame, db: str, target: str) -> dict:
    """Replace ``db.target`` with a full copy of ``source``; return rows and bytes moved.

    Rows are counted while the copy is written, so the source is read once. The copy goes to a new folder and the table switches
    to it only after the write commits: a failed sync leaves the target as it was.
    """
    materialize_table(source, db, target)
    records = written_rows(f"{db}.{target}")
    return {"target_table": target, "records": int(records), "bytes": table_size_bytes(source.sparkSession, f"{db}.{target}")}


def sync_tables(spark: SparkSession, connections: list[tuple[str, DataFrame, str, str]], db: str) -> DataFrame:
    """Sync each connection ``(name, source, source_table, target_table)``; one stats row each.

    Connections run one after another; the first failure stops the job.
    """
    rows = []
    for name, source, source_table, target_table in connections:
        stats = sync_table(source, db, target_table)
        rows.append((name, source_table, target_table, stats["records"], stats["bytes"]))
    return spark.createDataFrame(
        rows, "connection string, source_table string, target_table string, records bigint, bytes bigint"
    )
