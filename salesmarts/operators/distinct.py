"""Distinct counts beside sums, without moving the sums of every pair.

In one aggregation with ``count_distinct``, Spark sends a row with all partial
sums for each pair of key and counted value. Where most lines are a pair of
their own, that is more than the lines themselves. Counted apart, only the
pairs move, and the sums are merged per key before they do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_distinct_count(totals: DataFrame, lines: DataFrame, key: str, counted: str, name: str) -> DataFrame:
    """``totals``, one row per non-NULL ``key`` of ``lines``, with ``name``: how many different ``counted`` values it has."""
    pairs = lines.select(key, counted).dropna().distinct()
    counts = pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return totals.join(counts, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))
