"""Recency, frequency and monetary scores.

The scores are quantile bins over all customers. Instead of ranking every row
in one task, each score needs only a few order statistics: the rows at the bin
edges. ``order_statistics`` finds them exactly (by selection on large inputs),
and every row is then scored by comparing its sort key with at most four
literal edge keys.
Edges are decided in integer arithmetic, so no score depends on rounding.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmarts.functions import days_between
from salesmarts.operators.customers import as_of_column, lifetime_columns
from salesmarts.operators.ordering import SortKey, key_literal, order_statistics, sort_key
from salesmarts.sources.catalog import cut_lineage

BINS = 5


def rank_bin_score(metrics: DataFrame, value: str, id_col: str = "customer_id", out: str = "score") -> DataFrame:
    """Score rows 1 to 5 by their position in (``value``, ``id_col``) order.

    With ``r`` the 1-based position among the ``n`` rows whose value is not
    NULL, the score is ``max(1, ceil(5(r-1)/(n-1)))`` (1 when n = 1): the bins
    of rank-based quantile cuts, not equal-count tiles. Ties in ``value`` are
    broken by ``id_col`` ascending with the NULL id last. NULL values score NULL.
    """
    return metrics.withColumn(out, _rank_bin_expr(metrics, value, id_col))


def _rank_bin_expr(metrics: DataFrame, value: str, id_col: str, n: int | None = None) -> Column:
    scored = metrics.where(F.col(value).isNotNull())
    keys = [SortKey(value), SortKey(id_col)]
    n = scored.count() if n is None else n
    if n <= 1:
        return F.when(F.col(value).isNotNull(), F.lit(1))
    # bin >= b exactly when the 0-based position is at least (b-1)(n-1) div 5 + 1
    edges = {b: (b - 1) * (n - 1) // BINS + 1 for b in range(2, BINS + 1)}
    found = order_statistics(scored, keys, list(edges.values()), n=n)
    key = sort_key(keys)
    score: Column = F.lit(1)
    for b, pos in edges.items():
        score = score + F.when(key >= key_literal(metrics, keys, found[pos]), 1).otherwise(0)
    return F.when(F.col(value).isNotNull(), score.cast("int"))


def recency_expr(metrics: DataFrame, days: str, id_col: str = "customer_id", n: int | None = None) -> Column:
    """Recency score from ``days`` since the last order: 5 for the most recent bin, 1 for the oldest.

    Bin edges ``e_k`` are the interpolated quantiles at 0-based positions
    ``(n-1)k/5``; a value's bin is the smallest ``k >= 1`` with ``d <= e_k``.
    """
    dated = metrics.where(F.col(days).isNotNull())
    n = dated.count() if n is None else n
    if n <= 1:
        return F.when(F.col(days).isNotNull(), F.lit(BINS))
    positions = {}
    for k in range(1, BINS):
        lo, rem = divmod((n - 1) * k, BINS)
        positions[k] = (lo, rem)
    wanted = [lo for lo, _ in positions.values()] + [lo + 1 for lo, rem in positions.values() if rem]
    found = order_statistics(dated, [SortKey(days), SortKey(id_col)], wanted, n=n)
    older: Column = F.lit(0)
    for lo, rem in positions.values():
        x_lo = found[lo][0]
        x_hi = found[lo + 1][0] if rem else x_lo
        # 5 * e_k = 5 x_lo + rem (x_hi - x_lo); an integer d exceeds e_k exactly when it exceeds floor(e_k)
        edge = (BINS * x_lo + rem * (x_hi - x_lo)) // BINS
        older = older + F.when(F.col(days) > F.lit(edge), 1).otherwise(0)
    return F.when(F.col(days).isNotNull(), (F.lit(BINS) - older).cast("int"))


def _days_since(as_of: _dt.date | str | Column | None) -> Column:
    return days_between(as_of_column(as_of), F.col("last_order_date"))


def recency_score(metrics: DataFrame, as_of: _dt.date | str | Column | None = None) -> DataFrame:
    """Customer id, days since the last order and the recency score."""
    base = cut_lineage(metrics.select("customer_id", _days_since(as_of).alias("days_since_last_order")))
    return base.select(
        "customer_id", "days_since_last_order", recency_expr(base, "days_since_last_order").alias("recency_score")
    )


def frequency_score(metrics: DataFrame) -> DataFrame:
    """Customer id, order count and the frequency score."""
    base = cut_lineage(metrics.select("customer_id", "total_orders"))
    return rank_bin_score(base, "total_orders", out="frequency_score")


def monetary_score(metrics: DataFrame) -> DataFrame:
    """Customer id, revenue and the monetary score."""
    base = cut_lineage(metrics.select("customer_id", "total_revenue"))
    return rank_bin_score(base, "total_revenue", out="monetary_score")


def customer_rfm_analysis(metrics: DataFrame, as_of: _dt.date | str | Column | None = None) -> DataFrame:
    """Customer metrics with lifetime, order frequency, the three scores and their sum (3 to 15)."""
    base = cut_lineage(metrics.withColumn("_days", _days_since(as_of)))
    counts = base.agg(*[F.count(c).alias(c) for c in ("_days", "total_orders", "total_revenue")]).collect()[0]
    recency = recency_expr(base, "_days", n=counts["_days"])
    frequency = _rank_bin_expr(base, "total_orders", "customer_id", n=counts["total_orders"])
    monetary = _rank_bin_expr(base, "total_revenue", "customer_id", n=counts["total_revenue"])
    scored = base.select(
        *[c for c in metrics.columns],
        *lifetime_columns(),
        recency.alias("recency_score"),
        frequency.alias("frequency_score"),
        monetary.alias("monetary_score"),
    )
    return scored.withColumn(
        "rfm_score", (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int")
    )
