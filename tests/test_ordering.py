"""Range-partitioned global order against a brute-force sort, with many ranges, ties and NULLs."""

import math
import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmarts.operators import scoring
from salesmarts.operators.ordering import GlobalOrder, SortKey, order_statistics


def _frame(spark, n, seed, distinct=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        cid = None if i == n // 2 else i * 3 + 1
        value = None if rnd.random() < 0.05 else rnd.randrange(distinct)
        data.append((cid, value))
    return spark.createDataFrame(data, "customer_id bigint, v bigint")


def _brute_positions(df):
    keyed = [(r["v"] is None, r["v"] or 0, r["customer_id"] is None, r["customer_id"] or 0, r["customer_id"]) for r in df.collect()]
    keyed.sort()
    return {k[4]: i + 1 for i, k in enumerate(keyed)}


@pytest.mark.parametrize("per_range", [1_000_000, 37, 5])
def test_positions_match_a_full_sort(spark, per_range):
    df = _frame(spark, 301, seed=per_range)
    order = GlobalOrder(df, [SortKey("v"), SortKey("customer_id")], per_range=per_range)
    if per_range < 301:
        assert order.ranges > 1 and len([x for x in order.range_sizes if x]) > 1
    got = {r["customer_id"]: r["pos"] for r in order.running("pos").collect()}
    assert got == _brute_positions(df)


@pytest.mark.parametrize("per_range", [1_000_000, 11])
def test_order_statistics_match_a_full_sort(spark, per_range):
    df = _frame(spark, 123, seed=3)
    order = GlobalOrder(df, [SortKey("v"), SortKey("customer_id")], per_range=per_range)
    brute = sorted(df.collect(), key=lambda r: (r["v"] is None, r["v"] or 0, r["customer_id"] is None, r["customer_id"] or 0))
    wanted = [0, 1, 17, 60, 61, 122]
    found = order.at_positions(wanted)
    assert {p: found[p] for p in wanted} == {p: (brute[p]["v"], brute[p]["customer_id"]) for p in wanted}


def test_positions_survive_empty_ranges(spark):
    df = spark.createDataFrame([(v,) for v in range(50)], "v bigint")
    order = GlobalOrder(df, ["v"], per_range=3)
    got = {r["v"]: r["pos"] for r in order.running("pos").collect()}
    assert got == {v: v + 1 for v in range(50)}
    assert order.at_positions([0, 25, 49, 50]) == {0: (0,), 25: (25,), 49: (49,)}


def _bins_brute(values):
    """Rank bins as pandas ranks them: first-come ties, then rank-based quintile cuts."""
    s = pd.Series(values)
    r = s.rank(method="first")
    n = len(values)
    return [1 if n == 1 else max(1, math.ceil(5 * (x - 1) / (n - 1))) for x in r]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 16, 23])
def test_rank_bin_score_for_every_size(spark, n):
    rnd = random.Random(n)
    values = [rnd.randrange(4) for _ in range(n)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "customer_id bigint, total_orders bigint")
    got = [r["score"] for r in scoring.rank_bin_score(df, "total_orders").orderBy("customer_id").collect()]
    assert got == _bins_brute(values)


@pytest.mark.parametrize("seed", range(8))
def test_recency_matches_pandas_quantile_cuts(spark, seed):
    rnd = random.Random(seed)
    n = rnd.randrange(5, 40)
    days = [rnd.randrange(0, 400) for _ in range(n)]
    try:
        bins = pd.qcut(pd.Series(days), q=5, labels=[5, 4, 3, 2, 1])
    except ValueError:
        pytest.skip("pandas rejects coinciding edges for this draw")
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "customer_id bigint, d int")
    got = [r["s"] for r in df.select("customer_id", scoring.recency_expr(df, "d").alias("s")).orderBy("customer_id").collect()]
    assert got == [int(b) for b in bins]


def test_recency_with_many_ranges_equals_one_range(spark):
    rnd = random.Random(11)
    df = spark.createDataFrame([(i, rnd.randrange(60)) for i in range(400)], "customer_id bigint, d int")
    one = [r["s"] for r in df.select("customer_id", scoring.recency_expr(df, "d").alias("s")).orderBy("customer_id").collect()]
    spark.conf.set("spark.salesmarts.ordering.rowsPerRange", "23")
    try:
        many = [r["s"] for r in df.select("customer_id", scoring.recency_expr(df, "d").alias("s")).orderBy("customer_id").collect()]
    finally:
        spark.conf.unset("spark.salesmarts.ordering.rowsPerRange")
    assert many == one


def test_ranges_balance_when_a_third_share_one_value(spark):
    # a hot value held by a third of the rows, like one reseller's order count
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("v"), F.col("id").alias("customer_id")
    )
    order = GlobalOrder(df, [SortKey("v"), SortKey("customer_id")], per_range=300)
    sizes = [x for x in order.range_sizes if x]
    assert len(sizes) >= 8
    assert max(sizes) <= 2.5 * 3000 / len(sizes)
    positions = {r["customer_id"]: r["pos"] for r in order.running("pos").collect()}
    assert sorted(positions.values()) == list(range(1, 3001))
    # ids 0, 3, ..., 2997 and id 1 hold the value 1: 1001 rows ahead of all others
    assert positions[0] == 1 and positions[1] == 2 and positions[2997] == 1001 and positions[2] == 1002


@pytest.mark.parametrize("seed", range(4))
def test_selection_matches_a_full_sort(spark, seed):
    df = _frame(spark, 2000, seed=seed, distinct=5)
    keys = [SortKey("v"), SortKey("customer_id")]
    brute = sorted(df.collect(), key=lambda r: (r["v"] is None, r["v"] or 0, r["customer_id"] is None, r["customer_id"] or 0))
    wanted = [0, 1, 399, 400, 999, 1000, 1600, 1998, 1999]
    # per_range below the row count takes the selection path; a small sample forces wide or missed brackets
    for sample_size in (300, 40):
        got = order_statistics(df, keys, wanted, per_range=500, sample_size=sample_size)
        assert got == {p: (brute[p]["v"], brute[p]["customer_id"]) for p in wanted}


def test_rfm_scores_same_through_selection(spark, data_root):
    from salesmarts import entrypoints

    data = f"{data_root}/sf0.01"
    one_range = sorted((tuple(r) for r in entrypoints.customer_rfm_scores(spark, data).collect()), key=repr)
    spark.conf.set("spark.salesmarts.ordering.rowsPerRange", "300")
    try:
        selected = sorted((tuple(r) for r in entrypoints.customer_rfm_scores(spark, data).collect()), key=repr)
        tiers = sorted((tuple(r) for r in entrypoints.product_analysis_quantile(spark, data).collect()), key=repr)
    finally:
        spark.conf.unset("spark.salesmarts.ordering.rowsPerRange")
    assert selected == one_range
    assert tiers == sorted((tuple(r) for r in entrypoints.product_analysis_quantile(spark, data).collect()), key=repr)


@settings(max_examples=5, deadline=None)
@given(
    st.integers(min_value=50, max_value=900),
    st.integers(min_value=1, max_value=6),
    st.integers(min_value=0, max_value=10_000),
)
def test_selection_property(spark, n, distinct, seed):
    # made-up rows with heavy ties and a NULL id, against a brute-force sort
    df = _frame(spark, n, seed=seed, distinct=distinct)
    keys = [SortKey("v"), SortKey("customer_id")]
    brute = sorted(df.collect(), key=lambda r: (r["v"] is None, r["v"] or 0, r["customer_id"] is None, r["customer_id"] or 0))
    wanted = sorted({0, n - 1, n // 3, n // 2, (4 * n) // 5, seed % n})
    got = order_statistics(df, keys, wanted, n=n, per_range=40, sample_size=120)
    assert got == {p: (brute[p]["v"], brute[p]["customer_id"]) for p in wanted}
