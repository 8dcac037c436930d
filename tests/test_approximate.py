"""Approximate queries stay within their stated error of the exact answers."""

from salesmarts import entrypoints


def test_approx_quantiles_rank_error(spark, data_root):
    data = f"{data_root}/sf0.01"
    stats = entrypoints.product_price_stats(spark, data)
    revenues = sorted(r["total_revenue"] for r in stats.collect() if r["total_revenue"] is not None)
    n = len(revenues)
    approx = entrypoints.revenue_quantiles_approx(spark, data).collect()[0]
    exact = entrypoints.revenue_quantiles(spark, data).collect()[0]
    for q, name in ((0.33, "p33"), (0.67, "p67")):
        for v in (approx[name], exact[name]):
            below = sum(1 for x in revenues if x < v)
            at_most = sum(1 for x in revenues if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_approx_daily_distincts_within_five_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    exact = {r["sale_date"]: r for r in entrypoints.daily_sales_summary(spark, data).collect()}
    approx = {r["sale_date"]: r for r in entrypoints.daily_distinct_approx(spark, data).collect()}
    assert set(approx) == set(exact)
    for day, r in approx.items():
        for col in ("unique_customers", "unique_products"):
            assert abs(r[col] - exact[day][col]) <= 0.05 * exact[day][col]


def test_preview_rows_come_from_the_segments_once(spark, data_root):
    data = f"{data_root}/odd"
    preview = [tuple(r) for r in entrypoints.preview_table(spark, data).collect()]
    segments = {tuple(r) for r in entrypoints.customer_segments(spark, data).collect()}
    assert len(preview) == 5 and len(set(preview)) == 5
    assert set(preview) <= segments
