"""Product marts, revenue quantiles and tiers.

Two tiering rules exist. The warehouse rule compares a product's revenue with
the interpolated 0.33 and 0.67 quantiles; the model rule uses the revenue
percent rank at 33 and 66. Both need a global order over products without a
single-partition window: the warehouse rule needs only two order statistics
(``order_statistics``), the model rule row positions (``GlobalOrder``).
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmarts.functions import mean_of, month_text, to_double
from salesmarts.operators.distinct import with_distinct_count
from salesmarts.operators.ordering import GlobalOrder, SortKey, order_statistics
from salesmarts.sources.catalog import cut_lineage

# Warehouse cut points, as quantiles of product revenue.
QUANTILE_CUTS = (0.33, 0.67)
# Model cut points, as revenue percent ranks.
RANK_CUTS = {"Gold": 66, "Silver": 33}


def product_price_stats(strict: DataFrame) -> DataFrame:
    """Warehouse product statistics over the strict staging; NULL products left out."""
    agg = (
        strict.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
            F.sum("total_amount").alias("_revenue"),
            F.sum("unit_price").alias("_price_sum"),
            F.min("unit_price").alias("_min_price"),
            F.max("unit_price").alias("_max_price"),
        )
    )
    return with_distinct_count(agg, strict, "product_id", "customer_id", "unique_customers").select(
        "product_id",
        "total_orders",
        "total_quantity_sold",
        to_double("_revenue").alias("total_revenue"),
        mean_of(F.col("_price_sum"), F.col("total_orders")).alias("avg_price"),
        to_double("_min_price").alias("min_price"),
        to_double("_max_price").alias("max_price"),
        "unique_customers",
    )


def product_order_stats(lenient: DataFrame) -> DataFrame:
    """Model product statistics over the lenient staging; the NULL product is a group."""
    agg = lenient.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("total_amount").alias("_revenue"),
        F.count("total_amount").alias("_priced_lines"),
        F.stddev_samp("total_amount").alias("revenue_std"),
    )
    return agg.select(
        "product_id",
        "order_count",
        "total_quantity_sold",
        to_double("_revenue").alias("total_revenue"),
        mean_of(F.col("_revenue"), F.col("_priced_lines")).alias("avg_order_value"),
        "revenue_std",
    )


REVENUE_ORDER = [SortKey("total_revenue"), SortKey("product_id")]


def _revenues_at(stats: DataFrame, positions: list[int], n: int) -> dict[int, tuple]:
    """(revenue, product) keys at the given positions among products with a revenue."""
    return order_statistics(stats.where(F.col("total_revenue").isNotNull()), REVENUE_ORDER, positions, n=n)


def _revenue_count(stats: DataFrame) -> int:
    return stats.where(F.col("total_revenue").isNotNull()).count()


def revenue_quantile_values(stats: DataFrame, cuts: tuple[float, ...] = QUANTILE_CUTS) -> list[float | None]:
    """Interpolated quantiles of ``total_revenue``, computed exactly and rounded once to double."""
    n = _revenue_count(stats)
    if n == 0:
        return [None for _ in cuts]
    plan = []
    for q in cuts:
        h = Fraction(str(q)) * (n - 1)
        lo = h.numerator // h.denominator
        plan.append((lo, h - lo))
    found = _revenues_at(stats, [lo for lo, _ in plan] + [lo + 1 for lo, frac in plan if frac], n)
    out = []
    for lo, frac in plan:
        x_lo = Fraction(Decimal(repr(found[lo][0])))
        x_hi = Fraction(Decimal(repr(found[lo + 1][0]))) if frac else x_lo
        out.append(float(x_lo + frac * (x_hi - x_lo)))
    return out


def revenue_quantiles(stats: DataFrame, cuts: tuple[float, ...] = QUANTILE_CUTS) -> DataFrame:
    """One row of interpolated revenue quantiles, ``p33`` and ``p67`` by default."""
    values = revenue_quantile_values(cuts=cuts, stats=cut_lineage(stats.select("product_id", "total_revenue")))
    spark = stats.sparkSession
    names = [f"p{round(q * 100)}" for q in cuts]
    return spark.range(1).select(*[F.lit(v).cast("double").alias(nm) for v, nm in zip(values, names)])


def revenue_quantiles_approx(stats: DataFrame, cuts: tuple[float, ...] = QUANTILE_CUTS, accuracy: int = 10_000) -> DataFrame:
    """Approximate revenue quantiles in one mergeable pass.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    its cost does not grow with the number of products held in one place. Its
    rank error is at most ``1/accuracy`` of the product count.
    """
    names = [f"p{round(q * 100)}" for q in cuts]
    pct = F.percentile_approx(F.col("total_revenue"), list(cuts), accuracy)
    return stats.agg(pct.alias("_q")).select(*[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def product_analysis_quantile(stats: DataFrame, cuts: tuple[float, float] = QUANTILE_CUTS) -> DataFrame:
    """Warehouse product mart: statistics plus a tier against the revenue quantiles.

    With ``n`` products and ``c`` those with revenue at most this one's, a
    product is Gold when ``100(c-1) >= 67(n-1)``, else Silver when
    ``100(c-1) >= 33(n-1)``, else Bronze. That equals comparing the revenue
    with the interpolated quantiles, but is decided exactly: it holds from the
    product at 0-based position ``ceil(67(n-1)/100)`` upward, so the two
    revenue values at those positions are the only cut points needed.
    """
    base = cut_lineage(stats)
    n = _revenue_count(base)
    silver_q, gold_q = (Fraction(str(q)) for q in cuts)
    edges = {}
    if n > 0:
        for tier, q in (("Gold", gold_q), ("Silver", silver_q)):
            t = q * (n - 1)
            edges[tier] = -((-t.numerator) // t.denominator)  # ceil
        found = _revenues_at(base, list(edges.values()), n)
        gold, silver = found[edges["Gold"]][0], found[edges["Silver"]][0]
        tier = (
            F.when(F.col("total_revenue") >= F.lit(gold), F.lit("Gold"))
            .when(F.col("total_revenue") >= F.lit(silver), F.lit("Silver"))
            .otherwise(F.lit("Bronze"))
        )
    else:
        tier = F.lit(None).cast("string")
    return base.withColumn("product_tier", tier)


def product_analysis_ranked(stats: DataFrame) -> DataFrame:
    """Model product mart: statistics plus revenue percent rank and a tier at 66 and 33.

    Rows are ordered by revenue ascending with NULL revenue last; the rank is 1
    plus the rows strictly before, so equal revenues share it: it is the first
    position of the row's revenue in (revenue, product id) order. Positions come
    from ``GlobalOrder``; the first position per revenue value is an
    aggregation (partial per task, so a revenue shared by many products is
    merged before the shuffle) joined back on the value.
    """
    base = cut_lineage(stats)
    order = GlobalOrder(base, [SortKey("total_revenue"), SortKey("product_id")])
    n = order.n
    positioned = order.running("_pos")
    first = positioned.groupBy("total_revenue").agg(F.min("_pos").alias("_first"))
    ranked = positioned.join(
        first.withColumnRenamed("total_revenue", "_rev"),
        positioned["total_revenue"].eqNullSafe(F.col("_rev")),
        "left",
    ).withColumn("_before", F.col("_first") - 1)
    if n <= 1:
        pct = F.lit(0.0)
        tier = F.lit("Bronze")
    else:
        pct = F.col("_before").cast("double") * 100.0 / float(n - 1)
        tier = (
            F.when(F.col("_before") * 100 >= F.lit(RANK_CUTS["Gold"] * (n - 1)), F.lit("Gold"))
            .when(F.col("_before") * 100 >= F.lit(RANK_CUTS["Silver"] * (n - 1)), F.lit("Silver"))
            .otherwise(F.lit("Bronze"))
        )
    return ranked.select(*stats.columns, pct.alias("revenue_percentile"), tier.alias("product_tier"))


def tier_breakdown(products: DataFrame) -> DataFrame:
    """Products per tier, in alphabetical tier order."""
    return products.groupBy("product_tier").agg(F.count(F.lit(1)).alias("count")).orderBy("product_tier")


def product_cohorts(lenient: DataFrame) -> DataFrame:
    """Lines, revenue and units per product and calendar month (``yyyy-MM``) of sale."""
    agg = (
        lenient.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", month_text("order_date").alias("cohort_month"))
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("total_amount").alias("_revenue"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
        )
    )
    return agg.select(
        "product_id",
        "cohort_month",
        "orders",
        F.coalesce(to_double("_revenue"), F.lit(0.0)).alias("revenue"),
        "units_sold",
    )


def tier_method_comparison(warehouse: DataFrame, model: DataFrame) -> DataFrame:
    """Each product's warehouse tier beside its model tier; the NULL product matches only itself."""
    w = warehouse.select(
        F.col("product_id").alias("_wid"),
        F.col("product_tier").alias("warehouse_tier"),
        F.col("total_revenue").alias("warehouse_revenue"),
    )
    m = model.select(
        F.col("product_id").alias("_mid"),
        F.col("product_tier").alias("model_tier"),
        F.col("total_revenue").alias("model_revenue"),
    )
    joined = w.join(m, w["_wid"].eqNullSafe(m["_mid"]), "full_outer")
    same = F.coalesce(F.col("warehouse_tier") == F.col("model_tier"), F.lit(False))
    return joined.select(
        F.coalesce("_wid", "_mid").alias("product_id"),
        "warehouse_tier",
        "model_tier",
        "warehouse_revenue",
        "model_revenue",
        same.alias("same_tier"),
    )


def list_price_discounts(strict: DataFrame, prices: DataFrame) -> DataFrame:
    """Per product of the price list and month of sale: how far lines sold below list price.

    Lines of the strict staging are joined to the price list; lines of products
    missing from it are left out (see ``product_orphans``) and so are lines
    without a date. The optimizer broadcasts the price list while its size
    estimate is under the broadcast threshold, and sort-merges beyond it.
    ``discount_amount`` is list value minus revenue (negative when sold above
    list); ``discounted_share`` is the share of lines below list price.
    """
    lines = strict.where(F.col("sale_date").isNotNull()).join(
        prices.select("product_id", "list_price"), "product_id", "inner"
    )
    below = F.col("unit_price") < F.col("list_price")
    agg = lines.groupBy("product_id", F.trunc("sale_date", "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(below).alias("discounted_lines"),
        F.sum("total_amount").alias("_revenue"),
        F.sum(F.col("quantity") * F.col("list_price")).alias("_list_value"),
    )
    return agg.select(
        "product_id",
        "sale_month",
        "lines",
        "discounted_lines",
        to_double("_revenue").alias("revenue"),
        to_double("_list_value").alias("list_value"),
        to_double(F.col("_list_value") - F.col("_revenue")).alias("discount_amount"),
        (F.col("discounted_lines") / F.col("lines")).alias("discounted_share"),
    )


#: Products of an order that one task pairs with the others of the order.
PAIRING_BLOCK = 1000


def products_bought_together(strict: DataFrame, nearest: int | None = None) -> DataFrame:
    """Products that share orders, with the lift over what chance would bring.

    One row per pair of products that at least one order holds, the smaller id
    first: orders with both, orders with each, and ``lift``, how many times more
    orders hold both than if the two were bought independently. Lines without
    an order or product are left out; repeated lines count once.

    With ``nearest``, every product comes as ``product_a`` with the ``nearest``
    products that share most orders with it, measured by the geometric mean of
    the orders of each. All pairs compete, but only these are ever sent on: an
    order with every product makes as many pairs as the product list squared.

    The products of an order are gathered as a set, merged on the map side, so
    an order is never larger than the product list however many lines it has.
    Large orders are cut into blocks whose products are paired in tasks of their own.
    """
    lines = strict.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    if nearest is not None:
        from salesmarts.operators.nearest import nearest_products

        return nearest_products(lines, nearest, PAIRING_BLOCK)
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    size = F.size("items")
    small = baskets.where((size > 1) & (size <= PAIRING_BLOCK)).select("items", F.lit(0).alias("block"))
    blocks = F.explode(F.sequence(F.lit(0), F.floor((size - 1) / PAIRING_BLOCK).cast("int")))
    large = baskets.where(size > PAIRING_BLOCK).select("order_id", "items", blocks.alias("block")).repartition("order_id", "block")
    firsts = small.unionByName(large.select("items", "block")).select(
        "items", F.posexplode(F.slice("items", F.col("block") * PAIRING_BLOCK + 1, F.lit(PAIRING_BLOCK))).alias("place", "product_a"), "block"
    )
    after = F.col("block") * PAIRING_BLOCK + F.col("place") + 2
    pairs = (
        firsts.select("product_a", F.explode(F.slice("items", after, size)).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    each = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    orders = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    found = pairs.join(each.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a").join(
        each.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b"
    )
    lift = F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def product_price_changes(strict: DataFrame) -> DataFrame:
    """Every line whose price differs from that of the product's line before it, with that price and its date.

    Lines follow each other by date, order and price; lines without a product
    or date are left out. A product's lines are compared day by day, and each
    day's first line with the closing price of the product's day before, so that
    a product with very many lines is spread over as many tasks as it has days.
    """
    lines = strict.where("product_id IS NOT NULL AND sale_date IS NOT NULL").select("product_id", "sale_date", "order_id", "unit_price")
    day = Window.partitionBy("product_id", "sale_date").orderBy("order_id", "unit_price")
    placed = lines.withColumns({"place": F.row_number().over(day), "previous_price": F.lag("unit_price").over(day)})
    within = placed.where("place > 1").withColumn("previous_sale_date", F.col("sale_date"))
    days = lines.groupBy("product_id", "sale_date").agg(F.max_by("unit_price", F.struct("order_id", "unit_price")).alias("closing"))
    by_date = Window.partitionBy("product_id").orderBy("sale_date")
    before = days.select(
        "product_id", "sale_date", F.lag("closing").over(by_date).alias("previous_price"), F.lag("sale_date").over(by_date).alias("previous_sale_date")
    )
    across = placed.where("place = 1").drop("previous_price").join(before, ["product_id", "sale_date"])
    columns = ["product_id", "sale_date", "order_id", "unit_price", "previous_price", "previous_sale_date"]
    return within.select(*columns).unionByName(across.select(*columns)).where("unit_price <> previous_price")
