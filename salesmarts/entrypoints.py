"""Every job as a function of (spark, data folder).

``data_dir`` holds the input tables as ``<name>.parquet``. Each function reads
what it needs, runs the operators, and returns the result as a DataFrame
(read back from the written tables where the job writes). Jobs that depend on
the run date use the day after the last order date in ``raw_sales``, so their
results are reproducible for a given input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmarts.operators import customers, periods, products, quality, regional, scoring, staging, topk
from salesmarts.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed sales lines of ``data_dir``."""
    return read_table(spark, data_dir, "raw_sales")


def _strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse staging of the landed sales lines."""
    return staging.stage_sales_strict(_raw(spark, data_dir))


def _lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model staging of the landed sales lines."""
    return staging.stage_sales_lenient(_raw(spark, data_dir))


def run_date(raw: DataFrame) -> _dt.date:
    """The day after the last order date of ``raw`` (today when it has none)."""
    last = raw.agg(F.max("order_date").alias("d")).collect()[0]["d"]
    return (last + _dt.timedelta(days=1)) if last else _dt.date.today()


# -- staging ---------------------------------------------------------------
def stage_sales_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with positive quantity and price, renamed for the warehouse marts, with their amount."""
    return _strict(spark, data_dir)


def stage_sales_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with positive quantity whatever their price, with their amount, for the model marts."""
    return _lenient(spark, data_dir)


def timestamps_to_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_sales with its landing time narrowed to the UTC calendar date."""
    return staging.timestamps_to_dates(_raw(spark, data_dir))


def clean_regional_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-text regional feed typed: order number, customer, date, region, amounts, code and status."""
    return staging.clean_regional_orders(read_table(spark, data_dir, "raw_sales_data"))


# -- customers -------------------------------------------------------------
def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse customer mart: lines, revenue, mean line, first and last date, products and units per customer."""
    return customers.customer_metrics(_strict(spark, data_dir))


def customer_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model customer mart: distinct orders, revenue, mean line, first and last date; NULL customer included."""
    return customers.customer_order_metrics(_lenient(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value segment and activity flag per model customer, as of the day after the last order."""
    raw = _raw(spark, data_dir)
    metrics = customers.customer_order_metrics(staging.stage_sales_lenient(raw))
    return customers.customer_segments(metrics, as_of=run_date(raw))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per value segment and activity flag."""
    return customers.segment_counts(customer_segments(spark, data_dir))


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each customer's first and last order, and orders per day of that lifetime."""
    return customers.customer_lifetime(customer_order_metrics(spark, data_dir))


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency score 5 (most recent) to 1 per customer."""
    raw = _raw(spark, data_dir)
    metrics = customers.customer_order_metrics(staging.stage_sales_lenient(raw))
    return scoring.recency_score(metrics, as_of=run_date(raw))


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency score 1 to 5 per customer from its distinct order count."""
    return scoring.frequency_score(customer_order_metrics(spark, data_dir))


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetary score 1 to 5 per customer from its revenue."""
    return scoring.monetary_score(customer_order_metrics(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM analysis as a DataFrame, without writing it."""
    raw = _raw(spark, data_dir)
    metrics = customers.customer_order_metrics(staging.stage_sales_lenient(raw))
    return scoring.customer_rfm_analysis(metrics, as_of=run_date(raw))


def customer_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines per customer and order date over the model staging."""
    return customers.customer_daily_summary(_lenient(spark, data_dir))


def customer_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, units, spend and date range per customer and product."""
    return customers.customer_product_affinity(_strict(spark, data_dir))


def customer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All warehouse customers by revenue, highest first: which customers bring the most revenue."""
    return topk.customer_leaderboard(customer_metrics(spark, data_dir))


def top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse customer with the highest revenue."""
    return topk.top_customers(customer_metrics(spark, data_dir), 1)


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the customer segments, for a look after a model run."""
    return topk.preview_table(customer_segments(spark, data_dir), 5)


# -- products --------------------------------------------------------------
def product_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse product statistics: lines, units, revenue, unit price mean and range, distinct buyers."""
    return products.product_price_stats(_strict(spark, data_dir))


def product_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model product statistics: distinct orders, units, revenue, mean and spread of line amounts."""
    return products.product_order_stats(_lenient(spark, data_dir))


def revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.33 and 0.67 quantiles of warehouse product revenue, interpolated exactly."""
    return products.revenue_quantiles(product_price_stats(spark, data_dir))


def revenue_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.33 and 0.67 quantiles of product revenue from a mergeable sketch."""
    return products.revenue_quantiles_approx(product_price_stats(spark, data_dir))


def product_analysis_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse product mart with Gold, Silver and Bronze tiers against the revenue quantiles."""
    return products.product_analysis_quantile(product_price_stats(spark, data_dir))


def product_analysis_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model product mart with revenue percent rank and tiers at 66 and 33."""
    return products.product_analysis_ranked(product_order_stats(spark, data_dir))


def tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse products per tier, alphabetical."""
    return products.tier_breakdown(product_analysis_quantile(spark, data_dir))


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse product with the highest revenue, with its tier."""
    return topk.top_products(product_analysis_quantile(spark, data_dir), 1)


def products_in_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold warehouse products by revenue, highest first."""
    return topk.products_in_tier(product_analysis_quantile(spark, data_dir), "Gold")


def product_cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product cohorts as a DataFrame, without writing them."""
    return products.product_cohorts(_lenient(spark, data_dir))


def tier_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's warehouse tier beside its model tier."""
    from salesmarts.sources.catalog import run_concurrently

    marts = run_concurrently(
        {
            "warehouse": lambda: product_analysis_quantile(spark, data_dir),
            "model": lambda: product_analysis_ranked(spark, data_dir),
        }
    )
    return products.tier_method_comparison(marts["warehouse"], marts["model"])


# -- periods ---------------------------------------------------------------
def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue, mean line, units and distinct customers and products per sale date."""
    return periods.daily_sales_summary(_strict(spark, data_dir))


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily measures per calendar month, with distinct counts over the whole month."""
    return periods.monthly_sales_summary(_strict(spark, data_dir))


def daily_monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each month's summary agrees with the sum of its days."""
    strict = _strict(spark, data_dir)
    return periods.daily_monthly_reconciliation(
        periods.daily_sales_summary(strict), periods.monthly_sales_summary(strict)
    )


def daily_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers and products per sale date, from HLL sketches."""
    return periods.daily_distinct_approx(_strict(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines, revenue and distinct customers and products, newest month first."""
    return periods.monthly_sales_trend(monthly_sales_summary(spark, data_dir))


# -- checks ----------------------------------------------------------------
def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL values per column of the landed sales table."""
    return quality.null_check(_raw(spark, data_dir))


def duplicate_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond one per order id in the landed sales table."""
    return quality.duplicate_order_check(_raw(spark, data_dir))


def date_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest order date, and rows without one."""
    return quality.date_range_check(_raw(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that occur more than once, with their copy counts."""
    return quality.exact_duplicate_rows(_raw(spark, data_dir))


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines that a later sync delivered again."""
    return quality.redelivered_rows(_raw(spark, data_dir))


def landing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct orders per number of days between order and landing."""
    return quality.landing_lag_profile(_raw(spark, data_dir))


def product_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose product is missing from the price list, per product."""
    return quality.product_orphans(_raw(spark, data_dir), read_table(spark, data_dir, "product_prices"))


def regional_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional order ids that name rows differing in some column."""
    return quality.regional_id_collisions(read_table(spark, data_dir, "raw_sales_data"))


def regional_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, blank, distinct and untypeable values per column of the regional feed."""
    return quality.regional_feed_profile(read_table(spark, data_dir, "raw_sales_data"))


def regional_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, orders, customers and gross amount per region, month and status of the typed feed."""
    return regional.regional_order_summary(clean_regional_orders(spark, data_dir))


INPUT_TABLE_NAMES = ["raw_sales", "raw_sales_data", "pending_sales", "pending_regional", "product_prices", "schema_specs"]


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the six input tables."""
    return quality.table_row_counts(spark, {n: read_table(spark, data_dir, n) for n in INPUT_TABLE_NAMES})


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema report for the tables named in ``schema_specs``, also when the check fails."""
    from salesmarts.sources.catalog import path_exists

    specs = read_table(spark, data_dir, "schema_specs")
    names = [r["table_name"] for r in specs.select("table_name").distinct().collect()]
    paths = {n: f"{data_dir}/{n}.parquet" for n in names}
    tables = {n: spark.read.parquet(path) for n, path in paths.items() if path_exists(spark, path)}
    try:
        return quality.validate_schema(specs, tables)
    except quality.SchemaValidationError as failed:
        return failed.report


#: Types that the all-text regional feeds are to be read as.
REGIONAL_TYPES = {"customer_id": "bigint", "order_date": "date", "gross_amount": "decimal(12,2)", "tax_rate": "decimal(5,4)"}


def unfit_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of the input tables would be lost if their columns were typed as expected."""
    specs = [tuple(r) for r in read_table(spark, data_dir, "schema_specs").collect()]
    specs += [(feed, column, kind) for feed in ("raw_sales_data", "pending_regional") for column, kind in REGIONAL_TYPES.items()]
    names = ("raw_sales", "raw_sales_data", "pending_sales", "pending_regional")
    return quality.unfit_value_counts({n: read_table(spark, data_dir, n) for n in names}, specs)


def quality_gate_order() -> list[str]:
    """The model and scoring tables in the order the quality gate checks them."""
    return ["customer_segments", "product_analysis", "customer_rfm_analysis", "product_cohorts"]


def check_marts_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the model and scoring tables; raises naming the first empty one."""
    from salesmarts.sources.catalog import run_concurrently

    raw = _raw(spark, data_dir)
    lenient = staging.stage_sales_lenient(raw)
    as_of = run_date(raw)
    metrics = customers.customer_order_metrics(lenient)
    # the ranked mart and the scores each settle their cut points first; do both at once
    tables = run_concurrently(
        {
            "customer_segments": lambda: customers.customer_segments(metrics, as_of=as_of),
            "product_analysis": lambda: products.product_analysis_ranked(products.product_order_stats(lenient)),
            "customer_rfm_analysis": lambda: scoring.customer_rfm_analysis(metrics, as_of=as_of),
            "product_cohorts": lambda: products.product_cohorts(lenient),
        }
    )
    return quality.check_not_empty(spark, {name: tables[name] for name in quality_gate_order()})


# -- jobs that write tables ----------------------------------------------------
# Each run writes into a database of its own, created in the session's
# warehouse folder, and returns what it wrote, read back from the tables.


def customer_rfm_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the RFM table for the model customer metrics and return it."""
    from salesmarts.plans.scoring import build_rfm_table
    from salesmarts.sources.catalog import scratch_database

    raw = _raw(spark, data_dir)
    metrics = customers.customer_order_metrics(staging.stage_sales_lenient(raw))
    return build_rfm_table(metrics, scratch_database(spark, "scoring"), as_of=run_date(raw))


def product_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product cohort table and return it."""
    from salesmarts.plans.scoring import build_cohort_table
    from salesmarts.sources.catalog import scratch_database

    return build_cohort_table(_raw(spark, data_dir), scratch_database(spark, "scoring"))


def warehouse_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse job into a new database; rows written per mart."""
    from salesmarts.plans.warehouse import run_warehouse_job
    from salesmarts.sources.catalog import scratch_database

    return run_warehouse_job(spark, _raw(spark, data_dir), scratch_database(spark, "warehouse"))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse job without its report, then produce the report as rows."""
    from salesmarts.plans.report import summary_report as report
    from salesmarts.plans.warehouse import run_warehouse_job
    from salesmarts.sources.catalog import scratch_database

    db = scratch_database(spark, "warehouse")
    try:
        counts = run_warehouse_job(spark, _raw(spark, data_dir), db, report=False).collect()
    except quality.EmptyTableError:  # the report then says that nothing landed
        counts = []
    return report(spark, db, f"{db}.raw_sales", known_counts={r["table_name"]: r["row_count"] for r in counts})


def regional_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regional job into a new database; rows of the landed feed and the typed orders."""
    from salesmarts.plans.regional import run_regional_job
    from salesmarts.sources.catalog import scratch_database

    return run_regional_job(spark, read_table(spark, data_dir, "raw_sales_data"), scratch_database(spark, "regional"))


def model_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job into a new database; rows per model table."""
    from salesmarts.plans.model import run_model_job
    from salesmarts.sources.catalog import scratch_database

    raw = _raw(spark, data_dir)
    return run_model_job(spark, raw, scratch_database(spark, "model"), as_of=run_date(raw))


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model run, then the scoring run and its gate over the same database."""
    from salesmarts.plans.model import run_model_job
    from salesmarts.plans.scoring import run_scoring_job
    from salesmarts.sources.catalog import scratch_database

    raw = _raw(spark, data_dir)
    as_of = run_date(raw)
    db = scratch_database(spark, "model")
    run_model_job(spark, raw, db, as_of=as_of)
    return run_scoring_job(spark, raw, db, as_of=as_of)


def publish_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model marts and append them once to freshly created serving tables."""
    from salesmarts.sources.catalog import scratch_database
    from salesmarts.sources.serving import publish_marts

    raw = _raw(spark, data_dir)
    lenient = staging.stage_sales_lenient(raw)
    metrics = customers.customer_order_metrics(lenient)
    marts = {
        "customer_metrics": metrics,
        "customer_segments": customers.customer_segments(metrics, as_of=run_date(raw)),
        "product_analysis": products.product_analysis_ranked(products.product_order_stats(lenient)),
    }
    return publish_marts(spark, marts, scratch_database(spark, "serving"))


def sync_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy raw_sales and raw_sales_data into a warehouse database, one stats row per connection."""
    from salesmarts.sources.catalog import scratch_database
    from salesmarts.sources.sync import sync_tables

    connections = [
        (name, read_table(spark, data_dir, name), name, name) for name in ("raw_sales", "raw_sales_data")
    ]
    return sync_tables(spark, connections, scratch_database(spark, "warehouse"))


def month_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw_sales partitioned by order month and read it back."""
    from salesmarts.sources.catalog import scratch_database
    from salesmarts.sources.partitioned import write_month_partitioned

    return write_month_partitioned(_raw(spark, data_dir), scratch_database(spark, "warehouse"), "raw_sales_by_month")


def list_price_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines sold below list price and the value given up, per product and month."""
    return products.list_price_discounts(_strict(spark, data_dir), read_table(spark, data_dir, "product_prices"))


def regional_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, orders, customers, gross amount and tax per region and order date of the typed feed."""
    return regional.regional_daily_summary(clean_regional_orders(spark, data_dir))


TRANSITION_DAYS = 30


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-segment moves between the run 30 days before the run date and the run date.

    The earlier run saw the lines landed before its date; the current run sees all lines.
    """
    raw = _raw(spark, data_dir)
    as_of = run_date(raw)
    earlier = as_of - _dt.timedelta(days=TRANSITION_DAYS)
    midnight = _dt.datetime.combine(earlier, _dt.time(), _dt.timezone.utc)
    seen_then = raw.where(F.col("extracted_at") < F.timestamp_seconds(F.lit(int(midnight.timestamp()))))
    previous = customers.customer_segments(customers.customer_order_metrics(staging.stage_sales_lenient(seen_then)), as_of=earlier)
    current = customers.customer_segments(customers.customer_order_metrics(staging.stage_sales_lenient(raw)), as_of=as_of)
    return customers.segment_transitions(previous, current)


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and what they spend."""
    return customers.customer_retention_cohorts(_strict(spark, data_dir))


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue grew as late lines landed: when a reported month can be trusted."""
    return periods.monthly_revenue_restatement(_raw(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than chance, for cross-selling."""
    return products.products_bought_together(_strict(spark, data_dir))


def sales_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every landed line once to a clean or a quarantine table and return the rows of both."""
    from salesmarts.plans.cleanup import clean_sales
    from salesmarts.sources.catalog import scratch_database

    clean, quarantine = clean_sales(_raw(spark, data_dir), scratch_database(spark, "cleanup")).values()
    return clean.unionByName(quarantine)


#: Days on which the customer segments are recorded: the first of every quarter.
SEGMENT_RUNS = [_dt.date(2024 + (q + 1) // 4, 3 * ((q + 1) % 4) + 1, 1) for q in range(12)]


def segment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value segment each customer was in, and when, by quarterly runs over the lines landed by then."""
    from salesmarts.plans.history import record_segments
    from salesmarts.sources.catalog import scratch_database

    return record_segments(spark, _raw(spark, data_dir), scratch_database(spark, "history"), SEGMENT_RUNS)


#: Date on which activity is judged where a report has to cover all sales.
REPORT_DATE = _dt.date(2027, 1, 1)


def customer_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers keep buying before they are lost, to time win-back offers."""
    metrics = customer_order_metrics(spark, data_dir)
    return customers.customer_survival_curve(customers.customer_segments(metrics, as_of=REPORT_DATE), customers.customer_lifetime(metrics))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change in the price charged for a product, with the price before it."""
    return products.product_price_changes(_strict(spark, data_dir))


def active_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers active on each day, from a table of daily sketches that is written first."""
    from salesmarts.sources.catalog import materialize_table, scratch_database

    sketches = customers.daily_customer_sketches(_lenient(spark, data_dir))
    return customers.active_customers_by_day(materialize_table(sketches, scratch_database(spark, "activity"), "daily_customers"))


def customer_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers in five groups alike in recency, orders and spending, and a description of each group."""
    from salesmarts.plans.groups import write_customer_groups
    from salesmarts.sources.catalog import scratch_database

    segments = customers.customer_segments(customer_order_metrics(spark, data_dir), as_of=REPORT_DATE)
    return write_customer_groups(segments, scratch_database(spark, "groups"))


def quality_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the quality of the landed table developed: one run catches up on all days but the last, another adds that day."""
    from salesmarts.functions import utc_date
    from salesmarts.plans.quality_history import record_quality
    from salesmarts.sources.catalog import scratch_database

    raw, db = _raw(spark, data_dir), scratch_database(spark, "quality")
    last = raw.agg(utc_date(F.max("extracted_at"))).first()[0] or REPORT_DATE
    record_quality(spark, raw, db, last - _dt.timedelta(days=1))
    return record_quality(spark, raw, db, last)


#: Recommendations are learned from the lines landed before this date.
RECOMMENDATION_DATE = _dt.date(2026, 10, 1)


def product_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten products that each customer is most likely to buy next."""
    from salesmarts.plans.recommendations import write_recommendations
    from salesmarts.sources.catalog import scratch_database

    midnight = _dt.datetime.combine(RECOMMENDATION_DATE, _dt.time(), _dt.timezone.utc)
    known = _raw(spark, data_dir).where(F.col("extracted_at") < F.timestamp_seconds(F.lit(int(midnight.timestamp()))))
    return write_recommendations(staging.stage_sales_strict(known), scratch_database(spark, "recommendations"))
