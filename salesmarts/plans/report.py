"""The run report: raw and mart row counts, tier breakdown, top customer and top product."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from salesmarts.operators import products, topk

log = logging.getLogger(__name__)

WAREHOUSE_MARTS = [
    "customer_metrics",
    "product_analysis",
    "daily_sales_summary",
    "monthly_sales_summary",
    "customer_product_affinity",
]

_REPORT_SCHEMA = "section string, metric string, value string"


def _money(v) -> str:
    return f"{v:.2f}"


def summary_report(spark: SparkSession, db: str, raw_table: str, known_counts: dict[str, int] | None = None) -> DataFrame:
    """Rows of (section, metric, value) describing a warehouse run; never raises.

    Sections: ``raw`` (rows of the landed table), ``marts`` (rows per mart that
    exists), ``tiers`` (products per tier), ``top_customer`` and
    ``top_product``. A part that cannot be computed is logged and left out.
    ``known_counts`` holds mart row counts already known from the writes.
    Values are text: integers plainly, revenues with two decimals. Each part
    is a small aggregate; only its few result rows reach the driver.
    """
    rows: list[tuple[str, str, str]] = []

    def part(label, fn):
        try:
            rows.extend(fn())
        except Exception as exc:  # the report must never fail the run
            log.warning("report part %s skipped: %s", label, exc)

    def exists(name: str) -> bool:
        try:
            return spark.catalog.tableExists(f"{db}.{name}")
        except Exception as exc:  # such as a database name that does not parse
            log.warning("report could not look for %s: %s", name, exc)
            return False

    part("raw", lambda: [("raw", "records", str(spark.table(raw_table).count()))])
    for mart in WAREHOUSE_MARTS:
        if exists(mart):
            known = (known_counts or {}).get(mart)
            part(mart, lambda mart=mart, known=known: [("marts", mart, str(known if known is not None else spark.table(f"{db}.{mart}").count()))])
    if exists("product_analysis"):
        part(
            "tiers",
            lambda: [
                ("tiers", r["product_tier"], str(r["count"]))
                for r in products.tier_breakdown(spark.table(f"{db}.product_analysis")).collect()
            ],
        )
    if exists("customer_metrics"):

        def top_customer():
            found = topk.top_customers(spark.table(f"{db}.customer_metrics"), 1).collect()
            return [
                x
                for r in found
                for x in (("top_customer", "customer_id", str(r["customer_id"])), ("top_customer", "total_revenue", _money(r["total_revenue"])))
            ]

        part("top_customer", top_customer)
    if exists("product_analysis"):

        def top_product():
            found = topk.top_products(spark.table(f"{db}.product_analysis"), 1).collect()
            return [
                x
                for r in found
                for x in (
                    ("top_product", "product_id", str(r["product_id"])),
                    ("top_product", "product_tier", str(r["product_tier"])),
                    ("top_product", "total_revenue", _money(r["total_revenue"])),
                )
            ]

        part("top_product", top_product)
    for section, metric, value in rows:
        log.info("%-13s %-26s %s", section, metric, value)
    try:
        return spark.createDataFrame(rows, _REPORT_SCHEMA)
    except Exception as exc:  # the report must never fail the run
        log.warning("report rows could not be built: %s", exc)
        return spark.createDataFrame([], _REPORT_SCHEMA)


def render_report(report: DataFrame) -> str:
    """The report as text lines for a run log."""
    return "\n".join(f"{r['section']:<13} {r['metric']:<26} {r['value']}" for r in report.collect())
