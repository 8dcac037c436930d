"""Staging: the cleaned views every mart starts from.

Two stagings exist side by side. The warehouse staging keeps lines with a
positive quantity and a positive price; the model staging keeps lines with a
positive quantity whatever their price. Both keep NULL ids and dates and every
repeated row. Both are plain filters and projections, so the predicates reach
the Parquet scan and only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmarts.functions import blank_to_null, canonical_region, line_amount, utc_date
from salesmarts.functions.text import parse_digits, parse_iso_date, parse_plain_decimal, parse_prefixed_number


def stage_sales_strict(raw: DataFrame) -> DataFrame:
    """Warehouse staging: quantity > 0 and price > 0; date and price renamed; line amount added."""
    return raw.where((F.col("quantity") > 0) & (F.col("price") > 0)).select(
        "order_id",
        "customer_id",
        "product_id",
        F.col("order_date").alias("sale_date"),
        "quantity",
        F.col("price").alias("unit_price"),
        line_amount().alias("total_amount"),
    )


def stage_sales_lenient(raw: DataFrame) -> DataFrame:
    """Model staging: quantity > 0 only; zero, negative and NULL prices stay."""
    return raw.where(F.col("quantity") > 0).select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "price",
        line_amount().alias("total_amount"),
        "order_date",
    )


def timestamps_to_dates(df: DataFrame) -> DataFrame:
    """Turn every timestamp column into the date of its value in UTC, keeping names and order."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(utc_date(field.name).alias(field.name))
        elif isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("date").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def regional_typed_columns(columns: list[str]) -> dict[str, Column]:
    """Typed expressions over the raw regional columns, by output name."""
    t = {c: blank_to_null(c) for c in columns}
    return {
        "order_id": t["order_id"],
        "order_number": parse_prefixed_number(t["order_id"], "ORD-"),
        "customer_id": parse_digits(t["customer_id"]),
        "order_date": parse_iso_date(t["order_date"]),
        "region": canonical_region(t["region"]),
        "gross_amount": parse_plain_decimal(t["gross_amount"], 12, 2),
        "tax_rate": parse_plain_decimal(t["tax_rate"], 5, 4),
        "discount_code": F.upper(t["discount_code"]),
        "order_status": F.lower(t["order_status"]),
    }


def clean_regional_orders(raw: DataFrame) -> DataFrame:
    """Type the all-text regional feed.

    Values are trimmed and empty text becomes NULL. The order number comes from
    ``ORD-<digits>``; dates are ``yyyy-MM-dd`` with an optional time of day;
    amounts and rates must be plain decimals. Anything else is NULL rather than
    guessed. Regions are matched case-insensitively to their canonical names,
    discount codes are upper-cased and statuses lower-cased.
    """
    return raw.select(*[expr.alias(name) for name, expr in regional_typed_columns(raw.columns).items()])
