"""Declared schemas of the input tables.

Inputs are read with these schemas rather than inferred ones, so a file whose
column types drift fails at the scan instead of producing wrong marts.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# Landed sales lines.
RAW_SALES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
        T.StructField("order_date", T.DateType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# The seed columns of a sales line: the landed table without its landing time.
SEED_SALES = T.StructType([f for f in RAW_SALES.fields if f.name != "extracted_at"])

# The regional order feed arrives with every column as text.
REGIONAL_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "region",
    "gross_amount",
    "tax_rate",
    "discount_code",
    "order_status",
]
RAW_SALES_DATA = T.StructType([T.StructField(c, T.StringType()) for c in REGIONAL_COLUMNS])

PENDING_SALES = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
        T.StructField("order_date", T.DateType()),
    ]
)

PENDING_REGIONAL = T.StructType(
    [T.StructField("batch_no", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in REGIONAL_COLUMNS if c != "order_id"]
)

PRODUCT_PRICES = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("list_price", MONEY),
    ]
)

SCHEMA_SPECS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
    ]
)

INPUT_TABLES = {
    "raw_sales": RAW_SALES,
    "raw_sales_data": RAW_SALES_DATA,
    "pending_sales": PENDING_SALES,
    "pending_regional": PENDING_REGIONAL,
    "product_prices": PRODUCT_PRICES,
    "schema_specs": SCHEMA_SPECS,
}
