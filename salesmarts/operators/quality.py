"""Data-quality checks on the landed tables.

Checks that count are single aggregations with map-side partial results, so
they cost one pass over the columns they read. Checks that list offending
rows group by the full row, which merges repeats on the map side first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmarts.functions import days_between, is_blank, utc_date
from salesmarts.operators.staging import regional_typed_columns

SALES_LINE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]


class EmptyTableError(ValueError):
    """A table that must have rows has none."""


class SchemaValidationError(ValueError):
    """An input table lacks an expected column or has it with another type; ``report`` has every spec."""

    def __init__(self, message: str, report: DataFrame) -> None:
        super().__init__(message)
        self.report = report


def null_check(df: DataFrame) -> DataFrame:
    """NULL values per column, one row per column in table order."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, null_rows)")


def duplicate_order_check(df: DataFrame, key: str = "order_id") -> DataFrame:
    """All rows, distinct non-NULL keys, and the rows beyond one per key."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(key).alias("distinct_order_ids"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_order_ids"))


def date_range_check(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Earliest and latest date, and the rows without one."""
    return df.agg(
        F.min(col).alias("min_order_date"),
        F.max(col).alias("max_order_date"),
        F.count_if(F.col(col).isNull()).alias("null_order_dates"),
    )


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Full rows occurring more than once (NULLs equal), with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def redelivered_rows(raw: DataFrame, landed: str = "extracted_at") -> DataFrame:
    """Sales lines delivered more than once, identical except for their landing time."""
    return (
        raw.groupBy(*SALES_LINE_COLUMNS)
        .agg(
            F.count_distinct(landed).alias("deliveries"),
            F.count(F.lit(1)).alias("rows_count"),
            F.min(landed).alias("first_extracted_at"),
            F.max(landed).alias("last_extracted_at"),
        )
        .where(F.col("deliveries") > 1)
    )


def landing_lag_profile(raw: DataFrame) -> DataFrame:
    """Rows and distinct orders per day count between order date and landing date (UTC)."""
    lag = days_between(utc_date("extracted_at"), F.col("order_date"))
    return raw.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count_distinct("order_id").alias("order_ids"),
    )


def product_orphans(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Per product id missing from the price list: rows, customers, first and last order date.

    The anti join runs before the aggregation, so only orphan lines are
    shuffled. The optimizer broadcasts the price list while its size estimate
    stays under the broadcast threshold, and sort-merges it beyond that.
    """
    known = prices.select("product_id")
    orphans = raw.where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti")
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def regional_id_collisions(feed: DataFrame) -> DataFrame:
    """Order ids of the regional feed that name rows differing in some column."""
    distinct_rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("order_id")
        .agg(F.sum("_copies").alias("rows_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


def regional_feed_profile(feed: DataFrame) -> DataFrame:
    """NULL, blank, distinct and untypeable values per column of the all-text feed, in table order.

    Each row is unpivoted into (column, value) pairs that are first counted
    per distinct value, so the per-column distinct counts share one shuffle of
    distinct values instead of one distinct aggregation per column. A value is
    untypeable when it is not blank but ``clean_regional_orders`` types it NULL.
    """
    typed = regional_typed_columns(feed.columns)
    # the typed column whose NULL marks a non-blank raw value as untypeable
    parsed_as = {
        "order_id": "order_number",
        "customer_id": "customer_id",
        "order_date": "order_date",
        "gross_amount": "gross_amount",
        "tax_rate": "tax_rate",
    }
    pairs = []
    for i, c in enumerate(feed.columns):
        raw = F.col(c)
        untyped = F.lit(False)
        if c in parsed_as:
            untyped = raw.isNotNull() & ~is_blank(raw) & typed[parsed_as[c]].isNull()
        pairs.append(F.struct(F.lit(i).alias("pos"), raw.alias("value"), untyped.alias("untyped")))
    exploded = feed.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    per_value = exploded.groupBy("pos", "value", "untyped").agg(F.count(F.lit(1)).alias("n"))
    names = F.element_at(F.array(*[F.lit(c) for c in feed.columns]), F.col("pos") + 1)
    return (
        per_value.groupBy("pos")
        .agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_values"),
            F.sum(F.when(is_blank("value"), F.col("n")).otherwise(0)).alias("blank_values"),
            F.count("value").alias("distinct_values"),
            F.sum(F.when(F.col("untyped"), F.col("n")).otherwise(0)).alias("untyped_values"),
        )
        .orderBy("pos")
        .select(
            names.alias("column_name"),
            F.col("null_values").cast("bigint").alias("null_values"),
            F.col("blank_values").cast("bigint").alias("blank_values"),
            "distinct_values",
            F.col("untyped_values").cast("bigint").alias("untyped_values"),
        )
    )


def validate_schema(
    specs: DataFrame, tables: dict[str, DataFrame], fail: bool = True
) -> DataFrame:
    """Compare input tables with expected columns and type prefixes.

    One report row per spec: the actual Spark type name of the column (names
    match regardless of case), and ``missing``, ``mismatch`` or ``ok``. Extra
    columns pass; all columns of a table that ``tables`` lacks are missing.
    With ``fail`` a ``SchemaValidationError`` names every column that is not
    ``ok`` and carries the whole report.
    """
    spark = specs.sparkSession
    actual_rows = [
        (table, field.name.lower(), field.dataType.simpleString())
        for table, df in tables.items()
        for field in df.schema.fields
    ]
    actual = spark.createDataFrame(
        actual_rows,
        T.StructType(
            [
                T.StructField("_table", T.StringType()),
                T.StructField("_column", T.StringType()),
                T.StructField("actual_type", T.StringType()),
            ]
        ),
    )
    joined = specs.join(
        F.broadcast(actual),
        (specs["table_name"] == actual["_table"]) & (F.lower(specs["column_name"]) == actual["_column"]),
        "left",
    )
    status = (
        F.when(F.col("actual_type").isNull(), F.lit("missing"))
        .when(F.col("actual_type").startswith(F.col("expected_type")), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    report = joined.select("table_name", "column_name", "expected_type", "actual_type", status.alias("status"))
    if fail:
        bad = report.where(F.col("status") != "ok").orderBy("table_name", "column_name").collect()
        if bad:
            listed = ", ".join(f"{r.table_name}.{r.column_name} ({r.status})" for r in bad)
            raise SchemaValidationError(f"input schema check failed: {listed}", report)
    return report


_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?"


def fits_type(value: Column, expected: str) -> Column:
    """Whether a value's text reads as the ``expected`` Spark type without loss, spaces around it aside.

    Integers are plain digits and decimals plain decimal numbers, both with an
    optional minus; trailing zeros are no loss. Dates are possible
    ``yyyy-MM-dd``, with or without ``T`` and a time of day.
    """
    text, expected = F.trim(value.cast("string")), expected.lower()
    if expected == "string":
        return F.lit(True)
    if expected in ("bigint", "int", "smallint", "tinyint"):
        return text.rlike(r"^-?[0-9]+\z") & text.try_cast(expected).isNotNull()
    if expected.startswith("decimal"):
        size = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", expected)
        if not size:
            return text.rlike(_DECIMAL)
        whole, fraction = int(size[1]) - int(size[2]), int(size[2])
        return text.rlike(_DECIMAL) & text.rlike(rf"^-?0*[0-9]{{0,{whole}}}(\.[0-9]{{0,{fraction}}}0*)?\z")
    if expected == "date":
        return text.rlike(rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T{_TIME})?\z") & F.substring(text, 1, 10).try_cast("date").isNotNull()
    return text.try_cast(expected).isNotNull()


def unfit_value_counts(tables: dict[str, DataFrame], specs: list[tuple[str, str, str]]) -> DataFrame:
    """Per spec (table, column, expected type), the filled values and those that do not read as the type.

    Values that are neither NULL nor blank text are filled. Each table is read
    once for all its columns, whose names match regardless of case. Both
    counts are NULL for a table or column that does not exist.
    """
    counts: dict[str, int] = {}
    for name, df in tables.items():
        present = {c.lower(): c for c in df.columns}
        checks = []
        for i, (table, column, expected) in enumerate(specs):
            if table == name and column.lower() in present:
                value = F.col(f"`{present[column.lower()]}`")
                filled = value.isNotNull() & value.cast("string").rlike(r"\S")
                checks += [F.count_if(filled).alias(f"filled{i}"), F.count_if(filled & ~fits_type(value, expected)).alias(f"unfit{i}")]
        if checks:
            counts |= df.agg(*checks).first().asDict()
    rows = [(*spec, counts.get(f"filled{i}"), counts.get(f"unfit{i}")) for i, spec in enumerate(specs)]
    columns = "table_name string, column_name string, expected_type string, filled_values bigint, unfit_values bigint"
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, columns)


def table_row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row count per named table, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i).alias("_pos"), F.lit(name).alias("table_name"), "row_count"
        )
        for i, (name, df) in enumerate(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_pos").drop("_pos")


def check_not_empty(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Count each table in order; raise ``EmptyTableError`` naming the first empty one.

    The counts run as one Spark job; only one small row per table reaches the driver.
    """
    counts = table_row_counts(spark, tables).collect()
    for row in counts:
        if row["row_count"] == 0:
            raise EmptyTableError(f"table {row['table_name']} is empty")
    return spark.createDataFrame(
        [(r["table_name"], r["row_count"], r["row_count"] > 0) for r in counts],
        "table_name string, row_count bigint, passed boolean",
    )


def verify_table(spark: SparkSession, name: str, databases: list[str]) -> DataFrame:
    """Find ``name`` in the first database that has it; report its columns and row count.

    Raises ``LookupError`` when no database holds it and ``EmptyTableError``
    when it has no rows.
    """
    for db in databases:
        if spark.catalog.tableExists(f"{db}.{name}"):
            table = spark.table(f"{db}.{name}")
            count = table.count()
            if count == 0:
                raise EmptyTableError(f"table {name} in {db} has no rows")
            return spark.createDataFrame(
                [(db, name, list(table.columns), count)],
                "database string, table_name string, columns array<string>, row_count bigint",
            )
    raise LookupError(f"table {name} not found in databases {databases}")


#: Parts that two tables are compared by before any row is looked at.
AUDIT_BUCKETS = 1 << 16


def sync_audit(source: DataFrame, copy: DataFrame, buckets: int = AUDIT_BUCKETS) -> DataFrame:
    """Rows that do not occur equally often in ``source`` and ``copy``, with their count in each.

    Both tables need the same columns; NULLs are equal to each other. Rows are
    dealt by a hash into buckets, of which each task sends only the row count and
    two sums of row hashes. Only rows of buckets that differ in one of them are
    compared in full, so the audit of a good copy shuffles next to nothing.
    """
    columns = source.columns
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    sides = {
        side: table.select(*columns).withColumns({"_hash": F.xxhash64(*columns, nulls), "_other": F.xxhash64(nulls, *reversed(columns))}).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
        for side, table in (("source_rows", source), ("copy_rows", copy))
    }
    digest = [F.count(F.lit(1)).alias("n"), *[F.sum(F.col(h).cast("decimal(38,0)")).alias(h) for h in ("_hash", "_other")]]
    totals = [rows.groupBy("_bucket").agg(*digest) for rows in sides.values()]
    differing = totals[0].unionByName(totals[1]).groupBy("_bucket", "n", "_hash", "_other").count().where("count = 1").select("_bucket").distinct()
    counted = [
        rows.join(differing, "_bucket", "left_semi").select(*columns, *[F.lit(int(name == side)).alias(name) for name in sides])
        for side, rows in sides.items()
    ]
    found = counted[0].unionByName(counted[1]).groupBy(*columns).agg(*[F.sum(name).alias(name) for name in sides])
    return found.where("source_rows <> copy_rows")
