"""Reading the input tables and the seed file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmarts import schemas


def input_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir``, with its declared schema when it has one."""
    reader = spark.read
    schema = schemas.INPUT_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(input_path(data_dir, name))


def load_csv_seed(spark: SparkSession, path: str, schema: T.StructType = schemas.SEED_SALES) -> DataFrame:
    """Read a seed CSV with a header line into typed columns.

    The schema is declared, never inferred: inference would need a pass over
    the whole file and could type ids or prices differently from file to file.
    An empty field reads as NULL; dates are ``yyyy-MM-dd``.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def write_csv_seed(df: DataFrame, path: str) -> None:
    """Write rows as header-led CSV parts in a new folder ``path``, empty fields for NULL."""
    df.write.mode("errorifexists").option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
