"""Relational database tables through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table; with a numeric ``partition_column`` the read is split into ranges read in parallel."""
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties or {},
        )
    return spark.read.jdbc(url, table, properties=properties or {})


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Replace a database table with the rows of ``df``; return the number of rows written.

    Each task writes its partition in batches over its own connection;
    ``truncate`` keeps the table's definition and grants when it exists.
    """
    opts = dict(properties or {})
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=opts)
    return df.sparkSession.read.jdbc(url, table, properties=opts).count()
