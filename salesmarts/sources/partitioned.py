"""Month-partitioned copies of the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmarts.functions import year_month_number
from salesmarts.sources.catalog import materialize_table


def write_month_partitioned(
    df: DataFrame,
    db: str,
    name: str,
    date_col: str = "order_date",
    cluster_by: str = "customer_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Write ``df`` plus ``order_month`` (yyyyMM) as a table partitioned by that month.

    Rows are range-partitioned on (month, customer, date) and sorted the same
    way, so a month with a large share of the rows is split over several
    tasks, each file holds one sorted run, and the files of a partition, in
    name order, are sorted by customer then date. Reading one month prunes the
    other partitions. Rows without a date go to the NULL partition. Writing
    again replaces the table. ``num_partitions`` sets the number of write
    tasks (default: the session's shuffle partitions).
    """
    keys = ["order_month", cluster_by, date_col]
    with_month = df.withColumn("order_month", year_month_number(date_col))
    ranged = with_month.repartitionByRange(num_partitions, *keys) if num_partitions else with_month.repartitionByRange(*keys)
    out = ranged.sortWithinPartitions(*keys)
    return materialize_table(out, db, name, partition_by=["order_month"])
