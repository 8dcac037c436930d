"""Money arithmetic.

Amounts stay decimal while they are summed, so totals are exact to the cent and
do not depend on the order in which partitions are merged; they become doubles
only in the output columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """``quantity * price`` as an exact decimal; NULL when either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def to_double(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def mean_of(total: Column, count: Column) -> Column:
    """Exact total divided by a count, as a double; NULL for a zero count."""
    return F.try_divide(total.cast("double"), count.cast("double"))
