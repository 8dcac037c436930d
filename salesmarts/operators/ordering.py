"""Exact global order without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Ranks,
row positions and order statistics over customers or products would then be
bounded by one executor. ``GlobalOrder`` does the same work in ranges:

1. Count the rows, and choose one range per ``rows_per_range`` rows.
2. ``repartitionByRange`` sends each row to its range (Spark samples the keys
   and finds a row's range by binary search), and ``sortWithinPartitions``
   sorts each range.
3. Right after the sort, each row records its range (``spark_partition_id``)
   and its place in the range (``monotonically_increasing_id`` keeps the
   record number in its low 33 bits). The result is checkpointed, so these
   numbers are data from then on: a recomputation after a lost executor reads
   them back instead of drawing new range bounds.
4. The rows per range are counted (one small row per range goes to the driver),
   and a row's global position is its range's offset plus its place.

Sort keys must be unique (add an id as the last key), so that ranges balance
even when one value is shared by a third of the rows, and so that positions are
the same on every run.
"""

from __future__ import annotations

import bisect
import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmarts.sources.catalog import cut_lineage

ROWS_PER_RANGE_CONF = "spark.salesmarts.ordering.rowsPerRange"
DEFAULT_ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 100_000
_LOW_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """An ascending sort column; NULLs come last unless ``nulls_last`` is False."""

    column: str
    nulls_last: bool = True


def _as_keys(keys: list[SortKey | str]) -> list[SortKey]:
    return [k if isinstance(k, SortKey) else SortKey(k) for k in keys]


def rows_per_range(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(ROWS_PER_RANGE_CONF, None)
    return int(value) if value else DEFAULT_ROWS_PER_RANGE


class GlobalOrder:
    """Positions and order statistics of ``df`` sorted by ``keys``."""

    def __init__(self, df: DataFrame, keys: list[SortKey | str], per_range: int | None = None, n: int | None = None):
        self.keys = _as_keys(keys)
        self.n = df.count() if n is None else n
        per_range = per_range or rows_per_range(df)
        self.ranges = min(MAX_RANGES, max(1, math.ceil(self.n / per_range)))
        order = [F.col(k.column).asc_nulls_last() if k.nulls_last else F.col(k.column).asc_nulls_first() for k in self.keys]
        part = F.spark_partition_id().cast("long")
        placed = (
            df.repartitionByRange(self.ranges, *order)
            .sortWithinPartitions(*order)
            .withColumn("_range", part)
            .withColumn("_place", F.monotonically_increasing_id() - F.shiftleft(part, _LOW_BITS))
        )
        self.ordered = cut_lineage(placed)
        rows = self.ordered.groupBy("_range").agg(F.count(F.lit(1)).alias("rows")).collect()
        sizes = {r["_range"]: r["rows"] for r in rows}
        self.range_sizes = [sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)]
        self.offsets = [0, *itertools.accumulate(self.range_sizes)][: len(self.range_sizes)]
        fields: list[Column] = []
        self._types: list[T.DataType] = []
        schema = {f.name: f.dataType for f in df.schema.fields}
        for i, key in enumerate(self.keys):
            c = F.col(key.column)
            fields += [(c.isNull() if key.nulls_last else c.isNotNull()).alias(f"f{i}"), c.alias(f"v{i}")]
            self._types += [T.BooleanType(), schema[key.column]]
        self.key = F.struct(*fields)

    def key_literal(self, values: tuple) -> Column:
        """A literal comparable with ``self.key``, for a key given by its column values."""
        parts = []
        for i, (key, v, t) in enumerate(zip(self.keys, values, self._types[1::2])):
            flag = (v is None) if key.nulls_last else (v is not None)
            parts += [F.lit(flag).alias(f"f{i}"), F.lit(v).cast(t).alias(f"v{i}")]
        return F.struct(*parts)

    def running(self, out: str) -> DataFrame:
        """The rows of ``df`` plus ``out``, their 1-based position in the order.

        Range offsets are a table of one row per range, at most ``MAX_RANGES``
        rows, so it is broadcast to the join.
        """
        spark = self.ordered.sparkSession
        offsets = spark.createDataFrame(list(enumerate(self.offsets)), "_range long, _offset long")
        return (
            self.ordered.join(F.broadcast(offsets), "_range", "left")
            .withColumn(out, F.coalesce(F.col("_offset"), F.lit(0).cast("long")) + F.col("_place") + 1)
            .drop("_range", "_place", "_offset")
        )

    def at_positions(self, positions: list[int]) -> dict[int, tuple]:
        """Sort keys of the rows at the given 0-based positions, as tuples of key values."""
        wanted = sorted({p for p in positions if 0 <= p < self.n})
        targets: dict[tuple[int, int], int] = {}
        for p in wanted:
            # the last non-empty range starting at or before p holds it
            r = bisect.bisect_right(self.offsets, p) - 1
            while self.range_sizes[r] == 0:
                r -= 1
            targets[(r, p - self.offsets[r])] = p
        if not targets:
            return {}
        cond = None
        for r, place in targets:
            c = (F.col("_range") == r) & (F.col("_place") == place)
            cond = c if cond is None else cond | c
        rows = self.ordered.where(cond).select("_range", "_place", *[k.column for k in self.keys]).collect()
        return {targets[(row["_range"], row["_place"])]: tuple(row[k.column] for k in self.keys) for row in rows}


SAMPLE_SIZE = 200_000


def sort_key(keys: list[SortKey | str]) -> Column:
    """A struct that compares like the sort order of ``keys`` (NULL placement included)."""
    return F.struct(*_key_fields(_as_keys(keys)))


def key_literal(df: DataFrame, keys: list[SortKey | str], values: tuple) -> Column:
    """A literal comparable with ``sort_key(keys)``, for a key given by its column values."""
    keys = _as_keys(keys)
    schema = {f.name: f.dataType for f in df.schema.fields}
    return _literal(keys, [schema[k.column] for k in keys], values)


def _key_fields(keys: list[SortKey]) -> list[Column]:
    fields: list[Column] = []
    for i, key in enumerate(keys):
        c = F.col(key.column)
        fields += [(c.isNull() if key.nulls_last else c.isNotNull()).alias(f"f{i}"), c.alias(f"v{i}")]
    return fields


def _literal(keys: list[SortKey], types: list[T.DataType], values: tuple) -> Column:
    parts = []
    for i, (key, v, t) in enumerate(zip(keys, values, types)):
        flag = (v is None) if key.nulls_last else (v is not None)
        parts += [F.lit(flag).alias(f"f{i}"), F.lit(v).cast(t).alias(f"v{i}")]
    return F.struct(*parts)


def order_statistics(
    df: DataFrame,
    keys: list[SortKey | str],
    positions: list[int],
    n: int | None = None,
    per_range: int | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> dict[int, tuple]:
    """Sort keys of the rows at the given 0-based positions of ``df`` in ``keys`` order.

    Small inputs (one range) are sorted whole by ``GlobalOrder``. Larger ones
    use selection: a bounded sample of keys brackets each wanted position,
    one aggregation pass counts exactly the rows below and inside each
    bracket, and only the rows inside the brackets are sorted. When a bracket
    misses its position (an unlucky sample), the whole input is sorted instead,
    so the answer is always exact.
    """
    keys = _as_keys(keys)
    n = df.count() if n is None else n
    per_range = per_range or rows_per_range(df)
    wanted = sorted({p for p in positions if 0 <= p < n})
    if not wanted:
        return {}
    if n <= per_range:
        return GlobalOrder(df, keys, per_range=per_range, n=n).at_positions(wanted)
    schema = {f.name: f.dataType for f in df.schema.fields}
    types = [schema[k.column] for k in keys]
    key = F.struct(*_key_fields(keys))
    fraction = min(1.0, sample_size / n)
    sample = sorted(tuple(r["k"]) for r in df.select(key.alias("k")).sample(False, fraction, seed=20240101).collect())
    m = len(sample)
    # a sample quantile's index has a standard deviation of at most sqrt(m)/2: four of them each way
    spread = int(2 * math.sqrt(max(m, 1))) + 2
    brackets = {}
    for p in wanted:
        t = p * m / n
        lo_i, hi_i = math.floor(t) - spread, math.ceil(t) + spread
        lo = sample[lo_i] if 0 <= lo_i < m else None
        hi = sample[hi_i] if 0 <= hi_i < m else None
        brackets[p] = (lo, hi)

    def lit(values: tuple) -> Column:
        return _literal(keys, types, tuple(values[1::2]))

    def inside(lo, hi) -> Column:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (key >= lit(lo))
        if hi is not None:
            cond = cond & (key <= lit(hi))
        return cond

    in_any = None
    for lo, hi in brackets.values():
        in_any = inside(lo, hi) if in_any is None else in_any | inside(lo, hi)
    checks = []
    for i, (p, (lo, hi)) in enumerate(brackets.items()):
        below = key < lit(lo) if lo is not None else F.lit(False)
        checks += [
            F.count_if(below).alias(f"lt{i}"),
            F.count_if(inside(lo, hi)).alias(f"in{i}"),
            F.count_if(below & in_any).alias(f"ulow{i}"),
        ]
    counts = df.agg(*checks).collect()[0]
    for i, p in enumerate(brackets):
        if not counts[f"lt{i}"] <= p < counts[f"lt{i}"] + counts[f"in{i}"]:
            return GlobalOrder(df, keys, per_range=per_range, n=n).at_positions(wanted)
    # the wanted row sits at (p - rows below its bracket) within its bracket, and
    # rows of other brackets below it move it up by as many places
    local = {p: p - counts[f"lt{i}"] + counts[f"ulow{i}"] for i, p in enumerate(brackets)}
    candidates = df.where(in_any)
    found = GlobalOrder(candidates, keys, per_range=per_range).at_positions(list(local.values()))
    return {p: found[q] for p, q in local.items()}
