"""Result comparison for tests: a Spark DataFrame against rows from another engine."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

INPUT_TABLES = ["raw_sales", "raw_sales_data", "pending_sales", "pending_regional", "product_prices", "schema_specs"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the input tables of ``data_dir``, registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}") if math.isfinite(v) else v))
        elif isinstance(v, (int, Decimal)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def compare_rows(
    got_names: list[str], got: list[tuple], want_names: list[str], want: list[tuple], ordered: bool = False, rel: float = 1e-9
) -> list[str]:
    """Differences between two results (empty when they agree)."""
    problems = []
    if list(got_names) != list(want_names):
        problems.append(f"columns differ: {got_names} != {want_names}")
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} != {len(want)}")
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_equal(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"row {i}: {g} != {w}")
            if len(problems) > 5:
                break
    return problems
