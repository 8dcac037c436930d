"""DataFrame-to-DataFrame operators: staging, marts, rankings, scores and checks.

``sql/`` holds a reference statement per query, written for DuckDB over the
input tables registered under their own names. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
