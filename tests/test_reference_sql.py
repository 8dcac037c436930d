"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from salesmarts import entrypoints
from salesmarts import plans
from salesmarts.operators import SQL_DIR, reference_sql_names
from salesmarts.testing import compare_rows, duckdb_rows

PLAN_SQL = sorted(p.stem for p in plans.SQL_DIR.glob("*.sql"))
CASES = [(n, SQL_DIR / f"{n}.sql") for n in reference_sql_names()] + [(n, plans.SQL_DIR / f"{n}.sql") for n in PLAN_SQL]


def _ordered(sql: str) -> bool:
    return "ORDER BY" in sql.split(")")[-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,path", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, path):
    data_dir = f"{data_root}/{scale}"
    sql = path.read_text()
    df = getattr(entrypoints, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    want_names, want = duckdb_rows(data_dir, sql)
    problems = compare_rows(df.columns, got, want_names, want, ordered=_ordered(sql))
    assert not problems, problems
