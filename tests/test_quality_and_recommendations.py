"""Quality history and product recommendations against plain recomputation. The sales lines are made up for these tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from math import sqrt

import pytest

from salesmarts import schemas
from salesmarts.operators import staging
from salesmarts.plans import quality_history
from salesmarts.sources import catalog
from tests.conftest import rows

FIRST = dt.date(2025, 3, 1)


def history_of(lines):
    """One row per landing day over all lines landed by its end."""
    found = []
    for day in sorted({line[6].date() for line in lines}):
        seen = [line for line in lines if line[6].date() <= day]
        dates = [line[5] for line in seen if line[5]]
        nulls = sum(line[1] is None for line in seen)
        landed = sum(line[6].date() == day for line in seen)
        found.append((day, landed, len(seen), nulls, len(seen) - len({line[0] for line in seen}), min(dates, default=None), max(dates, default=None)))
    return found


def test_quality_history(spark, monkeypatch):
    draw = random.Random(3)
    lines = [(1, None, 1, 1, Decimal(1), None, dt.datetime(2025, 3, 1, 23, 59, 59, 999999))]
    for _ in range(120):
        day = draw.choice([0, 1, 3, 4, 8])  # days without landings have no row
        ordered = draw.choice([None, FIRST + dt.timedelta(days=draw.randrange(-50, 9))])
        landed = dt.datetime(2025, 3, 2) + dt.timedelta(days=day, seconds=draw.randrange(86400))
        lines.append((draw.randrange(60), draw.choice([None, 1, 2]), 1, 1, Decimal(1), ordered, landed))
    wanted, db = sorted(history_of(lines), key=repr), catalog.scratch_database(spark, "quality")
    table = spark.createDataFrame(lines, schemas.RAW_SALES)
    for days in (0, 2, 2, 5, 1, 20, 20):  # single days, several at once, repeated and earlier ones
        until = FIRST + dt.timedelta(days=days)
        reached = max(until, reached) if days else until
        assert rows(quality_history.record_quality(spark, table, db, until)) == [r for r in wanted if r[0] <= reached]

    def fail(*_):
        raise OSError("disk lost")

    monkeypatch.setattr(quality_history, "materialize_table", fail)
    with pytest.raises(OSError):
        quality_history.record_quality(spark, table, db, FIRST + dt.timedelta(days=30))
    assert rows(spark.table(f"{db}.{quality_history.TABLE}")) == wanted


def test_quality_history_of_nothing(spark):
    db = catalog.scratch_database(spark, "quality")
    assert rows(quality_history.record_quality(spark, spark.createDataFrame([], schemas.RAW_SALES), db, FIRST)) == []


def recommended(bought, count, neighbours):
    """All pairs of customers' baskets compared one by one."""
    buyers = defaultdict(set)
    for customer, product in bought:
        buyers[product].add(customer)
    popular = sorted(buyers, key=lambda p: (-len(buyers[p]), p))
    near = {}
    for p in buyers:
        similar = {q: len(buyers[p] & buyers[q]) / sqrt(len(buyers[p]) * len(buyers[q])) for q in buyers if q != p and buyers[p] & buyers[q]}
        near[p] = sorted(similar.items(), key=lambda item: (-item[1], item[0]))[:neighbours]
    found = []
    for customer in {c for c, _ in bought}:
        own = {p for c, p in bought if c == customer}
        score = defaultdict(float)
        for p in own:
            for q, similarity in near[p]:
                score[q] += similarity
        best = sorted(set(buyers) - own, key=lambda q: (-round(score[q], 9), popular.index(q)))[:count]
        found += [(customer, rank, product) for rank, product in enumerate(best, 1)]
    return sorted(found, key=repr)
