"""Basket pairs, cleaning of deliveries and the segment history, worked by hand. The sales lines are made up for these tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from salesmarts import schemas
from salesmarts.operators import products, staging
from salesmarts.plans import cleanup, history
from salesmarts.sources import catalog
from tests.conftest import rows


def raw(spark, lines):
    """(order, customer, product, quantity, price, order date, landing time) lines as the landed table."""
    typed = [(o, c, p, q, None if m is None else Decimal(str(m)), d, t) for o, c, p, q, m, d, t in lines]
    return spark.createDataFrame(typed, schemas.RAW_SALES)


DAY, LANDED = dt.date(2025, 1, 5), dt.datetime(2025, 1, 6)


@pytest.mark.parametrize("block", [2, 3, 1000])
def test_pairs_equal_all_combinations(spark, monkeypatch, block):
    monkeypatch.setattr(products, "PAIRING_BLOCK", block)
    baskets = {1: [1, 2, 3, 2], 2: [2, 1], 3: [5], 4: [9, 8, 7, 6, 5, 4, 3], 5: [1, 3, 5], 6: [None, 2]}
    lines = [(o, 1, p, 1, 2, DAY, LANDED) for o, items in baskets.items() for p in items] + [(3, 1, 6, 0, 2, DAY, LANDED), (3, 1, 7, 1, 0, DAY, LANDED)]
    found = rows(products.products_bought_together(staging.stage_sales_strict(raw(spark, lines))))
    held = {o: sorted({p for p in items if p}) for o, items in baskets.items()}
    each = Counter(p for items in held.values() for p in items)
    pairs = Counter(pair for items in held.values() for pair in combinations(items, 2))
    wanted = [(a, b, n, each[a], each[b], n * 6 / (each[a] * each[b])) for (a, b), n in pairs.items()]
    assert [r[:5] for r in found] == [r[:5] for r in sorted(wanted, key=repr)]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in sorted(wanted, key=repr)])


def test_cleanup_merges_deliveries(spark):
    later = LANDED + dt.timedelta(days=1)
    lines = [
        (1, 1, 10, 1, 5, DAY, later), (1, 1, 10, 1, 5, DAY, LANDED), (1, 1, 10, 1, 5, DAY, later),
        (1, 1, 10, 2, 5, DAY, later), (2, None, None, 1, 5, None, LANDED), (2, None, None, 1, 5, None, LANDED),
        (3, 1, 10, 0, 5, DAY, LANDED), (4, 1, 10, 1, None, DAY, LANDED), (5, 1, 10, None, -1, DAY, LANDED),
    ]
    db = catalog.scratch_database(spark, "cleanup")
    for _ in range(2):  # a rerun gives the same tables
        cleanup.clean_sales(raw(spark, lines), db)
        clean = rows(spark.table(f"{db}.{cleanup.CLEAN}"), "order_id", "quantity", "first_extracted_at", "deliveries", "reason")
        assert clean == [(1, 1, LANDED, 3, None), (1, 2, later, 1, None), (2, 1, LANDED, 2, None)]
        unusable = rows(spark.table(f"{db}.{cleanup.QUARANTINE}"), "order_id", "deliveries", "reason")
        assert unusable == [(3, 1, "quantity"), (4, 1, "price"), (5, 1, "quantity, price")]


RUNS = [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1), dt.date(2025, 4, 1)]


def test_segment_history(spark):
    at = lambda month, day: (dt.date(2025, month, day), dt.datetime(2025, month, day, 23, 59, 59))
    lines = [
        (1, 1, 1, 1, 60, dt.date(2024, 12, 20), dt.datetime(2024, 12, 20)),
        (2, 1, 1, 1, 60, *at(1, 31)),
        (3, 2, 1, 1, 10, *at(2, 10)),
        (4, 2, 1, 1, 1, *at(3, 10)),
        (5, None, 1, 1, None, None, dt.datetime(2025, 2, 1)),  # seen from March on
        (6, 3, 1, 0, 500, *at(1, 2)),  # no quantity, no customer
        (7, 4, 1, 1, 500, *at(4, 1)),  # lands after the last run
    ]
    wanted = [
        (1, "Medium Value", True, RUNS[0], RUNS[1]),
        (1, "High Value", True, RUNS[1], RUNS[3]),
        (1, "High Value", False, RUNS[3], None),
        (2, "Low Value", True, RUNS[2], None),
        (None, "Low Value", False, RUNS[2], None),
    ]
    db, source = catalog.scratch_database(spark, "history"), raw(spark, lines)
    found = history.record_segments(spark, source, db, RUNS[:2])
    assert rows(found) == sorted([wanted[0], (*wanted[1][:4], None)], key=repr)
    for again in (RUNS[2:], RUNS[3:], RUNS, RUNS[1:2]):  # later runs, then repeated ones
        assert rows(history.record_segments(spark, source, db, again)) == sorted(wanted, key=repr)


def test_interrupted_run_leaves_the_history(spark, monkeypatch):
    lines = [(1, 1, 1, 1, 60, DAY, LANDED), (2, 1, 1, 1, 60, dt.date(2025, 2, 10), dt.datetime(2025, 2, 10))]
    db, source = catalog.scratch_database(spark, "history"), raw(spark, lines)
    before = rows(history.record_segments(spark, source, db, RUNS[1:2]))

    def fail(*_):
        raise OSError("disk lost")

    monkeypatch.setattr(history, "materialize_table", fail)
    with pytest.raises(OSError):
        history.record_segments(spark, source, db, RUNS[2:])
    assert rows(spark.table(f"{db}.{history.TABLE}")) == before
    monkeypatch.undo()
    assert len(rows(history.record_segments(spark, source, db, RUNS[2:]))) == 3
