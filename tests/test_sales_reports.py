"""Survival, price changes, active customers, sync audits and customer groups. The rows are made up for these tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmarts import entrypoints, schemas
from salesmarts.operators import customers, products, quality
from salesmarts.sources import catalog
from tests.conftest import rows

DAY = dt.date(2025, 1, 1)


def test_survival_by_hand(spark):
    # lifetimes of 0, 1, 1, 3 and 5 days; those of the second and fourth customer have not ended
    lifetimes = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 3), (5, 5), (None, 9), (6, None)], "customer_id long, customer_lifetime_days int")
    segments = spark.createDataFrame([(i, i in (2, 4)) for i in range(1, 7)] + [(None, True)], "customer_id long, is_active boolean")
    found = rows(customers.customer_survival_curve(segments, lifetimes))
    assert [r[:4] for r in found] == [(0, 5, 1, 0), (1, 4, 1, 1), (3, 2, 0, 1), (5, 1, 1, 0)]
    assert [r[4] for r in found] == pytest.approx([0.8, 0.6, 0.6, 0.0])


def test_price_changes_follow_all_lines_of_a_product(spark):
    rng = random.Random(5)
    lines = [(rng.choice([1, 2, None]), rng.choice([DAY, DAY + dt.timedelta(3), DAY + dt.timedelta(40), None]), rng.randint(1, 9), Decimal(rng.randint(1, 3))) for _ in range(300)]
    found = products.product_price_changes(spark.createDataFrame(lines, "product_id long, sale_date date, order_id long, unit_price decimal(12,2)"))
    kept = sorted(line for line in lines if None not in line)
    wanted = [(*b, a[3], a[1]) for a, b in zip(kept, kept[1:]) if a[0] == b[0] and a[3] != b[3]]
    assert rows(found) == sorted(wanted, key=repr)


def test_active_customers_are_within_five_percent(spark, data_root):
    found = dict(rows(entrypoints.active_customers_by_day(spark, f"{data_root}/sf0.01")))
    bought = entrypoints.stage_sales_lenient(spark, f"{data_root}/sf0.01").where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    pairs = bought.select("customer_id", "order_date").distinct()
    day = pairs.select(F.col("order_date").alias("day")).distinct()
    spans = pairs.join(day, F.col("order_date").between(F.date_sub("day", 30), F.col("day")))
    exact = dict(rows(spans.groupBy("day").agg(F.count_distinct("customer_id"))))
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - n) <= (0.05 * n if n >= 20 else 0) for d, n in exact.items())


@pytest.mark.parametrize("buckets", [1, 7, quality.AUDIT_BUCKETS])
def test_audit_equals_a_count_of_every_row(spark, buckets):
    rng = random.Random(buckets)
    source = [(rng.randint(1, 60), rng.choice([None, 1]), rng.choice([None, "1", ""])) for _ in range(300)]
    copy = source[:280] + source[:5] + [(None, None, None), (5, 1, "other")]
    frames = [spark.createDataFrame(rng.sample(part, len(part)), "a long, b long, c string").repartition(3) for part in (source, copy)]
    have, got = Counter(source), Counter(copy)
    wanted = [(*row, have[row], got[row]) for row in have | got if have[row] != got[row]]
    assert rows(quality.sync_audit(*frames, buckets)) == sorted(wanted, key=repr)
    assert quality.sync_audit(frames[0], frames[0].repartition(5), buckets).count() == 0
