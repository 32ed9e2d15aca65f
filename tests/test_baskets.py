"""Baskets with more products than one row may pair; orders are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martsmith import schemas
from martsmith.operators import joins
from martsmith.plans import baskets


@pytest.mark.parametrize("block", [3, 64])
def test_large_baskets_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK", block)
    r = random.Random(8)
    held = {i: set(r.sample(range(40), r.choice([1, 2, 5, 6, 7, 25, 40]))) for i in range(30)}
    orders = [(i, 1, "new" if i % 7 == 0 else "delivered", None, None, None, None, None, None, None) for i in held]
    lines = [(k, i, p, 1, None) for k, (i, p) in enumerate((i, p) for i, ps in held.items() for p in [*ps, min(ps), None])]
    got = baskets.products_bought_together(
        spark.createDataFrame(orders * 2, schemas.ORDERS), spark.createDataFrame(lines, schemas.ORDER_ITEMS), min_orders=4
    )
    kept = [ps for i, ps in held.items() if i % 7]
    single = Counter(p for ps in kept for p in ps)
    pairs = Counter(pair for ps in kept for pair in combinations(sorted(ps), 2))
    expected = {
        (a, b): (n, n / single[a], n / single[b], n * len(kept) / (single[a] * single[b])) for (a, b), n in pairs.items() if n >= 4
    }
    found = {(x.product_a, x.product_b): tuple(x)[2:] for x in got.collect()}
    assert found == {k: pytest.approx(v) for k, v in expected.items()} and len(found) > 100


def test_rows_are_dealt_over_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    placed = joins.dealt(spark.range(40), 950, "id").groupBy("id").count().select(F.spark_partition_id().alias("task"))
    assert placed.distinct().count() > 5 and placed.count() == 40
    test_large_baskets_equal_all_pairs(spark, monkeypatch, 3)
