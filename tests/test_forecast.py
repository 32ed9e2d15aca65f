"""Country forecasts: shape, held-out error and what they may know; orders are from the tables or made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martsmith import schemas
from martsmith.plans.forecast import country_order_forecast
from martsmith.sources.files import ParquetSource
from martsmith.sources.tables import Shop
from tests.conftest import data_dir


def month(date, n=0):
    place = date.year * 12 + date.month - 1 + n
    return dt.date(place // 12, place % 12 + 1, 1)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("as_of", [dt.date(2026, 1, 1), dt.date(2025, 3, 1)])
def test_held_out_months(spark, name, as_of):
    shop = Shop.read(spark, ParquetSource(data_dir(name)))
    codes = {r.iso_code for r in shop.countries.collect()} - {None}
    counts = defaultdict(set)
    for r in shop.orders.filter("status = 'delivered' and created_at is not null").collect():
        if r.country_iso in codes and r.created_at < dt.datetime(as_of.year, as_of.month, 1):
            counts[r.country_iso, month(r.created_at)].add(r.id)
    got = {(r.country_iso, r.month): r for r in country_order_forecast(shop.orders, shop.countries, as_of).collect()}
    known = {code for code, m in counts if m < month(as_of, -3)}
    assert set(got) == {(code, month(as_of, n)) for code in known for n in range(-3, 3)}
    error = repeated = 0
    for (code, m), r in got.items():
        assert r.forecast >= 0
        assert r.orders == (len(counts[code, m]) if m < as_of else None)
        if m < as_of:
            error += abs(r.forecast - r.orders)
            repeated += abs(len(counts[code, month(as_of, -4)]) - r.orders)
    assert error <= 10 + repeated  # better than repeating the month before


def test_later_orders_do_not_change_the_test(spark, sf001):
    shop, as_of = Shop.read(spark, ParquetSource(sf001)), dt.date(2026, 1, 1)
    extra = shop.orders.filter("created_at >= '2025-10-01'").withColumn("id", F.col("id") + 10_000_000_000)
    tested = lambda orders: {
        (r.country_iso, r.month): r.forecast for r in country_order_forecast(orders, shop.countries, as_of).filter("month < '2026-01-01'").collect()
    }
    assert tested(shop.orders.unionByName(extra)) == tested(shop.orders)


def test_few_orders_and_none(spark):
    countries = spark.createDataFrame([(1, "AA", "A", 0.0, 0.0), (2, "BB", "B", 0.0, 0.0)], schemas.COUNTRIES)
    order = lambda i, code, when: (i, 1, "delivered", None, None, None, code, None, None, when)
    orders = spark.createDataFrame(
        [order(1, "AA", dt.datetime(2025, 9, 30, 23)), order(2, "BB", dt.datetime(2025, 10, 1)), order(3, "aa", dt.datetime(2024, 1, 1)),
         order(4, "AA", None), order(5, "AA", dt.datetime(2026, 1, 1))], schemas.ORDERS,
    )
    got = country_order_forecast(orders, countries).orderBy("month").collect()
    assert [(r.country_iso, r.orders) for r in got] == [("AA", 0)] * 3 + [("AA", None)] * 3
    assert country_order_forecast(orders.limit(0), countries).count() == 0
    with pytest.raises(ValueError):
        country_order_forecast(orders, countries, dt.date(2026, 1, 2))
