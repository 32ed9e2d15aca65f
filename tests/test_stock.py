"""Stock movements and packed items against plain loops over the rows.

The random rows are made up for the tests: small ranges, so that ties, repeats and missing values are common.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martsmith import jobs, schemas
from martsmith.operators import joins
from martsmith.plans import packed, stock
from martsmith.schemas import SPECS_BY_SOURCE
from martsmith.sources.files import ParquetSource

START = dt.datetime(2025, 1, 1)
LAST = dt.datetime.max


def random_movements(n=400, seed=5):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        moved = None if pick.random() < 0.05 else START + dt.timedelta(hours=pick.randrange(24 * 9))
        quantity = None if pick.random() < 0.03 else pick.randint(-9, 9)
        cost = Decimal(pick.randint(100, 999)) / 100 if pick.random() < 0.8 else None
        rows.append((i, pick.choice([1, 1, 1, 2, None]), pick.choice([7, 7, 7, 8, None]), "receipt", quantity, cost, moved))
    pick.shuffle(rows)
    return rows


def table(spark, folder, name):
    return ParquetSource(folder).read(spark, SPECS_BY_SOURCE[name])


def by_place(movements):
    places = defaultdict(list)
    for m in movements:
        if None not in (m[1], m[2], m[4]):
            places[m[1], m[2]].append(m)
    return places


def layers_by_unit(movements):
    """Every single unit in two queues, matched by position."""
    expected = defaultdict(int)
    for place, rows in by_place(movements).items():
        rows.sort(key=lambda m: (m[6] or LAST, m[0]))
        came = [m for m in rows for _ in range(m[4])]
        left = [m for m in rows for _ in range(-m[4])]
        for i in range(max(len(came), len(left))):
            receipt = came[i] if i < len(came) else (None,) * 7
            expected[(*place, receipt[0], left[i][0] if i < len(left) else None, receipt[6], receipt[5])] += 1
    return expected


def as_layers(df):
    rows = df.collect()
    found = {(r.warehouse_id, r.product_id, r.in_id, r.out_id, r.received_at, r.unit_cost): r.units for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("units_per_block", [1, 10, stock.UNITS_PER_BLOCK])
def test_layers_match_single_units(spark, units_per_block):
    rows = random_movements()
    got = stock.stock_fifo_layers(spark.createDataFrame(rows, schemas.STOCK_MOVEMENTS), units_per_block)
    assert as_layers(got) == layers_by_unit(rows)


def periods_by_loop(movements):
    expected = []
    for place, rows in by_place(movements).items():
        changes = defaultdict(int)
        for m in rows:
            if m[6] is not None:
                changes[m[6]] += m[4]
        balance, since, lowest = 0, None, None
        for moment in sorted(changes):
            balance += changes[moment]
            if balance <= 0:
                since, lowest = (since, min(lowest, balance)) if since else (moment, balance)
            elif since:
                expected.append((*place, since, moment, lowest))
                since = None
        if since:
            expected.append((*place, since, None, lowest))
    return expected


def as_tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stockouts_match_a_running_balance(spark):
    rows = random_movements(seed=6)
    got = stock.stockout_periods(spark.createDataFrame(rows, schemas.STOCK_MOVEMENTS))
    assert as_tuples(got) == sorted(periods_by_loop(rows), key=str)


def differences_by_loop(inventory, movements):
    current = {}
    for r in sorted(inventory, key=lambda r: (r[6] or dt.datetime.min, r[0])):
        if None not in (r[1], r[2]):
            current[r[1], r[2]] = r
    booked = dict.fromkeys(current, 0)
    for place, rows in by_place(movements).items():
        until = current[place][6] if place in current else None
        booked[place] = sum(m[4] for m in rows if m[6] is not None and (until is None or m[6] <= until))
    found = []
    for place, units in booked.items():
        recorded = current[place][3] if place in current else None
        if (recorded or 0) != units:
            found.append((*place, recorded, units, (recorded or 0) - units))
    return sorted(found, key=str)


def test_record_differences_match_a_loop(spark):
    movements = random_movements(seed=7)
    inventory = [
        (1, 1, 7, 5, 0, 0, START), (2, 1, 7, None, 0, 0, START + dt.timedelta(days=4)), (3, 2, 7, 3, 0, 0, None),
        (4, 2, 9, 4, 0, 0, START), (5, 3, 9, 0, 0, 0, START), (6, None, 7, 1, 0, 0, START), (7, 3, 8, None, 0, 0, None),
    ]
    got = stock.stock_record_differences(
        spark.createDataFrame(inventory, schemas.INVENTORY), spark.createDataFrame(movements, schemas.STOCK_MOVEMENTS)
    )
    assert as_tuples(got) == differences_by_loop(inventory, movements)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    movements = [tuple(r) for r in table(spark, folder, "wms_stock_movements").collect()]
    inventory = [tuple(r) for r in table(spark, folder, "wms_inventory").collect()]
    assert as_layers(jobs.stock_fifo_layers(spark, folder)) == layers_by_unit(movements)
    assert as_tuples(jobs.stockout_periods(spark, folder)) == sorted(periods_by_loop(movements), key=str)
    assert as_tuples(jobs.stock_record_differences(spark, folder)) == differences_by_loop(inventory, movements)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_packing_gaps_match_a_loop(spark, folder, request):
    folder = request.getfixturevalue(folder)
    orders_of = {r.id: r.order_id for r in table(spark, folder, "wms_shipments").collect()}
    covered = set(orders_of.values()) - {None}
    units = defaultdict(lambda: [0, 0])
    for line in {r.id: r for r in table(spark, folder, "shop_order_items").collect()}.values():
        if line.order_id in covered and line.product_id is not None:
            units[line.order_id, line.product_id][0] += line.quantity or 0
    for item in table(spark, folder, "wms_shipment_items").collect():
        order = orders_of.get(item.shipment_id)
        if order is not None and item.product_id is not None:
            units[order, item.product_id][1] += item.quantity or 0
    expected = sorted(((*key, a, b, b - a) for key, (a, b) in units.items() if a != b), key=str)
    assert expected
    assert as_tuples(jobs.order_packing_gaps(spark, folder)) == expected


def test_costs_are_shared_by_value(spark):
    def frame(schema, rows):
        width = len(schema.fields)
        return spark.createDataFrame([(*r, *(None,) * (width - len(r))) for r in rows], schema)

    def shipment(key, cost):
        return (key, None, None, None, None, None, None, cost)

    shipments = frame(schemas.SHIPMENTS, [shipment(1, Decimal(8)), shipment(2, Decimal(6)), shipment(3, Decimal(5)), shipment(4, None)])
    items = frame(schemas.SHIPMENT_ITEMS, [
        (1, 1, 10, 1), (2, 1, 11, 2), (3, 1, None, 4),   # prices 6 and 1: shares of 6/8, 2/8 and nothing
        (4, 2, 12, 1), (5, 2, 99, 2),                    # no price at all: by units
        (6, 3, 10, 0), (7, 3, 11, None),                 # nothing was packed
        (8, 77, 10, 5), (9, None, 10, 5),                # unknown shipments
    ])
    returns = frame(schemas.RETURNS, [
        (1, 1, None, Decimal(4), " Refunded"), (2, 1, None, Decimal(9), "rejected"), (3, 3, None, Decimal(2), "refunded"),
        (4, 77, None, Decimal(50), "refunded"),
    ])
    prices = {10: Decimal(6), 11: Decimal(1), 12: Decimal(-3)}
    products = frame(schemas.PRODUCTS, [(p, *(None,) * 7, price) for p, price in prices.items()])
    got = packed.mart_product_fulfilment_cost(shipments, items, returns, products)
    assert {r.product_id: (r.units, round(r.shipping_cost, 9), round(r.refund_amount, 9)) for r in got.collect()} == {
        10: (1, 6, 3), 11: (2, 2, 1), 12: (1, 2, 0), 99: (2, 4, 0), None: (4, 5, 2),
    }


def test_cost_mart_keeps_the_totals(spark, sf001):
    rows = jobs.mart_product_fulfilment_cost(spark, sf001).collect()
    shipments = table(spark, sf001, "wms_shipments").collect()
    known = {r.id for r in shipments}
    refunds = sum(
        r.refund_amount or 0 for r in table(spark, sf001, "wms_returns").collect()
        if r.shipment_id in known and (r.status or "").strip().lower() == "refunded"
    )
    assert sum(r.shipping_cost for r in rows) == pytest.approx(float(sum(r.total_cost or 0 for r in shipments)))
    assert sum(r.refund_amount for r in rows) == pytest.approx(float(refunds))
    assert len({r.product_id for r in rows}) == len(rows)


def test_packed_orders_are_grouped_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    lines = spark.range(100).selectExpr("id", "id as order_id", "id % 7 as product_id", "2 as quantity", "cast(1 as decimal(12,2)) as unit_price")
    shipments = spark.range(100).selectExpr("id", "id as order_id")
    items = spark.range(100).selectExpr("id", "id as shipment_id", "id % 7 as product_id", "case when id < 60 then 1 else 2 end as quantity")
    gaps = packed.order_packing_gaps(lines, shipments, items)
    assert {tuple(r) for r in gaps.drop("product_id").collect()} == {(i, 2, 1, -1) for i in range(60)}
    assert gaps.select(F.spark_partition_id()).distinct().count() > 8  # more than the session's shuffle partitions
