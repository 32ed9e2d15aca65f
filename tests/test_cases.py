"""Small hand-built cases with answers worked out by hand, and edge cases.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martsmith import schemas
from martsmith.plans import facts, siting

D = Decimal


def frame(spark, schema, rows):
    """A DataFrame with the declared schema; rows give the leading columns, the rest are NULL."""
    width = len(schema.fields)
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)


def orders_frame(spark, rows):
    """rows: (id, user_id, status, total_amount, city_id, country_iso, lat, lon, created_at)."""
    full = [(i, u, s, a, None, c, iso, lat, lon, t) for i, u, s, a, c, iso, lat, lon, t in rows]
    return spark.createDataFrame(full, schemas.ORDERS)


# ---------------------------------------------------------------- RFM thresholds


# ---------------------------------------------------------------- candidate scoring


def _candidate_inputs(spark):
    # Cities A, B, C on the equator at longitudes 0, 1 and 3, each in its own country.
    countries = frame(spark, schemas.COUNTRIES, [(1, "AA", "Country A", 0.0, 0.0), (2, "BB", "Country B", 0.0, 1.0), (3, "CC", "Country C", 0.0, 3.0)])
    cities = frame(spark, schemas.CITIES, [(10, "A", "AA", 1000, 0.0, 0.0), (20, "B", "BB", 1000, 0.0, 1.0), (30, "C", "CC", 1000, 0.0, 3.0)])
    day = dt.datetime(2025, 1, 1)
    place = {10: ("AA", 0.0), 20: ("BB", 1.0), 30: ("CC", 3.0)}
    spec = [(1, 10, "100.00"), (2, 10, "100.00"), (3, 10, "100.00"), (4, 20, "50.00"), (5, 20, "150.00"), (6, 30, "100.00")]
    orders = orders_frame(
        spark,
        [(oid, 100 + oid, "delivered", D(a), c, place[c][0], 0.0, place[c][1], day) for oid, c, a in spec],
    )
    # Order 1 has two lines, every other order one; every line has quantity 1.
    lines = [(1, 1, 7, 1, D("1.00")), (2, 1, 7, 1, D("1.00"))] + [(oid + 10, oid, 7, 1, D("1.00")) for oid in range(2, 7)]
    order_items = frame(spark, schemas.ORDER_ITEMS, lines)
    return orders, order_items, cities, countries


def test_city_candidates_as_computed_by_hand(spark):
    orders, items, cities, countries = _candidate_inputs(spark)
    out = {r["city_name"]: r for r in siting.mart_warehouse_candidates(orders, items, cities, countries).collect()}
    expected = {
        "A": (3, "400.00", 4, "133.33", "50.00", "57.14", "79.42", "1.0000", "1.0000", "1.0000", 1),
        "B": (2, "200.00", 2, "100.00", "33.33", "28.57", "95.31", "0.1000", "0.9091", "0.1909", 2),
        "C": (1, "100.00", 1, "100.00", "16.67", "14.29", "254.16", "0.0000", "0.0000", "0.0000", 3),
    }
    columns = ["delivered_orders", "revenue", "units_sold", "avg_order_value", "order_share", "revenue_share",
               "avg_distance_km", "demand_score", "distance_score", "final_score", "candidate_rank"]
    for city, values in expected.items():
        got = tuple(out[city][c] for c in columns)
        want = tuple(D(v) if isinstance(v, str) else v for v in values)
        assert got == want, city


def test_country_candidates_match_the_city_case(spark):
    orders, items, _, countries = _candidate_inputs(spark)
    out = {r["country_iso"]: r for r in siting.mart_country_candidates(orders, items, countries).collect()}
    assert out["AA"]["final_score"] == D("1.0000") and out["BB"]["final_score"] == D("0.1909")
    assert out["CC"]["avg_distance_km"] == D("254.16") and out["BB"]["lon"] == D("1.0000")


def test_corrected_candidates(spark):
    orders, items, cities, countries = _candidate_inputs(spark)
    out = {
        r["city_name"]: r
        for r in siting.mart_warehouse_candidates(
            orders, items, cities, countries, grain=siting.ORDER, integer_division=False
        ).collect()
    }
    assert [out[c]["revenue"] for c in "ABC"] == [D("300.00"), D("200.00"), D("100.00")]
    assert [out[c]["avg_distance_km"] for c in "ABC"] == [D("92.66"), D("92.66"), D("240.92")]
    assert [out[c]["final_score"] for c in "ABC"] == [D("1.0000"), D("0.5500"), D("0.0000")]
    assert [out[c]["units_sold"] for c in "ABC"] == [4, 2, 1]


def test_single_candidate_has_null_scores_and_rank_one(spark):
    orders, items, cities, countries = _candidate_inputs(spark)
    only_a = orders.filter("city_id = 10")
    (row,) = siting.mart_warehouse_candidates(only_a, items, cities, countries).collect()
    assert row["final_score"] is None and row["demand_score"] is None and row["candidate_rank"] == 1


def test_candidate_without_coordinates_ranks_first(spark):
    orders, items, _, countries = _candidate_inputs(spark)
    no_coords = frame(spark, schemas.CITIES, [(10, "A", "AA", 1000, 0.0, 0.0), (20, "B", "BB", 1000, None, None), (30, "C", "CC", 1000, 0.0, 3.0)])
    out = {r["city_name"]: r for r in siting.mart_warehouse_candidates(orders, items, no_coords, countries).collect()}
    assert out["B"]["avg_distance_km"] is None and out["B"]["final_score"] is None
    assert out["B"]["candidate_rank"] == 1


def test_antipodal_points_distance(spark):
    from martsmith.functions.geo import haversine_km

    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (10.0, 20.0, 10.0, 20.0), (1.0, 2.0, 3.0, 4.0)], "a double, b double, c double, d double")
    rows = df.select(
        haversine_km(df.a, df.b, df.c, df.d).alias("x"), haversine_km(df.c, df.d, df.a, df.b).alias("y")
    ).collect()
    assert round(rows[0]["x"], 2) == 20015.09
    assert rows[1]["x"] == 0.0
    assert rows[2]["x"] == pytest.approx(rows[2]["y"], rel=1e-12)


# ---------------------------------------------------------------- facts edge cases


def test_order_fact_keeps_unknown_places_and_null_status(spark):
    day = dt.datetime(2025, 2, 3, 4, 5, 6)
    orders = orders_frame(
        spark,
        [
            (1, 1, None, D("1.00"), 999, "ZZ", None, None, day),  # unknown city and country
            (2, 1, "delivered", D("2.00"), 10, "AA", None, None, day),
            (3, 5, "delivered", D("3.00"), 10, "AA", None, None, day),  # unknown user
        ],
    )
    users = frame(spark, schemas.USERS, [(1, "a@example.test", "A")])
    cities = frame(spark, schemas.CITIES, [(10, "A-city", "AA", 1, 0.0, 0.0)])
    countries = frame(spark, schemas.COUNTRIES, [(1, "AA", "Aland", 0.0, 0.0), (2, "AA", "Old Aland", 0.0, 0.0)])
    out = sorted(facts.mart_orders(orders, users, cities, countries).collect(), key=lambda r: (r["order_id"], r["country_name"] or ""))
    assert [(r["order_id"], r["is_delivered"], r["city_name"], r["country_name"]) for r in out] == [
        (1, None, None, None),
        (2, True, "A-city", "Aland"),
        (2, True, "A-city", "Old Aland"),
    ]
    assert out[0]["order_date"] == dt.date(2025, 2, 3)
    assert len({r["_refreshed_at"] for r in out}) == 1


def test_city_with_orders_in_two_countries_gives_two_rows(spark):
    orders, items, cities, countries = _candidate_inputs(spark)
    # Order 3 of city A names country BB instead of AA.
    moved = orders.withColumn("country_iso", orders.country_iso.substr(1, 2)).replace({"AA": "BB"}, subset=["country_iso"]).filter("id = 3").unionByName(orders.filter("id <> 3"))
    rows = [r for r in siting.mart_warehouse_candidates(moved, items, cities, countries).collect() if r["city_id"] == 10]
    assert sorted(r["country_name"] for r in rows) == ["Country A", "Country B"]
    assert len({r["avg_distance_km"] for r in rows}) == 1
    assert sorted(r["delivered_orders"] for r in rows) == [1, 2]


def test_unknown_product_line_leaves_sales_but_counts_in_candidates(spark):
    orders, items, cities, countries = _candidate_inputs(spark)
    users = frame(spark, schemas.USERS, [(100 + i, "x", "X") for i in range(1, 7)])
    products = frame(spark, schemas.PRODUCTS, [(8, "Other")])  # product 7 of every line is unknown
    assert facts.mart_sales_items(items, orders, users, products, cities, countries).count() == 0
    demand = {r["city_id"]: r["units_sold"] for r in siting.city_demand(orders, items, cities, countries).collect()}
    assert demand == {10: 4, 20: 2, 30: 1}
