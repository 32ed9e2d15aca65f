"""Operator properties: distributed ranks equal the single-partition window functions,
approximate answers stay within their stated error, and greedy selection matches brute force."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from martsmith import jobs
from martsmith.functions.geo import haversine_matrix
from martsmith.operators import ranking
from martsmith.operators.distance import greedy_sites, nearest_site

values = st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, parts=st.integers(1, 5))
def test_percent_rank_equals_window(spark, xs, parts):
    df = spark.createDataFrame(list(enumerate(xs)), "k int, x int").repartition(parts)
    ours = dict(ranking.percent_rank(df, "x", "r").select("k", "r").collect())
    window = Window.orderBy(F.col("x").asc_nulls_last())
    theirs = dict(df.select("k", F.percent_rank().over(window).alias("r")).collect())
    assert ours.keys() == theirs.keys()
    for k in ours:
        assert math.isclose(ours[k], theirs[k], abs_tol=1e-12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values)
def test_rank_desc_equals_window(spark, xs):
    df = spark.createDataFrame([(k, None if x is None else Decimal(x) / 4) for k, x in enumerate(xs)], "k int, x decimal(10,2)")
    ours = dict(ranking.rank_desc(df, "x", "r").select("k", "r").collect())
    window = Window.orderBy(F.col("x").desc_nulls_last())
    theirs = dict(df.select("k", F.rank().over(window).alias("r")).collect())
    assert ours == theirs


def test_percent_ranks_over_several_columns_with_many_ranges(spark):
    rng = np.random.default_rng(7)
    n = 5000
    rows = [
        (i, int(rng.integers(0, 50)), None if i % 97 == 0 else float(round(rng.gamma(2.0, 30.0), 2)))
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, "k int, a int, b double").repartition(7)
    ours = {r["k"]: (r["ra"], r["rb"]) for r in ranking.percent_ranks(df, [("a", "ra"), ("b", "rb")]).collect()}
    wa, wb = Window.orderBy(F.col("a").asc_nulls_last()), Window.orderBy(F.col("b").asc_nulls_last())
    theirs = {
        r["k"]: (r["ra"], r["rb"])
        for r in df.select("k", F.percent_rank().over(wa).alias("ra"), F.percent_rank().over(wb).alias("rb")).collect()
    }
    assert ours == theirs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_ranks_within_error(spark, folder, request):
    tables = request.getfixturevalue(folder)
    exact = {r["user_id"]: r for r in jobs.rfm_percent_ranks(spark, tables).collect()}
    approx = jobs.approx_rfm_percent_ranks(spark, tables).collect()
    assert len(approx) == len(exact)
    for row in approx:
        for col in ("r_rank", "f_rank", "m_rank"):
            assert 0.0 <= row[col] <= 1.0
            assert abs(row[col] - exact[row["user_id"]][col]) <= 0.01


def test_approximate_quantiles_within_rank_error(spark, sf001, duck001):
    got = {r["country_iso"]: r for r in jobs.approx_order_amount_quantiles(spark, sf001).collect()}
    amounts = duck001.execute(
        "SELECT country_iso, list(total_amount ORDER BY total_amount) FROM shop_orders "
        "WHERE status = 'delivered' AND total_amount IS NOT NULL GROUP BY country_iso"
    ).fetchall()
    assert len(got) == len(amounts)
    for iso, sorted_values in amounts:
        n = len(sorted_values)
        row = got[iso]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            positions = [i + 1 for i, v in enumerate(sorted_values) if v == row[col]]
            assert positions, (iso, col)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_customers_within_two_percent(spark, folder, request):
    tables = request.getfixturevalue(folder)
    exact = {(r["city_id"], r["country_name"]): r["customers"] for r in jobs.city_demand(spark, tables).collect()}
    approx = jobs.approx_city_customers(spark, tables).collect()
    assert len(approx) == len(exact)
    for row in approx:
        truth = exact[(row["city_id"], row["country_name"])]
        if truth < 100:
            assert row["customers_estimate"] == truth
        else:
            assert abs(row["customers_estimate"] - truth) <= 0.02 * truth


def test_greedy_selection_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = [(float(rng.uniform(-40, 40)), float(rng.uniform(-60, 60)), float(rng.integers(1, 4))) for _ in range(300)]
    sites = [(i, float(rng.uniform(-40, 40)), float(rng.uniform(-60, 60))) for i in range(25)]
    sites.append((99, sites[0][1], sites[0][2]))  # same place as site 0: ties go to the smaller id
    points_df = spark.createDataFrame(pts, "lat double, lon double, weight double").repartition(4)
    sites_df = spark.createDataFrame(sites, "id long, lat double, lon double")
    got = greedy_sites(points_df, sites_df, "id", 4).orderBy("step").collect()

    lat, lon, w = (np.array(c) for c in zip(*pts))
    slat, slon = np.array([s[1] for s in sites]), np.array([s[2] for s in sites])
    d = haversine_matrix(lat, lon, slat, slon)
    best, chosen = np.full(len(pts), np.inf), []
    for step in range(4):
        scores = [
            (float((np.minimum(best, d[:, j]) * w).sum() / w.sum()), sites[j][0], j)
            for j in range(len(sites)) if sites[j][0] not in chosen
        ]
        mean, site_id, j = min(scores)
        chosen.append(site_id)
        best = np.minimum(best, d[:, j])
        assert got[step]["id"] == site_id
        assert math.isclose(got[step]["mean_distance_km"], mean, rel_tol=1e-9)


def test_nearest_site_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = [(i, float(rng.uniform(-50, 50)), float(rng.uniform(-90, 90))) for i in range(200)]
    pts.append((999, None, None))
    sites = [(i, float(rng.uniform(-50, 50)), float(rng.uniform(-90, 90))) for i in range(10)]
    out = {
        r["k"]: (r["site_id"], r["distance_km"])
        for r in nearest_site(
            spark.createDataFrame(pts, "k long, lat double, lon double"),
            "k",
            spark.createDataFrame(sites, "id long, lat double, lon double"),
            "id",
        ).collect()
    }
    assert out[999] == (None, None)
    slat, slon = np.array([s[1] for s in sites]), np.array([s[2] for s in sites])
    for k, la, lo in pts[:-1]:
        d = haversine_matrix(np.array([la]), np.array([lo]), slat, slon)[0]
        assert out[k][0] == sites[int(np.argmin(d))][0]
        assert math.isclose(out[k][1], float(d.min()), rel_tol=1e-12)


def test_greedy_selection_on_the_tables_matches_brute_force(spark, sf001, duck001):
    got = jobs.greedy_multi_site_selection(spark, sf001).orderBy("step").collect()
    lines = duck001.execute(
        "SELECT o.order_lat, o.order_lon FROM shop_orders o JOIN shop_order_items oi ON oi.order_id = o.id "
        "WHERE o.status = 'delivered' AND o.order_lat IS NOT NULL AND o.order_lon IS NOT NULL"
    ).fetchall()
    sites = duck001.execute(
        "SELECT DISTINCT c.id, c.lat, c.lon FROM shop_orders o JOIN shop_order_items oi ON oi.order_id = o.id "
        "JOIN shop_cities c ON c.id = o.city_id JOIN shop_countries co ON co.iso_code = o.country_iso "
        "WHERE o.status = 'delivered' AND o.order_lat IS NOT NULL AND o.order_lon IS NOT NULL "
        "AND c.lat IS NOT NULL AND c.lon IS NOT NULL ORDER BY c.id"
    ).fetchall()
    lat, lon = np.array([r[0] for r in lines]), np.array([r[1] for r in lines])
    d = haversine_matrix(lat, lon, np.array([s[1] for s in sites]), np.array([s[2] for s in sites]))
    best, chosen = np.full(len(lines), np.inf), set()
    for step in range(3):
        means = np.minimum(best[:, None], d).mean(axis=0)
        order = sorted((float(means[j]), sites[j][0], j) for j in range(len(sites)) if sites[j][0] not in chosen)
        mean, city, j = order[0]
        chosen.add(city)
        best = np.minimum(best, d[:, j])
        assert got[step]["city_id"] == city
        assert math.isclose(got[step]["mean_distance_km"], mean, rel_tol=1e-9)


def test_nearest_site_takes_the_smaller_key_of_unsorted_ties(spark):
    points = spark.createDataFrame([(1, 10.0, 10.0)], "id long, lat double, lon double")
    sites = spark.createDataFrame([(k, 10.0, 11.0) for k in (7, 3, 9, 5)], "site long, lat double, lon double").repartition(4)
    assert nearest_site(points, "id", sites, "site").first()["site_id"] == 3
