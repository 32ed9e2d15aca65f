"""Demand per place and mean distances, against plain Python loops over the rows, on ordinary and odd tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from martsmith import jobs
from martsmith.operators.distance import new_site_savings


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


@dataclass
class Demand:
    """What the lines of one place add up to."""

    orders: set = field(default_factory=set)
    customers: set = field(default_factory=set)
    amounts: list = field(default_factory=list)
    quantities: list = field(default_factory=list)

    def add(self, order: dict, line: dict) -> None:
        self.orders.add(order["id"])
        self.customers |= {order["user_id"]} - {None}
        self.amounts += [order["total_amount"]] if order["total_amount"] is not None else []
        self.quantities += [line["quantity"]] if line["quantity"] is not None else []

    def measures(self) -> tuple:
        revenue = sum(self.amounts) if self.amounts else None
        average = None if revenue is None else cents(revenue / len(self.orders))
        units = sum(self.quantities) if self.quantities else None
        return len(self.orders), revenue, len(self.customers), units, average


class Expected:
    def __init__(self, folder: str) -> None:
        lines_of = defaultdict(list)
        for line in rows(folder, "shop_order_items"):
            lines_of[line["order_id"]].append(line)
        cities, nations = rows(folder, "shop_cities"), defaultdict(list)
        for nation in rows(folder, "shop_countries"):
            nations[nation["iso_code"]].append(nation)
        city_of = {c["id"]: c for c in cities}
        city, country, self.points = defaultdict(Demand), defaultdict(Demand), Counter()
        for order in rows(folder, "shop_orders"):
            point = order["order_lat"], order["order_lon"]
            if order["status"] != "delivered" or None in point:
                continue
            for line in lines_of[order["id"]] if order["id"] is not None else ():
                self.points[point] += 1
                for nation in nations[order["country_iso"]] if order["country_iso"] else ():
                    country[nation["iso_code"], nation["name"], nation["lat"], nation["lon"]].add(order, line)
                    if place := city_of.get(order["city_id"]):
                        key = place["id"], place["name"], place["country_iso"], nation["name"], place["lat"], place["lon"]
                        city[key].add(order, line)
        self.city = {key: d.measures() for key, d in city.items()}
        self.country = {key: d.measures() for key, d in country.items()}

    def mean_km(self, sites: set[tuple]) -> float | None:
        """Over all points and the located ones of ``sites``, on a sphere of 6371 km."""
        total = count = 0
        for lat, lon in sites:
            if lat is None or lon is None:
                continue
            a, b = math.radians(lat), math.radians(lon)
            here = math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)
            for (plat, plon), n in self.points.items():
                c, d = math.radians(plat), math.radians(plon)
                there = math.cos(c) * math.cos(d), math.cos(c) * math.sin(d), math.sin(c)
                total += n * 6371 * 2 * math.asin(min(1.0, math.dist(here, there) / 2))
                count += n
        return total / count if count else None


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request):
    from tests.conftest import data_dir

    folder = data_dir(request.param)
    return folder, Expected(folder)


def by_key(df, width: int) -> Counter:
    return Counter((tuple(r)[:width], tuple(r)[width:]) for r in df.collect())


@pytest.mark.parametrize("job", [jobs.city_demand, jobs.stream_city_demand])
def test_city_demand(spark, case, job):
    folder, expected = case
    assert by_key(job(spark, folder), 6) == Counter(expected.city.items())


def test_country_demand(spark, case):
    folder, expected = case
    assert by_key(jobs.country_demand(spark, folder), 4) == Counter(expected.country.items())


def test_demand_shares(spark, case):
    folder, expected = case
    orders = sum(m[0] for m in expected.city.values())
    revenue = sum(m[1] or 0 for m in expected.city.values())
    shares = Counter(
        (key[0], key[2], key[3], cents(Decimal(100 * m[0]) / orders), None if m[1] is None else cents(100 * m[1] / revenue))
        for key, m in expected.city.items()
    )
    assert Counter(map(tuple, jobs.demand_shares(spark, folder).collect())) == shares


@pytest.mark.parametrize("job, places, at", [(jobs.city_mean_distance, "city", 4), (jobs.country_mean_distance, "country", 2)])
def test_mean_distances(spark, case, job, places, at):
    folder, expected = case
    sites = defaultdict(list)
    for key in getattr(expected, places):
        sites[key[0]].append(key[at : at + 2])
    got = dict(map(tuple, job(spark, folder).collect()))
    assert set(got) == set(sites)
    for key in sorted(sites, key=str)[::20]:  # the loops take a while; each checked place sees all points
        assert got[key] == pytest.approx(expected.mean_km(set(sites[key])), rel=1e-9)


def test_candidate_rankings_have_rows(spark, case):
    folder, expected = case
    got = {r.check_name: (r.expected, r.actual, r.passed) for r in jobs.check_candidates_not_empty(spark, folder).collect()}
    counts = {"warehouse_candidates rows": len(expected.city), "country_candidates rows": len(expected.country)}
    assert got == {name: (None, n, n > 0) for name, n in counts.items()}


def test_new_site_benefit(spark, case):
    folder, expected = case
    places = lambda pairs: [(lat, lon) for lat, lon in pairs if lat is not None and lon is not None]
    now = places((w["lat"], w["lon"]) for w in rows(folder, "wms_warehouses") if w["is_active"])
    cities = {key[0]: key[4:6] for key in expected.city if None not in key[4:6]}
    got = {r.city_id: r for r in jobs.new_site_benefit(spark, folder).collect()}
    assert set(got) == set(cities)

    def km(a, b):
        (p, q), (s, t) = (map(math.radians, x) for x in (a, b))
        h = math.sin((p - s) / 2) ** 2 + math.cos(p) * math.cos(s) * math.sin((q - t) / 2) ** 2
        return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))

    nearest = {point: min(km(point, site) for site in now) for point in expected.points}
    total = expected.points.total()
    before = sum(n * nearest[p] for p, n in expected.points.items()) / total
    for city_id in sorted(cities)[::25]:
        ways = {p: km(p, cities[city_id]) for p in expected.points}
        closer = [sum(n for p, n in expected.points.items() if ways[p] < nearest[p] - slack) for slack in (1e-9, -1e-9)]
        r = got[city_id]
        assert r.mean_km_now == pytest.approx(before) and r.mean_km_with_site <= r.mean_km_now
        assert r.mean_km_with_site == pytest.approx(sum(n * min(ways[p], nearest[p]) for p, n in expected.points.items()) / total)
        assert closer[0] <= r.lines_closer <= closer[1]


def test_new_site_without_others(spark):
    points = spark.createDataFrame([(0.0, 0.0, 2), (0.0, 90.0, 1), (None, 1.0, 9)], "lat double, lon double, weight long")
    sites = spark.createDataFrame([(7, 0.0, 0.0), (8, None, 0.0)], "id long, lat double, lon double")
    nothing = new_site_savings(points, sites.filter("id = 8"), sites, "id").collect()
    assert [(r.id, r.mean_now, r.closer) for r in nothing] == [(7, None, 3.0)]
    assert nothing[0].mean_with == pytest.approx(6371 * math.pi / 2 / 3)
    assert new_site_savings(points, sites, sites, "id").first().closer == 0  # where a site already is, nothing is closer
