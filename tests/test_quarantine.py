"""Rows set aside from the shop extract, against plain Python over the same rules."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from martsmith import jobs, schemas
from martsmith.plans import quarantine
from martsmith.sources.files import ParquetSource
from martsmith.sources.store import TableStore
from martsmith.sources.tables import RawLayer, Shop
from tests.conftest import data_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def expected(tables):
    aside, first = Counter(), {}
    for r in sorted(tables["countries"], key=lambda r: r["id"]):
        if r["iso_code"] is not None and first.setdefault(r["iso_code"], r["id"]) != r["id"]:
            aside["shop_countries", r["id"], "repeated iso_code"] += 1
    users, products = ({r["id"] for r in tables[t]} for t in ("users", "products"))
    kept = set()
    for r in tables["orders"]:
        reason = "unknown user" if r["user_id"] not in users else "repeated id" if r["id"] in kept else None
        if reason:
            aside["shop_orders", r["id"], reason] += 1
        else:
            kept.add(r["id"])
    for r in tables["order_items"]:
        reason = "unknown order" if r["order_id"] not in kept else "unknown product" if r["product_id"] not in products else None
        if reason:
            aside["shop_order_items", r["id"], reason] += 1
    return aside


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_both_layers_together_are_the_source(spark, name):
    folder, target = data_dir(name), tempfile.mkdtemp(prefix="quarantine-")
    source = {s.target: ParquetSource(folder).read(spark, s) for s in schemas.SHOP_TABLES}
    got = jobs.quarantine_raw_rows(spark, folder, target)
    assert {tuple(r)[:3]: r["rows"] for r in got.collect()} == expected({name: df.collect() for name, df in source.items()})
    clean, aside = TableStore(spark, f"{target}/clean"), TableStore(spark, f"{target}/set_aside")
    for table, df in source.items():
        left = rows(aside.read(table).drop(quarantine.REASON)) if aside.exists(table) else Counter()
        assert rows(clean.read(table)) + left == rows(df)
    checks = quarantine.check_facts(Shop.read(spark, RawLayer(clean))).collect()
    assert len(checks) == 4 and all(c["passed"] for c in checks)


def test_empty_tables(spark):
    shop = Shop(**{s.target: spark.createDataFrame([], s.schema) for s in schemas.SHOP_TABLES})
    folder = tempfile.mkdtemp(prefix="quarantine-")
    assert quarantine.quarantine(spark, shop, TableStore(spark, f"{folder}/a"), TableStore(spark, f"{folder}/b")).count() == 0
