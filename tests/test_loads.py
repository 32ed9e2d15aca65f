"""Load, publish and pipeline behaviour: whole replacement, empty sources, failed writes,
reconciliation, merges, snapshots and the mart pipeline's fail-once report.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martsmith import schemas
from martsmith.plans import loads
from martsmith.sources.files import ParquetSource
from martsmith.sources.store import TableStore


class FrameSource:
    """A source backed by DataFrames per source name; others fall back to ``fallback``."""

    def __init__(self, frames, fallback=None):
        self.frames, self.fallback = frames, fallback

    def read(self, spark, spec):
        if spec.source in self.frames:
            return self.frames[spec.source]
        return self.fallback.read(spark, spec)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeat_load_replaces_whole_tables(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="raw-"))
    source = ParquetSource(sf001)
    first = dict(loads.load_shop(spark, source, store).collect())
    second = dict(loads.load_shop(spark, source, store).collect())
    assert first == second
    for spec in schemas.SHOP_TABLES:
        assert rows(store.read(spec.target)) == rows(source.read(spark, spec))
    # A fresh store over the same folder sees the same committed versions.
    again = TableStore(spark, store.root)
    assert again.read("orders").count() == first["orders"]


def test_empty_source_empties_its_table(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="raw-"))
    loads.load_wms(spark, ParquetSource(sf001), store)
    empty = spark.createDataFrame([], schemas.RETURNS)
    report = dict(loads.load_wms(spark, FrameSource({"wms_returns": empty}, ParquetSource(sf001)), store).collect())
    assert report["wms_returns"] == 0
    assert store.read("wms_returns").count() == 0
    assert store.read("wms_returns").schema == schemas.RETURNS


def test_failed_write_keeps_previous_table(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="raw-"))
    spec = schemas.SPECS_BY_SOURCE["shop_orders"]
    source = ParquetSource(sf001)
    loads.full_refresh(spark, source, spec, store)
    before = rows(store.read("orders"))
    broken = source.read(spark, spec).withColumn(
        "status", F.when(F.col("id") > 100, F.raise_error(F.lit("source went away"))).otherwise(F.col("status"))
    )
    with pytest.raises(Exception, match="source went away"):
        loads.full_refresh(spark, FrameSource({"shop_orders": broken}), spec, store)
    assert rows(store.read("orders")) == before
    assert rows(TableStore(spark, store.root).read("orders")) == before


def test_reconciliation_fails_once_listing_every_mismatch(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="raw-"))
    source = ParquetSource(sf001)
    for spec in schemas.SHOP_TABLES[:4]:
        loads.full_refresh(spark, source, spec, store)
    orders = schemas.SPECS_BY_SOURCE["shop_orders"]
    store.write("orders", source.read(spark, orders).filter("id % 2 = 0"), schema=orders.schema)
    report = {r["table_name"]: r for r in loads.reconcile_counts(spark, source, store, schemas.SHOP_TABLES).collect()}
    assert [n for n, r in report.items() if not r["passed"]] and report["order_items"]["target_rows"] is None
    with pytest.raises(loads.ReconciliationFailed) as failure:
        loads.require_reconciled(loads.reconcile_counts(spark, source, store, schemas.SHOP_TABLES))
    message = str(failure.value)
    assert "orders" in message and "order_items" in message and "2 table(s)" in message


def test_upsert_replaces_rows_by_id(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="raw-"))
    day = dt.datetime(2025, 1, 1)

    def order(i, status):
        return (i, 1, status, Decimal("1.00"), None, None, None, None, None, day)

    store.write("orders", spark.createDataFrame([order(1, "new"), order(1, "new"), order(2, "paid")], schemas.ORDERS))
    loads.upsert(store, "orders", spark.createDataFrame([order(1, "delivered"), order(3, "new")], schemas.ORDERS))
    assert [(r["id"], r["status"]) for r in store.read("orders").orderBy("id").collect()] == [
        (1, "delivered"), (2, "paid"), (3, "new")
    ]


def test_snapshot_load_is_consistent(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="raw-"))
    cut = "2024-06-30 00:00:00"
    report = {r["table_name"]: r for r in loads.snapshot_load(spark, ParquetSource(sf001), store, as_of=cut, run_id="snap-1").collect()}
    tables = store.read_run("snap-1")
    orders, items = tables["orders"], tables["order_items"]
    assert orders.filter(F.col("created_at") > F.lit(cut).cast("timestamp_ntz")).count() == 0
    late_ids = ParquetSource(sf001).read(spark, schemas.SPECS_BY_SOURCE["shop_orders"]).filter(
        F.col("created_at") > F.lit(cut).cast("timestamp_ntz")
    ).select("id")
    assert items.join(late_ids, items.order_id == late_ids.id, "left_semi").count() == 0
    assert report["orders"]["rows"] == orders.count()


def test_snapshot_keeps_every_key_that_matched(spark, sf001, odd):
    links = [("orders", "user_id", "users"), ("orders", "city_id", "cities"), ("order_items", "order_id", "orders"), ("order_items", "product_id", "products")]
    for folder, cut in ((sf001, "2024-06-30"), (odd, "2023-09-01"), (odd, "1970-01-01")):
        store = TableStore(spark, tempfile.mkdtemp(prefix="raw-"))
        report = loads.snapshot_load(spark, ParquetSource(folder), store, as_of=cut, run_id="cut").collect()
        assert len({r["as_of"] for r in report}) == 1
        source = {s.target: {r["id"] for r in ParquetSource(folder).read(spark, s).collect()} for s in schemas.SHOP_TABLES}
        kept = store.read_run("cut")
        ids = {name: {r["id"] for r in df.collect()} for name, df in kept.items()}
        for table, column, parent in links:
            used = {r[column] for r in kept[table].collect()}
            assert used & source[parent] <= ids[parent]
        assert len(ids["users"]) < len(source["users"])
