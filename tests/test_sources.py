"""Sources: the partitioned JDBC read (with the database replaced by local frames) and the raw layer.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from martsmith import jobs, schemas
from martsmith.__main__ import main
from martsmith.sources.files import ParquetSource
from martsmith.sources.jdbc import JdbcSource
from martsmith.sources.store import TableStore
from martsmith.sources.tables import RawLayer, Shop, Wms


def test_jdbc_read_is_partitioned_on_the_key_and_cast(spark, monkeypatch):
    calls = []
    carriers = spark.createDataFrame(
        [(3, "North", "express", 5.5, 1.25, 1), (9, "South", None, 6.0, 2.0, 0)],
        "id int, name string, service_level string, base_cost double, per_kg_cost double, is_active int",
    )

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None, **_):
        calls.append((url, table, column, lowerBound, upperBound, numPartitions, dict(properties or {})))
        if table.startswith("(SELECT MIN"):
            return spark.createDataFrame([(3, 9)], "lo int, hi int")
        return carriers

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    source = JdbcSource("jdbc:postgresql://wms/db", {"user": "reader"}, num_partitions=16, table_names={"wms_carriers": "carriers"})
    df = source.read(spark, schemas.SPECS_BY_SOURCE["wms_carriers"])

    bounds, read = calls
    assert "FROM carriers" in bounds[1]
    assert read[1:6] == ("carriers", "id", 3, 10, 16)
    assert read[6]["user"] == "reader" and read[6]["fetchsize"] == "10000"
    assert read[6]["preferTimestampNTZ"] == "true"
    assert df.schema == schemas.CARRIERS
    assert df.orderBy("id").first()["base_cost"] == Decimal("5.50")


def test_jdbc_read_of_an_empty_table_skips_partitioning(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, column=None, properties=None, **kwargs):
        calls.append((table, column))
        if table.startswith("(SELECT MIN"):
            return spark.createDataFrame([(None, None)], "lo int, hi int")
        return spark.createDataFrame([], schemas.RETURNS)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = JdbcSource("jdbc:mysql://shop/db").read(spark, schemas.SPECS_BY_SOURCE["wms_returns"])
    assert calls[-1] == ("wms_returns", None)
    assert df.count() == 0 and df.schema == schemas.RETURNS


def test_raw_layer_reads_back_what_a_load_wrote(spark, odd):
    store = TableStore(spark, tempfile.mkdtemp(prefix="raw-"))
    source = ParquetSource(odd)
    for spec in schemas.ALL_TABLES:
        store.write(spec.target, source.read(spark, spec), schema=spec.schema)
    raw_shop, direct = Shop.read(spark, RawLayer(store)), Shop.read(spark, source)
    assert raw_shop.orders.schema == direct.orders.schema
    assert sorted(map(tuple, raw_shop.order_items.collect())) == sorted(map(tuple, direct.order_items.collect()))
    raw_wms = Wms.read(spark, RawLayer(TableStore(spark, store.root)))
    assert raw_wms.shipments.count() == Wms.read(spark, source).shipments.count()


@pytest.fixture
def database(spark, odd, monkeypatch):
    """The reader answers like a database whose tables lack the shop's prefix."""
    reads = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None, **_):
        name = table.split("FROM ")[-1].removesuffix(") b")
        reads.append((url, name, numPartitions, properties.get("user"), properties.get("password")))
        rows = spark.read.parquet(f"{odd}/{name if name.startswith('wms_') else 'shop_' + name}.parquet")
        return rows.select(F.min("id").alias("lo"), F.max("id").alias("hi")) if table.startswith("(") else rows

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return reads


def test_load_jobs_take_a_database(spark, odd, database):
    names = {spec.source: spec.target for spec in schemas.SHOP_TABLES}
    source = JdbcSource("jdbc:mysql://shop/db", {"user": "reader"}, table_names=names)
    for job in (jobs.shop_full_load, jobs.wms_full_load):
        assert sorted(job(spark, source).collect()) == sorted(job(spark, odd).collect())
    assert sorted(jobs.full_refresh_orders(spark, source).collect(), key=str) == sorted(jobs.full_refresh_orders(spark, odd).collect(), key=str)
    assert jobs.mart_orders(spark, source).count() == jobs.mart_orders(spark, odd).count()
    assert {read[1] for read in database} == {spec.target for spec in schemas.ALL_TABLES}
    assert all(n == 64 for _, _, n, *_ in database if n)


def test_command_line_loads_from_a_database(spark, odd, database, monkeypatch):
    monkeypatch.setenv("JDBC_PASSWORD", "made-up")
    target = tempfile.mkdtemp(prefix="raw-")
    renamed = [f"--table={spec.source}={spec.target}" for spec in schemas.SHOP_TABLES]
    assert main(["shop_full_load", "jdbc:mysql://shop/db", "--property", "user=reader", "--target", target, *renamed]) == 0
    assert TableStore(spark, target).read("orders").count() == spark.read.parquet(f"{odd}/shop_orders.parquet").count()
    assert {read[3:] for read in database} == {("reader", "made-up")}
