"""Jobs see extracts that were replaced, publish their marts whole, and stream tables stored as folders."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from martsmith import jobs, schemas
from martsmith.session import run_folder
from martsmith.sources.files import ParquetSource
from martsmith.sources.store import TableStore
from martsmith.streaming.sources import table_stream


def rows(df, skip=("_refreshed_at",)):
    return sorted(map(str, df.drop(*skip).collect()))


@pytest.fixture
def extracts(spark, tmp_path, sf001):
    """The shop extracts as folders of several files each."""
    for spec in schemas.SHOP_TABLES:
        ParquetSource(sf001).read(spark, spec).repartition(3).write.parquet(f"{tmp_path}/{spec.source}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name, batch", [
    ("stream_mart_orders", "mart_orders"), ("stream_city_demand", "city_demand"), ("stream_daily_delivered_revenue", None),
])
def test_streams_read_tables_stored_as_folders(spark, extracts, sf001, monkeypatch, name, batch):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 2)
    streamed = getattr(jobs, name)(spark, extracts)
    expected = getattr(jobs, batch or name)(spark, sf001)
    assert streamed.count() > 0
    assert rows(streamed.select(sorted(streamed.columns))) == rows(expected.select(sorted(expected.columns)))


def test_a_stream_without_input_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table_stream(str(tmp_path), "shop_orders").read(spark, schemas.SPECS_BY_SOURCE["shop_orders"])


def test_jobs_see_a_replaced_extract(spark, extracts, tmp_path):
    def totals():
        return (
            jobs.mart_rfm_customers(spark, extracts).agg(F.sum("monetary")).first()[0],
            jobs.mart_warehouse_candidates(spark, extracts).agg(F.sum("revenue")).first()[0],
        )

    before = totals()
    orders = spark.read.parquet(f"{extracts}/shop_orders.parquet")
    doubled = orders.withColumn("total_amount", (F.col("total_amount") * 2).cast("decimal(12,2)"))
    doubled.write.parquet(f"{tmp_path}/new")
    shutil.rmtree(f"{extracts}/shop_orders.parquet")
    shutil.move(f"{tmp_path}/new", f"{extracts}/shop_orders.parquet")
    assert totals() == pytest.approx([2 * x for x in before])


@pytest.mark.parametrize("name", ["mart_orders", "mart_rfm_customers", "mart_country_candidates"])
def test_a_mart_job_replaces_its_table_whole(spark, sf001, name):
    target, table = run_folder(spark, "test_marts"), name.removeprefix("mart_")
    store = TableStore(spark, target)
    store.write(table, spark.range(3))
    returned = getattr(jobs, name)(spark, sf001, target)
    published = TableStore(spark, target).read(table)
    assert rows(published) == rows(returned) and published.schema == returned.schema
