"""Bundles of shop and warehouse-management tables, read from any source.

A source is anything with ``read(spark, spec) -> DataFrame``: a folder of
Parquet extracts, a JDBC database, or the raw layer written by a load.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from martsmith import schemas
from martsmith.schemas import TableSpec
from martsmith.sources.files import ParquetSource
from martsmith.sources.store import TableStore


class Source(Protocol):
    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame: ...


def as_source(extracts: str | Source) -> Source:
    """``extracts`` itself, or the Parquet extracts in the folder that it names."""
    return ParquetSource(extracts) if isinstance(extracts, str) else extracts


@dataclass(frozen=True)
class RawLayer:
    """The raw layer as a source: each spec is read from its target table."""

    store: TableStore

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return self.store.read(spec.target)


@dataclass(frozen=True)
class Shop:
    countries: DataFrame
    cities: DataFrame
    users: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> "Shop":
        frames = {spec.target: source.read(spark, spec) for spec in schemas.SHOP_TABLES}
        return cls(**frames)


@dataclass(frozen=True)
class Wms:
    carriers: DataFrame
    warehouses: DataFrame
    shipments: DataFrame
    inventory: DataFrame
    returns: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> "Wms":
        frames = {
            spec.target.removeprefix("wms_"): source.read(spark, spec)
            for spec in schemas.WMS_TABLES
        }
        return cls(**frames)
