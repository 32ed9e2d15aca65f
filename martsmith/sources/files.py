"""Parquet sources: a folder holding one dataset per source table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martsmith.schemas import TableSpec


@dataclass(frozen=True)
class ParquetSource:
    """Source tables stored as ``<root>/<source name>.parquet``.

    Tables are read with their declared schema, so column pruning and filter
    pushdown reach the Parquet scan and a type drift fails at read time.
    """

    root: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.root.rstrip('/')}/{spec.source}.parquet"

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return spark.read.schema(spec.schema).parquet(self.path(spec))
