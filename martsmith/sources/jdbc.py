"""JDBC sources (the shop's MySQL and the warehouse system's PostgreSQL).

A JDBC read without bounds runs in one task.  Here every table is read in
``num_partitions`` ranges of its integer key, so the extract is spread over
the executors; the bounds come from one ``min``/``max`` query pushed down to
the database.  Results are cast to the declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.schemas import TableSpec


@dataclass(frozen=True)
class JdbcSource:
    url: str
    properties: dict = field(default_factory=dict)
    num_partitions: int = 64
    fetch_size: int = 10_000
    # Database table for each source name, when they differ (e.g. "shop_orders" -> "orders").
    table_names: dict = field(default_factory=dict)

    def table(self, spec: TableSpec) -> str:
        return self.table_names.get(spec.source, spec.source)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        table = self.table(spec)
        # Timestamps without a zone are read as they stand, whatever zone the JVM is in.
        props = {"fetchsize": str(self.fetch_size), "preferTimestampNTZ": "true", **self.properties}
        bounds = spark.read.jdbc(
            self.url,
            f"(SELECT MIN({spec.key}) AS lo, MAX({spec.key}) AS hi FROM {table}) b",
            properties=props,
        ).first()
        if bounds is None or bounds["lo"] is None:
            raw = spark.read.jdbc(self.url, table, properties=props)
        else:
            raw = spark.read.jdbc(
                self.url,
                table,
                column=spec.key,
                lowerBound=int(bounds["lo"]),
                upperBound=int(bounds["hi"]) + 1,
                numPartitions=self.num_partitions,
                properties=props,
            )
        return raw.select(
            [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        )
