"""Streaming reads of the extracts: files arriving in a folder, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martsmith.schemas import TableSpec


@dataclass(frozen=True)
class FileStream:
    """Parquet files of one table arriving in ``folder``; ``pattern`` picks them by name.

    ``files_per_batch`` bounds each micro-batch, so a backlog is worked off in
    steps instead of one huge first batch.
    """

    folder: str
    pattern: str = "*.parquet"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/{self.pattern}"
        spark.read.schema(spec.schema).parquet(path)  # raises when nothing matches; a stream would wait in silence
        reader = spark.readStream.schema(spec.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)


def table_stream(folder: str, table: str, files_per_batch: int | None = None) -> FileStream:
    """``<table>.parquet`` or ``<table>-*.parquet`` in ``folder``, each a file or a folder of files."""
    return FileStream(folder, f"{table}{{.parquet,-*.parquet}}", files_per_batch)
