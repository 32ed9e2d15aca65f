"""What the text operators share: reading the tables, ASCII white space and words, and memory of tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# One white-space character, and a run of them, as regular expressions.
SPACE = r"[\x20\x09-\x0D]"
SPACES = SPACE + "+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of ``text`` in order; words are runs of anything but ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def without(text: Column, pattern: str) -> Column:
    """``text`` with every match of ``pattern`` deleted; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), pattern, "")


def upper_to_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(text, upper, upper.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lean(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task`` for ``mapInArrow``, giving memory back to the system after each result.

    Arrow keeps what it has freed.  Spark's worker processes live on from task to task, so that memory
    would add up beside the executor's own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in task(batches):
            yield result
            del result
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    return run
