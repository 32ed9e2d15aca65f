"""Running totals over ordered rows whose keys may be very unequal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list[str], block: Column, order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same keys up to and including this one.

    ``block`` cuts the rows of a key, in their ``order``, into consecutive parts, such as days.  Each part is
    sorted on its own and starts from the sum of the parts before it, so that a key with a large share of all
    rows is spread over many tasks.  Keys and blocks must not be NULL.
    """
    part = [*keys, "_block"]
    cut = df.withColumn("_block", block)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        cut.groupBy(*part)
        .agg(F.sum(value).alias("_sum"))
        .select(*part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cut.join(before, part).withColumn(name, F.col("_before") + F.sum(value).over(within)).drop("_block", "_before")
