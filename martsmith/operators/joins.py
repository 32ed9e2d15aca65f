"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped to every executor.  Place, carrier and
# warehouse tables are a few hundred rows; users and products are not
# broadcast unless they really are this small.
BROADCAST_MAX_ROWS = 200_000

# Rows that one task sorts or groups at once, where Spark's own partitions would hold more.
ROWS_PER_TASK = 1_000_000


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.  Reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when its row count is within ``max_rows``, else ``df`` unchanged.

    Beyond the bound the join falls back to a shuffle join on the key, where
    adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def dealt(df: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """``df`` by ``keys`` in as many partitions as ``rows`` need at ROWS_PER_TASK.

    Adaptive execution joins partitions by their compressed bytes.  Rows that compress well, or
    that make many others, then take far more memory than their bytes say; a number given here stays.
    """
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), *keys)
