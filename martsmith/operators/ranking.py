"""Global ranks without funnelling every row through one task.

``percent_rank().over(Window.orderBy(x))`` has no partition key, so Spark
moves the whole input into a single partition.  :func:`percent_rank` gives
the same numbers in a distributed way:

1. reduce the input to distinct values with their multiplicity (partial
   aggregation, so a value held by a third of all rows is one row here);
2. split the distinct values into contiguous value ranges at approximate
   quantiles; the cut points only affect balance, never the result;
3. inside each range take a running count of the rows before each value,
   and add the rows of all earlier ranges (one total per range, a few
   hundred rows at most);
4. join the result for each distinct value back to the rows.

Several columns are ranked together in one stacked frame.  Totals and cut
points are one bounded row (per column a count and at most RANGES - 1 cut
points), computed once and written into the plan as literals.  :func:`rank_desc` uses the same steps for
RANK() in descending order, and :func:`approx_percent_rank` answers within a
stated error from one quantile sketch and no shuffle of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.session import written

# Value ranges ranked side by side; their cut points are approximate quantiles.
RANGES = 256


def _count_cuts(value: Column, cuts: Column, strict: bool) -> Column:
    """How many of ``cuts`` are <= value (< value if ``strict``).

    ``cuts`` is a column holding the array (projected beforehand), so the
    comparison loop compiles to a few lines of code however many cuts there are.
    """
    if strict:
        return F.size(F.filter(cuts, lambda cut: cut < value))
    return F.size(F.filter(cuts, lambda cut: cut <= value))


def _common_type(df: DataFrame, columns: list[str]) -> str:
    """A type every column casts to exactly: bigint for integers, else a wide decimal."""
    types = [df.schema[c].dataType for c in columns]
    if all(isinstance(t, T.IntegralType) for t in types):
        return "bigint"
    if all(isinstance(t, (T.IntegralType, T.DecimalType)) for t in types):
        scale = max((t.scale for t in types if isinstance(t, T.DecimalType)), default=0)
        return f"decimal(38,{scale})"
    return "double"


def _rows_before(df: DataFrame, columns: list[str], descending: bool) -> tuple[DataFrame, list[int], list[int]]:
    """For every column and each of its distinct values: the rows ordered strictly before it.

    All columns are stacked into one long frame (column index ``_m``, value
    ``_v``), so they share one aggregation, one shuffle for the running
    counts and one small frame of range offsets.  Returns the per-value frame
    ``(_m, _v, _before)`` for non-NULL values, and per column the row count and
    the NULL count.
    """
    common = _common_type(df, columns)
    stacked = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(i).alias("_m"), F.col(c).cast(common).alias("_v")) for i, c in enumerate(columns)],
    )
    # Distinct values with their multiplicity; read twice below, so kept.
    counts = written(stacked.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_rows")), "rank_counts")
    probabilities = [i / RANGES for i in range(1, RANGES)]

    # One bounded row per column: row count, NULL count and RANGES - 1 cut points.
    stats = {
        r["_m"]: r
        for r in counts.groupBy("_m")
        .agg(
            F.sum("_rows").alias("n"),
            F.sum(F.when(F.col("_v").isNull(), F.col("_rows"))).alias("nulls"),
            F.percentile_approx(F.col("_v").cast("double"), probabilities, 20 * RANGES).alias("cuts"),
        )
        .collect()
    }
    n = [int(stats[i]["n"]) if i in stats else 0 for i in range(len(columns))]
    nulls = [int(stats[i]["nulls"] or 0) if i in stats else 0 for i in range(len(columns))]
    cut_arrays = F.array(
        [
            F.array([F.lit(float(c)) for c in ((stats[i]["cuts"] or []) if i in stats else [])]).cast("array<double>")
            for i in range(len(columns))
        ]
    )

    known = counts.filter(F.col("_v").isNotNull())
    # The cut array is projected first, so the comparison loop reads a column.
    known = known.withColumn("_cuts", F.element_at(cut_arrays, F.col("_m") + 1))
    index = _count_cuts(F.col("_v").cast("double"), F.col("_cuts"), strict=False)
    if descending:
        index = F.lit(RANGES - 1) - index
    ranged = known.withColumn("_range", index.cast("int")).drop("_cuts")

    order = F.col("_v").desc() if descending else F.col("_v").asc()
    within = Window.partitionBy("_m", "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_below", F.coalesce(F.sum("_rows").over(within), F.lit(0)))

    # One row per (column, range): a few hundred rows, so a window per column is cheap.
    earlier = Window.partitionBy("_m").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_m", "_range")
        .agg(F.sum("_rows").alias("_range_rows"))
        .select("_m", "_range", F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    before = ranged.join(F.broadcast(offsets), ["_m", "_range"]).select(
        "_m", "_v", (F.col("_offset") + F.col("_below")).alias("_before")
    )
    # Each ranked column joins back its own slice; keep the frame so it is computed once.
    return written(before, "rank_positions"), n, nulls


def _attach(df: DataFrame, column: str, common: str, per_value: DataFrame, out: str, null_result: Column) -> DataFrame:
    """Join per-value results back to the rows; NULL values get ``null_result``.

    The per-value frame has one row per distinct value; adaptive execution
    broadcasts it when it turns out small and shuffles otherwise.
    """
    joined = df.join(per_value, df[column].cast(common) == per_value["_v"], "left")
    result = F.when(F.col(column).isNull(), null_result).otherwise(F.col(out))
    return joined.withColumn(out, result).drop("_v")


def percent_ranks(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Add PERCENT_RANK() OVER (ORDER BY value ASC NULLS LAST) for each ``(value, out)`` pair, exactly.

    ``out`` is (rows with a strictly smaller value) / (n - 1); NULL values rank
    after every value; a single row ranks 0.  The result does not depend on
    partitioning or row order.
    """
    columns = [value for value, _ in pairs]
    common = _common_type(df, columns)
    before, n, nulls = _rows_before(df, columns, descending=False)
    result = df
    for i, (value, out) in enumerate(pairs):
        if n[i] > 1:
            rank = F.col("_before").cast("double") / F.lit(float(n[i] - 1))
            null_rank = F.lit((n[i] - nulls[i]) / (n[i] - 1))
        else:
            rank, null_rank = F.lit(0.0), F.lit(0.0)
        per_value = before.filter(F.col("_m") == i).select("_v", rank.alias(out))
        result = _attach(result, value, common, per_value, out, null_rank)
    return result


def percent_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = PERCENT_RANK() OVER (ORDER BY value ASC NULLS LAST), exactly."""
    return percent_ranks(df, [(value, out)])


def rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = RANK() OVER (ORDER BY value DESC NULLS LAST), exactly and distributed.

    Ties share a rank and leave gaps; NULL values rank after every value.
    """
    common = _common_type(df, [value])
    before, n, nulls = _rows_before(df, [value], descending=True)
    per_value = before.select("_v", (F.col("_before") + 1).cast("bigint").alias(out))
    return _attach(df, value, common, per_value, out, F.lit(n[0] - nulls[0] + 1).cast("bigint"))


def approx_percent_rank(
    df: DataFrame, value: str, out: str, grid: int = 400, accuracy: int = 20_000
) -> DataFrame:
    """Add ``out`` approximating the percent rank of ``value`` within about 1/grid.

    One pass builds a quantile sketch of ``value`` at ``grid`` evenly spaced
    probabilities; a row's rank is the share of those quantiles strictly
    below its value, scaled to rows and divided by n - 1.  The estimate is a
    function of the value alone, so equal values rank equally and a smaller
    value never ranks higher.  NULL values take the exact rank after all
    values.
    """
    probabilities = [j / grid for j in range(1, grid + 1)]
    # One pass, one bounded row: the row count, the non-NULL count and ``grid`` quantiles.
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(value).alias("non_null"),
        F.percentile_approx(F.col(value).cast("double"), probabilities, accuracy).alias("q"),
    ).first()
    n, non_null = int(stats["n"]), int(stats["non_null"])
    if n <= 1:
        return df.withColumn(out, F.lit(0.0))
    quantiles = F.array([F.lit(float(q)) for q in (stats["q"] or [])]).cast("array<double>")
    below = _count_cuts(F.col(value).cast("double"), F.col("_quantiles"), strict=True)
    # Quantiles cover the non-NULL values only: below/grid estimates the share of them.
    scale = non_null / (n - 1) / grid
    estimate = F.least(F.lit(1.0), below.cast("double") * F.lit(scale))
    ranked = F.when(F.col(value).isNull(), F.lit(non_null / (n - 1))).otherwise(estimate)
    return df.withColumn("_quantiles", quantiles).withColumn(out, ranked).drop("_quantiles")
