"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.session import written


def smallest_reachable(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, group): the smallest id that links lead to, for each id in ``links`` but these smallest ones.

    Two steps alternate until each group is a star: every node's larger neighbours, then its smaller ones,
    are hung below the smallest node it knows.  Minima are reduced before the shuffle, and the number of
    rounds grows with the logarithm of the longest path.  A result can stand for its links in a later call,
    which then has short paths to follow.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v")
    settled = False
    while not settled:
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        least = edges.union(larger).groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        far = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        root = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(root, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("x"))
        edges = written(near.select(F.col("x.v").alias("u"), F.col("x.m").alias("v")).filter("u != v").distinct(), "components")
        # Done when every node hangs below one other, and nothing hangs below it.
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("above")).union(edges.select("v", F.lit(0)))
        counts = ends.groupBy("node").agg(F.sum("above").alias("above"), F.min("above").alias("least"))
        settled = counts.filter("above > 1 or above = 1 and least = 0").isEmpty()
    return edges.toDF("id", "group")
