"""Distances between weighted demand points and a bounded set of sites.

The mean distance from a site is over *every* delivered line.  The sites are
places (cities, countries, warehouses), a small set whose size is checked,
while the points grow with the data.  So the sites travel to the executors as
a small array and each task reduces its points to one partial sum per site in
numpy, where points far from a site are summed up together
(``functions.distance_sums``).  No (site, point) pair is ever materialised as a row or shuffled:
what leaves a task is one partial sum per site, added up by a final
aggregation.

Points are pre-weighted (an order point stands for its number of lines), so
repeated points cost one evaluation.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.functions.distance_sums import distance_sums
from martsmith.functions.geo import EARTH_RADIUS_KM, angles, haversine_matrix, unit_vectors

# Sites evaluated in one pass over the points; larger site sets take several passes.
MAX_SITES_PER_PASS = 4_096
# Site lists up to this size are fetched in one job; longer ones are streamed.
_FETCH_AT_ONCE = 100_000
# Upper bound on distances held in memory at once inside a task.
_CELLS_PER_BLOCK = 2_000_000
# The same where blocks are only added up: few enough to stay in a core's cache.
_CELLS_IN_CACHE = 50_000
# Points that a task holds at once to sum up their distances.
_POINTS_AT_ONCE = 500_000

_PARTIAL = T.StructType(
    [
        T.StructField("_site", T.IntegerType()),
        T.StructField("_wsum", T.DoubleType()),
        T.StructField("_wcount", T.DoubleType()),
    ]
)


def _collect_sites(sites: DataFrame, key: str, lat: str, lon: str) -> list[list[tuple]]:
    """Site rows ``(key, lat, lon)`` by key, in passes of at most MAX_SITES_PER_PASS.

    Sites are places, a short list: one job fetches up to _FETCH_AT_ONCE of
    them; a longer list is streamed a partition at a time instead.
    """
    picked = sites.select(key, lat, lon)
    rows = picked.coalesce(1).limit(_FETCH_AT_ONCE + 1).collect()
    if len(rows) > _FETCH_AT_ONCE:
        rows = picked.orderBy(key).toLocalIterator()
    else:  # without a key first, as Spark sorts
        rows.sort(key=lambda row: (row[0] is not None, row[0]))
    passes: list[list[tuple]] = [[]]
    for row in rows:
        if len(passes[-1]) == MAX_SITES_PER_PASS:
            passes.append([])
        passes[-1].append((row[0], row[1], row[2]))
    return passes


def _site_arrays(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    lat = np.array([np.nan if r[1] is None else r[1] for r in rows], dtype="float64")
    lon = np.array([np.nan if r[2] is None else r[2] for r in rows], dtype="float64")
    return lat, lon


def _gathered(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[np.ndarray]:
    """The columns as rows of one array, over _POINTS_AT_ONCE or more points at a time; nothing without points."""
    held, size = [], 0
    for pdf in batches:
        if len(pdf):
            held.append(pdf[columns].to_numpy(dtype="float64").T)
            size += len(pdf)
        if size >= _POINTS_AT_ONCE:
            yield np.concatenate(held, axis=1)
            held, size = [], 0
    if held:
        yield np.concatenate(held, axis=1)


def _partial_sums(
    site_lat: np.ndarray, site_lon: np.ndarray, lat: str, lon: str, weight: str, radius_km: float | None = None
):
    """Per task and site: (sum of weight x distance, sum of weight) over points with a distance.

    With ``radius_km`` the first sum is instead the weight of points within the radius.
    """
    block = max(1, _CELLS_IN_CACHE // max(1, len(site_lat)))
    sites = unit_vectors(site_lat, site_lon)
    located = np.isfinite(sites).all(axis=1)
    sites = sites[located]

    def sums(plat: np.ndarray, plon: np.ndarray, w: np.ndarray) -> np.ndarray:
        if radius_km is None:
            return distance_sums(plat, plon, w, sites)
        points, total = unit_vectors(plat, plon), np.zeros(len(sites))
        for start in range(0, len(points), block):
            stop = start + block
            total += w[start:stop] @ (EARTH_RADIUS_KM * angles(points[start:stop], sites) <= radius_km)
        return total

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wsum = np.zeros(len(site_lat))
        wcount = np.zeros(len(site_lat))
        seen = False
        for points in _gathered(batches, [lat, lon, weight]):
            seen = True
            plat, plon, w = points[:, np.isfinite(points[:2]).all(axis=0)]
            wsum[located] += sums(plat, plon, w)
            wcount[located] += w.sum()
        if seen:
            yield pd.DataFrame(
                {"_site": np.arange(len(site_lat), dtype="int32"), "_wsum": wsum, "_wcount": wcount}
            )

    return reduce


def weighted_site_sums(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    site_lat: str = "lat",
    site_lon: str = "lon",
    lat: str = "lat",
    lon: str = "lon",
    weight: str = "weight",
    radius_km: float | None = None,
) -> DataFrame:
    """Per site ``key``: ``wsum`` = sum of weight x distance and ``wcount`` = sum of weight.

    Only points and sites with both coordinates contribute; a site without
    coordinates gets ``wcount`` 0.  Sites may repeat a key; their sums add up.
    With ``radius_km``, ``wsum`` is the weight of the points within that distance.
    """
    spark = points.sparkSession
    pts = points.select(
        F.col(lat).cast("double").alias(lat),
        F.col(lon).cast("double").alias(lon),
        F.col(weight).cast("double").alias(weight),
    ).filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    key_type = sites.schema[key].dataType
    results = []
    for rows in _collect_sites(sites, key, site_lat, site_lon):
        if not rows:
            continue
        slat, slon = _site_arrays(rows)
        partial = pts.mapInPandas(_partial_sums(slat, slon, lat, lon, weight, radius_km), _PARTIAL)
        summed = partial.groupBy("_site").agg(
            F.sum("_wsum").alias("wsum"), F.sum("_wcount").alias("wcount")
        )
        keys = spark.createDataFrame(
            [(i, r[0]) for i, r in enumerate(rows)],
            T.StructType([T.StructField("_site", T.IntegerType()), T.StructField(key, key_type)]),
        )
        results.append(
            keys.join(summed, "_site", "left").select(
                key,
                F.coalesce("wsum", F.lit(0.0)).alias("wsum"),
                F.coalesce("wcount", F.lit(0.0)).alias("wcount"),
            )
        )
    if not results:
        return spark.createDataFrame(
            [],
            T.StructType(
                [
                    T.StructField(key, key_type),
                    T.StructField("wsum", T.DoubleType()),
                    T.StructField("wcount", T.DoubleType()),
                ]
            ),
        )
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.groupBy(key).agg(F.sum("wsum").alias("wsum"), F.sum("wcount").alias("wcount"))


def mean_distance(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    site_lat: str = "lat",
    site_lon: str = "lon",
    lat: str = "lat",
    lon: str = "lon",
    weight: str = "weight",
    out: str = "avg_distance_km",
) -> DataFrame:
    """Per site ``key``: weighted mean distance in km to all points; NULL without coordinates."""
    sums = weighted_site_sums(points, sites, key, site_lat, site_lon, lat, lon, weight)
    return sums.select(
        key,
        F.when(F.col("wcount") > 0, F.col("wsum") / F.col("wcount")).alias(out),
    )


_NEAREST = T.StructType(
    [
        T.StructField("_point", T.LongType()),
        T.StructField("_site", T.IntegerType()),
        T.StructField("_distance", T.DoubleType()),
    ]
)


def nearest_site(
    points: DataFrame,
    point_key: str,
    sites: DataFrame,
    site_key: str,
    lat: str = "lat",
    lon: str = "lon",
    site_lat: str = "lat",
    site_lon: str = "lon",
    out_key: str = "site_id",
    out_distance: str = "distance_km",
) -> DataFrame:
    """For every point, the closest site (ties to the smaller site key) and its distance.

    Points without coordinates, and points when no site has coordinates, get
    NULLs.  ``point_key`` must be an integer column.  Sites go to the tasks in
    passes of at most MAX_SITES_PER_PASS; the best of all passes wins.
    """
    spark = points.sparkSession
    located = sites.filter(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull())
    passes = [p for p in _collect_sites(located, site_key, site_lat, site_lon) if p]
    pts = points.select(
        F.col(point_key).cast("long").alias(point_key),
        F.col(lat).cast("double").alias(lat),
        F.col(lon).cast("double").alias(lon),
    )
    key_type = sites.schema[site_key].dataType
    if not passes:
        return pts.select(
            point_key, F.lit(None).cast(key_type).alias(out_key), F.lit(None).cast("double").alias(out_distance)
        )

    results = []
    for rows in passes:
        slat, slon = _site_arrays(rows)
        block = max(1, _CELLS_PER_BLOCK // len(rows))

        def nearest(batches: Iterator[pd.DataFrame], slat=slat, slon=slon, block=block):
            for pdf in batches:
                plat = pdf[lat].to_numpy(dtype="float64")
                plon = pdf[lon].to_numpy(dtype="float64")
                best_site = np.full(len(pdf), -1, dtype="int32")
                best = np.full(len(pdf), np.nan)
                for start in range(0, len(pdf), block):
                    stop = start + block
                    d = haversine_matrix(plat[start:stop], plon[start:stop], slat, slon)
                    valid = ~np.isnan(d).all(axis=1)
                    # Sites are sorted by key, so argmin's first minimum is the smaller key.
                    idx = np.argmin(np.where(np.isnan(d), np.inf, d), axis=1)
                    best_site[start:stop] = np.where(valid, idx, -1)
                    best[start:stop] = np.where(valid, d[np.arange(len(idx)), idx], np.nan)
                yield pd.DataFrame({"_point": pdf[point_key].to_numpy(), "_site": best_site, "_distance": best})

        site_keys = spark.createDataFrame(
            [(i, r[0]) for i, r in enumerate(rows)],
            T.StructType([T.StructField("_site", T.IntegerType()), T.StructField(out_key, key_type)]),
        )
        found = pts.mapInPandas(nearest, _NEAREST)
        # The site list is the bounded pass just collected.
        results.append(
            found.join(F.broadcast(site_keys), "_site", "left").select(
                F.col("_point").alias(point_key),
                F.struct(
                    F.col("_distance").alias("d"), F.col(out_key).alias("k")
                ).alias("_best"),
            )
        )
    if len(results) == 1:
        best = results[0]
    else:
        union = results[0]
        for more in results[1:]:
            union = union.unionByName(more)
        # Smallest distance, then smallest key; a NULL distance only wins when all are NULL.
        ordered = F.struct(F.col("_best.d").isNull().alias("n"), F.col("_best"))
        best = union.groupBy(point_key).agg(F.min(ordered)["_best"].alias("_best"))
    return best.select(
        point_key,
        F.when(F.col("_best.d").isNotNull(), F.col("_best.k")).alias(out_key),
        F.col("_best.d").alias(out_distance),
    )


_GREEDY = T.StructType(
    [
        T.StructField("_site", T.IntegerType()),
        T.StructField("_wsum", T.DecimalType(38, 6)),
        T.StructField("_wcount", T.DecimalType(38, 6)),
    ]
)


def _to_decimal(x: float) -> Decimal:
    return Decimal(repr(float(x))).quantize(Decimal("0.000001"))


def _nearest_sums(site_lat, site_lon, chosen_lat, chosen_lon, lat: str, lon: str, weight: str):
    """Per task: for each site, sum of weight x distance to the nearest of (chosen sites + that site).

    Sums leave the task as exact decimals, so the final total per site does not
    depend on the order in which tasks finish: equal objectives tie exactly.
    """
    block = max(1, _CELLS_PER_BLOCK // max(1, len(site_lat) + len(chosen_lat)))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wsum = np.zeros(len(site_lat))
        wcount = 0.0
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            plat = pdf[lat].to_numpy(dtype="float64")
            plon = pdf[lon].to_numpy(dtype="float64")
            w = pdf[weight].to_numpy(dtype="float64")
            for start in range(0, len(pdf), block):
                stop = start + block
                d = haversine_matrix(plat[start:stop], plon[start:stop], site_lat, site_lon)
                if len(chosen_lat):
                    best = haversine_matrix(plat[start:stop], plon[start:stop], chosen_lat, chosen_lon).min(axis=1)
                    d = np.minimum(d, best[:, None])
                wsum += (d * w[start:stop, None]).sum(axis=0)
                wcount += float(w[start:stop].sum())
        if seen:
            yield pd.DataFrame(
                {
                    "_site": np.arange(len(site_lat), dtype="int32"),
                    "_wsum": [_to_decimal(v) for v in wsum],
                    "_wcount": [_to_decimal(wcount)] * len(site_lat),
                }
            )

    return reduce


def greedy_sites(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    k: int,
    site_lat: str = "lat",
    site_lon: str = "lon",
    lat: str = "lat",
    lon: str = "lon",
    weight: str = "weight",
) -> DataFrame:
    """Choose up to ``k`` sites one at a time, each minimising the mean distance to the nearest chosen site.

    Sites need both coordinates; ties go to the smaller key.  Each step is one
    pass over the (persisted) points; only one partial sum per site and task
    comes back.  Returns ``(step, key, mean_distance_km)``.
    """
    spark = points.sparkSession
    pts = (
        points.select(
            F.col(lat).cast("double").alias(lat),
            F.col(lon).cast("double").alias(lon),
            F.col(weight).cast("double").alias(weight),
        )
        .filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .persist()
    )
    located = sites.filter(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull())
    passes = _collect_sites(located.orderBy(key), key, site_lat, site_lon)
    chosen: list[tuple] = []
    steps = []
    remaining = sum(len(p) for p in passes)
    for step in range(1, min(k, remaining) + 1):
        clat, clon = _site_arrays(chosen)
        best = None
        for rows in passes:
            candidates = [r for r in rows if r[0] not in {c[0] for c in chosen}]
            if not candidates:
                continue
            slat, slon = _site_arrays(candidates)
            partial = pts.mapInPandas(_nearest_sums(slat, slon, clat, clon, lat, lon, weight), _GREEDY)
            totals = partial.groupBy("_site").agg(F.sum("_wsum").alias("s"), F.sum("_wcount").alias("w"))
            # One row per candidate of this pass, a bounded list.
            for row in totals.collect():
                site = candidates[row["_site"]]
                score = (row["s"], site[0])
                if best is None or score < best[0]:
                    best = (score, site, row["w"])
        if best is None:
            break
        (total, _), site, wcount = best
        chosen.append(site)
        mean = float(total) / float(wcount) if wcount else None
        steps.append((step, site[0], mean))
    pts.unpersist()
    schema = T.StructType(
        [
            T.StructField("step", T.IntegerType()),
            T.StructField(key, sites.schema[key].dataType),
            T.StructField("mean_distance_km", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(steps, schema)


_BENEFIT = T.StructType([*_PARTIAL.fields, T.StructField("_closer", T.DoubleType())])


def new_site_savings(
    points: DataFrame, existing: DataFrame, sites: DataFrame, key: str, lat: str = "lat", lon: str = "lon", weight: str = "weight"
) -> DataFrame:
    """What each of ``sites`` (key, lat, lon) would save as one more site: (key, mean_now, mean_with, closer).

    ``mean_now`` is the mean distance from a point to the nearest of ``existing`` (lat, lon), ``mean_with``
    the same with the new site, and ``closer`` the weight of the points nearer to it than to all others.
    Existing sites are few and go to every task; each point's nearest one is found once for all
    new sites.  Without existing sites ``mean_now`` is null and every point is closer.
    Only rows with both coordinates count; ``key`` must be distinct.
    """
    located = lambda df: df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    near = located(existing).select("lat", "lon").distinct()
    elat, elon = _site_arrays([(None, *r) for r in near.limit(MAX_SITES_PER_PASS + 1).collect()])
    if len(elat) > MAX_SITES_PER_PASS:
        raise ValueError(f"more than {MAX_SITES_PER_PASS} existing sites")
    if not len(elat):
        sums = weighted_site_sums(points, located(sites), key, lat=lat, lon=lon, weight=weight)
        mean = F.when(F.col("wcount") > 0, F.col("wsum") / F.col("wcount"))
        return sums.select(key, F.lit(None).cast("double").alias("mean_now"), mean.alias("mean_with"), F.col("wcount").alias("closer"))
    pts = points.select(F.col(lat).alias("lat"), F.col(lon).alias("lon"), F.col(weight).cast("double").alias("weight"))
    results = []
    for rows in _collect_sites(located(sites), key, "lat", "lon"):
        slat, slon = _site_arrays(rows)
        block = max(1, _CELLS_PER_BLOCK // (len(slat) + len(elat)))

        def saved(batches: Iterator[pd.DataFrame], slat=slat, slon=slon, block=block) -> Iterator[pd.DataFrame]:
            saving, closer, now, count = np.zeros(len(slat)), np.zeros(len(slat)), 0.0, 0.0
            for pdf in batches:
                plat, plon, w = (pdf[c].to_numpy(dtype="float64") for c in ("lat", "lon", "weight"))
                for at in range(0, len(pdf), block):
                    part = slice(at, at + block)
                    nearest = haversine_matrix(plat[part], plon[part], elat, elon).min(axis=1)
                    gain = nearest[:, None] - haversine_matrix(plat[part], plon[part], slat, slon)
                    saving += w[part] @ np.maximum(gain, 0.0)
                    closer += w[part] @ (gain > 0)
                    now += float(w[part] @ nearest)
                    count += float(w[part].sum())
            # Site -1 stands for the way as it is now.
            yield pd.DataFrame({"_site": np.arange(-1, len(slat), dtype="int32"), "_wsum": [now, *saving],
                                "_wcount": count, "_closer": [0.0, *closer]})

        sums = located(pts).mapInPandas(saved, _BENEFIT).groupBy("_site").agg(*(F.sum(c).alias(c) for c in ("_wsum", "_wcount", "_closer")))
        found = {r["_site"]: r for r in sums.collect()}  # one row per site of this pass
        now = found.get(-1)
        for i, (site, *_) in enumerate(rows):
            if now is None or not now["_wcount"]:
                results.append((site, None, None, 0.0))
                continue
            mean = now["_wsum"] / now["_wcount"]
            results.append((site, mean, mean - found[i]["_wsum"] / now["_wcount"], found[i]["_closer"]))
    schema = T.StructType([T.StructField(key, sites.schema[key].dataType), *(T.StructField(c, T.DoubleType()) for c in ("mean_now", "mean_with", "closer"))])
    return points.sparkSession.createDataFrame(results, schema)
