"""Great-circle distance as a native column expression and as a numpy kernel.

Both use the haversine formula with a spherical earth of radius 6371 km.
The argument of ``asin`` is capped at 1: floating-point error near antipodal
points could otherwise push it just above 1 and give NaN.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km between two points given in degrees; NULL if any input is NULL."""
    half_dlat = F.sin(F.radians((lat1 - lat2) / 2))
    half_dlon = F.sin(F.radians((lon1 - lon2) / 2))
    h = F.pow(half_dlat, 2) + F.cos(F.radians(lat2)) * F.cos(F.radians(lat1)) * F.pow(half_dlon, 2)
    root = F.sqrt(h)
    capped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(capped)


def haversine_matrix(
    lat: np.ndarray, lon: np.ndarray, site_lat: np.ndarray, site_lon: np.ndarray
) -> np.ndarray:
    """Distances in km from every point (rows) to every site (columns)."""
    plat = np.radians(lat)[:, None]
    slat = np.radians(site_lat)[None, :]
    half_dlat = np.sin(np.radians((lat[:, None] - site_lat[None, :]) / 2))
    half_dlon = np.sin(np.radians((lon[:, None] - site_lon[None, :]) / 2))
    h = half_dlat**2 + np.cos(slat) * np.cos(plat) * half_dlon**2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(h), 1.0))


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Points given in degrees as rows (x, y, z) on the unit sphere."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def angles(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Great-circle angles from every point (rows) to every site (columns), both as unit vectors.

    One product and one arccosine per pair, so much faster than :func:`haversine_matrix`.  The
    cosine loses small angles to rounding; those are worked out again from the chord.
    """
    cosines = points @ sites.T
    near = np.nonzero(cosines > 1 - 1e-6)
    np.clip(cosines, -1.0, 1.0, out=cosines)
    found = np.arccos(cosines, out=cosines)
    if len(near[0]):
        chord = points[near[0]] - sites[near[1]]
        found[near] = 2 * np.arcsin(np.sqrt((chord * chord).sum(axis=1)) / 2)
    return found
