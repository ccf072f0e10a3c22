"""Great-circle and planar distances as native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), the sphere every great-circle distance uses.
EARTH_RADIUS_M = 6_371_008.8

# Half the Earth's circumference: no two points are farther apart than this.
MAX_DISTANCE_M = math.pi * EARTH_RADIUS_M


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres; null when any coordinate is null or NaN.

    ``least(1, NULL)`` is 1 in Spark, which would put a missing point on the
    far side of the Earth, so the clamp is written with ``when`` and a null or
    NaN intermediate stays null.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    clamped = F.when(F.isnan(a), F.lit(None)).when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(clamped))


def planar_deg(lat1, lon1, lat2, lon2) -> Column:
    """Euclidean distance between two points in raw degrees, no antimeridian wrap."""
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    dx = lon1 - lon2
    dy = lat1 - lat2
    return F.sqrt(dx * dx + dy * dy)


def haversine_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Scalar twin of :func:`haversine_m`, used to plan search boxes."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2
    ) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))
