"""How many photos lie near each photo, also where thousands of different points share a spot.

Points are compared cell by cell.  If two cells are so near each other that all their
points lie within the radius, one addition counts the second cell for the whole first
one; if they are too far apart, nothing does.  Only pairs in between are cut into
quarters and looked at again.  Once few points are left in a pair, they are measured
one by one.  So a crowded spot costs about as much as the rim of its circles, not the
square of its points.

Short distances, which reach into few cells, are counted by
:mod:`geopix.operators.close_points` instead: pairs of small cells would repeat each
point of a crowded spot for every cell on the rim of its circle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopix.functions.distance import EARTH_RADIUS_M, haversine_m
from geopix.functions.geohash import quantise, valid_point, with_geohash
from geopix.operators.close_points import DEEPEST, count_close_points
from geopix.operators.cover import circle_point_pairs
from geopix.session import materialize

# Cells at depth b span 360 / 2^(b + 1) by 180 / 2^b degrees; those at DEEPEST measure about a centimetre.

#: Up to this distance points are counted tile by tile, beyond it by pairs of cells.
SHORT_M = 10_000.0

#: Two cells with at most so many pairs of points are not cut further.
PAIRS_MEASURED = 4096


def check_radius_m(radius_m: float) -> float:
    if radius_m is None or not math.isfinite(radius_m) or radius_m < 0:
        raise ValueError("radius_m must be a non-negative number")
    return float(radius_m)


def distinct_points(photos: DataFrame) -> DataFrame:
    """Each located point once: ``point`` (a number), its coordinates, ``weight`` (photos there) and deepest cell."""
    points = photos.where(valid_point("latitude", "longitude")).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("weight"))
    x = quantise(F.col("longitude"), -180.0, 360.0, DEEPEST + 1)
    y = quantise(F.col("latitude"), -90.0, 180.0, DEEPEST)
    return materialize(points.withColumns({"x": x, "y": y, "point": F.monotonically_increasing_id()}), "distinct-points")


def _at(points: DataFrame, depth: int) -> DataFrame:
    up = DEEPEST - depth
    return points.withColumns({"x": F.shiftright("x", up), "y": F.shiftright("y", up)})


def _cells(points: DataFrame, depth: int) -> DataFrame:
    return _at(points, depth).groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"))


def _named(cells: DataFrame, side: str) -> DataFrame:
    return cells.select(*[F.col(c).alias(f"{side}_{c}") for c in cells.columns])


def _half_chord(degrees_lat: Column, degrees_lon: Column, cosine: Column) -> Column:
    """Square of half the chord between points so far apart, at latitudes of that cosine."""
    return F.pow(F.sin(F.radians(degrees_lat) / 2), 2) + F.pow(cosine * F.sin(F.radians(degrees_lon) / 2), 2)


def _compared(pairs: DataFrame, depth: int, radius_m: float) -> DataFrame:
    """Pairs of cells that may hold neighbours, and whether all their points are (``inside``)."""
    columns, height = 1 << (depth + 1), 180.0 / (1 << depth)
    apart = F.abs(F.col("a_x") - F.col("b_x"))
    steps = pairs.withColumns({"dx": F.least(apart, F.lit(columns) - apart), "dy": F.abs(F.col("a_y") - F.col("b_y"))})
    # Latitudes farthest from and nearest to the equator among both cells.
    edges = [F.col(c) * height - 90 + e for c in ("a_y", "b_y") for e in (0.0, height)]
    crosses = (F.least(*edges) <= 0) & (F.greatest(*edges) >= 0)
    steps = steps.withColumns({
        "far_lat": F.greatest(*[F.abs(e) for e in edges]),
        "near_lat": F.when(crosses, 0.0).otherwise(F.least(*[F.abs(e) for e in edges])),
    })
    least = _half_chord(F.greatest(F.col("dy") - 1, F.lit(0)) * height, F.greatest(F.col("dx") - 1, F.lit(0)) * height, F.cos(F.radians("far_lat")))
    most = _half_chord(
        F.least((F.col("dy") + 1) * height, F.lit(180.0)), F.least((F.col("dx") + 1) * height, F.lit(180.0)), F.cos(F.radians("near_lat"))
    )
    limit = math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2) ** 2
    bounded = steps.select(*pairs.columns, least.alias("least"), most.alias("most"))
    # Rounding must not decide: close calls are measured point by point.
    return materialize(bounded.select(*pairs.columns, (F.col("most") <= limit * (1 - 1e-9)).alias("inside"), "least"), "cell-pairs").where(
        F.col("least") <= limit * (1 + 1e-9) + 1e-18
    ).drop("least")


def _first_pairs(points: DataFrame, depth: int, radius_m: float) -> DataFrame:
    """Pairs of cells at ``depth`` whose centres are near enough for neighbours."""
    height = 180.0 / (1 << depth)
    cells = materialize(_cells(points, depth), "point-cells")
    lat, lon = (F.col("y") + 0.5) * height - 90, (F.col("x") + 0.5) * height - 180
    reach = radius_m + 1.01 * math.sqrt(2) * math.radians(height) * EARTH_RADIUS_M  # both half diagonals
    circles = _named(cells, "a").withColumns({
        "c_lat": (F.col("a_y") + 0.5) * height - 90, "c_lon": (F.col("a_x") + 0.5) * height - 180, "radius_m": F.lit(reach)
    })
    near = _named(cells.withColumns({"lat": lat, "lon": lon}), "b").withColumnsRenamed({"b_lat": "latitude", "b_lon": "longitude"})
    sides = [[f"{s}_{c}" for c in ("x", "y", "n", "weight")] for s in "ab"]
    return circle_point_pairs(circles, near, *sides).select(*sides[0], *sides[1])


def compared_cells(points: DataFrame, radius_m: float) -> list[tuple[int, DataFrame, DataFrame]]:
    """For each depth: pairs of cells wholly within the radius, and those whose points must be measured."""
    cell_m = math.pi * EARTH_RADIUS_M
    depth = max(1, min(DEEPEST, int(math.log2(cell_m / max(radius_m, 0.01)))))
    pairs, found = _first_pairs(points, depth, radius_m), []
    while True:
        pairs = _compared(pairs, depth, radius_m)
        few = (F.col("a_n") * F.col("b_n") <= PAIRS_MEASURED) | F.lit(depth == DEEPEST)
        found.append((depth, pairs.where("inside"), pairs.where(~F.col("inside") & few)))
        crowded = pairs.where(~F.col("inside") & ~few)
        if crowded.isEmpty():
            return found
        depth += 1
        cells = materialize(_cells(points, depth), "point-cells")
        parents = crowded.select(*[F.col(c).alias(f"p{c}") for c in ("a_x", "a_y", "b_x", "b_y")])
        for side in "ab":
            child = _named(cells, side)
            above = [F.shiftright(f"{side}_{c}", 1) == F.col(f"p{side}_{c}") for c in "xy"]
            parents = parents.join(child, above)
        pairs = parents.drop("pa_x", "pa_y", "pb_x", "pb_y")


def _by_cell_pairs(points: DataFrame, radius_m: float) -> DataFrame:
    parts = []
    for depth, inside, measured in compared_cells(points, radius_m):
        placed = _at(points, depth)
        whole = inside.groupBy(F.col("a_x").alias("x"), F.col("a_y").alias("y")).agg(F.sum("b_weight").alias("within"))
        parts.append(placed.join(whole, ["x", "y"]).select("point", "within"))
        a, b = _named(placed.drop("weight"), "a"), _named(placed.drop("point"), "b")
        near = haversine_m("a_latitude", "a_longitude", "b_latitude", "b_longitude") <= radius_m
        met = measured.select("a_x", "a_y", "b_x", "b_y").join(a, ["a_x", "a_y"]).join(b, ["b_x", "b_y"]).where(near)
        parts.append(met.groupBy(F.col("a_point").alias("point")).agg(F.sum("b_weight").alias("within")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    within = every.groupBy("point").agg(F.sum("within").alias("within"))
    return points.join(within, "point").select("latitude", "longitude", "weight", "within")


def neighbours_of_points(points: DataFrame, radius_m: float) -> DataFrame:
    """``latitude``, ``longitude`` and ``weight`` of each point of :func:`distinct_points`, and ``within``: photos
    at most ``radius_m`` away, its own included."""
    return count_close_points(points, radius_m) if radius_m <= SHORT_M else _by_cell_pairs(points, radius_m)


def cell_crowding(photos: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """For each precision-6 geohash cell: photos, distinct points, and the neighbours of its photos within ``radius_m``.

    A photo's neighbours are all other located photos that near, in any cell,
    those at the same point included.  ``neighbour_pairs`` is their sum over the
    cell's photos, ``max_neighbours`` the most that any has.
    """
    radius_m = check_radius_m(radius_m)
    around = neighbours_of_points(distinct_points(photos), radius_m).withColumn("neighbours", F.col("within") - 1)
    return with_geohash(around, "spatial_index", 6).groupBy("spatial_index").agg(
        F.sum("weight").alias("photos"),
        F.count(F.lit(1)).alias("points"),
        F.sum(F.col("weight") * F.col("neighbours")).alias("neighbour_pairs"),
        F.max("neighbours").alias("max_neighbours"),
    )
