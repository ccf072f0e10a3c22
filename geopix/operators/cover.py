"""Geohash cells that can touch a circle, and the cell equi-join built on them.

A circle of radius r around (lat, lon) spans latitude lat +- d, where d is
r / R in degrees.  If that reaches a pole every longitude is possible;
otherwise longitude spans +- asin(sin(r/R) / cos(lat)), split in two at the
antimeridian.  The box is padded slightly so that rounding never drops a
point that the exact distance test would keep; the exact test always runs
afterwards, so padding only costs a few extra candidates.

The cells of a box at geohash precision q are a rectangle of integer cell
coordinates.  Each circle uses the finest precision whose rectangle holds
at most ``max_cells`` cells, so a 50 m search and a 5,000 km search both list
a bounded number of cells.

Joining many circles with many points is then an equi-join on
(precision, gx, gy): the circle side is exploded into its cells, the point
side carries its cell at each precision in use, and the exact distance filter
runs on the joined pairs.  A point has one cell per precision and a cover
lists each cell once, so no pair is produced twice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopix.functions.distance import EARTH_RADIUS_M, haversine_m
from geopix.session import materialize
from geopix.functions.geohash import (
    cell_string,
    geohash_cell_xy,
    lat_bits,
    lon_bits,
    quantise_value,
)

# Finest precision used to join points with circles; a level-9 cell is about
# 5 m x 5 m at the equator, so crowded spots are cut into many cells.
JOIN_PRECISION = 9

# Most cells a single circle is expanded into.
MAX_CELLS_PER_CIRCLE = 64

# Relative and absolute padding of search boxes, in degrees.
_PAD_REL = 1e-6
_PAD_DEG = 1e-6


@dataclass(frozen=True)
class Box:
    """Latitude band and one or two longitude ranges, in degrees."""

    south: float
    north: float
    lon_ranges: tuple[tuple[float, float], ...]

    @property
    def whole_world(self) -> bool:
        return self.south <= -90.0 and self.north >= 90.0 and self.lon_ranges == ((-180.0, 180.0),)


def circle_box(lat: float, lon: float, radius_m: float) -> Box:
    """Padded box around a circle; longitudes wrap at the antimeridian."""
    delta = radius_m / EARTH_RADIUS_M
    if delta >= math.pi:
        return Box(-90.0, 90.0, ((-180.0, 180.0),))
    ddeg = math.degrees(delta) * (1 + _PAD_REL) + _PAD_DEG
    south, north = lat - ddeg, lat + ddeg
    if south <= -90.0 or north >= 90.0:
        return Box(max(south, -90.0), min(north, 90.0), ((-180.0, 180.0),))
    ratio = math.sin(delta) / math.cos(math.radians(lat))
    dlon = 180.0 if ratio >= 1.0 else math.degrees(math.asin(ratio)) * (1 + _PAD_REL) + _PAD_DEG
    if dlon >= 180.0:
        return Box(south, north, ((-180.0, 180.0),))
    west, east = lon - dlon, lon + dlon
    if west < -180.0:
        ranges = ((west + 360.0, 180.0), (-180.0, east))
    elif east > 180.0:
        ranges = ((west, 180.0), (-180.0, east - 360.0))
    else:
        ranges = ((west, east),)
    return Box(south, north, ranges)


def box_cells(box: Box, precision: int) -> list[tuple[int, int]]:
    """Integer cells (gx, gy) at ``precision`` overlapping ``box``."""
    nlon, nlat = lon_bits(precision), lat_bits(precision)
    y0 = quantise_value(box.south, -90.0, 180.0, nlat)
    y1 = quantise_value(box.north, -90.0, 180.0, nlat)
    xs: list[int] = []
    for west, east in box.lon_ranges:
        x0 = quantise_value(west, -180.0, 360.0, nlon)
        x1 = quantise_value(east, -180.0, 360.0, nlon)
        xs.extend(range(x0, x1 + 1))
    return [(x, y) for x in sorted(set(xs)) for y in range(y0, y1 + 1)]


def box_cell_count(box: Box, precision: int) -> int:
    nlon, nlat = lon_bits(precision), lat_bits(precision)
    ny = (
        quantise_value(box.north, -90.0, 180.0, nlat)
        - quantise_value(box.south, -90.0, 180.0, nlat)
        + 1
    )
    nx = 0
    for west, east in box.lon_ranges:
        nx += quantise_value(east, -180.0, 360.0, nlon) - quantise_value(west, -180.0, 360.0, nlon) + 1
    return nx * ny


def cover_prefixes(box: Box, max_precision: int, max_cells: int = 256) -> tuple[int, list[str]]:
    """Geohash prefixes covering ``box``: the finest precision <= ``max_precision``
    whose cover has at most ``max_cells`` cells, and the cells as text."""
    for q in range(max_precision, 0, -1):
        if box_cell_count(box, q) <= max_cells or q == 1:
            return q, sorted(cell_string(x, y, q) for x, y in box_cells(box, q))
    raise AssertionError("unreachable")


def box_predicate(box: Box, lat="latitude", lon="longitude") -> Column | None:
    """Plain range predicate for a box, which Parquet can use to skip row groups."""
    if box.whole_world:
        return None
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    cond = la.between(box.south, box.north)
    if box.lon_ranges != ((-180.0, 180.0),):
        lon_cond = None
        for west, east in box.lon_ranges:
            c = lo.between(west, east)
            lon_cond = c if lon_cond is None else (lon_cond | c)
        cond = cond & lon_cond
    return cond


# --- the same cover as column expressions, for tables of circles ----------


def _circle_box_cols(lat: Column, lon: Column, radius_m: Column) -> dict[str, Column]:
    """South, north, west and east of the padded box; west/east may pass +-180."""
    delta = radius_m / F.lit(EARTH_RADIUS_M)
    ddeg = F.degrees(delta) * F.lit(1 + _PAD_REL) + F.lit(_PAD_DEG)
    south = lat - ddeg
    north = lat + ddeg
    polar = (south <= -90.0) | (north >= 90.0) | (delta >= F.lit(math.pi))
    ratio = F.sin(delta) / F.cos(F.radians(lat))
    dlon = F.when(polar | (ratio >= 1.0), F.lit(180.0)).otherwise(
        F.degrees(F.asin(ratio)) * F.lit(1 + _PAD_REL) + F.lit(_PAD_DEG)
    )
    return {
        "_south": F.when(south < -90.0, F.lit(-90.0)).otherwise(south),
        "_north": F.when(north > 90.0, F.lit(90.0)).otherwise(north),
        "_west": lon - dlon,
        "_east": lon + dlon,
    }


def _slot(v: Column, low: float, span: float, n: Column) -> Column:
    """floor((v - low) / span * n) without the cap, as a long (n may be a column)."""
    return F.floor((v - F.lit(low)) / F.lit(span) * n).cast("long")


def _spans(level_bits_lon: Column, level_bits_lat: Column) -> tuple[Column, Column, Column, Column, Column, Column]:
    """x0, x1 (unwrapped), y0, y1 and the cell counts nx, ny at the given bit depths."""
    nlon = F.pow(F.lit(2.0), level_bits_lon)
    nlat = F.pow(F.lit(2.0), level_bits_lat)
    x0 = _slot(F.col("_west"), -180.0, 360.0, nlon)
    x1 = _slot(F.col("_east"), -180.0, 360.0, nlon)
    y0 = _slot(F.col("_south"), -90.0, 180.0, nlat)
    y1 = _slot(F.col("_north"), -90.0, 180.0, nlat)
    y1 = F.when(y1 >= nlat.cast("long"), nlat.cast("long") - 1).otherwise(y1)
    whole = (x1 - x0 + 1) >= nlon.cast("long")
    x0 = F.when(whole, F.lit(0).cast("long")).otherwise(x0)
    x1 = F.when(whole, nlon.cast("long") - 1).otherwise(x1)
    return x0, x1, y0, y1, (x1 - x0 + 1), (y1 - y0 + 1)


def explode_circle_cells(
    circles: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    radius_m: str = "radius_m",
    max_precision: int = JOIN_PRECISION,
    max_cells: int = MAX_CELLS_PER_CIRCLE,
) -> DataFrame:
    """One row per (circle, covering cell) with columns ``_level``, ``_gx``, ``_gy``.

    Each circle picks the finest precision whose cover has at most
    ``max_cells`` cells (precision 1 has 32 cells in all, so it always fits).
    The work is split into small projections: box, precision, cell ranges,
    then the explode; longitudes past +-180 wrap with ``pmod``.
    """
    keep = circles.columns
    boxed = circles.select(*keep, *[c.alias(n) for n, c in _circle_box_cols(
        F.col(lat), F.col(lon), F.col(radius_m)).items()])
    level = F.lit(1)
    for q in range(2, max_precision + 1):
        *_, nx, ny = _spans(F.lit(lon_bits(q)), F.lit(lat_bits(q)))
        level = F.when(nx * ny <= F.lit(max_cells), F.lit(q)).otherwise(level)
    leveled = boxed.select(*keep, "_west", "_east", "_south", "_north", level.alias("_level"))
    bits_lon = F.expr("(5 * _level + 1) div 2")
    bits_lat = F.expr("(5 * _level) div 2")
    x0, x1, y0, y1, _, _ = _spans(bits_lon, bits_lat)
    ranged = leveled.select(
        *keep,
        "_level",
        x0.alias("_x0"),
        x1.alias("_x1"),
        y0.alias("_y0"),
        y1.alias("_y1"),
        F.pow(F.lit(2.0), bits_lon).cast("long").alias("_nlon"),
    )
    xs = ranged.select(*keep, "_level", "_y0", "_y1", "_nlon",
                       F.explode(F.sequence("_x0", "_x1")).alias("_xr"))
    return xs.select(
        *keep,
        "_level",
        F.pmod(F.col("_xr"), F.col("_nlon")).alias("_gx"),
        F.explode(F.sequence("_y0", "_y1")).alias("_gy"),
    )


def point_cells(
    points: DataFrame,
    levels: list[int],
    lat: str = "latitude",
    lon: str = "longitude",
    max_precision: int = JOIN_PRECISION,
) -> DataFrame:
    """Points with one row per precision in ``levels``: ``_level``, ``_gx``, ``_gy``.

    Points without a valid location are dropped.  The finest cell is computed
    once and coarser cells are bit shifts of it.
    """
    gx, gy = geohash_cell_xy(lat, lon, max_precision)
    base = points.where(gx.isNotNull()).withColumns({"_gx_max": gx, "_gy_max": gy})
    if len(levels) == 1:
        q = levels[0]
        return base.withColumns(
            {
                "_level": F.lit(q),
                "_gx": F.shiftright("_gx_max", lon_bits(max_precision) - lon_bits(q)),
                "_gy": F.shiftright("_gy_max", lat_bits(max_precision) - lat_bits(q)),
            }
        ).drop("_gx_max", "_gy_max")
    lv = base.withColumn("_level", F.explode(F.array(*[F.lit(q) for q in sorted(set(levels))])))
    gx_expr = gy_expr = None
    for q in sorted(set(levels)):
        sx = F.shiftright(F.col("_gx_max"), lon_bits(max_precision) - lon_bits(q))
        sy = F.shiftright(F.col("_gy_max"), lat_bits(max_precision) - lat_bits(q))
        is_q = F.col("_level") == F.lit(q)
        gx_expr = F.when(is_q, sx) if gx_expr is None else gx_expr.when(is_q, sx)
        gy_expr = F.when(is_q, sy) if gy_expr is None else gy_expr.when(is_q, sy)
    return lv.withColumns({"_gx": gx_expr, "_gy": gy_expr}    ).drop("_gx_max", "_gy_max")


def circle_point_pairs(
    circles: DataFrame,
    points: DataFrame,
    circle_cols: list[str],
    point_cols: list[str],
    circle_lat: str = "c_lat",
    circle_lon: str = "c_lon",
    radius_m: str = "radius_m",
    broadcast_max_rows: int = 2_000_000,
) -> DataFrame:
    """Pairs (circle, point) with distance <= the circle's radius, with ``distance_m``.

    ``circles`` holds ``circle_lat``, ``circle_lon``, ``radius_m`` and
    ``circle_cols``; ``points`` holds latitude, longitude and ``point_cols``.
    The exploded circle side is broadcast when its row count, checked here,
    is at most ``broadcast_max_rows``; otherwise both sides are shuffled on the
    cell and adaptive execution splits skewed cells.
    """
    # The circle side is written once: its lineage (often a search plan of its
    # own) runs a single time, and the broadcast decision below gets an exact
    # row count.
    cells = materialize(
        explode_circle_cells(
            circles.select(*circle_cols, circle_lat, circle_lon, radius_m),
            lat=circle_lat,
            lon=circle_lon,
            radius_m=radius_m,
        ),
        "circle_cells",
    )
    # One small job over the circle side: precisions in use and the row count
    # that decides whether the cover can be broadcast.
    per_level = cells.groupBy("_level").count().collect()
    levels = sorted(r[0] for r in per_level) or [JOIN_PRECISION]
    n_cells = sum(r[1] for r in per_level)
    pts = point_cells(points.select(*point_cols, "latitude", "longitude"), levels)
    side = F.broadcast(cells) if n_cells <= broadcast_max_rows else cells
    joined = pts.join(side, on=["_level", "_gx", "_gy"], how="inner")
    dist = haversine_m(F.col("latitude"), F.col("longitude"), F.col(circle_lat), F.col(circle_lon))
    return (
        joined.withColumn("distance_m", dist)
        .where(F.col("distance_m") <= F.col(radius_m))
        .drop("_level", "_gx", "_gy")
    )


def with_cell_distance_bounds(df: DataFrame) -> DataFrame:
    """Add ``_near`` and ``_far``: smallest and largest distance from (c_lat, c_lon) to the cell.

    The largest is at a corner.  The smallest is on the centre's own meridian
    when the cell spans it, else on one of the cell's two edge meridians: there
    the closest point lies at latitude atan2(sin lat, cos lat * cos dlon), or at
    the end of the edge nearest to it.  Each step is its own projection so that
    no expression is copied into the next one.
    """
    nlon = F.pow(F.lit(2.0), F.expr("(5 * _level + 1) div 2"))
    nlat = F.pow(F.lit(2.0), F.expr("(5 * _level) div 2"))
    edges = df.withColumns({"_cw_deg": F.lit(360.0) / nlon, "_ch_deg": F.lit(180.0) / nlat})
    edges = edges.withColumns({
        "_south": F.lit(-90.0) + F.col("_gy") * F.col("_ch_deg"),
        "_west": F.lit(-180.0) + F.col("_gx") * F.col("_cw_deg"),
    }).withColumns({
        "_north": F.col("_south") + F.col("_ch_deg"),
        "_east": F.col("_west") + F.col("_cw_deg"),
    })
    lat, lon = F.col("c_lat"), F.col("c_lon")
    west, east = F.col("_west"), F.col("_east")

    def on_edge(edge: Column) -> Column:
        closest = F.degrees(
            F.atan2(F.sin(F.radians(lat)), F.cos(F.radians(lat)) * F.cos(F.radians(edge - lon)))
        )
        return F.least(F.greatest(closest, F.col("_south")), F.col("_north"))

    nearest = edges.withColumns({"_west_lat": on_edge(west), "_east_lat": on_edge(east)})
    corners = {
        f"_d{i}": haversine_m(lat, lon, F.col(la), F.col(lo))
        for i, (la, lo) in enumerate(
            [("_south", "_west"), ("_south", "_east"), ("_north", "_west"), ("_north", "_east")]
        )
    }
    own_lat = F.least(F.greatest(lat, F.col("_south")), F.col("_north"))
    near = {
        "_dw": haversine_m(lat, lon, F.col("_west_lat"), west),
        "_de": haversine_m(lat, lon, F.col("_east_lat"), east),
        "_dm": F.when((lon >= west) & (lon <= east), haversine_m(lat, lon, own_lat, lon)),
    }
    dist = nearest.withColumns({**corners, **near})
    out = dist.withColumns({
        "_far": F.greatest(*[F.col(c) for c in corners]),
        "_near": F.least(*[F.col(c) for c in (*near, *corners)]),
    })
    helpers = ["_cw_deg", "_ch_deg", "_south", "_west", "_north", "_east", "_west_lat", "_east_lat", *near, *corners]
    return out.drop(*helpers)
