"""Searches around one centre, and row filters on the photo table.

Two distance metrics exist.  ``haversine`` is the great-circle distance in
metres.  ``planar`` is the straight-line distance in raw degrees, reported in
the ``distance_m`` column unchanged; it reproduces searches written against a
planar geometry library on longitude/latitude data, where a "radius" of
0.403 km or more already covers the whole Earth.

Every search is a lazy DataFrame: a pushed-down box predicate (haversine only),
the exact distance test, the hit columns and a rank.  Limited searches use a
top-k plan; unlimited ones use the distributed ranking of
:mod:`geopix.operators.ranking`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopix.functions.distance import MAX_DISTANCE_M, haversine_m, planar_deg
from geopix.functions.geohash import check_geohash_prefix, geohash
from geopix.functions.text import normalise_tags, tag_array
from geopix.operators.cover import box_predicate, circle_box
from geopix.operators.ranking import TOP_K_WINDOW_LIMIT, rank_rows, top_k_per_group
from geopix.operators.sizing import has_at_most

HIT_COLUMNS = ["image_id", "title", "latitude", "longitude", "tags"]
RESULT_COLUMNS = HIT_COLUMNS + ["distance_m", "distance_km", "rank"]
METRICS = ("haversine", "planar")


# --- argument checks ---------------------------------------------------------


def check_centre(lat: float, lon: float) -> tuple[float, float]:
    """Reject missing, non-finite or out-of-range centres."""
    try:
        la, lo = float(lat), float(lon)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"centre must be numeric, got ({lat!r}, {lon!r})") from exc
    if not (math.isfinite(la) and math.isfinite(lo)):
        raise ValueError(f"centre must be finite, got ({lat!r}, {lon!r})")
    if not (-90.0 <= la <= 90.0 and -180.0 <= lo <= 180.0):
        raise ValueError(f"centre out of range: ({la}, {lo})")
    return la, lo


def check_radius(radius_km: float) -> float:
    try:
        r = float(radius_km)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"radius must be numeric, got {radius_km!r}") from exc
    if math.isnan(r) or r < 0:
        raise ValueError(f"radius must be a non-negative number, got {radius_km!r}")
    return r


def check_count(n, name: str) -> int:
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"{name} must be an int, got {n!r}")
    if n < 0:
        raise ValueError(f"{name} must not be negative, got {n}")
    return n


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    return metric


# --- distances ---------------------------------------------------------------


def distance_expr(lat: float, lon: float, metric: str = "haversine") -> Column:
    """Distance from every row's point to (lat, lon): metres or raw degrees."""
    check_metric(metric)
    if metric == "haversine":
        return haversine_m(F.col("latitude"), F.col("longitude"), lat, lon)
    return planar_deg(F.col("latitude"), F.col("longitude"), lat, lon)


def with_distance(photos: DataFrame, lat: float, lon: float, metric: str = "haversine",
                  name: str = "distance_m") -> DataFrame:
    """Add the distance to a centre; null when the row has no location."""
    lat, lon = check_centre(lat, lon)
    return photos.withColumn(name, distance_expr(lat, lon, metric))


def _located(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def radius_hits(photos: DataFrame, lat: float, lon: float, radius_km: float,
                metric: str = "haversine") -> DataFrame:
    """Unordered hits: located rows with distance <= radius_km * 1000, plus ``distance_m``."""
    lat, lon = check_centre(lat, lon)
    radius_m = check_radius(radius_km) * 1000.0
    check_metric(metric)
    df = _located(photos)
    if metric == "haversine" and radius_m < MAX_DISTANCE_M:
        pred = box_predicate(circle_box(lat, lon, radius_m))
        if pred is not None:
            df = df.where(pred)
    elif metric == "planar":
        # The planar circle lies inside a plain box, which Parquet can use.
        df = df.where(
            F.col("latitude").between(lat - radius_m, lat + radius_m)
            & F.col("longitude").between(lon - radius_m, lon + radius_m)
        )
    d = distance_expr(lat, lon, metric)
    return df.select(*HIT_COLUMNS, d.alias("distance_m")).where(F.col("distance_m") <= F.lit(radius_m))


def _finish(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        *HIT_COLUMNS,
        "distance_m",
        F.coalesce(F.col("distance_m") / 1000.0, F.lit(0.0)).alias("distance_km"),
        F.col("rank").cast("long"),
    )


def rank_hits(hits: DataFrame, limit: int | None = None,
              order: list | None = None) -> DataFrame:
    """Rank hits by distance then image_id, keeping ranks <= ``limit`` (all when None)."""
    order = order or [F.col("distance_m").asc(), F.col("image_id").asc_nulls_first()]
    if limit is not None and limit <= TOP_K_WINDOW_LIMIT:
        return top_k_per_group(hits, order, limit)
    ranked = rank_rows(hits, order, write_first=False)  # hits come straight from a scan
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(limit))
    return ranked


def radius_search(photos: DataFrame, lat: float, lon: float, radius_km: float = 10.0,
                  limit: int | None = None, metric: str = "haversine") -> DataFrame:
    """Photos within ``radius_km`` of (lat, lon), nearest first, with a 1-based rank.

    ``limit`` keeps the nearest ``limit`` hits (0 gives none; negative is an error).
    """
    if limit is not None:
        check_count(limit, "limit")
    hits = radius_hits(photos, lat, lon, radius_km, metric)
    return _finish(rank_hits(hits, limit))


def result_count(photos: DataFrame, lat: float, lon: float, radius_km: float = 10.0,
                 limit: int = 100) -> DataFrame:
    """One row: all hits in the radius and the number a response limited to ``limit`` carries."""
    check_count(limit, "limit")
    hits = radius_hits(photos, lat, lon, radius_km, "haversine")
    return hits.agg(F.count(F.lit(1)).alias("hits")).select(
        "hits", F.least(F.col("hits"), F.lit(limit).cast("long")).alias("count")
    )


def knn_search(photos: DataFrame, lat: float, lon: float, k: int = 10,
               metric: str = "haversine") -> DataFrame:
    """The ``k`` rows nearest to (lat, lon), no distance cap.

    With ``haversine`` rows without a location are not candidates.  With
    ``planar`` every row is a candidate and rows without a location sort
    first with a null distance and ``distance_km`` 0.0.
    """
    lat, lon = check_centre(lat, lon)
    check_count(k, "k")
    check_metric(metric)
    d = distance_expr(lat, lon, metric)
    if metric == "haversine":
        cand = _located(photos).select(*HIT_COLUMNS, d.alias("distance_m"))
        order = [F.col("distance_m").asc(), F.col("image_id").asc_nulls_first()]
    else:
        cand = photos.select(*HIT_COLUMNS, d.alias("distance_m"))
        order = [F.col("distance_m").asc_nulls_first(), F.col("image_id").asc_nulls_first()]
    return _finish(rank_hits(cand, k, order))


def radius_search_pruned(table: DataFrame, lat: float, lon: float, radius_km: float = 10.0,
                         limit: int | None = None, cell_col: str = "cell",
                         max_cells: int = 256) -> DataFrame:
    """Radius search over a table stored by geohash cell, reading only cells the circle touches.

    ``table`` is a table written by :func:`geopix.sources.sinks.write_partitioned`
    (partition column ``cell_col`` holding a geohash prefix).  The cell
    predicate becomes a partition filter, the box predicate a Parquet filter,
    and the exact distance test keeps the result equal to a full scan.
    """
    lat, lon = check_centre(lat, lon)
    radius_m = check_radius(radius_km) * 1000.0
    if limit is not None:
        check_count(limit, "limit")
    pruned = _cells_in_reach(table, lat, lon, radius_m, cell_col, max_cells)
    hits = radius_hits(pruned, lat, lon, radius_km, "haversine")
    return _finish(rank_hits(hits, limit))


# First radius of a nearest search over a stored table, and its growth per step.
FIRST_NEAREST_KM = 1.0
NEAREST_GROWTH = 8.0


def knn_search_pruned(table: DataFrame, lat: float, lon: float, k: int = 10, cell_col: str = "cell") -> DataFrame:
    """The ``k`` located rows nearest to (lat, lon), reading only cells that can hold them.

    The circle around the centre grows until it holds ``k`` rows or covers
    the Earth, seven steps at most, each a count over the cells it touches
    that stops at ``k`` rows.  Equal to :func:`knn_search` over the whole table.
    """
    lat, lon = check_centre(lat, lon)
    check_count(k, "k")
    whole_earth_km = MAX_DISTANCE_M * 1.01 / 1000.0
    radius_km = FIRST_NEAREST_KM
    while k > 0 and radius_km < whole_earth_km:
        hits = radius_hits(_cells_in_reach(table, lat, lon, radius_km * 1000.0, cell_col), lat, lon, radius_km)
        if not has_at_most(hits, k - 1):
            break
        radius_km = min(radius_km * NEAREST_GROWTH, whole_earth_km)
    return radius_search_pruned(table, lat, lon, radius_km, k, cell_col)


def _cells_in_reach(table: DataFrame, lat: float, lon: float, radius_m: float, cell_col: str,
                    max_cells: int = 256) -> DataFrame:
    """``table`` with a partition filter for the cells that the circle touches."""
    from geopix.operators.cover import cover_prefixes

    box = circle_box(lat, lon, radius_m)
    if box.whole_world:
        return table
    depth = _partition_depth(table, cell_col)
    q, prefixes = cover_prefixes(box, depth, max_cells)
    cell = F.col(cell_col) if q == depth else F.substring(F.col(cell_col), 1, q)
    return table.where(cell.isin(prefixes))


def _partition_depth(table: DataFrame, cell_col: str) -> int:
    """Length of the geohash prefix in the partition column, read from table metadata."""
    depth = table.sparkSession.conf.get("geopix.table.partition_precision", None)
    meta = table.schema[cell_col].metadata if cell_col in table.columns else {}
    if "geohash_precision" in meta:
        return int(meta["geohash_precision"])
    if depth:
        return int(depth)
    raise ValueError(
        f"column {cell_col!r} carries no geohash precision; open the table with "
        "geopix.sources.sinks.scan_table"
    )


def radius_tag_search(photos: DataFrame, lat: float, lon: float, radius_km: float = 10.0,
                      tags=("sunset",), match: str = "any") -> DataFrame:
    """Radius search restricted to rows carrying any (or all) of ``tags``."""
    hits = radius_hits(filter_tags(photos, tags, match), lat, lon, radius_km, "haversine")
    return _finish(rank_hits(hits))


# --- filters -----------------------------------------------------------------


def filter_bbox(photos: DataFrame, south: float, west: float, north: float,
                east: float) -> DataFrame:
    """Rows inside a box, edges included; ``west > east`` crosses the antimeridian."""
    for v in (south, west, north, east):
        if v is None or not math.isfinite(float(v)):
            raise ValueError("box edges must be finite numbers")
    if south > north:
        raise ValueError(f"south {south} is north of north {north}")
    lat_ok = F.col("latitude").between(float(south), float(north))
    if west <= east:
        lon_ok = F.col("longitude").between(float(west), float(east))
    else:
        lon_ok = (F.col("longitude") >= float(west)) | (F.col("longitude") <= float(east))
    return photos.where(lat_ok & lon_ok)


def tag_match(tags_col: Column, tags, match: str = "any") -> Column:
    """True when the row's tags hold any (or all) of ``tags``; never true for null tags."""
    if match not in ("any", "all"):
        raise ValueError(f"match must be 'any' or 'all', got {match!r}")
    wanted = normalise_tags(tags)
    have = tag_array(tags_col)
    want = F.array(*[F.lit(t) for t in wanted])
    if match == "any":
        return F.arrays_overlap(have, want) & (F.size(have) > 0)
    return F.size(F.array_except(want, have)) == 0


def filter_tags(photos: DataFrame, tags=("sunset", "night"), match: str = "any") -> DataFrame:
    """Rows whose comma-joined tags contain any (or all) of ``tags``, whole tags, any case."""
    return photos.where(tag_match(F.col("tags"), tags, match))


def filter_cell(photos: DataFrame, prefix: str) -> DataFrame:
    """Located rows whose geohash starts with ``prefix`` (lower-cased first)."""
    p = check_geohash_prefix(prefix)
    from geopix.operators.cover import Box, box_predicate as _box_pred
    from geopix.functions.geohash import cell_bounds

    # The prefix's cell is a box; a box predicate reaches Parquet before the exact test.
    s, w, n, e = _prefix_bounds(p, cell_bounds)
    pred = _box_pred(Box(s, n, ((w, e),)))
    df = photos.where(pred) if pred is not None else photos
    return df.where(geohash("latitude", "longitude", len(p)) == F.lit(p))


def _prefix_bounds(prefix: str, cell_bounds) -> tuple[float, float, float, float]:
    from geopix.functions.geohash import GEOHASH_ALPHABET, lat_bits, lon_bits

    bits = []
    for ch in prefix:
        v = GEOHASH_ALPHABET.index(ch)
        bits.extend((v >> (4 - i)) & 1 for i in range(5))
    gx = gy = 0
    for i, b in enumerate(bits):
        if i % 2 == 0:
            gx = (gx << 1) | b
        else:
            gy = (gy << 1) | b
    q = len(prefix)
    assert lon_bits(q) + lat_bits(q) == len(bits)
    s, w, n, e = cell_bounds(gx, gy, q)
    pad = 1e-9
    return s - pad, w - pad, n + pad, e + pad
