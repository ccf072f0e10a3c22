"""Searches around one centre, with their default parameters.

The default centre is the place with the smallest ``place_id``; the default
radius is 10 km (0.00005 "km" for the planar search, i.e. 0.05 degrees,
because a planar radius of 0.403 km or more already matches everything).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopix.operators import search
from geopix.plans.common import (
    FIRST_PLACE_LAT_SQL,
    FIRST_PLACE_LON_SQL,
    first_place,
    geohash_sql,
    haversine_sql,
    planar_sql,
    tag_list_sql,
)
from geopix.session import new_output_dir
from geopix.sources.sinks import scan_table, write_partitioned
from geopix.sources.tables import read_table

DEFAULT_RADIUS_KM = 10.0
DEFAULT_PLANAR_RADIUS_KM = 0.00005
DEFAULT_LIMIT = 100
DEFAULT_K = 10
DEFAULT_TAGS = ("sunset",)
DEFAULT_FILTER_TAGS = ("sunset", "night")
DEFAULT_BOX_HALF_DEG = 0.1
DEFAULT_CELL_PRECISION = 4


def _photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geo_photos")


def radius_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every photo within 10 km of the first place, nearest first: the flagship search."""
    lat, lon = first_place(spark, tables_dir)
    return search.radius_search(_photos(spark, tables_dir), lat, lon, DEFAULT_RADIUS_KM)


def radius_search_planar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radius search with planar degrees compared against radius_km * 1000."""
    lat, lon = first_place(spark, tables_dir)
    return search.radius_search(
        _photos(spark, tables_dir), lat, lon, DEFAULT_PLANAR_RADIUS_KM, metric="planar"
    )


def radius_search_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest 100 photos within 10 km of the first place."""
    lat, lon = first_place(spark, tables_dir)
    return search.radius_search(
        _photos(spark, tables_dir), lat, lon, DEFAULT_RADIUS_KM, limit=DEFAULT_LIMIT
    )


def result_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits within 10 km of the first place, and the count a 100-result response carries."""
    lat, lon = first_place(spark, tables_dir)
    return search.result_count(_photos(spark, tables_dir), lat, lon, DEFAULT_RADIUS_KM, DEFAULT_LIMIT)


def knn_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 photos nearest to the first place by great-circle distance."""
    lat, lon = first_place(spark, tables_dir)
    return search.knn_search(_photos(spark, tables_dir), lat, lon, DEFAULT_K)


def knn_search_planar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 photos nearest by planar degrees; rows without a location sort first."""
    lat, lon = first_place(spark, tables_dir)
    return search.knn_search(_photos(spark, tables_dir), lat, lon, DEFAULT_K, metric="planar")


def radius_search_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the photos by geohash cell, then search reading only cells the circle touches."""
    lat, lon = first_place(spark, tables_dir)
    path = new_output_dir(spark, "stored_photos")
    write_partitioned(_photos(spark, tables_dir), path)
    table = scan_table(spark, path)
    return search.radius_search_pruned(table, lat, lon, DEFAULT_RADIUS_KM)


def knn_search_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the photos by geohash cell, then find the nearest ten reading only cells that can hold them."""
    lat, lon = first_place(spark, tables_dir)
    path = new_output_dir(spark, "stored_photos")
    precision = write_partitioned(_photos(spark, tables_dir), path)
    return search.knn_search_pruned(scan_table(spark, path, precision), lat, lon)


def radius_tag_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos tagged 'sunset' within 10 km of the first place."""
    lat, lon = first_place(spark, tables_dir)
    return search.radius_tag_search(
        _photos(spark, tables_dir), lat, lon, DEFAULT_RADIUS_KM, DEFAULT_TAGS, "any"
    )


def distance_haversine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle metres from the first place to every photo."""
    lat, lon = first_place(spark, tables_dir)
    df = search.with_distance(_photos(spark, tables_dir), lat, lon, "haversine")
    return df.select("image_id", "distance_m")


def distance_planar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar degrees from the first place to every photo."""
    lat, lon = first_place(spark, tables_dir)
    df = search.with_distance(_photos(spark, tables_dir), lat, lon, "planar", name="distance_deg")
    return df.select("image_id", "distance_deg")


def filter_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos within 0.1 degrees each way of the first place."""
    lat, lon = first_place(spark, tables_dir)
    h = DEFAULT_BOX_HALF_DEG
    west, east = lon - h, lon + h
    if west < -180.0:
        west += 360.0
    if east > 180.0:
        east -= 360.0
    return search.filter_bbox(
        _photos(spark, tables_dir), max(lat - h, -90.0), west, min(lat + h, 90.0), east
    )


def filter_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos tagged 'sunset' or 'night'."""
    return search.filter_tags(_photos(spark, tables_dir), DEFAULT_FILTER_TAGS, "any")


def filter_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos in the precision-4 geohash cell of the first place."""
    from geopix.functions.geohash import cell_string, lat_bits, lon_bits, quantise_value

    lat, lon = first_place(spark, tables_dir)
    q = DEFAULT_CELL_PRECISION
    gx = quantise_value(lon, -180.0, 360.0, lon_bits(q))
    gy = quantise_value(lat, -90.0, 180.0, lat_bits(q))
    return search.filter_cell(_photos(spark, tables_dir), cell_string(gx, gy, q))


# --- the same results in SQL ----------------------------------------------------

_CENTRE = f"(SELECT {FIRST_PLACE_LAT_SQL} AS lat0, {FIRST_PLACE_LON_SQL} AS lon0)"
_HAV = haversine_sql("g.latitude", "g.longitude", "c.lat0", "c.lon0")
_PLANAR = planar_sql("g.latitude", "g.longitude", "c.lat0", "c.lon0")
_HIT_COLS = "g.image_id, g.title, g.latitude, g.longitude, g.tags"
_LOCATED = "g.latitude IS NOT NULL AND g.longitude IS NOT NULL"


def _ranked_sql(distance: str, radius_m: str, limit: int | None = None, extra: str = "") -> str:
    limit_sql = f"WHERE rank <= {limit}" if limit is not None else ""
    return f"""
WITH c AS {_CENTRE},
hits AS (
  SELECT {_HIT_COLS}, {distance} AS distance_m
  FROM geo_photos g CROSS JOIN c
  WHERE {_LOCATED} AND {distance} <= {radius_m} {extra}
),
ranked AS (
  SELECT *, distance_m / 1000.0 AS distance_km,
         row_number() OVER (ORDER BY distance_m, image_id) AS rank
  FROM hits
)
SELECT image_id, title, latitude, longitude, tags, distance_m, distance_km, rank
FROM ranked {limit_sql}
"""


RADIUS_SEARCH_SQL = _ranked_sql(_HAV, "10 * 1000.0")
RADIUS_SEARCH_PRUNED_SQL = RADIUS_SEARCH_SQL
RADIUS_SEARCH_PLANAR_SQL = _ranked_sql(_PLANAR, "0.00005 * 1000.0")
RADIUS_SEARCH_LIMIT_SQL = _ranked_sql(_HAV, "10 * 1000.0", limit=100)
RADIUS_TAG_SEARCH_SQL = _ranked_sql(
    _HAV, "10 * 1000.0", extra=f"AND list_contains({tag_list_sql('g.tags')}, 'sunset')"
)

RESULT_COUNT_SQL = f"""
WITH c AS {_CENTRE}
SELECT count(*) AS hits, least(count(*), 100) AS count
FROM geo_photos g CROSS JOIN c
WHERE {_LOCATED} AND {_HAV} <= 10 * 1000.0
"""

KNN_SEARCH_SQL = f"""
WITH c AS {_CENTRE},
ranked AS (
  SELECT {_HIT_COLS}, {_HAV} AS distance_m,
         row_number() OVER (ORDER BY {_HAV}, g.image_id) AS rank
  FROM geo_photos g CROSS JOIN c
  WHERE {_LOCATED}
)
SELECT image_id, title, latitude, longitude, tags, distance_m, distance_m / 1000.0 AS distance_km, rank
FROM ranked WHERE rank <= 10
"""

KNN_SEARCH_PRUNED_SQL = KNN_SEARCH_SQL

KNN_SEARCH_PLANAR_SQL = f"""
WITH c AS {_CENTRE},
ranked AS (
  SELECT {_HIT_COLS}, {_PLANAR} AS distance_m,
         row_number() OVER (ORDER BY {_PLANAR} ASC NULLS FIRST, g.image_id) AS rank
  FROM geo_photos g CROSS JOIN c
)
SELECT image_id, title, latitude, longitude, tags, distance_m,
       coalesce(distance_m / 1000.0, 0.0) AS distance_km, rank
FROM ranked WHERE rank <= 10
"""

DISTANCE_HAVERSINE_SQL = f"""
WITH c AS {_CENTRE}
SELECT g.image_id, {_HAV} AS distance_m FROM geo_photos g CROSS JOIN c
"""

DISTANCE_PLANAR_SQL = f"""
WITH c AS {_CENTRE}
SELECT g.image_id, {_PLANAR} AS distance_deg FROM geo_photos g CROSS JOIN c
"""

_PHOTO_COLS = "g.image_id, g.owner_id, g.title, g.latitude, g.longitude, g.tags, g.date_taken"

FILTER_BBOX_SQL = f"""
WITH c AS {_CENTRE},
b AS (
  SELECT greatest(lat0 - 0.1, -90.0) AS south, least(lat0 + 0.1, 90.0) AS north,
         CASE WHEN lon0 - 0.1 < -180 THEN lon0 - 0.1 + 360 ELSE lon0 - 0.1 END AS west,
         CASE WHEN lon0 + 0.1 > 180 THEN lon0 + 0.1 - 360 ELSE lon0 + 0.1 END AS east
  FROM c
)
SELECT {_PHOTO_COLS} FROM geo_photos g CROSS JOIN b
WHERE g.latitude BETWEEN b.south AND b.north
  AND CASE WHEN b.west <= b.east THEN g.longitude BETWEEN b.west AND b.east
           ELSE g.longitude >= b.west OR g.longitude <= b.east END
"""

FILTER_TAGS_SQL = f"""
SELECT {_PHOTO_COLS} FROM geo_photos g
WHERE len(list_intersect({tag_list_sql('g.tags')}, ['sunset', 'night'])) > 0
"""

FILTER_CELL_SQL = f"""
WITH c AS {_CENTRE},
p AS (SELECT {geohash_sql('lat0', 'lon0', 4)} AS prefix FROM c)
SELECT {_PHOTO_COLS} FROM geo_photos g CROSS JOIN p
WHERE {geohash_sql('g.latitude', 'g.longitude', 4)} = p.prefix
"""

