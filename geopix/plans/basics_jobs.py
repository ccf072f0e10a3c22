"""Building blocks of the search service as jobs: loading, projecting, filtering, formatting.

These are the individual steps that the searches and the ingest chain are
made of, each runnable over the whole tables on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopix.operators import search, stats
from geopix.operators.cover import circle_box
from geopix.plans.common import (
    FIRST_PLACE_LAT_SQL,
    FIRST_PLACE_LON_SQL,
    checked_uploads_sql,
    first_place,
    geohash_sql,
    haversine_sql,
    planar_sql,
)
from geopix.plans.derived_jobs import generate_photos, generated_photos_sql
from geopix.session import new_output_dir
from geopix.sources.sinks import DEFAULT_PARTITION_PRECISION, stored_schema, write_partitioned
from geopix.sources.sinks import scan_table as open_stored
from geopix.sources.tables import PHOTO_COLUMNS, read_table
from geopix.sources.uploads import enforce_schema

# Name of the view the SQL search runs against.
PHOTO_VIEW = "geo_images"

RADIUS_SQL_TEXT = """
SELECT image_id, title, latitude, longitude, tags, distance_m
FROM (
  SELECT image_id, title, latitude, longitude, tags,
         2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin(radians(latitude - :lat) / 2), 2)
           + cos(radians(:lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - :lon) / 2), 2)))) AS distance_m
  FROM geo_images
  WHERE latitude BETWEEN :south AND :north
    AND (longitude BETWEEN :west AND :east OR longitude BETWEEN :other_west AND :other_east)
)
WHERE distance_m <= :radius_m
"""


def load_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw upload records turned into typed photo rows: valid records, stored types."""
    checked = enforce_schema(read_table(spark, tables_dir, "photo_uploads"))
    return checked.where(F.col("reject_reason").isNull()).select(*PHOTO_COLUMNS)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """geo_photos stored by geohash cell, opened again with the declared schema."""
    path = new_output_dir(spark, "stored_photos")
    write_partitioned(read_table(spark, tables_dir, "geo_photos"), path)
    return open_stored(spark, path)


def sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The photo table as the view ``geo_images``, searched with parameterised SQL."""
    read_table(spark, tables_dir, "geo_photos").createOrReplaceTempView(PHOTO_VIEW)
    lat, lon = first_place(spark, tables_dir)
    box = circle_box(lat, lon, 10_000.0)  # Parquet skips what lies outside
    (west, east), (other_west, other_east) = box.lon_ranges[0], box.lon_ranges[-1]
    return spark.sql(RADIUS_SQL_TEXT, args={
        "lat": lat, "lon": lon, "radius_m": 10_000.0, "south": box.south, "north": box.north,
        "west": west, "east": east, "other_west": other_west, "other_east": other_east,
    })


def ingest_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw records, add the point and the geohash, write by cell and read back."""
    records = stats.add_point(load_records(spark, tables_dir))
    path = new_output_dir(spark, "ingested_pipeline")
    precision = write_partitioned(records, path)
    stored = open_stored(spark, path, precision, stored_schema([records.schema["geometry"]]))
    return stored.select(*PHOTO_COLUMNS, "spatial_index", "geometry")


def project_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every photo as a hit row: five columns plus the great-circle distance to the first place."""
    lat, lon = first_place(spark, tables_dir)
    df = search.with_distance(read_table(spark, tables_dir, "geo_photos"), lat, lon)
    return df.select(*search.HIT_COLUMNS, "distance_m")


def filter_within_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos within 10 km of the first place, unordered, with their distance."""
    lat, lon = first_place(spark, tables_dir)
    return search.radius_hits(read_table(spark, tables_dir, "geo_photos"), lat, lon, 10.0)


def distance_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar distance of every photo in the service's units, and the same over 1000 (0.0 when missing)."""
    lat, lon = first_place(spark, tables_dir)
    df = search.with_distance(read_table(spark, tables_dir, "geo_photos"), lat, lon, "planar")
    return df.select(
        "image_id", "distance_m", F.coalesce(F.col("distance_m") / 1000.0, F.lit(0.0)).alias("distance_km")
    )


def format_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded ids, titles and joined tags of as many generated sample rows as there are photos."""
    n = read_table(spark, tables_dir, "geo_photos").count()
    return generate_photos(spark, tables_dir, n).select("image_id", "title", "tags")


# --- the same results in SQL ----------------------------------------------------

_CENTRE = f"(SELECT {FIRST_PLACE_LAT_SQL} AS lat0, {FIRST_PLACE_LON_SQL} AS lon0)"
_HAV = haversine_sql("g.latitude", "g.longitude", "c.lat0", "c.lon0")
_PLANAR = planar_sql("g.latitude", "g.longitude", "c.lat0", "c.lon0")
_PHOTO = "image_id, owner_id, title, latitude, longitude, tags, date_taken"

LOAD_RECORDS_SQL = f"""
SELECT image_id, owner_id, title, _lat AS latitude, _lon AS longitude, tags, date_taken
FROM ({checked_uploads_sql('photo_uploads')}) WHERE reject_reason IS NULL
"""

SCAN_TABLE_SQL = f"""
SELECT {_PHOTO}, {geohash_sql('latitude', 'longitude', 6)} AS spatial_index,
       substr({geohash_sql('latitude', 'longitude', 6)}, 1, {DEFAULT_PARTITION_PRECISION}) AS cell
FROM geo_photos
"""

SQL_VIEW_SQL = f"""
WITH c AS {_CENTRE}
SELECT g.image_id, g.title, g.latitude, g.longitude, g.tags, {_HAV} AS distance_m
FROM geo_photos g CROSS JOIN c
WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL AND {_HAV} <= 10000.0
"""

INGEST_PIPELINE_SQL = f"""
SELECT image_id, owner_id, title, latitude, longitude, tags, date_taken,
       {geohash_sql('latitude', 'longitude', 6)} AS spatial_index,
       {{'x': longitude, 'y': latitude}} AS geometry
FROM ({LOAD_RECORDS_SQL})
"""

PROJECT_HITS_SQL = f"""
WITH c AS {_CENTRE}
SELECT g.image_id, g.title, g.latitude, g.longitude, g.tags, {_HAV} AS distance_m
FROM geo_photos g CROSS JOIN c
"""

FILTER_WITHIN_DISTANCE_SQL = SQL_VIEW_SQL

DISTANCE_KM_SQL = f"""
WITH c AS {_CENTRE}
SELECT g.image_id, {_PLANAR} AS distance_m, coalesce({_PLANAR} / 1000.0, 0.0) AS distance_km
FROM geo_photos g CROSS JOIN c
"""

FORMAT_FIELDS_SQL = f"""
SELECT image_id, title, tags FROM ({generated_photos_sql('(SELECT count(*) FROM geo_photos)')})
"""
