"""Upload validation and ingest jobs over the raw upload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopix.plans.common import checked_uploads_sql, geohash_sql, wkt_xy_sql
from geopix.session import new_output_dir
from geopix.sources import uploads
from geopix.sources.sinks import (
    export_csv as write_csv,
    export_geojson as write_geojson,
    read_csv_export,
    read_geojson_export,
    scan_table,
    stored_schema,
    write_and_read_back,
    write_partitioned,
)
from geopix.sources.tables import PHOTO_COLUMNS, read_table


def _raw(spark: SparkSession, tables_dir: str, name: str = "photo_uploads") -> DataFrame:
    return read_table(spark, tables_dir, name)


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.enforce_schema(_raw(spark, tables_dir))


def parse_wkt_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.parse_wkt_points(_raw(spark, tables_dir))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.quarantine_report(_raw(spark, tables_dir))


def verify_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.verify_ingest_counts(_raw(spark, tables_dir))


def evolve_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.evolve_schema(_raw(spark, tables_dir), _raw(spark, tables_dir, "photo_uploads_v2"))


def late_upload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.late_upload_report(_raw(spark, tables_dir))


def ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all uploads, quarantine rejects, overwrite a fresh stored table, read it back."""
    table = new_output_dir(spark, "ingested_photos")
    quarantine = new_output_dir(spark, "quarantine")
    return uploads.ingest_uploads(spark, _raw(spark, tables_dir), table, quarantine)


def ingest_mixed_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both upload formats into one table that gains the newer format's columns."""
    table = new_output_dir(spark, "ingested_mixed")
    quarantine = new_output_dir(spark, "quarantine_mixed")
    return uploads.ingest_mixed_formats(
        spark,
        _raw(spark, tables_dir),
        _raw(spark, tables_dir, "photo_uploads_v2"),
        table,
        quarantine,
    )


def _stored_copy(spark: SparkSession, tables_dir: str) -> str:
    """Write geo_photos as a stored table (with empty upload columns) under a fresh folder."""
    path = new_output_dir(spark, "stored_photos")
    photos = read_table(spark, tables_dir, "geo_photos").select(
        *PHOTO_COLUMNS,
        F.lit(None).cast("long").alias("upload_id"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    write_partitioned(photos, path)
    return path


def append_upload_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the valid records of the first delivery batch to a stored copy of geo_photos."""
    raw = _raw(spark, tables_dir)
    first_batch = raw.agg(F.min("batch_id")).first()[0]
    path = _stored_copy(spark, tables_dir)
    result = uploads.append_upload_batch(spark, path, raw, first_batch)
    return result.select(*PHOTO_COLUMNS, "spatial_index")


def upsert_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge valid uploads into the stored photos by image_id, newest upload wins; store by cell, read back."""
    merged = uploads.upsert_uploads(read_table(spark, tables_dir, "geo_photos"), _raw(spark, tables_dir))
    path = new_output_dir(spark, "upserted_photos")
    precision = write_partitioned(merged, path)
    schema = stored_schema([merged.schema["source"], merged.schema["upload_id"]])
    return scan_table(spark, path, precision, schema).select(*PHOTO_COLUMNS, "source", "upload_id")


def write_partitioned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite geo_photos laid out by geohash cell and read it back."""
    path = new_output_dir(spark, "stored_photos")
    return write_and_read_back(spark, read_table(spark, tables_dir, "geo_photos"), path)


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export geo_photos as CSV with a header and read the files back with the table's types."""
    path = new_output_dir(spark, "csv_export")
    write_csv(read_table(spark, tables_dir, "geo_photos"), path)
    return read_csv_export(spark, path)


def export_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export geo_photos as newline-delimited GeoJSON and parse the lines back."""
    path = new_output_dir(spark, "geojson_export")
    write_geojson(read_table(spark, tables_dir, "geo_photos"), path)
    return read_geojson_export(spark, path).drop("date_taken")



# --- the same results in SQL ----------------------------------------------------

_CHECKED = checked_uploads_sql("photo_uploads")
_CELL_OF_PARSED = geohash_sql("_lat", "_lon", 6)
_CELL6 = geohash_sql("latitude", "longitude", 6)
_WKT_X, _WKT_Y = wkt_xy_sql("location_wkt")

ENFORCE_SCHEMA_SQL = f"""
SELECT upload_id, batch_id, image_id, owner_id, title,
       CASE WHEN reject_reason IS NULL THEN _lat END AS latitude,
       CASE WHEN reject_reason IS NULL THEN _lon END AS longitude,
       tags, date_taken, received_at, reject_reason
FROM ({_CHECKED})
"""

PARSE_WKT_POINTS_SQL = f"""
SELECT upload_id, location_wkt, {_WKT_X} AS x, {_WKT_Y} AS y
FROM photo_uploads WHERE location_wkt IS NOT NULL
"""

QUARANTINE_REPORT_SQL = f"""
SELECT batch_id, reject_reason, count(DISTINCT upload_id) AS rejected
FROM ({_CHECKED}) WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""

VERIFY_INGEST_COUNTS_SQL = f"""
SELECT batch_id, count(*) AS rows_received, count(DISTINCT upload_id) AS records,
       count(DISTINCT upload_id) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(DISTINCT upload_id) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       count(DISTINCT {_CELL_OF_PARSED}) FILTER (WHERE reject_reason IS NULL) AS cells
FROM ({_CHECKED}) GROUP BY batch_id
"""

EVOLVE_SCHEMA_SQL = """
SELECT *, CAST(NULL AS DOUBLE) AS accuracy_m, CAST(NULL AS DOUBLE) AS altitude_m,
       CAST(NULL AS STRUCT(make VARCHAR, model VARCHAR)) AS device
FROM photo_uploads
UNION ALL
SELECT * FROM photo_uploads_v2
"""

LATE_UPLOAD_REPORT_SQL = """
WITH r AS (SELECT DISTINCT upload_id, batch_id, received_at FROM photo_uploads),
b AS (SELECT batch_id, max(received_at) AS m FROM r GROUP BY 1),
w AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM b)
SELECT r.batch_id, count(*) AS records,
       count(*) FILTER (WHERE received_at < mark) AS late,
       max(epoch_us(mark) - epoch_us(received_at)) FILTER (WHERE received_at < mark) / 1e6 AS max_lateness_s
FROM r JOIN w USING (batch_id) GROUP BY r.batch_id
"""

INGEST_UPLOADS_SQL = f"""
SELECT DISTINCT image_id, owner_id, title, _lat AS latitude, _lon AS longitude, tags, date_taken,
       upload_id, received_at, {_CELL_OF_PARSED} AS spatial_index
FROM ({_CHECKED}) WHERE reject_reason IS NULL
"""

_CHECKED_MIXED = checked_uploads_sql(f"({EVOLVE_SCHEMA_SQL})")

INGEST_MIXED_FORMATS_SQL = f"""
SELECT DISTINCT image_id, owner_id, title, _lat AS latitude, _lon AS longitude, tags, date_taken,
       upload_id, received_at, {_CELL_OF_PARSED} AS spatial_index, accuracy_m, altitude_m, device
FROM ({_CHECKED_MIXED}) WHERE reject_reason IS NULL
"""

APPEND_UPLOAD_BATCH_SQL = f"""
SELECT image_id, owner_id, title, latitude, longitude, tags, date_taken, {_CELL6} AS spatial_index
FROM geo_photos
UNION ALL
SELECT image_id, owner_id, title, latitude, longitude, tags, date_taken, spatial_index FROM (
  SELECT DISTINCT upload_id, image_id, owner_id, title, _lat AS latitude, _lon AS longitude, tags,
         date_taken, {_CELL_OF_PARSED} AS spatial_index
  FROM ({_CHECKED})
  WHERE reject_reason IS NULL AND batch_id = (SELECT min(batch_id) FROM photo_uploads)
)
"""

UPSERT_UPLOADS_SQL = f"""
WITH v AS (
  SELECT DISTINCT image_id, owner_id, title, _lat AS latitude, _lon AS longitude, tags, date_taken,
         upload_id, received_at
  FROM ({_CHECKED}) WHERE reject_reason IS NULL
),
newest AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY received_at DESC, upload_id DESC) = 1
)
SELECT image_id, owner_id, title, latitude, longitude, tags, date_taken, 'upload' AS source, upload_id
FROM newest
UNION ALL
SELECT image_id, owner_id, title, latitude, longitude, tags, date_taken, 'stored' AS source,
       CAST(NULL AS BIGINT) AS upload_id
FROM geo_photos WHERE image_id NOT IN (SELECT image_id FROM newest)
"""

WRITE_PARTITIONED_SQL = f"SELECT *, {_CELL6} AS spatial_index FROM geo_photos"

EXPORT_CSV_SQL = "SELECT * FROM geo_photos"

EXPORT_GEOJSON_SQL = """
SELECT image_id, owner_id, title, tags,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END AS lon,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END AS lat
FROM geo_photos
"""
