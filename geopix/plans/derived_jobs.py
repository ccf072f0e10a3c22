"""Estimates, generated samples and learned summaries of the photo table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopix.operators import approx, clusters
from geopix.sources.generate import SAMPLE_TAGS
from geopix.sources.generate import generate_photos as generate
from geopix.sources.tables import read_table


def approx_distinct_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_cells(read_table(spark, tables_dir, "geo_photos"))


def approx_top_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_cells(read_table(spark, tables_dir, "geo_photos"))


def location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.location_clusters(read_table(spark, tables_dir, "geo_photos"))


def city_from_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.city_from_location(
        read_table(spark, tables_dir, "geo_photos"), read_table(spark, tables_dir, "places")
    )


def generate_photos(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """A sample table of ``n`` photos around the places."""
    return generate(spark, read_table(spark, tables_dir, "places"), n)


# --- the same results in SQL ----------------------------------------------------

_H = [f"CAST(('0x' || substr(h, {6 * i + 1}, 6)) AS BIGINT)" for i in range(5)]
_TAG_LIST = "[" + ", ".join(f"'{t}'" for t in SAMPLE_TAGS) + "]"


def generated_photos_sql(rows: str) -> str:
    """The sample table with ``rows`` (a number or a scalar subquery) photos."""
    return f"""
WITH ids AS (SELECT range AS id, md5('photo:' || CAST(range AS VARCHAR)) AS h
             FROM range({rows})),
hashed AS (SELECT id, {_H[0]} AS h0, {_H[1]} AS h1, {_H[2]} AS h2, {_H[3]} AS h3, {_H[4]} AS h4 FROM ids),
p AS (SELECT row_number() OVER (ORDER BY place_id) - 1 AS idx, name, latitude, longitude FROM places),
j AS (SELECT hashed.*, p.name, p.latitude AS plat, p.longitude AS plon
      FROM hashed JOIN p ON p.idx = hashed.h0 % (SELECT count(*) FROM places))
SELECT printf('img_%05d', id) AS image_id,
       name || ' Photo ' || CAST(id AS VARCHAR) AS title,
       CAST(least(greatest(CAST(round(plat * 1e6) AS BIGINT) + h1 % 100001 - 50000, -90000000), 90000000)
            AS DOUBLE) / 1e6 AS latitude,
       CAST(((CAST(round(plon * 1e6) AS BIGINT) + h2 % 100001 - 50000 + 180000000) % 360000000 + 360000000)
            % 360000000 - 180000000 AS DOUBLE) / 1e6 AS longitude,
       {_TAG_LIST}[h3 % 5 + 1] || ',' || {_TAG_LIST}[(h3 % 5 + 1 + h4 % 4) % 5 + 1] AS tags,
       TIMESTAMP '2020-01-01 00:00:00' + to_seconds(h3 % 126230400) AS date_taken
FROM j
"""


GENERATE_PHOTOS_SQL = generated_photos_sql("100")
