"""Jobs for the map page and for understanding where photos were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopix.operators import anonymity, crowding, stored_search, tags, trips
from geopix.plans.common import geohash_sql, haversine_sql, tag_list_sql
from geopix.session import materialize, new_output_dir
from geopix.sources.sinks import write_partitioned
from geopix.sources.tables import read_table
from geopix.sources.tiles import read_tiles, write_tiles


def account_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips of every account, 24 hours without a photo apart."""
    return trips.account_trips(read_table(spark, tables_dir, "geo_photos"))


def cell_crowding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How crowded every geohash cell is, by neighbours within 100 m."""
    return crowding.cell_crowding(read_table(spark, tables_dir, "geo_photos"))


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The markers of the map page for zoom 0 to 14, stored by zoom and area and read back."""
    path = new_output_dir(spark, "map_tiles")
    write_tiles(read_table(spark, tables_dir, "geo_photos"), path)
    return read_tiles(spark, path).drop("area")


def suggested_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three tags for every located photo without any, from the photos within 1 km."""
    return tags.suggest_tags(read_table(spark, tables_dir, "geo_photos"))


def photos_near_places(spark: SparkSession, tables_dir: str, precision: int = 2) -> DataFrame:
    """The photos within 10 km of every place, from a table stored once by geohash cell."""
    path = new_output_dir(spark, "searched_photos")
    write_partitioned(read_table(spark, tables_dir, "geo_photos"), path, precision)
    return stored_search.radius_search_at(spark, path, precision, read_table(spark, tables_dir, "places"))


def public_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The photo table as it can be published, written to a folder of its own: no cell with photos of under 5 accounts."""
    return materialize(anonymity.public_extract(read_table(spark, tables_dir, "geo_photos")), "public-extract")


# --- the same results in SQL ----------------------------------------------------

_LOCATED = "latitude IS NOT NULL AND longitude IS NOT NULL"

ACCOUNT_TRIPS_SQL = f"""
WITH p AS (SELECT * FROM geo_photos WHERE {_LOCATED} AND date_taken IS NOT NULL),
s AS (SELECT *, lag(date_taken) OVER w AS t0, lag(latitude) OVER w AS la0, lag(longitude) OVER w AS lo0 FROM p
      WINDOW w AS (PARTITION BY owner_id ORDER BY date_taken, image_id NULLS FIRST, latitude, longitude)),
g AS (SELECT *, t0 IS NULL OR epoch_us(date_taken) - epoch_us(t0) > 86400000000 AS starts FROM s),
n AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY owner_id
        ORDER BY date_taken, image_id NULLS FIRST, latitude, longitude ROWS UNBOUNDED PRECEDING) AS trip FROM g)
SELECT owner_id, CAST(trip AS BIGINT) AS trip, count(*) AS photos, min(date_taken) AS started_at, max(date_taken) AS ended_at,
       sum(CASE WHEN starts THEN 0 ELSE {haversine_sql("la0", "lo0", "latitude", "longitude")} END) / 1000 AS path_km
FROM n GROUP BY owner_id, trip
"""

_NEAR = haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")

CELL_CROWDING_SQL = f"""
WITH q AS (SELECT latitude, longitude, count(*) AS w FROM geo_photos WHERE {_LOCATED} GROUP BY 1, 2),
n AS (SELECT a.latitude, a.longitude, a.w, sum(b.w) - 1 AS neighbours
      FROM q a JOIN q b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001 AND {_NEAR} <= 100 GROUP BY ALL)
SELECT {geohash_sql("latitude", "longitude", 6)} AS spatial_index, CAST(sum(w) AS BIGINT) AS photos, count(*) AS points,
       CAST(sum(w * neighbours) AS BIGINT) AS neighbour_pairs, CAST(max(neighbours) AS BIGINT) AS max_neighbours
FROM n GROUP BY 1
"""

MAP_TILES_SQL = f"""
SELECT CAST(z AS INT) AS zoom,
  CAST(greatest(least(floor((longitude + 180) / 360 * pow(2, z)), pow(2, z) - 1), 0) AS BIGINT) AS x,
  CAST(greatest(least(floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * pow(2, z)), pow(2, z) - 1), 0) AS BIGINT) AS y,
  count(*) AS photos, avg(latitude) AS latitude, avg(longitude) AS longitude, min(image_id) AS image_id
FROM geo_photos, range(15) t(z) WHERE {_LOCATED} GROUP BY 1, 2, 3
"""

SUGGESTED_TAGS_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS id, {tag_list_sql("tags")} AS tag FROM geo_photos WHERE {_LOCATED}),
v AS (SELECT a.id, a.image_id, unnest(b.tag) AS tag FROM p a JOIN p b
      ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01 AND len(a.tag) = 0 AND len(b.tag) > 0 AND {_NEAR} <= 1000),
c AS (SELECT id, image_id, tag, count(*) AS photos FROM v GROUP BY ALL)
SELECT image_id, row_number() OVER (PARTITION BY id ORDER BY photos DESC, tag) AS rank, tag, photos
FROM c QUALIFY rank <= 3
"""

_PLACE_NEAR = haversine_sql("c.latitude", "c.longitude", "g.latitude", "g.longitude")

PHOTOS_NEAR_PLACES_SQL = f"""
WITH h AS (SELECT place_id, image_id, title, g.latitude, g.longitude, tags, {_PLACE_NEAR} AS distance_m
           FROM places c JOIN geo_photos g ON g.latitude BETWEEN c.latitude - 0.1 AND c.latitude + 0.1 AND {_PLACE_NEAR} <= 10000)
SELECT *, distance_m / 1000 AS distance_km, row_number() OVER (PARTITION BY place_id ORDER BY distance_m, image_id NULLS FIRST) AS rank FROM h
"""

_LEVELS = "".join(
    f""",
s{n} AS (SELECT left(g, {n}) AS c FROM l{n} GROUP BY 1 HAVING count(DISTINCT owner_id) >= 5),
l{n - 1} AS (SELECT * FROM l{n} WHERE left(g, {n}) NOT IN (SELECT c FROM s{n}))"""
    for n in range(6, 0, -1)
)
_CASES = " ".join(f"WHEN left(g, {n}) IN (SELECT c FROM s{n}) THEN left(g, {n})" for n in range(6, 0, -1))

PUBLIC_EXTRACT_SQL = f"""
WITH p AS (SELECT *, CASE WHEN {_LOCATED} THEN {geohash_sql("latitude", "longitude", 6)} END AS g FROM geo_photos),
l6 AS (SELECT g, owner_id FROM p WHERE g IS NOT NULL){_LEVELS}
SELECT CASE {_CASES} END AS cell, CAST(date_trunc('month', date_taken) AS DATE) AS month, tags FROM p
"""
