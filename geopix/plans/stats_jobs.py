"""Summaries, indexes and per-row columns of the stored photo table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopix.functions.text import first_word
from geopix.operators import stats
from geopix.plans.common import first_word_sql, geohash_sql, tag_list_sql
from geopix.sources.tables import read_table


def _photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geo_photos")


def dataset_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct precision-6 cells (null counted once) and the sorted city list."""
    return stats.dataset_statistics(_photos(spark, tables_dir))


def count_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_photos(_photos(spark, tables_dir))


def count_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_cells(_photos(spark, tables_dir))


def distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.distinct_cities(_photos(spark, tables_dir))


def count_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_by_cell(_photos(spark, tables_dir))


def top_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_cells(_photos(spark, tables_dir), 10)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.preview_rows(_photos(spark, tables_dir), 5)


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.tag_counts(_photos(spark, tables_dir))


def owner_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.owner_activity(_photos(spark, tables_dir))


def top_cells_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_cells_per_owner(_photos(spark, tables_dir), 3)


def monthly_photos_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.monthly_photos_by_city(_photos(spark, tables_dir))


def shared_location_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.shared_location_groups(_photos(spark, tables_dir))


def duplicate_images_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.duplicate_images_report(_photos(spark, tables_dir))


def add_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.add_point(_photos(spark, tables_dir)).select("image_id", "geometry")


def add_geohash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.add_geohash(_photos(spark, tables_dir), 6).select(
        "image_id", "latitude", "longitude", "spatial_index"
    )


def title_first_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _photos(spark, tables_dir).select("image_id", first_word("title").alias("city"))


# --- the same results in SQL ----------------------------------------------------

_CELL6 = geohash_sql("latitude", "longitude", 6)
_CITY = first_word_sql("title")

DATASET_STATISTICS_SQL = f"""
SELECT count(*) AS total_photos,
       count(DISTINCT {_CELL6}) + max(CASE WHEN {_CELL6} IS NULL THEN 1 ELSE 0 END) AS unique_locations,
       coalesce(list_sort(list_distinct(list({_CITY}) FILTER (WHERE {_CITY} IS NOT NULL))), []) AS cities
FROM geo_photos
"""

COUNT_PHOTOS_SQL = "SELECT count(*) AS photos FROM geo_photos"

COUNT_CELLS_SQL = f"SELECT count(*) AS cells FROM (SELECT DISTINCT {_CELL6} FROM geo_photos)"

DISTINCT_CITIES_SQL = f"SELECT DISTINCT {_CITY} AS city FROM geo_photos WHERE {_CITY} IS NOT NULL"

COUNT_BY_CELL_SQL = f"SELECT {_CELL6} AS spatial_index, count(*) AS photos FROM geo_photos GROUP BY 1"

TOP_CELLS_SQL = f"""
SELECT row_number() OVER (ORDER BY photos DESC, spatial_index ASC NULLS LAST) AS rank, spatial_index, photos
FROM ({COUNT_BY_CELL_SQL})
QUALIFY rank <= 10
"""

PREVIEW_ROWS_SQL = f"""
SELECT image_id, title, latitude, longitude, {_CELL6} AS spatial_index
FROM geo_photos ORDER BY image_id LIMIT 5
"""

TAG_COUNTS_SQL = f"""
SELECT tag, count(*) AS photos
FROM (SELECT unnest({tag_list_sql('tags')}) AS tag FROM geo_photos)
GROUP BY tag
"""

OWNER_ACTIVITY_SQL = f"""
SELECT owner_id, count(*) AS photos,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
       count(DISTINCT {_CELL6}) AS cells,
       min(date_taken) AS first_taken, max(date_taken) AS last_taken
FROM geo_photos GROUP BY owner_id
"""

TOP_CELLS_PER_OWNER_SQL = f"""
SELECT owner_id, row_number() OVER (PARTITION BY owner_id ORDER BY photos DESC, spatial_index) AS rank,
       spatial_index, photos
FROM (SELECT owner_id, {_CELL6} AS spatial_index, count(*) AS photos
      FROM geo_photos WHERE {_CELL6} IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 3
"""

MONTHLY_PHOTOS_BY_CITY_SQL = f"""
SELECT {_CITY} AS city, CAST(date_trunc('month', date_taken) AS DATE) AS month, count(*) AS photos
FROM geo_photos WHERE {_CITY} IS NOT NULL AND date_taken IS NOT NULL
GROUP BY 1, 2
"""

SHARED_LOCATION_GROUPS_SQL = """
SELECT latitude, longitude, count(*) AS photos, count(DISTINCT image_id) AS images,
       count(DISTINCT owner_id) AS owners
FROM geo_photos WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude HAVING count(*) >= 2
"""

DUPLICATE_IMAGES_REPORT_SQL = """
SELECT image_id, sum(copies) AS rows, count(*) AS versions
FROM (SELECT image_id, owner_id, title, latitude, longitude, tags, date_taken, count(*) AS copies
      FROM geo_photos GROUP BY ALL)
GROUP BY image_id HAVING sum(copies) >= 2
"""

ADD_POINT_SQL = """
SELECT image_id,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN {'x': longitude, 'y': latitude} END AS geometry
FROM geo_photos
"""

ADD_GEOHASH_SQL = f"SELECT image_id, latitude, longitude, {_CELL6} AS spatial_index FROM geo_photos"

TITLE_FIRST_WORD_SQL = f"SELECT image_id, {_CITY} AS city FROM geo_photos"
