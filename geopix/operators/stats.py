"""Counts and summaries of the photo table.

All aggregates are exact and use partial (map-side) aggregation, so a hot
cell or a bulk account is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopix.functions.geohash import check_precision, geohash, geohash_cell_xy, with_geohash
from geopix.functions.text import first_word, tag_array
from geopix.operators.ranking import top_k_per_group


def add_point(photos: DataFrame) -> DataFrame:
    """Add ``geometry``: struct(x = longitude, y = latitude), null without a location."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    point = F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    return photos.withColumn("geometry", F.when(located, point))


def add_geohash(photos: DataFrame, precision: int = 6, name: str = "spatial_index") -> DataFrame:
    """Add the standard geohash of each row's point; null without a valid location."""
    check_precision(precision)
    return with_geohash(photos, name, precision)


def add_city(photos: DataFrame, name: str = "city") -> DataFrame:
    """Add the first word of the title, the city name of a ``<city> Photo <n>`` title."""
    return photos.withColumn(name, first_word("title"))


def count_photos(photos: DataFrame) -> DataFrame:
    return photos.agg(F.count(F.lit(1)).alias("photos"))


def count_cells(photos: DataFrame, precision: int = 6) -> DataFrame:
    """Distinct cells; rows without a location share one null cell that counts as a value."""
    # A cell and its integer coordinates (gx, gy) determine each other, so
    # distinct pairs of longs are counted instead of distinct strings.
    # count_distinct skips nulls, so the null cell is counted separately.
    gx, gy = geohash_cell_xy("latitude", "longitude", precision)
    return photos.agg(
        (
            F.count_distinct(gx, gy)
            + F.max(F.when(gx.isNull(), F.lit(1)).otherwise(F.lit(0))).cast("long")
        ).alias("cells")
    ).select(F.coalesce(F.col("cells"), F.lit(0)).cast("long").alias("cells"))


def distinct_cities(photos: DataFrame) -> DataFrame:
    return photos.select(first_word("title").alias("city")).where(F.col("city").isNotNull()).distinct()


def dataset_statistics(photos: DataFrame, precision: int = 6) -> DataFrame:
    """One row: total rows, distinct cells (null counted once), sorted distinct cities.

    Rows are first reduced to one per cell and city, so that the cities gathered
    in the end are few and no task holds a set for every cell.
    """
    gx, gy = geohash_cell_xy("latitude", "longitude", precision)
    placed = photos.select(gx.alias("_gx"), gy.alias("_gy"), first_word("title").alias("city"))
    cells = placed.groupBy("_gx", "_gy").agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n").alias("photos"), F.count(F.lit(1)).alias("cells"))
    cities = placed.where("city is not null").select("city").distinct().agg(F.sort_array(F.collect_list("city")).alias("cities"))
    facts = cells.select(F.lit(1).alias("one"), "*").join(F.broadcast(cities.select(F.lit(1).alias("one"), "*")), "one")  # a row each
    return facts.select(
        F.coalesce("photos", F.lit(0)).cast("long").alias("total_photos"), F.col("cells").cast("long").alias("unique_locations"), "cities"
    )


def count_by_cell(photos: DataFrame, precision: int = 6) -> DataFrame:
    cells = with_geohash(photos.select("latitude", "longitude"), "spatial_index", precision)
    return cells.groupBy("spatial_index").agg(F.count(F.lit(1)).alias("photos"))


def top_cells(photos: DataFrame, n: int = 10, precision: int = 6) -> DataFrame:
    """The ``n`` fullest cells, by count descending then cell ascending with null last."""
    counts = count_by_cell(photos, precision)
    order = [F.col("photos").desc(), F.col("spatial_index").asc_nulls_last()]
    ranked = top_k_per_group(counts, order, n)
    return ranked.select("rank", "spatial_index", "photos")


def preview_rows(photos: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest image_id, with their precision-6 geohash."""
    if n < 0:
        raise ValueError("n must not be negative")
    return (
        photos.orderBy(F.col("image_id").asc_nulls_last())
        .limit(n)
        .select(
            "image_id",
            "title",
            "latitude",
            "longitude",
            geohash("latitude", "longitude", 6).alias("spatial_index"),
        )
    )


def tag_counts(photos: DataFrame) -> DataFrame:
    """Rows per tag; tags trimmed and lower-cased, a tag repeated in a row counted once."""
    return (
        photos.select(F.explode(tag_array("tags")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("photos"))
    )


def owner_activity(photos: DataFrame, precision: int = 6) -> DataFrame:
    """Per owner: rows, located rows, distinct cells, first and last date taken."""
    gx, gy = geohash_cell_xy("latitude", "longitude", precision)
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return photos.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("photos"),
        F.count(F.when(located, F.lit(1))).alias("located"),
        F.count_distinct(gx, gy).alias("cells"),
        F.min("date_taken").alias("first_taken"),
        F.max("date_taken").alias("last_taken"),
    )


def top_cells_per_owner(photos: DataFrame, n: int = 3, precision: int = 6) -> DataFrame:
    """Each owner's ``n`` fullest cells.

    Counting per (owner, cell) first keeps the window small: a bulk account
    contributes one row per cell, not one per photo.
    """
    counts = (
        with_geohash(photos.select("owner_id", "latitude", "longitude"), "spatial_index", precision)
        .select("owner_id", "spatial_index")
        .where(F.col("spatial_index").isNotNull())
        .groupBy("owner_id", "spatial_index")
        .agg(F.count(F.lit(1)).alias("photos"))
    )
    order = [F.col("photos").desc(), F.col("spatial_index").asc()]
    return top_k_per_group(counts, order, n, partition_by=["owner_id"]).select(
        "owner_id", "rank", "spatial_index", "photos"
    )


def monthly_photos_by_city(photos: DataFrame) -> DataFrame:
    city = first_word("title")
    month = F.trunc(F.to_date("date_taken"), "month")
    return (
        photos.select(city.alias("city"), month.alias("month"))
        .where(F.col("city").isNotNull() & F.col("month").isNotNull())
        .groupBy("city", "month")
        .agg(F.count(F.lit(1)).alias("photos"))
    )


def shared_location_groups(photos: DataFrame) -> DataFrame:
    """Exact points held by two or more rows, with distinct images and owners."""
    located = photos.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        located.groupBy("latitude", "longitude")
        .agg(
            F.count(F.lit(1)).alias("photos"),
            F.count_distinct("image_id").alias("images"),
            F.count_distinct("owner_id").alias("owners"),
        )
        .where(F.col("photos") >= 2)
    )


def duplicate_images_report(photos: DataFrame) -> DataFrame:
    """Image ids stored in several rows, and how many distinct versions they have.

    Versions are distinct whole rows (nulls equal to nulls): exact copies
    first collapse with ``distinct``-style grouping on every column.
    """
    cols = photos.columns
    versions = photos.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("image_id").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") >= 2).select(
        "image_id", F.col("rows").cast("long"), F.col("versions").cast("long")
    )

