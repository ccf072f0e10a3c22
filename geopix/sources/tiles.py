"""Map tiles: photos summarised for every zoom level of a web map.

A map of many photos cannot draw each one.  Here every tile that holds photos
has one marker, stored by zoom level and area, so that a view of the map reads only what
it shows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ZOOM = 22

#: Zoom level whose tiles name the area folders: 16 of them at most.
AREA_ZOOM = 2

_TILE_SCHEMA = "zoom int, area string, x long, y long, photos long, latitude double, longitude double, image_id string"


def tile_of(latitude: float, longitude: float, zoom: int) -> tuple[int, int]:
    """Column and row of the tile that holds a point."""
    n = 1 << zoom
    x = math.floor((longitude + 180) / 360 * n)
    y = math.floor((1 - math.asinh(math.tan(math.radians(latitude))) / math.pi) / 2 * n)
    return min(max(x, 0), n - 1), min(max(y, 0), n - 1)


def _slot(share: Column, zoom: int) -> Column:
    last = (1 << zoom) - 1
    return F.least(F.greatest(F.floor(share * float(1 << zoom)), F.lit(0)), F.lit(last)).cast("long")


def _area(zoom: int) -> Column:
    up = max(zoom - AREA_ZOOM, 0)
    return F.concat_ws("-", F.shiftright("x", up), F.shiftright("y", up))


def write_tiles(photos: DataFrame, path: str, max_zoom: int = 14) -> None:
    """Write the tiles of all located photos for zoom 0 to ``max_zoom`` to the new folder ``path``.

    Photos are counted once, at the deepest level; each level above is rolled up from
    the stored one below it.  A tile's marker stands at the mean of its photos.
    """
    if not 0 <= max_zoom <= MAX_ZOOM:
        raise ValueError(f"max_zoom must lie in 0..{MAX_ZOOM}")
    spark = photos.sparkSession
    located = photos.where("latitude is not null and longitude is not null")
    north = (1 - F.asinh(F.tan(F.radians("latitude"))) / math.pi) / 2
    tiles = located.select(
        _slot((F.col("longitude") + 180) / 360, max_zoom).alias("x"), _slot(north, max_zoom).alias("y"),
        F.lit(1).alias("photos"), "latitude", "longitude", "image_id",
    )
    for zoom in range(max_zoom, -1, -1):
        mean = [(F.sum(F.col(c) * F.col("photos")) / F.sum("photos")).alias(c) for c in ("latitude", "longitude")]
        level = tiles.groupBy("x", "y").agg(F.sum("photos").alias("photos"), *mean, F.min("image_id").alias("image_id"))
        level = level.withColumn("area", _area(zoom)).repartitionByRange("area", "x", "y").sortWithinPartitions("area", "x", "y")
        folder = f"{path}/zoom={zoom}"
        level.write.partitionBy("area").parquet(folder)
        below = spark.read.schema(_TILE_SCHEMA).option("basePath", path).parquet(folder)
        tiles = below.withColumns({"x": F.shiftright("x", 1), "y": F.shiftright("y", 1)})


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    """All tiles stored at ``path``."""
    return spark.read.schema(_TILE_SCHEMA).parquet(path).select("zoom", "area", "x", "y", "photos", "latitude", "longitude", "image_id")


def tiles_in_view(tiles: DataFrame, zoom: int, south: float, west: float, north: float, east: float) -> DataFrame:
    """The tiles of one zoom level that a view of the map shows; ``west > east`` crosses the antimeridian."""
    (x0, y1), (x1, y0) = tile_of(south, west, zoom), tile_of(north, east, zoom)
    columns = [(x0, x1)] if west <= east else [(x0, (1 << zoom) - 1), (0, x1)]
    up = max(zoom - AREA_ZOOM, 0)
    areas = [f"{x}-{y}" for a, b in columns for x in range(a >> up, (b >> up) + 1) for y in range(y0 >> up, (y1 >> up) + 1)]
    shown = F.lit(False)
    for a, b in columns:
        shown = shown | F.col("x").between(a, b)
    return tiles.where((F.col("zoom") == zoom) & F.col("area").isin(areas) & F.col("y").between(y0, y1) & shown)
