"""Searches around many centres in a table stored by geohash cell."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopix.functions.geohash import geohash_from_xy, valid_point
from geopix.operators.cover import explode_circle_cells
from geopix.operators.joins import radius_join
from geopix.operators.search import check_radius
from geopix.sources.sinks import read_layout, scan_table

#: Most characters of a cell's name that pruning looks at: at most 32,768 names reach the driver.
PRUNED_CHARACTERS = 3


def cells_touched(centres: DataFrame, radius_km: float, precision: int) -> Column:
    """A predicate on the partition column ``cell``: the cells that a circle around any centre can touch."""
    circles = centres.select("latitude", "longitude", F.lit(radius_km * 1000.0).alias("radius_m"))
    depth = min(precision, PRUNED_CHARACTERS)
    cover = explode_circle_cells(circles, max_precision=depth).select("_level", "_gx", "_gy").distinct()
    name = F.coalesce(*[F.when(F.col("_level") == q, geohash_from_xy(F.col("_gx"), F.col("_gy"), q)) for q in range(1, depth + 1)])
    names: dict[int, list[str]] = {}
    for row in cover.select("_level", name.alias("name")).collect():
        names.setdefault(row["_level"], []).append(row["name"])
    return reduce(Column.__or__, [F.substring("cell", 1, q).isin(sorted(n)) for q, n in names.items()], F.lit(False))


def radius_search_at(spark: SparkSession, path: str, precision: int, centres: DataFrame, radius_km: float = 10.0, id_col: str = "place_id") -> DataFrame:
    """Photos within ``radius_km`` of every centre, nearest first, from the stored table at ``path``.

    ``precision`` is the length of the table's cell names; another one is an error, as are
    centres that are no place on Earth.  Only folders that a circle can touch are read.
    """
    check_radius(radius_km)
    found = read_layout(spark, path)
    if found not in (None, precision):
        raise ValueError(f"the table at {path} is stored by cells of {found} characters, not {precision}")
    if not centres.where(~valid_point("latitude", "longitude")).isEmpty():
        raise ValueError("every centre needs a latitude in [-90, 90] and a longitude in [-180, 180]")
    table = scan_table(spark, path, precision).where(cells_touched(centres, radius_km, precision))
    asked = centres.select(id_col, "latitude", "longitude", F.lit(float(radius_km)).alias("radius_km"))
    return radius_join(table, asked, id_col, None)
