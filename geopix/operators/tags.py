"""Tag suggestions from the photos around."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopix.functions.distance import haversine_m
from geopix.functions.geohash import valid_point
from geopix.functions.text import tag_array
from geopix.operators.cover import explode_circle_cells, point_cells, with_cell_distance_bounds
from geopix.operators.ranking import top_k_per_group
from geopix.operators.search import check_count, check_radius
from geopix.session import materialize

#: Finest cells that tags are counted in (about 150 m), and most cells of one circle.
TAG_PRECISION = 7
TAG_MAX_CELLS = 512


def suggest_tags(photos: DataFrame, radius_km: float = 1.0, n: int = 3) -> DataFrame:
    """For each located photo without tags, the ``n`` tags that most photos within ``radius_km`` carry.

    Ties go to the smaller tag.  Photos at one point share their suggestions, which are
    worked out once.  Cells that lie wholly within the circle add their tag counts;
    only in cells that its edge crosses are photos measured.
    """
    radius_m = check_radius(radius_km) * 1000.0
    check_count(n, "n")
    located = photos.where(valid_point("latitude", "longitude")).select("image_id", "latitude", "longitude", tag_array("tags").alias("tag"))
    untagged = located.where(F.size("tag") == 0).select("image_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    tagged = located.where(F.size("tag") > 0).select("latitude", "longitude", F.explode("tag").alias("tag"))
    tagged = materialize(tagged.groupBy("latitude", "longitude", "tag").agg(F.count(F.lit(1)).alias("photos")), "tagged-points")

    circles = untagged.select("c_lat", "c_lon").distinct().withColumn("radius_m", F.lit(radius_m))
    cover = explode_circle_cells(circles, "c_lat", "c_lon", "radius_m", max_precision=TAG_PRECISION, max_cells=TAG_MAX_CELLS)
    bounds = with_cell_distance_bounds(cover).select(
        "c_lat", "c_lon", "_level", "_gx", "_gy", (F.col("_far") <= radius_m).alias("inside"), (F.col("_near") <= radius_m).alias("touched")
    )
    cover = materialize(bounds, "tag-circles").where("touched")
    levels = [r[0] for r in cover.select("_level").distinct().collect()] or [TAG_PRECISION]
    placed = point_cells(tagged, levels, max_precision=TAG_PRECISION)
    cell, circle = ["_level", "_gx", "_gy"], ["c_lat", "c_lon"]
    whole = cover.where("inside").join(placed.groupBy(*cell, "tag").agg(F.sum("photos").alias("photos")), cell)
    near = haversine_m("c_lat", "c_lon", "latitude", "longitude") <= radius_m
    edge = cover.where("not inside").join(placed, cell).where(near)
    votes = whole.select(*circle, "tag", "photos").unionByName(edge.select(*circle, "tag", "photos"))
    votes = votes.groupBy(*circle, "tag").agg(F.sum("photos").alias("photos"))
    best = top_k_per_group(votes, [F.desc("photos"), "tag"], n, circle)
    return untagged.join(best, circle).select("image_id", "rank", "tag", "photos")
