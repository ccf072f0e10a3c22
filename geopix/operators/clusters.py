"""Hotspots and city prediction learned from the photo table.

``location_clusters`` grows hotspots from dense cells.  Photos are first
collapsed to distinct points with a weight, so a spot holding a third of the
table is one weighted row.  A cell with enough photos points to the fullest
cell of the 3 x 3 block around it; following these pointers uphill leads each
dense cell to a local peak, and the cells that share a peak are one cluster.
A sparse cell that touches dense ones is the edge of the fullest one's cluster;
photos in other sparse cells belong to none.

``city_from_location`` learns, per geohash cell at precisions 1..5, the
most frequent city word of titled photos, and labels located photos without
a usable title from the finest cell that has a label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopix.functions.distance import EARTH_RADIUS_M
from geopix.functions.geohash import geohash_cell_xy, lon_bits, with_geohash
from geopix.functions.text import first_word
from geopix.operators.ranking import top_k_per_group
from geopix.operators.sizing import broadcast_if_small
from geopix.session import materialize


def _unit(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _seen_around(cells: DataFrame, precision: int, value: Column) -> DataFrame:
    """(_gx, _gy, _own, _seen): ``value`` of each cell, at the cell itself (``_own``) and the eight around it."""
    columns = F.lit(1 << lon_bits(precision))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    return cells.select("_gx", "_gy", value.alias("_seen"), F.explode(offsets).alias("_o")).select(
        F.pmod(F.col("_gx") + F.col("_o.dx"), columns).alias("_gx"), (F.col("_gy") + F.col("_o.dy")).alias("_gy"),
        ((F.col("_o.dx") == 0) & (F.col("_o.dy") == 0)).alias("_own"), "_seen",
    )


def _peaks(cells: DataFrame, precision: int) -> DataFrame:
    """(_cell, cluster_id): the local peak that each of ``cells`` (_gx, _gy, _n) climbs to.

    Every round doubles the length of the climb, so a chain of n cells takes
    about log2(n) rounds; they end when no pointer moves any more.
    """
    packed = F.col("_gx") * F.lit(1 << 32) + F.col("_gy")
    seen = _seen_around(cells, precision, F.struct("_n", packed.alias("id")))
    climb = materialize(
        seen.join(cells.select("_gx", "_gy"), ["_gx", "_gy"])
        .groupBy(packed.alias("_cell"))
        .agg(F.max("_seen").alias("_up"))
        .select("_cell", F.col("_up.id").alias("cluster_id")),
        "cluster_climb",
    )
    while True:
        ahead = climb.select(F.col("_cell").alias("cluster_id"), F.col("cluster_id").alias("_next"))
        climb = materialize(
            climb.join(ahead, "cluster_id").select(
                "_cell", F.col("_next").alias("cluster_id"), (F.col("_next") != F.col("cluster_id")).alias("_moved")
            ),
            "cluster_climb",
        )
        if climb.where("_moved").isEmpty():
            return climb.drop("_moved")


def _with_edges(cells: DataFrame, peaks: DataFrame, precision: int) -> DataFrame:
    """``peaks`` of the dense ``cells``, and of all cells around them that of their fullest dense neighbour."""
    packed = F.col("_gx") * F.lit(1 << 32) + F.col("_gy")
    known = cells.withColumn("_cell", packed).join(peaks, "_cell")
    seen = _seen_around(known, precision, F.struct("_n", "_cell", "cluster_id"))
    return seen.groupBy(packed.alias("_cell")).agg(F.max(F.struct("_own", "_seen")).alias("_best")).select(
        "_cell", F.col("_best._seen.cluster_id").alias("cluster_id")
    )


def location_clusters(photos: DataFrame, min_photos: int = 20, precision: int = 5) -> DataFrame:
    """Dense clusters of photo locations: centre, photos, distinct points and mean distance from it.

    A cell is dense with ``min_photos`` photos; at precision 5 it is about
    4.9 km wide.  Cells next to a dense one belong to its cluster.  ``cluster_id`` names the cluster's fullest cell.
    """
    if min_photos < 1:
        raise ValueError("min_photos must be at least 1")
    x, y, z = _unit(F.col("latitude"), F.col("longitude"))
    gx, gy = geohash_cell_xy("latitude", "longitude", precision)
    points = materialize(
        photos.where(gx.isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("_w"))
        .select("_w", gx.alias("_gx"), gy.alias("_gy"), x.alias("_x"), y.alias("_y"), z.alias("_z")),
        "cluster_points",
    )
    cells = points.groupBy("_gx", "_gy").agg(F.sum("_w").alias("_n")).where(F.col("_n") >= F.lit(min_photos))
    dense = materialize(cells, "dense_cells")
    peaks = broadcast_if_small(materialize(_with_edges(dense, _peaks(dense, precision), precision), "cluster_cells"))
    located = points.withColumn("_cell", F.col("_gx") * F.lit(1 << 32) + F.col("_gy"))
    return _cluster_summary(located.join(peaks, "_cell"))


def _cluster_summary(assigned: DataFrame) -> DataFrame:
    sums = assigned.groupBy("cluster_id").agg(
        F.sum("_w").alias("photos"),
        F.count(F.lit(1)).alias("points"),
        F.sum(F.col("_w") * F.col("_x")).alias("sx"),
        F.sum(F.col("_w") * F.col("_y")).alias("sy"),
        F.sum(F.col("_w") * F.col("_z")).alias("sz"),
    )
    norm = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
    centre = sums.select(
        "cluster_id",
        "photos",
        "points",
        F.degrees(F.asin(F.col("sz") / norm)).alias("latitude"),
        F.degrees(F.atan2(F.col("sy"), F.col("sx"))).alias("longitude"),
        (F.col("sx") / norm).alias("_cx"),
        (F.col("sy") / norm).alias("_cy"),
        (F.col("sz") / norm).alias("_cz"),
    )
    spread = assigned.join(centre.select("cluster_id", "_cx", "_cy", "_cz"), "cluster_id").groupBy(
        "cluster_id"
    ).agg(
        (
            F.sum(
                F.col("_w")
                * F.acos(
                    F.least(
                        F.lit(1.0),
                        F.col("_x") * F.col("_cx") + F.col("_y") * F.col("_cy") + F.col("_z") * F.col("_cz"),
                    )
                )
            )
            / F.sum("_w")
            * F.lit(EARTH_RADIUS_M / 1000.0)
        ).alias("mean_distance_km")
    )
    return centre.join(spread, "cluster_id").select(
        "cluster_id",
        "latitude",
        "longitude",
        F.col("photos").cast("long"),
        F.col("points").cast("long"),
        "mean_distance_km",
    )


# --- city prediction ------------------------------------------------------------

MODEL_PRECISIONS = (5, 4, 3, 2, 1)

# A usable title names a place and a photo number; file names and "Untitled" do not.
_USABLE_TITLE = r"(?U)^\s*\S.*\sPhoto\s+[0-9]+\s*$"


def usable_city(title: Column) -> Column:
    """City word of a usable ``<place> Photo <n>`` title, else null."""
    word = first_word(title)
    usable = title.rlike(_USABLE_TITLE) & (F.lower(word) != F.lit("untitled"))
    return F.when(usable, word)


def city_model(photos: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """(precision, cell, city, share): the most frequent city word per cell.

    Training points are titled photos, plus each place (its name's first
    word) when ``places`` is given.
    """
    titled = photos.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude", usable_city(F.col("title")).alias("city")
    ).where(F.col("city").isNotNull())
    if places is not None:
        titled = titled.unionByName(
            places.select("latitude", "longitude", first_word(F.col("name")).alias("city")).where(
                F.col("city").isNotNull()
            )
        )
    # A coarser cell is a prefix of the finest one, so the geohash is computed once.
    finest = max(MODEL_PRECISIONS)
    per_level = with_geohash(titled, "_cell", finest).select(
        "city", "_cell", F.explode(F.array(*[F.lit(q) for q in MODEL_PRECISIONS])).alias("precision")
    ).select("precision", F.expr("substring(_cell, 1, precision)").alias("cell"), "city")
    counts = per_level.groupBy("precision", "cell", "city").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("precision", "cell").agg(F.sum("n").alias("total"))
    best = top_k_per_group(counts, [F.col("n").desc(), F.col("city").asc()], 1, ["precision", "cell"])
    return best.join(totals, ["precision", "cell"]).select(
        "precision", "cell", "city", (F.col("n") / F.col("total")).alias("share")
    )


def predict_city(model: DataFrame, photos: DataFrame) -> DataFrame:
    """Label located photos with the city of the finest model cell that covers them."""
    located = photos.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    out = with_geohash(located, "_cell", max(MODEL_PRECISIONS))
    for q in MODEL_PRECISIONS:
        m = model.where(F.col("precision") == q).select(
            F.col("cell").alias(f"_cell{q}"), F.col("city").alias(f"_city{q}"), F.col("share").alias(f"_share{q}")
        )
        out = out.withColumn(f"_cell{q}", F.substring("_cell", 1, q)).join(broadcast_if_small(m), f"_cell{q}", "left")
    city = F.coalesce(*[F.col(f"_city{q}") for q in MODEL_PRECISIONS])
    level = F.coalesce(*[F.when(F.col(f"_city{q}").isNotNull(), F.lit(q)) for q in MODEL_PRECISIONS])
    share = F.coalesce(*[F.col(f"_share{q}") for q in MODEL_PRECISIONS])
    drop = ["_cell"] + [f"_{p}{q}" for q in MODEL_PRECISIONS for p in ("cell", "city", "share")]
    return out.withColumns(
        {"predicted_city": city, "precision": level, "confidence": share}
    ).drop(*drop)


def city_from_location(photos: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Predicted city for every located photo whose title names no city."""
    model = materialize(city_model(photos, places), "city_model")
    unlabelled = photos.where(usable_city(F.col("title")).isNull())
    pred = predict_city(model, unlabelled)
    return pred.select("image_id", "title", "latitude", "longitude", "predicted_city", "precision", "confidence")
