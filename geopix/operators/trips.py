"""Trips of each account: photos taken without a long break between them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopix.functions.distance import haversine_m
from geopix.session import materialize

#: Bits of a row number that count rows within its partition.
_ROW_BITS = 33


def account_trips(photos: DataFrame, gap_h: float = 24.0) -> DataFrame:
    """One row per trip: when it began and ended, its photos and the distance from photo to photo.

    An account's located and dated photos are taken in order of time; a break of
    more than ``gap_h`` hours begins a new trip.  Photos without an account belong
    together.

    Rows are sorted over all tasks, so an account with a great share of them is many
    tasks' work.  Each task cuts its own stretch into pieces of trips, and only these
    pieces are put together per account: an account has no more of them than
    breaks fit into its years, plus one for each task.
    """
    if gap_h is None or not math.isfinite(gap_h) or gap_h < 0:
        raise ValueError("gap_h must be a non-negative number")
    rows = photos.where("latitude is not null and longitude is not null and date_taken is not null").select(
        "owner_id", "date_taken", "image_id", "latitude", "longitude"
    )
    keys = [F.col(c).asc_nulls_first() for c in rows.columns]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    ordered = materialize(ordered.drop("image_id"), "photos-in-time")

    gap = F.lit(round(gap_h * 3_600_000_000))
    stretch = F.shiftright("row", _ROW_BITS)
    within = Window.partitionBy("owner_id", "stretch").orderBy("row")
    before = {c: F.lag(c).over(within) for c in ("date_taken", "latitude", "longitude")}
    steps = ordered.withColumn("stretch", stretch).withColumns({f"last_{c}": v for c, v in before.items()})
    pause = F.expr("timestampdiff(MICROSECOND, last_date_taken, date_taken)")
    steps = steps.withColumn("begins", F.coalesce(pause > gap, F.lit(False)))
    km = haversine_m("last_latitude", "last_longitude", "latitude", "longitude") / 1000
    place = F.struct("row", "latitude", "longitude")
    pieces = (
        steps.withColumn("piece", F.sum(F.col("begins").cast("long")).over(within))
        .groupBy("owner_id", "stretch", "piece").agg(
            F.count(F.lit(1)).alias("photos"), F.min("date_taken").alias("started_at"), F.max("date_taken").alias("ended_at"),
            F.sum(F.when(~F.col("begins"), km)).alias("km"), F.min(place).alias("first"), F.max(place).alias("last"),
        )
    )
    in_time = Window.partitionBy("owner_id").orderBy("stretch", "piece")
    pieces = pieces.withColumns({"before": F.lag("ended_at").over(in_time), "from": F.lag("last").over(in_time)})
    goes_on = F.coalesce(F.expr("timestampdiff(MICROSECOND, before, started_at)") <= gap, F.lit(False))
    link = haversine_m("from.latitude", "from.longitude", "first.latitude", "first.longitude") / 1000
    pieces = pieces.withColumn("goes_on", goes_on)
    pieces = pieces.withColumns({
        "trip": F.sum((~F.col("goes_on")).cast("long")).over(in_time), "link": F.when(F.col("goes_on"), link).otherwise(0.0)
    })
    return pieces.groupBy("owner_id", "trip").agg(
        F.sum("photos").alias("photos"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum(F.coalesce("km", F.lit(0.0)) + F.col("link")).alias("path_km"),
    )
