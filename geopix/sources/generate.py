"""Sample photo tables generated from row ids, reproducibly.

Row ``id`` hashes ``photo:<id>`` with MD5; the first five groups of six
hex digits (h0..h4) pick a place, jitter the coordinates by up to 0.05
degrees and pick two different tags.  Everything is a column expression over
``spark.range(n)``, so generation is distributed and the same id always gives
the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The sample tags, in the order the tag numbers 0..4 refer to.
SAMPLE_TAGS = ["sunset", "architecture", "nature", "urban", "portrait"]

# Places above this count are joined by shuffle rather than broadcast.
BROADCAST_PLACES = 1_000_000


def _h(hexdigest, i: int):
    return F.conv(F.substring(hexdigest, 6 * i + 1, 6), 16, 10).cast("long")


def generate_photos(spark: SparkSession, places: DataFrame, n: int = 100) -> DataFrame:
    """``n`` photos (ids 0..n-1) jittered around ``places``, one row per id."""
    if n < 0:
        raise ValueError("n must not be negative")
    indexed = places.select(
        "name",
        "latitude",
        "longitude",
        (F.row_number().over(Window.orderBy("place_id")) - 1).alias("_idx"),
    )
    n_places = places.count()
    if n_places == 0:
        raise ValueError("places is empty")
    # The place count was just taken, which bounds the broadcast below.
    ids = spark.range(n).select(F.col("id"), F.md5(F.concat(F.lit("photo:"), F.col("id").cast("string"))).alias("_h"))
    hashed = ids.select("id", *[_h(F.col("_h"), i).alias(f"_h{i}") for i in range(5)])
    keyed = hashed.withColumn("_idx", F.pmod(F.col("_h0"), F.lit(n_places)))
    side = F.broadcast(indexed) if n_places <= BROADCAST_PLACES else indexed
    joined = keyed.join(side, "_idx")
    lat_micro = F.round(F.col("latitude") * 1e6).cast("long") + F.pmod("_h1", F.lit(100001)) - 50000
    lon_micro = F.round(F.col("longitude") * 1e6).cast("long") + F.pmod("_h2", F.lit(100001)) - 50000
    lat_micro = F.least(F.greatest(lat_micro, F.lit(-90_000_000)), F.lit(90_000_000))
    lon_micro = F.pmod(lon_micro + 180_000_000, F.lit(360_000_000)) - 180_000_000
    tags = F.array(*[F.lit(t) for t in SAMPLE_TAGS])
    first = F.pmod("_h3", F.lit(5))
    second = F.pmod(first + 1 + F.pmod("_h4", F.lit(4)), F.lit(5))
    taken = F.expr("timestampadd(SECOND, pmod(_h3, 126230400), timestamp_ntz'2020-01-01 00:00:00')")
    return joined.select(
        F.format_string("img_%05d", F.col("id")).alias("image_id"),
        F.concat(F.col("name"), F.lit(" Photo "), F.col("id").cast("string")).alias("title"),
        (lat_micro.cast("double") / 1e6).alias("latitude"),
        (lon_micro.cast("double") / 1e6).alias("longitude"),
        F.concat(F.element_at(tags, (first + 1).cast("int")), F.lit(","),
                 F.element_at(tags, (second + 1).cast("int"))).alias("tags"),
        taken.alias("date_taken"),
    )
