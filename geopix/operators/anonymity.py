"""Locations coarse enough to be published: every cell is shared by several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopix.functions.geohash import geohash
from geopix.operators.sizing import broadcast_if_small
from geopix.session import materialize

FINEST = 6


def shared_cells(located: DataFrame, k: int) -> DataFrame:
    """For every ``finest`` cell the longest prefix, ``cell``, that photos of ``k`` accounts share; null without one.

    ``located`` has ``finest`` and ``owner_id``.  Photos that got a longer cell don't
    count towards a shorter one.  Only pairs of cell and account are shuffled, and
    from one precision to the next only those of cells with under ``k`` accounts remain.
    """
    pairs = materialize(located.where("owner_id is not null").select(F.col("finest").alias("cell"), "owner_id").distinct(), "cell-accounts")
    shared = None
    for precision in range(FINEST, 0, -1):
        found = materialize(pairs.groupBy("cell").count().where(F.col("count") >= k).select("cell"), "shared-cells")
        shared = found if shared is None else shared.unionByName(found)
        if precision > 1:
            left = pairs.join(broadcast_if_small(found), "cell", "left_anti")
            pairs = materialize(left.select(F.substring("cell", 1, precision - 1).alias("cell"), "owner_id").distinct(), "cell-accounts")
    prefixes = F.transform(F.sequence(F.lit(1), F.lit(FINEST)), lambda n: F.col("finest").substr(F.lit(1), n))
    cells = located.select("finest").distinct().select("finest", F.explode(prefixes).alias("cell"))
    # Of two prefixes of one cell the longer is the greater string.
    return cells.join(broadcast_if_small(shared), "cell").groupBy("finest").agg(F.max("cell").alias("cell"))


def public_extract(photos: DataFrame, k: int = 5) -> DataFrame:
    """``cell``, ``month`` and ``tags`` of every photo, without ids, accounts, titles, exact points and times.

    ``cell`` is the finest geohash cell, of precision 6 to 1, that photos of at least
    ``k`` accounts share.  It is null for photos without a location and for those that
    too few accounts share even the coarsest cell with.  Photos without an
    account count for none.  An empty table gives an empty extract.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    finest = geohash("latitude", "longitude", FINEST)
    located = materialize(photos.select(finest.alias("finest"), "owner_id").where("finest is not null").distinct(), "photo-cells")
    cells = materialize(shared_cells(located, k), "published-cells")
    return (
        photos.select(finest.alias("finest"), F.trunc("date_taken", "month").alias("month"), "tags")
        .join(broadcast_if_small(cells), "finest", "left").select("cell", "month", "tags")
    )
