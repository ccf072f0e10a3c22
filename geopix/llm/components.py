"""Connected components of a table of links, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopix.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    total = F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def _point_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the node's least neighbour.

    With ``both_ways`` greater neighbours move (a large star), else lesser ones
    and the node itself (a small star).
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    down = links.select(high.alias("u"), low.alias("v"))
    if both_ways:
        pairs = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        moved = pairs.where("v > u")
    else:
        pairs = down
        moved = pairs.unionByName(down.select("u", F.col("u").alias("v")))
    least = pairs.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return moved.join(least, "u").where("v <> least").select(F.col("v").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node that has a link.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter.  Large and small stars alternate
    until nothing changes, which takes few passes for any shape of graph.  Every
    pass is written to the shared folder.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    seen = _fingerprint(links)
    while True:
        links = materialize(_point_to_least(_point_to_least(links, True), False), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
