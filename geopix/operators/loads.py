"""Snapshots, history, diffs and rollback over an append-only load history.

Every row of the history carries its load: ``load_id``, ``collection_id``,
``loaded_at``, ``loaded_by`` and ``load_mode``.  An ``overwrite`` load holds
the whole collection as of that load; an ``append`` load adds rows to it.
The snapshot of a collection as of load v is its last overwrite with
load_id <= v plus the appends after that overwrite up to v, rows kept as
stored (repeats included); without such an overwrite, all appends up to v.

Load-level facts (one row per load) are small; they are computed with one
aggregate and all window logic runs on them, never on photo rows.  Photo
rows are then selected with a range join on load_id against one
(collection_id, base, v) row per collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopix.operators.sizing import broadcast_if_small
from geopix.sources.tables import PHOTO_COLUMNS

LOAD_COLUMNS = ["load_id", "collection_id", "loaded_at", "loaded_by", "load_mode"]


def with_emptied(history: DataFrame, emptied: DataFrame | None) -> DataFrame:
    """The load columns and ``image_id`` of all rows, and ``row``: 1, or 0 for a load that only ``emptied`` remembers."""
    rows = history.select(*LOAD_COLUMNS, "image_id", F.lit(1).alias("row"))
    if emptied is None:
        return rows
    return rows.unionByName(emptied.select(*LOAD_COLUMNS, F.lit(None).cast("string").alias("image_id"), F.lit(0).alias("row")))


def load_facts(history: DataFrame, emptied: DataFrame | None = None) -> DataFrame:
    """One row per load: its load columns, row count and distinct image count.

    Rows of one load may carry different stamps: the earliest ``loaded_at``
    counts, with the smallest ``loaded_by`` beside it, and one 'overwrite'
    row makes the load an overwrite.  Loads of ``emptied`` have lost their rows.
    """
    stamp = F.struct(
        F.col("loaded_at").isNull().alias("undated"), "loaded_at", F.col("loaded_by").isNull().alias("unsigned"),
        "loaded_by",
    )
    overwrites = F.coalesce(F.col("load_mode") == "overwrite", F.lit(False))
    facts = with_emptied(history, emptied).groupBy("load_id", "collection_id").agg(
        F.min(stamp).alias("_stamp"),
        F.when(F.bool_or(overwrites), "overwrite").otherwise("append").alias("load_mode"),
        F.sum("row").alias("rows"),
        F.count_distinct("image_id").alias("images"),
    )
    return facts.select(
        "load_id", "collection_id", "_stamp.loaded_at", "_stamp.loaded_by", "load_mode", "rows", "images"
    )


def versions_at(history: DataFrame, at=None, emptied: DataFrame | None = None) -> DataFrame:
    """(collection_id, v): each collection's latest load with loaded_at <= ``at`` (no bound if None)."""
    loads = with_emptied(history, emptied)
    if at is not None:
        loads = loads.where(F.col("loaded_at") <= F.lit(at).cast("timestamp_ntz"))
    return loads.groupBy("collection_id").agg(F.max("load_id").alias("v"))


def snapshot_bounds(history: DataFrame, versions: DataFrame, emptied: DataFrame | None = None) -> DataFrame:
    """(collection_id, base, v): the overwrite a snapshot as of v starts from, or the first load where none came before."""
    loads = with_emptied(history, emptied).groupBy("collection_id", "load_id").agg(
        F.bool_or(F.coalesce(F.col("load_mode") == "overwrite", F.lit(False))).alias("whole")
    )
    base = F.coalesce(F.max(F.when(F.col("whole"), F.col("load_id"))), F.min("load_id"))
    return (
        versions.join(loads, "collection_id")
        .where(F.col("load_id") <= F.col("v"))
        .groupBy("collection_id", "v")
        .agg(base.alias("base"))
    )


def snapshot_rows(history: DataFrame, versions: DataFrame, emptied: DataFrame | None = None) -> DataFrame:
    """History rows visible in each collection's snapshot as of its version ``v``.

    The bounds hold one row per collection; after a size check they are
    broadcast, so a collection holding most of the history is never
    funnelled through one shuffle partition.
    """
    bounds = broadcast_if_small(snapshot_bounds(history, versions, emptied))
    return (
        history.join(bounds, "collection_id")
        .where(F.col("load_id").between(F.col("base"), F.col("v")))
        .drop("base", "v")
    )


def snapshot_as_of(history: DataFrame, at=None, emptied: DataFrame | None = None) -> DataFrame:
    """Every collection as of time ``at`` (current state when None), with each row's load.

    ``emptied`` holds loads whose rows were all erased; an emptied overwrite still ends what came before it.
    """
    rows = snapshot_rows(history, versions_at(history, at, emptied), emptied)
    return rows.select("collection_id", "load_id", *PHOTO_COLUMNS)


def load_history(history: DataFrame, emptied: DataFrame | None = None) -> DataFrame:
    """Per load: who, when, how, rows, distinct images and the collection's size after it."""
    facts = load_facts(history, emptied)
    by_collection = Window.partitionBy("collection_id").orderBy("load_id")
    # Range frames: rows sharing a load_id are peers and always count together.
    base = F.max(F.when(F.col("load_mode") == "overwrite", F.col("load_id"))).over(
        by_collection.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    staged = facts.withColumn("_base", base)
    since_base = Window.partitionBy("collection_id", "_base").orderBy("load_id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    visible = F.sum("rows").over(since_base)  # before the first overwrite: all appends so far
    return staged.select(
        *LOAD_COLUMNS,
        F.col("rows").cast("long"),
        F.col("images").cast("long"),
        visible.cast("long").alias("visible_rows"),
    )


def rollback_rows(history: DataFrame, collection_id: int, to_load_id: int) -> DataFrame:
    """Rows of a new overwrite load that restores ``collection_id`` as of ``to_load_id``.

    The new load_id is one more than the largest in the history; loaded_by is
    'rollback' and loaded_at the time of the run.
    """
    of_collection = history.where((F.col("collection_id") == collection_id) & (F.col("load_id") == to_load_id))
    if of_collection.isEmpty():
        raise ValueError(f"load {to_load_id} is not a load of collection {collection_id}")
    new_id = history.agg(F.max("load_id")).first()[0] + 1
    spark = history.sparkSession
    versions = spark.createDataFrame([(collection_id, to_load_id)], "collection_id long, v long")
    rows = snapshot_rows(history, versions)
    return rows.select(
        F.lit(new_id).cast("long").alias("load_id"),
        F.col("collection_id"),
        F.localtimestamp().alias("loaded_at"),
        F.lit("rollback").alias("loaded_by"),
        F.lit("overwrite").alias("load_mode"),
        *PHOTO_COLUMNS,
    )


def snapshot_diff(history: DataFrame, versions_a: DataFrame | None = None,
                  versions_b: DataFrame | None = None) -> DataFrame:
    """Images added, removed or changed per collection between loads a and b.

    Defaults: a is each collection's first load and b its latest.  An image is
    'changed' when the sets of distinct photo-column values differ; repeated
    identical rows alone are no change.
    """
    loads = history.select("collection_id", "load_id")
    if versions_a is None:
        versions_a = loads.groupBy("collection_id").agg(F.min("load_id").alias("v"))
    if versions_b is None:
        versions_b = loads.groupBy("collection_id").agg(F.max("load_id").alias("v"))
    cols = ["collection_id", *PHOTO_COLUMNS]
    a = snapshot_rows(history, versions_a).select(*cols).distinct()
    b = snapshot_rows(history, versions_b).select(*cols).distinct()
    ids_a = a.select("collection_id", "image_id").distinct()
    ids_b = b.select("collection_id", "image_id").distinct()
    added = ids_b.join(ids_a, ["collection_id", "image_id"], "left_anti").withColumn(
        "change", F.lit("added")
    )
    removed = ids_a.join(ids_b, ["collection_id", "image_id"], "left_anti").withColumn(
        "change", F.lit("removed")
    )
    differing = a.exceptAll(b).unionByName(b.exceptAll(a)).select("collection_id", "image_id").distinct()
    changed = (
        differing.join(ids_a, ["collection_id", "image_id"], "left_semi")
        .join(ids_b, ["collection_id", "image_id"], "left_semi")
        .withColumn("change", F.lit("changed"))
    )
    return added.unionByName(removed).unionByName(changed)
