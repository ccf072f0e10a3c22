"""Snapshots, history, diff and rollback on a small history the test builds."""

import pytest
from pyspark.sql import functions as F

from geopix.operators import loads
from geopix.sources.tables import LOAD_SCHEMA


def _history(spark):
    # Four loads of one collection: overwrite, append, overwrite, append (made up).
    spec = [(0, "2024-02-01", "backfill", "overwrite", ["a", "b"]),
            (1, "2024-02-02", "daily", "append", ["c", "c"]),
            (2, "2024-02-03", "backfill", "overwrite", ["a", "d"]),
            (3, "2024-02-04", "daily", "append", ["e"])]
    rows = []
    for load_id, day, by, mode, ids in spec:
        for i in ids:
            title = "changed" if (i == "a" and load_id == 2) else "t"
            rows.append((load_id, 7, day, by, mode, i, 1, title, 1.0, 2.0, None, None))
    df = spark.createDataFrame(rows, "load_id long, collection_id long, loaded_at string, loaded_by string, "
                                     "load_mode string, image_id string, owner_id long, title string, "
                                     "latitude double, longitude double, tags string, date_taken string")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_SCHEMA.fields])


def test_snapshots(spark):
    h = _history(spark)
    now = sorted(r.image_id for r in loads.snapshot_as_of(h).collect())
    assert now == ["a", "d", "e"]
    earlier = sorted(r.image_id for r in loads.snapshot_as_of(h, "2024-02-02 12:00:00").collect())
    assert earlier == ["a", "b", "c", "c"]
    assert loads.snapshot_as_of(h, "2023-01-01 00:00:00").count() == 0


def test_history(spark):
    got = {r.load_id: (r.rows, r.images, r.visible_rows) for r in loads.load_history(_history(spark)).collect()}
    assert got == {0: (2, 2, 2), 1: (2, 1, 4), 2: (2, 2, 2), 3: (1, 1, 3)}


def test_one_row_for_a_load_with_two_stamps(spark):
    h = _history(spark)
    later = h.where("load_id = 1").limit(1).withColumns({
        "loaded_at": F.lit("2024-02-09").cast("timestamp_ntz"), "loaded_by": F.lit("another")})
    got = [r for r in loads.load_history(h.unionByName(later)).collect() if r.load_id == 1]
    assert [(str(r.loaded_at)[:10], r.loaded_by, r.rows, r.visible_rows) for r in got] == [
        ("2024-02-02", "daily", 3, 5)]


def test_diff(spark):
    got = sorted((r.image_id, r.change) for r in loads.snapshot_diff(_history(spark)).collect())
    assert got == [("a", "changed"), ("b", "removed"), ("d", "added"), ("e", "added")]


def test_rollback(spark):
    h = _history(spark)
    new = loads.rollback_rows(h, 7, 1)
    rows = new.collect()
    assert {r.load_id for r in rows} == {4} and {r.load_mode for r in rows} == {"overwrite"}
    assert sorted(r.image_id for r in rows) == ["a", "b", "c", "c"]
    after = h.unionByName(new)
    assert sorted(r.image_id for r in loads.snapshot_as_of(after).collect()) == ["a", "b", "c", "c"]


def test_collections_without_an_overwrite_and_shared_load_ids(spark):
    h = _history(spark)
    appends = h.where("load_mode = 'append'").withColumn("collection_id", F.lit(8).cast("long"))
    both = h.unionByName(appends)  # loads 1 and 3 now belong to two collections
    visible = {r.load_id: r.visible_rows for r in loads.load_history(both).where("collection_id = 8").collect()}
    assert visible == {1: 2, 3: 3}
    shown = loads.snapshot_as_of(both).where("collection_id = 8").collect()
    assert sorted(r.image_id for r in shown) == ["c", "c", "e"]
    restored = loads.rollback_rows(both, 8, 1).collect()
    assert [(r.collection_id, r.load_id, r.image_id) for r in restored] == [(8, 4, "c")] * 2
    assert loads.rollback_rows(both, 7, 1).count() == 4
    with pytest.raises(ValueError):
        loads.rollback_rows(both, 8, 2)
