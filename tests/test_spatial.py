"""Spatial searches and joins against brute force, on rows the tests build."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from geopix.functions.distance import haversine_py
from geopix.operators import  search
from geopix.operators.ranking import rank_rows
from geopix.sources.sinks import scan_table, write_partitioned
from geopix.sources.tables import PHOTO_SCHEMA


def _photos(spark, n=1500, seed=11):
    """Made-up photos: clusters at the antimeridian, both poles, the origin, plus odd rows."""
    rnd = random.Random(seed)
    centres = [(0.0, 179.99), (0.0, -179.99), (89.95, 10.0), (-89.95, -120.0), (0.0, 0.0), (40.0, -74.0)]
    rows = []
    for i in range(n):
        clat, clon = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, clat + rnd.uniform(-0.2, 0.2)))
        lon = clon + rnd.uniform(-0.2, 0.2)
        lon = (lon + 180.0) % 360.0 - 180.0
        rows.append((f"img_{i:05d}", i % 7, f"Town Photo {i}", lat, lon, "sunset,urban", None))
    # Odd rows: missing coordinates, a stack of copies at one point, a duplicate id.
    rows += [("img_90000", 1, None, None, 5.0, None, None), ("img_90001", 1, "", 5.0, None, "", None)]
    rows += [(f"img_8{j:04d}", 3, "Spot Photo", 40.0, -74.0, "night", None) for j in range(40)]
    rows += [("img_00001", 9, "Town Photo 1 (edited)", rows[1][3], rows[1][4], "urban", None)]
    return spark.createDataFrame(rows, PHOTO_SCHEMA)


def _brute(rows, lat, lon, radius_m):
    out = []
    for r in rows:
        if r.latitude is None or r.longitude is None:
            continue
        d = haversine_py(lat, lon, r.latitude, r.longitude)
        if d <= radius_m:
            out.append((d, r.image_id))
    return sorted(out)


CENTRES = [(0.0, 180.0, 30.0), (0.0, -179.95, 5.0), (90.0, 0.0, 40.0), (-89.99, 60.0, 25.0),
           (0.0, 0.0, 0.0), (40.0, -74.0, 0.0), (40.0, -74.0, 12.0), (10.0, 10.0, 20000.0)]


@pytest.mark.parametrize("lat,lon,km", CENTRES)
def test_radius_search_equals_brute_force(spark, lat, lon, km):
    photos = _photos(spark)
    rows = photos.collect()
    got = search.radius_search(photos, lat, lon, km).orderBy("rank").collect()
    want = _brute(rows, lat, lon, km * 1000)
    assert sorted(r.image_id for r in got) == sorted(i for _, i in want)
    assert [r.distance_m for r in got] == pytest.approx([d for d, _ in want], rel=1e-9, abs=1e-6)
    keys = [(r.distance_m, r.image_id) for r in got]
    assert keys == sorted(keys)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("lat,lon,km", CENTRES)
@pytest.mark.parametrize("precision", [None, 3])
def test_pruned_search_equals_full_scan(spark, tmp_path, lat, lon, km, precision):
    photos = _photos(spark)
    path = str(tmp_path / "stored")
    write_partitioned(photos, path, partition_precision=precision)
    table = scan_table(spark, path)
    full = sorted((r.image_id, r.rank) for r in search.radius_search(photos, lat, lon, km).collect())
    pruned = sorted((r.image_id, r.rank) for r in search.radius_search_pruned(table, lat, lon, km).collect())
    assert pruned == full


def test_pruned_search_plans_partition_filter(spark, tmp_path):
    path = str(tmp_path / "stored")
    write_partitioned(_photos(spark), path, partition_precision=3)
    hits = search.radius_search_pruned(scan_table(spark, path), 40.0, -74.0, 5, limit=100)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "cell" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "PushedFilters" in plan


def test_all_digit_cell_reads_back_as_text(spark, tmp_path):
    # A point whose precision-3 cell is '012'.
    photos = spark.createDataFrame([("img_00001", 1, "x", -85.0, -170.0, "a", None)], PHOTO_SCHEMA)
    path = str(tmp_path / "stored")
    write_partitioned(photos, path, partition_precision=3)
    row = scan_table(spark, path).first()
    assert row.cell == row.spatial_index[:3] and isinstance(row.cell, str)


def test_layout_is_read_from_the_folder_names(spark, tmp_path):
    from geopix.sources.sinks import read_layout

    path = str(tmp_path / "stored")
    assert read_layout(spark, path) is None
    assert write_partitioned(_photos(spark, n=60), path) == 2
    assert read_layout(spark, path) == 2
    with pytest.raises(ValueError):
        write_partitioned(_photos(spark, n=6), path, partition_precision=3, mode="append")
    write_partitioned(_photos(spark, n=6), path, mode="append")
    assert scan_table(spark, path).where(F.length("cell") != 2).count() == 0


@pytest.mark.parametrize("lat,lon,k", [(0.0, 180.0, 7), (90.0, 10.0, 3), (-45.0, -120.0, 40), (40.0, -74.0, 0),
                                       (40.0, -74.0, 10_000)])
def test_pruned_nearest_equals_full_scan(spark, tmp_path, lat, lon, k):
    photos = _photos(spark)
    path = str(tmp_path / "stored")
    write_partitioned(photos, path)
    full = search.knn_search(photos, lat, lon, k).collect()
    pruned = search.knn_search_pruned(scan_table(spark, path), lat, lon, k).collect()
    assert sorted((r.rank, r.distance_m) for r in pruned) == sorted((r.rank, r.distance_m) for r in full)


def test_knn_search_is_prefix_of_full_order(spark):
    photos = _photos(spark)
    rows = photos.collect()
    for lat, lon in [(0.0, 180.0), (89.99, -100.0), (40.0, -74.0)]:
        got = [r.image_id for r in search.knn_search(photos, lat, lon, 25).orderBy("rank").collect()]
        want = [i for _, i in _brute(rows, lat, lon, math.inf)][:25]
        assert sorted(got) == sorted(want)


def test_knn_zero_and_large_k(spark):
    photos = _photos(spark, n=30)
    assert search.knn_search(photos, 0.0, 0.0, 0).count() == 0
    located = photos.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()
    assert search.knn_search(photos, 0.0, 0.0, 10_000).count() == located
    with pytest.raises(ValueError):
        search.knn_search(photos, 0.0, 0.0, -1)
    with pytest.raises(ValueError):
        search.radius_search(photos, 95.0, 0.0, 1)


def _requests(spark):
    rows = [(i, lat, lon, km, k, lim) for i, (lat, lon, km, k, lim) in enumerate([
        (0.0, 180.0, 30.0, 5, None), (0.0, -179.95, 5.0, 50, 3), (90.0, 0.0, 40.0, 1, 10),
        (-89.99, 60.0, 25.0, 7, None), (40.0, -74.0, 0.0, 45, 0), (40.0, -74.0, 12.0, 0, 1000),
        (10.0, 10.0, 20000.0, 10_000, 20), (-45.0, 100.0, 1.0, 3, None)])]
    return spark.createDataFrame(rows, "request_id long, latitude double, longitude double, "
                                       "radius_km double, k int, result_limit int")


def test_distributed_rank_equals_window_rank(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(3), float(rnd.randrange(50)), f"id{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g long, d double, id string").repartition(7)
    order = [F.col("d").asc(), F.col("id").asc()]
    by_window = F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long")
    a = sorted(tuple(r) for r in df.withColumn("rank", by_window).collect())
    b = sorted(tuple(r) for r in rank_rows(df, order, ["g"]).collect())
    c = sorted(tuple(r) for r in rank_rows(df, order).collect())
    assert a == b
    assert [r[3] for r in sorted(c, key=lambda r: (r[1], r[2]))] == list(range(1, 2001))


def _crowd(spark, n=3000):
    """Made-up photos at ``n`` different points within about ten metres."""
    rnd = random.Random(5)
    rows = [(f"img_{i:05d}", 1, None, 40.0 + rnd.uniform(0, 1e-4), -74.0 + rnd.uniform(0, 1e-4), None, None) for i in range(n)]
    return spark.createDataFrame(rows, PHOTO_SCHEMA)
