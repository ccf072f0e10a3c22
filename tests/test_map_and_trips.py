"""Trips, crowding, map tiles, tag suggestions and searches around many centres, on made-up photos."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from geopix.functions.distance import haversine_py
from geopix.operators import close_points, crowding
from geopix.operators.anonymity import public_extract
from geopix.operators.stored_search import cells_touched, radius_search_at
from geopix.operators.tags import suggest_tags
from geopix.operators.trips import account_trips
from geopix.plans import map_jobs
from geopix.sources.sinks import scan_table, write_partitioned
from geopix.sources.tables import PHOTO_SCHEMA
from geopix.sources.tiles import read_tiles, tiles_in_view, write_tiles
from tests.compare import assert_same, data_dir, duck


@pytest.mark.parametrize("name", ["account_trips", "cell_crowding", "map_tiles", "suggested_tags", "photos_near_places", "public_extract"])
def test_jobs_match_sql(spark, name):
    path = data_dir("odd")
    assert_same(getattr(map_jobs, name)(spark, path), duck(path), getattr(map_jobs, f"{name.upper()}_SQL"))


def photos(spark, columns, rows):
    """Photos with the given columns (names joined by blanks); the others are null."""
    types = {f.name: f.dataType.simpleString() for f in PHOTO_SCHEMA}
    table = spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in columns.split()))
    return table.select(*[(F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in PHOTO_SCHEMA])


# --- trips ---------------------------------------------------------------------


def test_one_account_spread_over_many_tasks(spark):
    rng, start = np.random.default_rng(1), dt.datetime(2024, 1, 1)
    minutes = np.cumsum(rng.choice([1, 30, 60 * 24, 60 * 24 + 1, 60 * 50], 3000, p=[0.6, 0.3, 0.04, 0.03, 0.03]))
    taken = [(1, start + dt.timedelta(minutes=int(m)), f"i{i:04}", float(rng.uniform(-60, 60)), float(rng.uniform(-180, 180))) for i, m in enumerate(minutes)]
    taken += [(2, start, "a", 1.0, 1.0), (2, start, "a", 1.0, 1.0), (None, start, "b", 1.0, 1.0)]
    table = photos(spark, "owner_id date_taken image_id latitude longitude", taken + [(1, None, "c", 1.0, 1.0), (3, start, "d", None, 1.0)])

    expected, last = {}, {}
    for owner, when, _, lat, lon in taken:
        number, before = last.get(owner, (0, None))
        if before is None or when - before[0] > dt.timedelta(hours=24):
            number, before = number + 1, None
        trip = expected.setdefault((owner, number), [0, when, when, 0.0])
        trip[0], trip[2] = trip[0] + 1, when
        trip[3] += haversine_py(before[1], before[2], lat, lon) / 1000 if before else 0
        last[owner] = (number, (when, lat, lon))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep the account in several tasks
    try:
        found = {(r.owner_id, r.trip): [r.photos, r.started_at, r.ended_at, pytest.approx(r.path_km)] for r in account_trips(table.repartition(7)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert expected == found
    assert account_trips(table.limit(0)).collect() == []


# --- crowding ------------------------------------------------------------------


def plain_neighbours(points, radius_m):
    lat, lon = np.radians(np.array(points).T)
    a = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    return (2 * 6_371_008.8 * np.arcsin(np.sqrt(np.minimum(a, 1))) <= radius_m).sum(axis=1) - 1


@pytest.mark.parametrize("radius_m", [0.0, 30.0, 5_000.0])
def test_neighbours_over_many_small_tiles(spark, monkeypatch, radius_m):
    monkeypatch.setattr(close_points, "TILE_POINTS", 20)
    rng = np.random.default_rng(4)
    spots = [(89.9998, 10.0), (-89.99, -170.0), (10.0, 180.0), (0.0, 0.0), (50.0, 8.0)]
    points = [(min(90.0, a + da), (b + db + 180) % 360 - 180) for a, b in spots for da, db in rng.normal(0, 0.0003, (200, 2)).tolist()]
    points += [(90.0, 120.0), (-90.0, 5.0), (10.0, 180.0), (10.0, -180.0), (10.0, 180.0)]
    around = crowding.neighbours_of_points(crowding.distinct_points(photos(spark, "latitude longitude", points)), radius_m)
    found = {(r.latitude, r.longitude): r.within - 1 for r in around.collect()}
    assert found == dict(zip(points, plain_neighbours(points, radius_m).tolist()))


def test_points_of_a_crowded_spot_are_sent_to_few_tiles(spark):
    spot = np.random.default_rng(5).normal(0, 0.0006, (60_000, 2)) + (40, -74)
    points = crowding.distinct_points(photos(spark, "latitude longitude", spot.tolist()))
    tiles, quarters = close_points._tiles(close_points._crowded_tiles(points))
    sent = pd.concat(close_points._deal(tiles, quarters, 100.0)([points.toPandas()]))
    assert sent.groupby("tile").size().max() <= 60_001
    assert len(sent) < 10 * 60_000  # one row for each cell on its circle's rim would be over a hundred for each point


# --- map tiles -----------------------------------------------------------------


def test_tiles_add_up_and_a_view_reads_its_own_folders(spark, tmp_path):
    rows = [("a", 40.7, -74.0), ("b", 40.7, -74.0), ("c", -33.8, 151.2), ("d", 90.0, 180.0), ("e", -90.0, -180.0), ("f", None, 1.0)]
    path = str(tmp_path / "tiles")
    write_tiles(photos(spark, "image_id latitude longitude", rows), path, 6)
    tiles = read_tiles(spark, path)
    by_zoom = {r.zoom: r.n for r in tiles.groupBy("zoom").agg(F.sum("photos").alias("n")).collect()}
    assert by_zoom == {z: 5 for z in range(7)}
    edges = {(r.x, r.y) for r in tiles.where("zoom = 6 and image_id in ('d', 'e')").collect()}
    assert edges == {(63, 0), (0, 63)}

    view = tiles_in_view(tiles, 6, 30, -80, 50, -70)
    assert [(r.photos, r.image_id, round(r.latitude, 6)) for r in view.collect()] == [(2, "a", 40.7)]
    assert [len(view.inputFiles()) > 0, {r.area for r in view.collect()}] == [True, {"1-1"}]
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(zoom" in plan and "area" in plan.split("PartitionFilters")[1].split("]")[0]
    across = tiles_in_view(tiles, 6, -80, 150, 80, -170)
    assert {r.image_id for r in across.collect()} == {"c"}
    assert {r.image_id for r in tiles_in_view(tiles, 6, -90, 150, 90, -170).collect()} == {"c", "d", "e"}


# --- tag suggestions -------------------------------------------------------------


def test_suggestions_are_votes_of_near_photos(spark):
    rows = [
        ("new", 40.0, -74.0, None), ("new", 40.0, -74.0, " , "), ("far", 50.0, 8.0, ""), ("nowhere", None, None, None),
        ("1", 40.001, -74.0, "Sunset,sea"), ("2", 40.0, -74.001, "sunset ,SEA,café,sea"), ("3", 40.008, -74.0, "art"), ("4", 40.0091, -74.0, "zoo,art"),
    ]
    found = suggest_tags(photos(spark, "image_id latitude longitude tags", rows), 1.0, 3).collect()
    assert sorted(map(tuple, found)) == sorted([("new", 1, "sea", 2), ("new", 2, "sunset", 2), ("new", 3, "art", 1)] * 2)
    assert suggest_tags(photos(spark, "image_id latitude longitude tags", rows), 1.0, 0).collect() == []


# --- searches around many centres ---------------------------------------------------


@pytest.mark.parametrize("precision", [1, 3, 4])
def test_any_stored_precision_gives_the_same_hits(spark, tmp_path, precision):
    spots = [("a", 40.0, -74.0), ("a", 40.0, -74.0), ("b", 40.05, -74.0), ("c", 10.0, 179.99), ("d", 89.99, 3.0), ("e", 0.0, 0.0)]
    path = str(tmp_path / "stored")
    write_partitioned(photos(spark, "image_id latitude longitude", spots), path, precision)
    centres = spark.createDataFrame([(1, 40.0, -74.0), (2, 10.0, -179.99), (3, 90.0, -100.0), (4, -50.0, 0.0)], "place_id long, latitude double, longitude double")
    found = radius_search_at(spark, path, precision, centres, 10).collect()
    assert sorted((r.place_id, r.rank, r.image_id) for r in found) == [(1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (2, 1, "c"), (3, 1, "d")]
    cells = scan_table(spark, path, precision).where(cells_touched(centres, 10, precision)).select("image_id").collect()
    assert "e" not in {r.image_id for r in cells} or precision == 1  # its folder is not read
    with pytest.raises(ValueError):
        radius_search_at(spark, path, precision + 1, centres, 10)
    with pytest.raises(ValueError):
        radius_search_at(spark, path, precision, centres, -1)
    with pytest.raises(ValueError):
        radius_search_at(spark, path, precision, centres.withColumn("latitude", F.lit(math.inf)), 10)


def test_published_cells_are_shared_by_enough_accounts(spark):
    # One busy spot, one shared by two accounts, one of a single account far away, and one photo without a location.
    rows = [(i, 10.0, 20.0) for i in range(3)] + [(1, 10.2, 20.2), (2, 10.2, 20.2), (3, 10.9, 20.9), (9, -60.0, -100.0), (9, None, 1.0)]
    photos = spark.createDataFrame([(*r, None, "a", "x") for r in rows], "owner_id long, latitude double, longitude double, date_taken timestamp, tags string, cell string")
    found = [r["cell"] for r in public_extract(photos, 3).collect()]
    lengths = sorted(len(c or "") for c in found)
    assert lengths[:2] == [0, 0] and lengths[-3:] == [6, 6, 6] and len({c for c in found if c and len(c) < 6}) == 1
    assert sorted(len(r["cell"] or "") for r in public_extract(photos, 1).collect()) == [0] + [6] * 7
    assert public_extract(photos.limit(0)).collect() == []
    with pytest.raises(ValueError):
        public_extract(photos, 0)
