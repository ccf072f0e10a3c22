"""Jobs without an exact SQL statement, checked against brute force on the test tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from geopix.operators import loads
from geopix.plans import derived_jobs, history_jobs, stats_jobs
from geopix.sources.tables import read_table
from tests.compare import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def path(request):
    return data_dir(request.param)


def test_distinct_cell_estimate(spark, path):
    exact = stats_jobs.count_by_cell(spark, path).where(F.col("spatial_index").isNotNull()).count()
    est = derived_jobs.approx_distinct_cells(spark, path).first().cells_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_cells(spark, path):
    counts = {r.spatial_index: r.photos for r in stats_jobs.count_by_cell(spark, path).collect()
              if r.spatial_index is not None}
    n = sum(counts.values())
    got = {r.spatial_index: r.photos_estimate for r in derived_jobs.approx_top_cells(spark, path).collect()}
    assert {c for c, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(v - counts[c]) <= 0.001 * n for c, v in got.items())


def test_rollback_job_restores_snapshot(spark, path):
    new = history_jobs.rollback_load(spark, path).collect()
    history = read_table(spark, path, "photo_loads")
    collection = history.agg(F.min("collection_id")).first()[0]
    ids = sorted({r.load_id for r in history.where(F.col("collection_id") == collection).collect()})
    target = ids[-2] if len(ids) > 1 else ids[-1]
    versions = spark.createDataFrame([(collection, target)], "collection_id long, v long")
    want = loads.snapshot_rows(history, versions).select("image_id", "title").collect()
    assert sorted((r.image_id, r.title or "") for r in new) == sorted((r.image_id, r.title or "") for r in want)
    assert {r.load_mode for r in new} <= {"overwrite"} and {r.loaded_by for r in new} <= {"rollback"}


def test_clusters_and_city_prediction_run_over_the_tables(spark, path):
    clusters = derived_jobs.location_clusters(spark, path).collect()
    located = read_table(spark, path, "geo_photos").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()
    assert 0 < sum(r.photos for r in clusters) <= located
    assert all(r.photos >= 20 and r.mean_distance_km < 20 for r in clusters)
    pred = derived_jobs.city_from_location(spark, path)
    assert pred.where(F.col("predicted_city").isNull()).count() == 0
