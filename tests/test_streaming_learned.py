"""Streams with a stop and restart, estimates and learned summaries."""

import os
import random

from pyspark.sql import functions as F

from geopix.functions.distance import haversine_py
from geopix.operators import clusters
from geopix.sources.tables import PHOTO_SCHEMA, UPLOAD_SCHEMA
from geopix.sources.uploads import ingest_uploads
from geopix.streaming import uploads as streams


def _batch(spark, batch_id, start, n, late=False):
    # Made-up uploads; every fifth row is redelivered, every seventh has bad text.
    rows = []
    for i in range(start, start + n):
        lat = "N/A" if i % 7 == 0 else f"{(i % 80) - 40}.5"
        received = "2024-01-01 00:00:00" if late and i % 3 == 0 else f"2024-01-{batch_id:02d} 12:00:00"
        row = (i, batch_id, f"img_{i:05d}", 1, "t", lat, f"{(i % 300) - 150}.25", None, None, None, received)
        rows.append(row)
        if i % 5 == 0:
            rows.append(row)
    df = spark.createDataFrame(rows, "upload_id long, batch_id long, image_id string, owner_id long, "
                                     "title string, latitude string, longitude string, location_wkt string, "
                                     "tags string, date_taken string, received_at string")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in UPLOAD_SCHEMA.fields])


def _land(df, landing, i):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part{i}"))


def test_ingest_stream_survives_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    table, quarantine, ckpt = (str(tmp_path / n) for n in ("table", "quarantine", "ckpt"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    batches = [_batch(spark, 2, 0, 60), _batch(spark, 3, 60, 60, late=True), _batch(spark, 4, 100, 40)]
    import glob
    import shutil
    files = []
    for i, b in enumerate(batches):
        _land(b, src, i)
        files += sorted(glob.glob(os.path.join(src, f"part{i}", "part-*.parquet")))
    for i, f in enumerate(files[:1]):
        shutil.copyfile(f, os.path.join(landing, f"f{i}.parquet"))
    streams.start_ingest_stream(spark, landing, table, quarantine, ckpt).awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        shutil.copyfile(f, os.path.join(landing, f"f{i}.parquet"))
        os.utime(os.path.join(landing, f"f{i}.parquet"), (2_000_000_000 + i, 2_000_000_000 + i))
    streams.start_ingest_stream(spark, landing, table, quarantine, ckpt).awaitTermination()
    got = streams.read_ingested(spark, table)
    ids = [r.upload_id for r in got.collect()]
    want = {i for i in range(0, 140) if i % 7 != 0}
    assert len(ids) == len(set(ids)) and set(ids) == want


def test_files_that_wait_are_taken_in_one_trigger(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    for start in (0, 60):
        _batch(spark, 2, start, 60).repartition(4).write.mode("append").parquet(landing)
        query = streams.start_cell_count_stream(spark, landing, out, ckpt)
        query.awaitTermination()
        assert query.lastProgress["batchId"] == start // 60
    assert spark.read.parquet(out).agg(F.sum("records")).first()[0] == sum(i % 7 != 0 for i in range(120))


def _clustered(spark):
    rnd = random.Random(9)
    centres = {"Alder": (10.0, 20.0), "Brisk": (-30.0, 150.0), "Cove": (60.0, -179.9)}
    rows = []
    for i in range(3000):
        name = list(centres)[i % 3]
        lat, lon = centres[name]
        lon = ((lon + rnd.gauss(0, 0.05)) + 180.0) % 360.0 - 180.0
        rows.append((f"img_{i:05d}", i % 11, f"{name} Photo {i}", lat + rnd.gauss(0, 0.05), lon, "a", None))
    return spark.createDataFrame(rows, PHOTO_SCHEMA)


def test_city_prediction_held_out_accuracy(spark):
    photos = _clustered(spark)
    held = F.abs(F.hash("image_id")) % 5 == 0
    train = photos.where(~held)
    test = photos.where(held)
    model = clusters.city_model(train)
    pred = clusters.predict_city(model, test).collect()
    right = sum(1 for r in pred if r.predicted_city == r.title.split()[0])
    assert len(pred) > 400 and right / len(pred) > 0.98


def test_clusters_find_the_hotspots(spark):
    # Photos spread thinly over the whole Earth belong to no cluster.
    noise = [(f"img_{i:05d}", 1, "x", -80.0 + i % 160, -175.0 + 7.3 * (i // 160), None, None)
             for i in range(5000, 12000)]
    photos = _clustered(spark).unionByName(spark.createDataFrame(noise, PHOTO_SCHEMA))
    out = clusters.location_clusters(photos).collect()
    assert 2500 < sum(r.photos for r in out) <= 3010
    hotspots = [(10.0, 20.0), (-30.0, 150.0), (60.0, -179.9)]
    for lat, lon in hotspots:
        assert min(haversine_py(lat, lon, r.latitude, r.longitude) for r in out) < 20_000
    assert all(min(haversine_py(*h, r.latitude, r.longitude) for h in hotspots) < 30_000 for r in out)


def test_stream_appends_to_a_table_of_batch_ingest(spark, tmp_path):
    table, quarantine, landing, ckpt = (str(tmp_path / n) for n in ("table", "quarantine", "landing", "ckpt"))
    ingest_uploads(spark, _batch(spark, 2, 0, 40), table, quarantine, partition_precision=1)
    for start in (30, 60):
        _batch(spark, 3, start, 40).write.mode("append").parquet(landing)
        streams.start_ingest_stream(spark, landing, table, quarantine + "-stream", ckpt).awaitTermination()
    ids = [r.upload_id for r in streams.read_ingested(spark, table).collect()]
    assert sorted(ids) == [i for i in range(100) if i % 7 != 0]


def test_large_batch_that_is_replayed_adds_nothing(spark, tmp_path, monkeypatch):
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    monkeypatch.setattr(streams, "DEFAULT_BROADCAST_ROWS", 5)
    for start in (0, 0, 20):
        streams.ingest_batch(_batch(spark, 2, start, 40), table, quarantine, start)
    ids = [r.upload_id for r in streams.read_ingested(spark, table).collect()]
    assert sorted(ids) == [i for i in range(60) if i % 7 != 0]


def test_daily_counts_after_a_restart_and_a_lost_commit(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))

    def counted():
        query = streams.start_daily_count_stream(spark, landing, out, ckpt)
        query.awaitTermination()
        return sum(r.records for r in spark.read.parquet(out).collect())

    _batch(spark, 1, 0, 50).write.mode("append").parquet(landing)
    assert counted() == 50
    _batch(spark, 2, 30, 50).write.mode("append").parquet(landing)  # 20 of them were counted before
    assert counted() == 80
    os.remove(f"{ckpt}/commits/1")  # as if the stream had stopped before it noted that the batch was done
    if os.path.exists(f"{ckpt}/commits/.1.crc"):
        os.remove(f"{ckpt}/commits/.1.crc")
    assert counted() == 80
    assert not os.path.exists(f"{ckpt}/state")  # which would keep every record in the executors' memory
