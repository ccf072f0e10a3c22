"""Upload validation, stored-table writes and exports on rows the tests build."""

import pytest
from pyspark.sql import functions as F

from geopix.functions.geohash import with_geohash
from geopix.sources import uploads
from geopix.sources.sinks import export_csv, export_geojson, read_csv_export, read_geojson_export
from geopix.sources.tables import PHOTO_SCHEMA, UPLOAD_SCHEMA

# Made-up raw uploads covering every rejection reason and the accepted forms.
RAW = [
    (1, 10, "img_00001", 1, "A Photo 1", "40.5", "-73.5", None, "x", None, "2024-01-02 00:00:00"),
    (1, 10, "img_00001", 1, "A Photo 1", "40.5", "-73.5", None, "x", None, "2024-01-02 00:00:00"),
    (2, 10, "IMG 123", 1, "t", "1", "2", None, None, None, "2024-01-02 00:00:00"),
    (3, 10, None, 1, "t", "1", "2", None, None, None, "2024-01-02 00:00:00"),
    (4, 10, "img_00004", 1, "t", "", "2", None, None, None, "2024-01-02 00:00:00"),
    (5, 10, "img_00005", 1, "t", "NaN", "2", None, None, None, "2024-01-02 00:00:00"),
    (6, 11, "img_00006", 1, "t", "40,7", "2", None, None, None, "2024-01-03 00:00:00"),
    (7, 11, "img_00007", 1, "t", "91.25", "2", None, None, None, "2024-01-03 00:00:00"),
    (8, 11, "img_00008", 1, "t", None, None, "POINT (10.5 -20.25)", None, None, "2024-01-03 00:00:00"),
    (9, 11, "img_00009", 1, "t", None, None, "POINT EMPTY", None, None, "2024-01-03 00:00:00"),
    (10, 11, "img_00010", 1, "t", " 4.07e+01 ", " -7.4e1", None, None, None, "2024-01-03 00:00:00"),
    (11, 11, "img_00011", 1, "t", "N/A", "2", "POINT(1 2)", None, None, "2024-01-03 00:00:00"),
    (12, 11, "img_123", 1, "t", "1", "2", None, None, None, "2024-01-03 00:00:00"),
    (13, 11, "img_00013", 1, "t", None, None, "POINT(181.5 0)", None, None, "2024-01-03 00:00:00"),
]
EXPECTED = {1: None, 2: "bad_image_id", 3: "bad_image_id", 4: "missing_location", 5: "bad_number",
            6: "bad_number", 7: "out_of_range", 8: None, 9: "bad_number", 10: None, 11: "bad_number",
            12: "bad_image_id", 13: "out_of_range"}


@pytest.fixture()
def raw(spark):
    df = spark.createDataFrame([r[:9] + (None, r[10]) for r in RAW],
                               "upload_id long, batch_id long, image_id string, owner_id long, title string, "
                               "latitude string, longitude string, location_wkt string, tags string, "
                               "date_taken string, received_at string")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in UPLOAD_SCHEMA.fields])


def test_reasons(spark, raw):
    got = {r.upload_id: r.reject_reason for r in uploads.enforce_schema(raw).collect()}
    assert got == EXPECTED
    parsed = {r.upload_id: (r.latitude, r.longitude) for r in uploads.enforce_schema(raw).collect()}
    assert parsed[8] == (-20.25, 10.5) and parsed[10] == (40.7, -74.0) and parsed[5] == (None, None)


def test_quarantine_and_counts(spark, raw):
    q = {(r.batch_id, r.reject_reason): r.rejected for r in uploads.quarantine_report(raw).collect()}
    assert q[(10, "bad_image_id")] == 2 and q[(11, "bad_number")] == 3
    v = {r.batch_id: r for r in uploads.verify_ingest_counts(raw).collect()}
    assert (v[10].rows_received, v[10].records, v[10].accepted, v[10].rejected) == (6, 5, 1, 4)
    assert v[11].records == v[11].accepted + v[11].rejected


def test_ingest_dedupes_and_reads_back(spark, raw, tmp_path):
    out = uploads.ingest_uploads(spark, raw, str(tmp_path / "t"), str(tmp_path / "q"))
    assert sorted(r.upload_id for r in out.collect()) == [1, 8, 10]
    assert out.where(F.col("spatial_index").isNull()).count() == 0


def test_append_rerun_adds_nothing(spark, raw, tmp_path):
    path = str(tmp_path / "t")
    uploads.ingest_uploads(spark, raw.where("batch_id = 10"), path, str(tmp_path / "q"))
    first = uploads.append_upload_batch(spark, path, raw, 11).count()
    second = uploads.append_upload_batch(spark, path, raw, 11).count()
    assert first == second == 3


def test_upsert_keeps_newest_and_is_idempotent(spark, raw):
    stored = spark.createDataFrame(
        [("img_00008", 5, "old", 1.0, 1.0, "a", None), ("img_00008", 5, "old copy", 1.0, 1.0, "a", None),
         ("img_77777", 6, "keep", 2.0, 2.0, None, None)], PHOTO_SCHEMA)
    once = uploads.upsert_uploads(stored, raw)
    rows = sorted((r.image_id, r.source, r.upload_id) for r in once.collect())
    assert rows == [("img_00001", "upload", 1), ("img_00008", "upload", 8),
                    ("img_00010", "upload", 10), ("img_77777", "stored", None)]
    twice = uploads.upsert_uploads(once.drop("source", "upload_id"), raw)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_csv_and_geojson_round_trip(spark, tmp_path):
    # Made-up awkward values: commas, quotes, tabs, leading blanks, empty and null text.
    rows = [("img_00001", 1, 'say "hi", ok', 1.5, -2.25, " sunset,urban", None),
            ("img_00002", 2, "", None, 3.0, "", None),
            ("img_00003", None, None, -90.0, 180.0, None, None),
            ("img_00004", 4, "\ttab café", 0.1 + 0.2, 1e-05, "a,b,", None),
            ("img_00005", 5, "\\N", 1.0, 1.0, "\\\\N", None),
            ("img_00006", 6, "\\", 1.0, 1.0, 'line\nbreak \\"', None)]
    df = spark.createDataFrame(rows, PHOTO_SCHEMA).withColumn(
        "date_taken", F.lit("2024-02-29 23:59:59.123456").cast("timestamp_ntz"))
    export_csv(df, str(tmp_path / "csv"))
    back = read_csv_export(spark, str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    export_geojson(df, str(tmp_path / "gj"))
    gj = read_geojson_export(spark, str(tmp_path / "gj"))
    want = sorted((r.image_id, r.title, r.tags, r.longitude if r.latitude is not None else None)
                  for r in df.collect())
    assert sorted((r.image_id, r.title, r.tags, r.lon) for r in gj.collect()) == want


def test_texts_of_accepted_uploads_are_parsed_once(spark, capsys):
    raw = spark.createDataFrame([], UPLOAD_SCHEMA)
    accepted = uploads.check_uploads(raw).where("reject_reason is null")
    with_geohash(accepted, "spatial_index", 6, "_lat", "_lon").select("upload_id", "spatial_index").explain()
    # Both coordinates, each from its own text or from the point text.
    assert capsys.readouterr().out.count("regexp_extract(") == 4


def test_outcome_of_uploads_needs_one_parse(spark, capsys):
    checked = uploads.check_uploads(spark.createDataFrame([], UPLOAD_SCHEMA))
    outcome = checked.select("upload_id", "received_at", F.col("reject_reason").isNull().alias("accepted"))
    outcome.where("accepted or received_at is null").explain()
    assert capsys.readouterr().out.count("regexp_extract(") == 4
