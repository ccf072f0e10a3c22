"""Column expressions against known values and an independent bisection encoder."""

import math
import random

import pytest
from pyspark.sql import functions as F

from geopix.functions.distance import haversine_m, planar_deg
from geopix.functions.geohash import GEOHASH_ALPHABET, geohash
from geopix.functions.text import first_word, parse_decimal, parse_wkt_point, tag_array


def bisection_geohash(lat, lon, precision):
    """Textbook geohash: halve the longitude and latitude intervals in turn."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, even, out, value, n = [], True, [], 0, 0
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bit = 1 if lon >= mid else 0
            lon_lo, lon_hi = (mid, lon_hi) if bit else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bit = 1 if lat >= mid else 0
            lat_lo, lat_hi = (mid, lat_hi) if bit else (lat_lo, mid)
        even = not even
        value = (value << 1) | bit
        n += 1
        if n == 5:
            out.append(GEOHASH_ALPHABET[value])
            value = n = 0
    return "".join(out)


KNOWN = [
    (40.7580, -73.9855, "dr5ru7v"),
    (40.7589, -73.9851, "dr5ru7v"),
    (40.7829, -73.9654, "dr72hbk"),
    (51.5079, -0.0877, "gcpvn08"),
    (0.0, 0.0, "s000000"),
    (90.0, 180.0, "zzzzzzz"),
    (-90.0, -180.0, "0000000"),
]


def test_geohash_known_values(spark):
    df = spark.createDataFrame(KNOWN, "lat double, lon double, expected string")
    rows = df.select("expected", geohash("lat", "lon", 7).alias("got")).collect()
    assert [(r.expected, r.got) for r in rows] == [(r.expected, r.expected) for r in rows]


def test_geohash_matches_bisection_on_random_points(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(3000)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    cols = [geohash("lat", "lon", p).alias(f"g{p}") for p in (1, 2, 5, 6, 9, 12)]
    for row in df.select("lat", "lon", *cols).collect():
        for p in (1, 2, 5, 6, 9, 12):
            assert row[f"g{p}"] == bisection_geohash(row.lat, row.lon, p)


def test_geohash_nulls_and_out_of_range(spark):
    rows = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (91.0, 0.0), (0.0, 181.0), (None, None)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert all(r[0] is None for r in df.select(geohash("lat", "lon", 6)).collect())


def test_geohash_prefix_law(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(500)],
                               "lat double, lon double")
    rows = df.select(geohash("lat", "lon", 4).alias("a"), geohash("lat", "lon", 8).alias("b")).collect()
    assert all(r.b.startswith(r.a) for r in rows)


DISTANCES = [
    (40.7580, -73.9855, 40.7589, -73.9851, 105.594, 0.000985),
    (40.7580, -73.9855, 40.7829, -73.9654, 3245.164, 0.032000),
    (40.7580, -73.9855, 51.5079, -0.0877, 5568352.174, 74.675600),
    (51.5074, -0.1278, 48.8566, 2.3522, 343556.535, 3.630033),
    (0.0, 179.99, 0.0, -179.99, 2223.902, 359.980000),
    (89.99, 0.0, 89.99, 180.0, 2223.902, 180.000000),
    (0.0, 0.0, 0.0, 180.0, 20015114.442, 180.000000),
]


def test_distances_known_values(spark):
    df = spark.createDataFrame(DISTANCES, "a double, b double, c double, d double, h double, p double")
    for r in df.select("h", "p", haversine_m("a", "b", "c", "d").alias("hv"),
                       planar_deg("a", "b", "c", "d").alias("pl")).collect():
        assert r.hv == pytest.approx(r.h, abs=1e-3)
        assert r.pl == pytest.approx(r.p, abs=1e-6)


def test_haversine_null_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0, 0.0, 0.0), (float("nan"), 1.0, 0.0, 0.0)],
                               "a double, b double, c double, d double")
    assert [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()] == [None, None]


def test_first_word(spark):
    # Made-up titles, including blanks, tabs and a no-break space.
    rows = [("Port Kessa Photo 1",), ("  Oslo Photo 2",), ("lower case\t",), ("",), ("   ",),
            (None,), (" Zürich Photo",), ("IMG_1234.JPG",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(first_word("t")).collect()]
    assert got == ["Port", "Oslo", "lower", None, None, None, "Zürich", "IMG_1234.JPG"]


def test_tag_array(spark):
    rows = [("sunset, URBAN ,sunset,",), ("suburban",), (None,), ("",), ("café,Cafe",)]
    df = spark.createDataFrame(rows, "t string")
    got = [sorted(r[0]) for r in df.select(tag_array("t")).collect()]
    assert got == [["sunset", "urban"], ["suburban"], [], [], ["cafe", "café"]]


def test_parse_decimal(spark):
    rows = ["40.7128", " -73.9 ", "4.07e+01", "NaN", "40,7128", "N/A", "-", "", None, "1.", "+5"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [40.7128, -73.9, 40.7, None, None, None, None, None, None, None, 5.0]


def test_parse_wkt(spark):
    rows = ["POINT(1e-05 2)", "POINT (-73.5 40.25)", "POINT EMPTY", "POINT(abc def)", "POINT(1.5)",
            "LINESTRING(1 2, 3 4)", None]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    x, y = parse_wkt_point(F.col("t"))
    got = [(r[0], r[1]) for r in df.select(x, y).collect()]
    assert got == [(1e-05, 2.0), (-73.5, 40.25), (None, None), (None, None), (None, None),
                   (None, None), (None, None)]
    assert math.isclose(got[0][0], 1e-05)
