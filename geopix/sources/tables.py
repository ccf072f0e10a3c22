"""Declared schemas of the photo tables, and readers that always use them.

Reading with a declared schema keeps types stable: an all-digit geohash
directory such as ``012`` stays text, and a batch with a drifted type fails
loudly instead of being inferred into something else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PHOTO_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("tags", T.StringType()),
        T.StructField("date_taken", T.TimestampNTZType()),
    ]
)
PHOTO_COLUMNS = [f.name for f in PHOTO_SCHEMA.fields]

PLACE_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("kind", T.StringType()),
    ]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("image_id", T.StringType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("location_wkt", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("date_taken", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
UPLOAD_COLUMNS = [f.name for f in UPLOAD_SCHEMA.fields]

DEVICE_TYPE = T.StructType(
    [T.StructField("make", T.StringType()), T.StructField("model", T.StringType())]
)
UPLOAD_V2_EXTRA = [
    T.StructField("accuracy_m", T.DoubleType()),
    T.StructField("altitude_m", T.DoubleType()),
    T.StructField("device", DEVICE_TYPE),
]
UPLOAD_V2_SCHEMA = T.StructType(UPLOAD_SCHEMA.fields + UPLOAD_V2_EXTRA)

LOAD_COLUMNS_SCHEMA = [
    T.StructField("load_id", T.LongType()),
    T.StructField("collection_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("loaded_by", T.StringType()),
    T.StructField("load_mode", T.StringType()),
]
LOAD_SCHEMA = T.StructType(LOAD_COLUMNS_SCHEMA + PHOTO_SCHEMA.fields)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("radius_km", T.DoubleType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("result_limit", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# Stored table: the photo columns plus the precision-6 geohash.
STORED_SCHEMA = T.StructType(PHOTO_SCHEMA.fields + [T.StructField("spatial_index", T.StringType())])

SCHEMAS = {
    "geo_photos": PHOTO_SCHEMA,
    "places": PLACE_SCHEMA,
    "photo_uploads": UPLOAD_SCHEMA,
    "photo_uploads_v2": UPLOAD_V2_SCHEMA,
    "photo_loads": LOAD_SCHEMA,
    "search_requests": REQUEST_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the named photo tables from ``tables_dir`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
