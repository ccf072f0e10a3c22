"""Validation and ingest of raw photo uploads.

Raw uploads carry coordinates as the client sent them: text that may be
blank, ``NaN``, ``40,7128``, ``N/A`` or ``4.07e+01``, sometimes only a WKT
``POINT(lon lat)``.  A record is valid when

* ``image_id`` is ``img_`` plus five or more ASCII digits,
* it has a location: both coordinate texts non-blank (then each must be a
  decimal number once trimmed), otherwise a ``POINT(x y)`` / ``POINT (x y)``
  text with x the longitude,
* latitude lies in [-90, 90] and longitude in [-180, 180].

A rejected record gets the first failing reason: ``bad_image_id``,
``missing_location``, ``bad_number`` or ``out_of_range``.  Delivery is at
least once, so records are identified by ``upload_id`` and redelivered
copies collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopix.functions.geohash import geohash_cell_xy, with_geohash
from geopix.functions.text import IMAGE_ID_PATTERN, parse_decimal, parse_wkt_point
from geopix.operators.sizing import broadcast_if_small
from geopix.sources.sinks import DEFAULT_PARTITION_PRECISION, read_layout, scan_table, stored_schema, write_partitioned
from geopix.sources.tables import PHOTO_COLUMNS, UPLOAD_COLUMNS, UPLOAD_V2_EXTRA

REJECT_REASONS = ("bad_image_id", "missing_location", "bad_number", "out_of_range")

# Most characters of a cell's name by which an append chooses the folders it looks into: at most 32,768 names.
LOOKUP_CHARACTERS = 3

INGEST_EXTRA = [
    T.StructField("upload_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
]
INGEST_COLUMNS = PHOTO_COLUMNS + ["upload_id", "received_at", "spatial_index"]


def _nonblank(c) -> F.Column:
    return c.isNotNull() & c.rlike(r"(?U)\S")


def check_uploads(raw: DataFrame) -> DataFrame:
    """Add parsed ``_lat``/``_lon`` and ``reject_reason`` (null for a valid record).

    The point comes out of a one-element array, so its texts are parsed once a row
    and not again in every filter and expression that uses it.
    """
    texts = _nonblank(F.col("latitude")) & _nonblank(F.col("longitude"))
    wx, wy = parse_wkt_point("location_wkt")
    lat = F.when(texts, parse_decimal("latitude")).otherwise(wy)
    lon = F.when(texts, parse_decimal("longitude")).otherwise(wx)
    staged = raw.select("*", F.inline(F.array(F.struct(lat.alias("_lat"), lon.alias("_lon")))))
    parsed = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    in_range = F.col("_lat").between(-90.0, 90.0) & F.col("_lon").between(-180.0, 180.0)
    reason = (
        F.when(~F.coalesce(F.col("image_id").rlike(IMAGE_ID_PATTERN), F.lit(False)), F.lit("bad_image_id"))
        .when(parsed & in_range, F.lit(None))
        .when(parsed, F.lit("out_of_range"))
        .when(texts | _nonblank(F.col("location_wkt")), F.lit("bad_number"))
        .otherwise(F.lit("missing_location"))
    )
    return staged.withColumn("reject_reason", reason)


def enforce_schema(raw: DataFrame) -> DataFrame:
    """Every raw row conformed to stored types, with its reject reason.

    ``latitude`` and ``longitude`` become doubles for valid rows and null for
    rejected ones; other columns are copied unchanged.
    """
    checked = check_uploads(raw)
    ok = F.col("reject_reason").isNull()
    return checked.select(
        "upload_id",
        "batch_id",
        "image_id",
        "owner_id",
        "title",
        F.when(ok, F.col("_lat")).alias("latitude"),
        F.when(ok, F.col("_lon")).alias("longitude"),
        "tags",
        "date_taken",
        "received_at",
        "reject_reason",
    )


def parse_wkt_points(raw: DataFrame) -> DataFrame:
    """x (longitude) and y (latitude) of every upload that carries WKT text, no range checks."""
    x, y = parse_wkt_point(F.col("location_wkt"))
    return raw.where(F.col("location_wkt").isNotNull()).select(
        "upload_id", "location_wkt", x.alias("x"), y.alias("y")
    )


def valid_records(raw: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Valid records, one row per upload_id, as stored photo rows with the precision-6 geohash."""
    checked = check_uploads(raw).where(F.col("reject_reason").isNull())
    rows = checked.select(
        "image_id",
        "owner_id",
        "title",
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        "tags",
        "date_taken",
        "upload_id",
        "received_at",
        *extra,
    ).dropDuplicates(["upload_id"])
    return with_geohash(rows, "spatial_index", 6)


def rejected_records(raw: DataFrame) -> DataFrame:
    """Rejected records, one row per upload_id, raw columns plus ``reject_reason``."""
    checked = check_uploads(raw).where(F.col("reject_reason").isNotNull())
    return checked.select(*UPLOAD_COLUMNS, "reject_reason").dropDuplicates(["upload_id"])


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Rejected records per delivery batch and reason, copies counted once."""
    checked = check_uploads(raw).where(F.col("reject_reason").isNotNull())
    return checked.groupBy("batch_id", "reject_reason").agg(
        F.count_distinct("upload_id").alias("rejected")
    )


def verify_ingest_counts(raw: DataFrame) -> DataFrame:
    """Per batch: raw rows, distinct records, accepted, rejected and cells touched.

    Copies of a record are identical, so rows are first collapsed per
    (batch_id, upload_id) with their copy count; everything after that is a
    plain aggregate over records.
    """
    checked = check_uploads(raw)
    # Cells are compared as integer coordinates, one-to-one with their geohash.
    gx, gy = geohash_cell_xy("_lat", "_lon", 6)
    accepted = F.col("reject_reason").isNull()
    records = checked.groupBy("batch_id", "upload_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("reject_reason", ignorenulls=True).alias("reject_reason"),
        F.first(F.when(accepted, gx), ignorenulls=True).alias("_gx"),
        F.first(F.when(accepted, gy), ignorenulls=True).alias("_gy"),
    )
    ok = F.col("reject_reason").isNull()
    return records.groupBy("batch_id").agg(
        F.sum("copies").cast("long").alias("rows_received"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(ok, F.lit(1))).alias("accepted"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.count_distinct("_gx", "_gy").alias("cells"),
    )


def evolve_schema(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of both upload formats by column name; old rows get null for the new columns."""
    combined = old.unionByName(new, allowMissingColumns=True)
    ordered = list(old.columns) + [c for c in new.columns if c not in old.columns]
    return combined.select(*ordered)


def late_upload_report(raw: DataFrame) -> DataFrame:
    """Per batch: records, records received before the latest time of earlier batches, worst lateness.

    Batch maxima are one row per batch, so the running maximum over earlier
    batches is a window over a small table; it is joined back on batch_id.
    """
    records = raw.select("batch_id", "upload_id", "received_at").dropDuplicates(["upload_id"])
    per_batch = records.groupBy("batch_id").agg(F.max("received_at").alias("_batch_max"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_id", F.max("_batch_max").over(earlier).alias("_mark"))
    lateness = F.expr("timestampdiff(MICROSECOND, received_at, _mark)") / F.lit(1e6)
    late = F.col("_mark").isNotNull() & (F.col("received_at") < F.col("_mark"))
    return (
        records.join(broadcast_if_small(marks), "batch_id")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(late, F.lit(1))).alias("late"),
            F.max(F.when(late, lateness)).alias("max_lateness_s"),
        )
    )


# --- writing the stored table ----------------------------------------------------


def _expect_counts(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("spatial_index").alias("c")).first()
    return int(row["n"]), int(row["c"])


def ingest_uploads(
    spark: SparkSession,
    raw: DataFrame,
    table_path: str,
    quarantine_path: str,
    partition_precision: int | None = None,
    extra: list[T.StructField] | None = None,
) -> DataFrame:
    """Validate raw uploads, quarantine the rejects, overwrite the stored table and read it back.

    The read-back table is checked against the validated records: same row
    count and same number of distinct cells, or the load fails.
    """
    extra = list(extra or [])
    extra_names = [f.name for f in extra]
    valid = valid_records(raw, extra_names)
    rejected_records(raw).write.mode("overwrite").partitionBy("reject_reason").parquet(quarantine_path)
    precision = write_partitioned(valid.drop("spatial_index"), table_path, partition_precision)
    schema = stored_schema(INGEST_EXTRA + extra)
    stored = scan_table(spark, table_path, precision, schema).drop("cell")
    expected = _expect_counts(valid)
    found = _expect_counts(stored)
    if expected != found:
        raise RuntimeError(f"ingest check failed: wrote (rows, cells) {expected}, read back {found}")
    return stored.select(*INGEST_COLUMNS, *extra_names)


def ingest_mixed_formats(
    spark: SparkSession,
    old: DataFrame,
    new: DataFrame,
    table_path: str,
    quarantine_path: str,
    partition_precision: int | None = None,
) -> DataFrame:
    """Ingest old- and new-format uploads into one table that gains the new columns."""
    combined = evolve_schema(old, new)
    extra = [f for f in UPLOAD_V2_EXTRA if f.name in combined.columns]
    return ingest_uploads(spark, combined, table_path, quarantine_path, partition_precision, extra)


def append_upload_batch(
    spark: SparkSession,
    table_path: str,
    raw: DataFrame,
    batch_id: int,
    partition_precision: int | None = None,
) -> DataFrame:
    """Validate one batch and append its records to the stored table; a rerun adds nothing.

    Records whose upload_id is already stored are skipped.  A record is looked
    for only in the cell folders of the batch, by a semi-join against the batch's
    ids, so only a batch-sized set of ids ever moves.
    """
    batch = valid_records(raw.where(F.col("batch_id") == F.lit(batch_id)))
    schema = stored_schema(INGEST_EXTRA)
    depth = min(partition_precision or read_layout(spark, table_path) or DEFAULT_PARTITION_PRECISION, LOOKUP_CHARACTERS)
    cells = [r[0] for r in batch.select(F.substring("spatial_index", 1, depth)).distinct().collect()]
    stored = scan_table(spark, table_path, partition_precision, schema).where(F.substring("cell", 1, depth).isin(cells))
    ids = broadcast_if_small(batch.select("upload_id"))
    present = stored.select("upload_id").where(F.col("upload_id").isNotNull()).join(
        ids, "upload_id", "left_semi"
    )
    fresh = batch.join(present, "upload_id", "left_anti")
    write_partitioned(
        fresh.select(*PHOTO_COLUMNS, "upload_id", "received_at"),
        table_path,
        partition_precision,
        mode="append",
    )
    return scan_table(spark, table_path, partition_precision, schema).drop("cell")


def upsert_uploads(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge valid uploads into stored photos by image_id, keeping each photo's newest upload.

    The newest upload per image_id (latest received_at, then largest
    upload_id) is a ``max`` over a struct, so partial aggregation bounds the
    work even for a photo that is re-sent many times.  Stored rows of those
    image_ids are replaced; all other stored rows stay, duplicates included.
    """
    valid = valid_records(raw)
    payload = ["owner_id", "title", "latitude", "longitude", "tags", "date_taken"]
    newest = valid.groupBy("image_id").agg(
        F.max(F.struct("received_at", "upload_id", *payload)).alias("_v")
    )
    uploads = newest.select(
        "image_id",
        *[F.col(f"_v.{c}").alias(c) for c in payload],
        F.lit("upload").alias("source"),
        F.col("_v.upload_id").alias("upload_id"),
    )
    # Replaced ids are usually few next to the stored table; when their count
    # allows, they are broadcast and the stored rows are filtered in place.
    replaced = broadcast_if_small(newest.select("image_id"))
    kept = stored.join(replaced, "image_id", "left_anti").select(
        "image_id", *payload, F.lit("stored").alias("source"), F.lit(None).cast("long").alias("upload_id")
    )
    return kept.unionByName(uploads)
