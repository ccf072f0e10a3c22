"""The stored photo table laid out by geohash cell, and CSV / GeoJSON export.

Layout.  Rows keep ``spatial_index``, their precision-6 geohash, and the
table is partitioned by ``cell``, its first ``partition_precision``
characters: 2 unless the caller says otherwise, at most 1,024 folders of
about 1,250 by 625 km.  Readers take the precision from the folder names, so
there is no separate record that could be lost or disagree.  A search turns
its covering cells into a predicate on ``cell`` and Spark skips every other
directory.  Rows are range-partitioned on (cell, spatial_index, image_id)
before the write, so one crowded cell is split over many tasks and files
instead of landing in a single task, and every file is sorted by
``spatial_index`` so Parquet row-group statistics on the coordinates stay
tight.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopix.functions.geohash import check_precision, with_geohash
from geopix.sources.tables import PHOTO_SCHEMA

DEFAULT_PARTITION_PRECISION = 2
INDEX_PRECISION = 6

# Microsecond timestamps written as text, so that they read back unchanged.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def index_photos(photos: DataFrame, partition_precision: int = DEFAULT_PARTITION_PRECISION) -> DataFrame:
    """Add ``spatial_index`` (precision 6) and the directory column ``cell``."""
    check_precision(partition_precision)
    if partition_precision > INDEX_PRECISION:
        raise ValueError("partition precision cannot exceed the index precision 6")
    return with_geohash(photos, "spatial_index", INDEX_PRECISION).withColumn(
        "cell", F.substring(F.col("spatial_index"), 1, partition_precision)
    )


def _layout(indexed: DataFrame, num_partitions: int | None) -> DataFrame:
    keys = [F.col("cell").asc_nulls_first(), F.col("spatial_index").asc_nulls_first(),
            F.col("image_id").asc_nulls_first()]
    if not num_partitions:
        # An explicit count: adaptive execution would otherwise coalesce a small
        # table into one task that opens every cell's file in turn.
        spark = indexed.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
        )
    ranged = indexed.repartitionByRange(num_partitions, *keys)
    return ranged.sortWithinPartitions("cell", "spatial_index")


def read_layout(spark: SparkSession, path: str) -> int | None:
    """Length of the cell names of the stored table at ``path`` (None without any)."""
    try:
        return _cell_length(spark.read.schema("image_id string, cell string").parquet(path))
    except AnalysisException:
        return None


def _cell_length(stored: DataFrame) -> int | None:
    row = stored.where(F.col("cell").isNotNull()).select(F.length("cell")).first()
    return None if row is None else int(row[0])


def write_partitioned(
    photos: DataFrame,
    path: str,
    partition_precision: int | None = None,
    mode: str = "overwrite",
    num_partitions: int | None = None,
    max_records_per_file: int = 5_000_000,
) -> int:
    """Write photos as the stored table at ``path``, one directory per cell.

    ``mode="overwrite"`` replaces the whole table (static partition
    overwrite); ``mode="append"`` adds files next to the existing ones in
    the table's own precision.  Returns the precision used.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = photos.sparkSession
    recorded = read_layout(spark, path) if mode == "append" else None
    if recorded is not None and partition_precision is not None and recorded != partition_precision:
        raise ValueError(f"table at {path} is laid out at precision {recorded}, not {partition_precision}")
    precision = partition_precision or recorded or DEFAULT_PARTITION_PRECISION
    write_indexed(index_photos(photos, precision), path, mode, num_partitions, max_records_per_file)
    return precision


def write_indexed(
    indexed: DataFrame,
    path: str,
    mode: str,
    num_partitions: int | None = None,
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write rows of :func:`index_photos` to the table at ``path``, whose precision they must have."""
    (
        _layout(indexed, num_partitions)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("cell")
        .parquet(path)
    )


def stored_schema(extra: list[T.StructField] | None = None) -> T.StructType:
    fields = list(PHOTO_SCHEMA.fields) + (extra or [])
    fields += [T.StructField("spatial_index", T.StringType()), T.StructField("cell", T.StringType())]
    return T.StructType(fields)


def scan_table(
    spark: SparkSession,
    path: str,
    partition_precision: int | None = None,
    schema: T.StructType | None = None,
    if_empty: int = DEFAULT_PARTITION_PRECISION,
) -> DataFrame:
    """Open a stored table with its declared schema.

    The declared schema keeps all-digit cells such as ``012`` as text.  The
    ``cell`` column carries the prefix length in its metadata (read from the
    folder names unless given, ``if_empty`` without any), which the pruned search reads.
    """
    schema = schema or stored_schema()
    df = spark.read.schema(schema).parquet(path)
    if partition_precision is None:
        partition_precision = _cell_length(df) or if_empty
    meta = {"geohash_precision": int(partition_precision)}
    cols = [F.col(c).alias(c, metadata=meta) if c == "cell" else F.col(c) for c in df.columns]
    return df.select(*cols)


def write_and_read_back(
    spark: SparkSession,
    photos: DataFrame,
    path: str,
    partition_precision: int | None = None,
) -> DataFrame:
    """Overwrite the stored table at ``path`` and return it as read back (without ``cell``)."""
    precision = write_partitioned(photos, path, partition_precision)
    return scan_table(spark, path, precision).drop("cell")


# --- export -------------------------------------------------------------------

# Nulls are written as the conventional \N marker and empty text as "", so
# that both survive the round trip.  Spark reads a field equal to the null
# marker as null whether or not it was quoted, so text that starts with a
# backslash gets one more in front, which reading takes off again.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_TEXT_FORMAT,
    "timestampFormat": TIMESTAMP_TEXT_FORMAT,
}


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header; quoting keeps commas, quotes and blanks."""
    marked = df.select(*[
        F.when(F.startswith(F.col(f.name), F.lit("\\")), F.concat(F.lit("\\"), F.col(f.name)))
        .otherwise(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
    marked.write.mode(mode).options(**_CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType = PHOTO_SCHEMA) -> DataFrame:
    """Read an export of :func:`export_csv` back with the table's own types."""
    opts = dict(_CSV_OPTIONS)
    opts["emptyValue"] = ""
    marked = spark.read.schema(schema).options(**opts).option("multiLine", "true").option(
        "mode", "FAILFAST"
    ).csv(path)
    return marked.select(*[
        F.when(F.startswith(F.col(f.name), F.lit("\\")), F.expr(f"substring(`{f.name}`, 2)"))
        .otherwise(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def geojson_feature(df: DataFrame) -> DataFrame:
    """One JSON text per row: a GeoJSON Feature with a [lon, lat] point or null geometry."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    geometry = F.when(
        located,
        F.struct(
            F.lit("Point").alias("type"),
            F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"),
        ),
    )
    props = [c for c in ("image_id", "owner_id", "title", "tags", "date_taken") if c in df.columns]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*props).alias("properties"),
    )
    opts = {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_TEXT_FORMAT}
    return df.select(F.to_json(feature, opts).alias("value"))


def export_geojson(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write newline-delimited GeoJSON: one Feature per row, coordinates longitude first."""
    geojson_feature(df).write.mode(mode).text(path)


GEOJSON_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField("image_id", T.StringType()),
                    T.StructField("owner_id", T.LongType()),
                    T.StructField("title", T.StringType()),
                    T.StructField("tags", T.StringType()),
                    T.StructField("date_taken", T.TimestampNTZType()),
                ]
            ),
        ),
    ]
)


def read_geojson_export(spark: SparkSession, path: str) -> DataFrame:
    """Parse an export of :func:`export_geojson` back into flat columns."""
    opts = {"timestampNTZFormat": TIMESTAMP_TEXT_FORMAT, "mode": "FAILFAST"}
    parsed = spark.read.text(path).select(F.from_json("value", GEOJSON_SCHEMA, opts).alias("f"))
    return parsed.select(
        F.col("f.properties.image_id").alias("image_id"),
        F.col("f.properties.owner_id").alias("owner_id"),
        F.col("f.properties.title").alias("title"),
        F.col("f.properties.tags").alias("tags"),
        F.col("f.geometry.coordinates")[0].alias("lon"),
        F.col("f.geometry.coordinates")[1].alias("lat"),
        F.col("f.properties.date_taken").alias("date_taken"),
    )


__all__ = [
    "DEFAULT_PARTITION_PRECISION",
    "read_layout",
    "export_csv",
    "export_geojson",
    "geojson_feature",
    "index_photos",
    "read_csv_export",
    "read_geojson_export",
    "scan_table",
    "stored_schema",
    "write_and_read_back",
    "write_partitioned",
]
