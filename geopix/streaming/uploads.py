"""Structured Streaming jobs over uploads and search requests as they land.

Sources are folders that delivery batches land in as Parquet files; each
stream reads them with a declared schema, oldest first.  A trigger takes all
files that wait, up to a bounded size, so a delivery in many small files costs
no more triggers than one in a large file.

Fault tolerance comes from two places:

* the streaming checkpoint (``checkpoint_path``) records which files each
  micro-batch read, so a restarted query resumes where it stopped;
* every sink write is idempotent, so a micro-batch that is replayed after a
  crash (written but not yet committed) changes nothing:
  - the ingested table skips records whose ``upload_id`` is already stored
    (a semi-join on (cell, upload_id), which lets Spark prune the stored
    table to the cells of the batch),
  - quarantine and request answers are written per micro-batch to their own
    ``batch=<epoch>`` folder with overwrite,
  - counted records are kept per micro-batch beside the checkpoint, in the same
    way, and running counts are written whole from them on every trigger.

Late records (received before rows already seen) are never dropped: no
watermark discards them; de-duplication by ``upload_id`` is exact.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geopix.functions.geohash import with_geohash
from geopix.operators.requests import serve_search_requests
from geopix.operators.sizing import DEFAULT_BROADCAST_ROWS, has_at_most
from geopix.session import materialize, new_output_dir
from geopix.sources.sinks import (
    DEFAULT_PARTITION_PRECISION,
    index_photos,
    scan_table,
    stored_schema,
    write_indexed,
)
from geopix.sources.tables import PHOTO_COLUMNS, REQUEST_SCHEMA, UPLOAD_SCHEMA
from geopix.sources.uploads import INGEST_EXTRA, check_uploads, rejected_records, valid_records


# Most bytes of landed files that one trigger takes; a single larger file is still taken whole.
BYTES_PER_TRIGGER = 1 << 30


def read_landing(spark: SparkSession, landing_dir: str, schema=UPLOAD_SCHEMA,
                 bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """A stream over Parquet files landing in ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _run(query_builder, trigger_available_now: bool) -> StreamingQuery:
    if trigger_available_now:
        query_builder = query_builder.trigger(availableNow=True)
    return query_builder.start()


def ingest_batch(batch: DataFrame, table_path: str, quarantine_path: str, epoch_id: int,
                 partition_precision: int = DEFAULT_PARTITION_PRECISION) -> None:
    """Append one micro-batch of uploads to the stored table, idempotently.

    A table that exists keeps its own layout; ``partition_precision`` is for a new one.
    """
    spark = batch.sparkSession
    try:
        stored = scan_table(spark, table_path, schema=stored_schema(INGEST_EXTRA), if_empty=partition_precision)
        precision = stored.schema["cell"].metadata["geohash_precision"]
    except AnalysisException:  # no table yet
        stored, precision = None, partition_precision
    batch = batch.persist()
    try:
        rejected_records(batch).write.mode("overwrite").parquet(
            os.path.join(quarantine_path, f"batch={epoch_id}")
        )
        # Written once, as the steps below read the valid records several times.
        fresh = materialize(index_photos(valid_records(batch), precision), "valid-uploads")
    finally:
        batch.unpersist()
    if stored is not None:
        keys = fresh.select("cell", "upload_id")
        present = stored.select("cell", "upload_id")
        if has_at_most(keys, DEFAULT_BROADCAST_ROWS):
            present = present.join(F.broadcast(keys), ["cell", "upload_id"], "left_semi")
        fresh = fresh.join(present, ["cell", "upload_id"], "left_anti")
    write_indexed(fresh.select(*PHOTO_COLUMNS, "upload_id", "received_at", "spatial_index", "cell"), table_path, "append")


def start_ingest_stream(spark: SparkSession, landing_dir: str, table_path: str,
                        quarantine_path: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Validate, index and append uploads as they land; rejects go to quarantine."""
    stream = read_landing(spark, landing_dir)

    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(batch, table_path, quarantine_path, epoch_id)

    builder = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    return _run(builder, available_now)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table written by :func:`start_ingest_stream`."""
    stored = scan_table(spark, table_path, schema=stored_schema(INGEST_EXTRA)).drop("cell")
    return stored.select(*PHOTO_COLUMNS, "upload_id", "received_at", "spatial_index")


def _start_count_stream(records: DataFrame, counts: Callable[[DataFrame], DataFrame], output_path: str,
                        checkpoint_path: str, available_now: bool) -> StreamingQuery:
    """Keep each of the streamed ``records`` once by ``upload_id``, and write ``counts`` of all on every trigger.

    What was counted is kept in columnar files in the checkpoint's folder, a folder for each
    micro-batch, so its size is bounded by the disk and not by the memory of the executors.
    """
    kept = os.path.join(checkpoint_path, "counted")
    schema = T.StructType([*records.schema.fields, T.StructField("batch", T.LongType())])

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["upload_id"])
        try:
            # A batch that is replayed replaces its own records.
            earlier = spark.read.schema(schema).parquet(kept).where(F.col("batch") < epoch_id).select(F.col("upload_id").alias("_known"))
            fresh = fresh.join(earlier, F.col("upload_id").eqNullSafe(F.col("_known")), "left_anti")
        except AnalysisException:  # nothing counted yet
            pass
        fresh.write.mode("overwrite").parquet(os.path.join(kept, f"batch={epoch_id}"))
        counts(spark.read.schema(schema).parquet(kept)).write.mode("overwrite").parquet(output_path)

    builder = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    return _run(builder, available_now)


def start_cell_count_stream(spark: SparkSession, landing_dir: str, output_path: str,
                            checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Running count of accepted records per geohash cell, rewritten on every trigger.

    Records are told apart by ``upload_id``, so a redelivered copy or a restart
    never counts twice.
    """
    checked = check_uploads(read_landing(spark, landing_dir)).where(F.col("reject_reason").isNull())
    indexed = with_geohash(checked.select("upload_id", "_lat", "_lon"), "spatial_index", 6, "_lat", "_lon")

    def counts(records: DataFrame) -> DataFrame:
        return records.groupBy("spatial_index").agg(F.count(F.lit(1)).alias("records"))

    return _start_count_stream(indexed.select("upload_id", "spatial_index"), counts, output_path, checkpoint_path, available_now)


def start_daily_count_stream(spark: SparkSession, landing_dir: str, output_path: str,
                             checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Records, accepted and rejected per UTC day of receipt, late records included."""
    checked = check_uploads(read_landing(spark, landing_dir))
    ok = F.col("reject_reason").isNull()
    dated = checked.select("upload_id", F.to_date("received_at").alias("day"), ok.alias("ok"))

    def counts(records: DataFrame) -> DataFrame:
        return records.groupBy("day").agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("ok"), F.lit(1))).alias("accepted"),
            F.count(F.when(~F.col("ok"), F.lit(1))).alias("rejected"),
        )

    return _start_count_stream(dated, counts, output_path, checkpoint_path, available_now)


def start_request_stream(spark: SparkSession, landing_dir: str, photos: DataFrame,
                         output_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Answer search requests as they land against ``photos``: status and count per request."""
    stream = read_landing(spark, landing_dir, schema=REQUEST_SCHEMA)

    def process(batch: DataFrame, epoch_id: int) -> None:
        # Written once, as the search reads its requests several times.
        landed = new_output_dir(spark, "landed-requests")
        batch.write.parquet(landed)
        requests = spark.read.schema(REQUEST_SCHEMA).parquet(landed)
        answers = serve_search_requests(photos, requests).select("request_id", "status", "count")
        answers.write.mode("overwrite").parquet(os.path.join(output_path, f"batch={epoch_id}"))

    builder = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    return _run(builder, available_now)


def read_answers(spark: SparkSession, output_path: str) -> DataFrame:
    """All request answers written by :func:`start_request_stream`."""
    answers = spark.read.schema("request_id long, status string, count long").parquet(output_path)
    return answers.select("request_id", "status", "count")
