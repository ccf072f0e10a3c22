"""Session settings and the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a geopix job expects.  None of them is required for correctness;
# they keep shuffles adaptive and timestamps free of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Small checkpoints (search covers, ranked results) are removed once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication keeps every upload_id it has seen; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "geopix", **conf) -> SparkSession:
    """A session with the recommended settings plus ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if master.startswith("local"):
        # One machine lists a stored table's cell folders faster itself than
        # through a distributed listing job.
        builder = builder.config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    it gets a private temporary folder; on a cluster a machine-local folder
    would vanish with the executor, so the setting is required there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(HDFS, S3, ...) before running geopix jobs on a cluster"
        )
    local = tempfile.mkdtemp(prefix="geopix-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_dir(spark)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return os.path.join(base, "geopix-output", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str):
    """Write ``df`` as Parquet under the shared folder and return the table read back.

    Cuts the lineage of a large intermediate result with columnar files
    that survive the loss of any executor; small results use
    ``DataFrame.checkpoint`` instead.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
