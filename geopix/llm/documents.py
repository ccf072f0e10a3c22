"""Reading the document tables, and the fold rules that split labelled rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LIBRARY = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

#: Python workers live on between tasks; with these settings they give large arrays back as soon as they are freed.
_WORKER_MEMORY = {"MALLOC_MMAP_THRESHOLD_": "262144", "MALLOC_TRIM_THRESHOLD_": "262144", "ARROW_DEFAULT_MEMORY_POOL": "system"}

#: Java pattern of one word: a run of anything but space and control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_llm_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables_dir`` (any path that Spark can read).

    Texts can be long, so the session is set to hand Python 1,000 rows at a time.
    Python workers get this library's folder on their path, wherever they start.
    """
    workers = spark.sparkContext.environment
    if _LIBRARY not in workers.get("PYTHONPATH", "").split(os.pathsep):
        workers["PYTHONPATH"] = os.pathsep.join(filter(None, [_LIBRARY, workers.get("PYTHONPATH")]))
    workers |= {name: value for name, value in _WORKER_MEMORY.items() if name not in workers}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def bounded_sample(rows: DataFrame, by: str, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of each value of ``by``, chosen by a hash of ``key``; all rows where there are fewer.

    The same rows are chosen however the table is partitioned.  The values of
    ``by`` are classes to be learned, so they are few.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    share = F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(17)), F.lit(1_000_000)) / 1e6
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen = chosen | (F.col(by).eqNullSafe(F.lit(value)) & (share < F.lit(max_rows / size)))
    return rows.where(chosen)
