"""Load-history jobs over ``photo_loads``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopix.operators import loads
from geopix.session import new_output_dir
from geopix.sources.tables import LOAD_SCHEMA, read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "photo_loads")


def snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every collection's current state (no time bound), rebuilt from its history."""
    return loads.snapshot_as_of(_history(spark, tables_dir))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.load_history(_history(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images added, removed or changed between each collection's first and latest load."""
    return loads.snapshot_diff(_history(spark, tables_dir))


def rollback_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the smallest collection back to its second-to-last load, appending the new load.

    The history is copied to a fresh folder first; the rollback is appended
    there and the new load's rows are read back.
    """
    history = _history(spark, tables_dir)
    path = new_output_dir(spark, "load_history")
    history.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(LOAD_SCHEMA).parquet(path)
    collection = stored.agg(F.min("collection_id")).first()[0]
    ids = (
        stored.where(F.col("collection_id") == F.lit(collection))
        .select("load_id")
        .distinct()
        .orderBy(F.col("load_id").desc())
        .limit(2)
        .collect()
    )
    target = ids[-1][0]
    new_rows = loads.rollback_rows(stored, collection, target).checkpoint(eager=True)
    new_id = new_rows.select("load_id").first()
    new_rows.write.mode("append").parquet(path)
    after = spark.read.schema(LOAD_SCHEMA).parquet(path)
    if new_id is None:
        return after.limit(0)
    return after.where(F.col("load_id") == F.lit(new_id[0]))


# --- the same results in SQL ----------------------------------------------------

_PHOTO = "image_id, owner_id, title, latitude, longitude, tags, date_taken"


def _bounds_sql(versions: str) -> str:
    return f"""(SELECT v.collection_id, v.v,
    coalesce(max(o.load_id) FILTER (WHERE o.load_mode = 'overwrite'), min(o.load_id)) AS base
  FROM ({versions}) v
  JOIN photo_loads o ON o.collection_id = v.collection_id AND o.load_id <= v.v
  GROUP BY 1, 2)"""


def _snapshot_sql(versions: str) -> str:
    return f"""(SELECT p.* FROM photo_loads p JOIN {_bounds_sql(versions)} b
  ON p.collection_id = b.collection_id AND p.load_id BETWEEN b.base AND b.v)"""


_LATEST = "SELECT collection_id, max(load_id) AS v FROM photo_loads GROUP BY 1"
_FIRST = "SELECT collection_id, min(load_id) AS v FROM photo_loads GROUP BY 1"

SNAPSHOT_AS_OF_SQL = f"SELECT collection_id, load_id, {_PHOTO} FROM {_snapshot_sql(_LATEST)}"

LOAD_HISTORY_SQL = """
WITH f AS (
  SELECT load_id, collection_id, min(loaded_at) AS loaded_at,
         arg_min(loaded_by, (loaded_at, loaded_by)) AS loaded_by,
         CASE WHEN bool_or(load_mode = 'overwrite') THEN 'overwrite' ELSE 'append' END AS load_mode,
         count(*) AS rows, count(DISTINCT image_id) AS images
  FROM photo_loads GROUP BY load_id, collection_id
)
SELECT load_id, collection_id, loaded_at, loaded_by, load_mode, rows, images,
  CAST((SELECT sum(g.rows) FROM f g
        WHERE g.collection_id = f.collection_id AND g.load_id <= f.load_id
          AND g.load_id >= (SELECT coalesce(max(o.load_id) FILTER (WHERE o.load_mode = 'overwrite'), min(o.load_id))
                            FROM f o
                            WHERE o.collection_id = f.collection_id AND o.load_id <= f.load_id)) AS BIGINT) AS visible_rows
FROM f
"""

SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT collection_id, {_PHOTO} FROM {_snapshot_sql(_FIRST)}),
b AS (SELECT DISTINCT collection_id, {_PHOTO} FROM {_snapshot_sql(_LATEST)}),
ia AS (SELECT DISTINCT collection_id, image_id FROM a),
ib AS (SELECT DISTINCT collection_id, image_id FROM b),
d AS (SELECT DISTINCT collection_id, image_id FROM
      ((SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)))
SELECT collection_id, image_id, 'added' AS change FROM ib ANTI JOIN ia USING (collection_id, image_id)
UNION ALL
SELECT collection_id, image_id, 'removed' AS change FROM ia ANTI JOIN ib USING (collection_id, image_id)
UNION ALL
SELECT collection_id, image_id, 'changed' AS change
FROM d SEMI JOIN ia USING (collection_id, image_id) SEMI JOIN ib USING (collection_id, image_id)
"""
