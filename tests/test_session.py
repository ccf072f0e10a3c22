"""Shared-folder helpers and size checks."""

from pyspark.sql import functions as F

from geopix.operators.sizing import broadcast_if_small, has_at_most
from geopix.session import materialize, new_output_dir, shared_dir


def test_materialize_round_trip(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    back = materialize(df, "unit")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_output_dirs_are_fresh_and_under_the_shared_folder(spark):
    a, b = new_output_dir(spark, "x"), new_output_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))


def test_size_check(spark):
    df = spark.range(10)
    assert has_at_most(df, 10) and not has_at_most(df, 9)
    plan = spark.range(100).join(broadcast_if_small(df), "id")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
