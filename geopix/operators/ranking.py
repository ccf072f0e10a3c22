"""1-based ranks over ordered rows, without funnelling a group into one task.

``Window.orderBy(...)`` without a partition moves every row into a single
task, and ``Window.partitionBy(group)`` does the same for each group.  A
search around a dense landmark can return a third of the table, so rows are
ranked the way a distributed sort works, whatever their number:

1. range-partition on (group, order) and sort inside each partition, so a
   large group is spread over many partitions in order;
2. number rows inside their partition (``monotonically_increasing_id`` keeps
   the partition in its upper bits and the position in the lower 33 bits);
3. write that to the shared folder, so the numbering is fixed even if
   executors are lost;
4. add, per (partition, group), the number of the group's rows in earlier
   partitions: a small aggregate of one row per partition and group.

When the caller keeps only the first ``k`` rows of every group and ``k`` is
small, ``row_number`` under a literal limit is cheaper: Spark then inserts a
partial top-k before the shuffle (``WindowGroupLimit``), so no group can
grow beyond ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopix.session import ensure_checkpoint_dir, materialize

# Largest k for which Spark plans a partial top-k per group
# (spark.sql.optimizer.windowGroupLimitThreshold defaults to 1000).
TOP_K_WINDOW_LIMIT = 1000

_POS_BITS = 33


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_per_group(
    df: DataFrame,
    order_by: Sequence,
    k: int,
    partition_by: Sequence = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Rows with rank <= ``k`` in each group, ranked by ``order_by`` (ascending)."""
    if k < 0:
        raise ValueError("k must not be negative")
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*_cols(order_by))
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(rank_col) <= F.lit(k))


def _rank_by_partition(numbered: DataFrame, part: Column, rank_col: str) -> DataFrame:
    """Ranks over the whole table: the place in a partition plus the rows of earlier ones, a number for each partition."""
    sizes = {r[0]: r[1] for r in numbered.groupBy(part).count().collect()}
    before = [0]
    for number in range(max(sizes, default=0)):
        before.append(before[-1] + sizes.get(number, 0))
    earlier = F.array(*[F.lit(n).cast("long") for n in before])[part.cast("int")]
    place = F.col("_row_pos").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return numbered.withColumn(rank_col, earlier + place + 1).drop("_row_pos")


def rank_rows(
    df: DataFrame,
    order_by: Sequence,
    partition_by: Sequence = (),
    rank_col: str = "rank",
    broadcast_offsets: bool = False,
    write_first: bool = True,
) -> DataFrame:
    """Add a 1-based ``rank_col`` by ``order_by`` within each ``partition_by`` group.

    The rows are range-partitioned, so no group has to fit in one task.  That
    reads them twice, once for a sample: they are written first unless
    ``write_first`` is False, which suits a plain scan.  Ties in ``order_by`` get distinct ranks in an unspecified order, so the
    caller should end ``order_by`` with a tie-breaker.  ``broadcast_offsets``
    says whether the per-(partition, group) offsets are small enough to
    broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    groups = [c for c in partition_by]
    group_names = [c if isinstance(c, str) else None for c in groups]
    if any(n is None for n in group_names):
        raise TypeError("partition_by takes column names")
    keys = _cols(groups) + _cols(order_by)

    rows = materialize(df, "rows_to_rank") if write_first else df
    numbered = materialize(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_pos", F.monotonically_increasing_id()),
        "ranked_rows",
    )
    part = F.shiftright(F.col("_row_pos"), _POS_BITS)
    if not groups:
        return _rank_by_partition(numbered, part, rank_col)
    offsets = numbered.groupBy(part.alias("_row_part"), *group_names).agg(
        F.min("_row_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_names).orderBy("_row_part")
    offsets = offsets.withColumn(
        "_before", F.sum("_n").over(earlier) - F.col("_n")
    ).drop("_n")
    if broadcast_offsets:
        offsets = F.broadcast(offsets)
    joined = numbered.withColumn("_row_part", part).join(
        offsets, on=["_row_part", *group_names], how="inner"
    )
    ranked = joined.withColumn(
        rank_col,
        (F.col("_before") + F.col("_row_pos") - F.col("_first_pos") + F.lit(1)).cast("long"),
    )
    return ranked.drop("_row_part", "_row_pos", "_first_pos", "_before")
