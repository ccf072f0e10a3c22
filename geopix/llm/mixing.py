"""Mixing sources to target weights in equal blocks of words.

Every source gets a target number of words: its weight's share of the mix, at
most ``max_repeats`` times its own size, with the excess shared again by
weight.  Each source's documents are dealt into shards of similar size and
stand there in a seeded random order; the shard's words form blocks of equal
length.  Sainte-Lague apportionment turns a source's target into whole numbers
of blocks for its shards: the blocks go to the highest quotients
``words / (2 * blocks so far + 1)``.  The blocks to take, spread evenly over
the seeded order, then say how many words of each document the mix takes.

Only DataFrame functions are used.  Texts are read once, to count words; what
is shuffled is one short row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopix.llm.documents import WORD_PATTERN
from geopix.operators.sizing import broadcast_if_small
from geopix.session import materialize


def word_count(text: Column) -> Column:
    """Number of blank-separated words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Add ``target`` to a table of one row per source with its ``source_size``.

    The weights repeat over the sources by name (null last).  All targets
    together are ``share`` times all sizes.  A source whose target would exceed
    ``max_repeats`` times its size stops there; its excess goes to the others by
    weight, until none is above.  Sorted by size per weight, the stopped
    sources come first, so running sums give the final level in one pass.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    ranked = (
        sources.withColumn("weight", weight)
        .withColumn("most", F.lit(float(max_repeats)) * F.col("source_size"))
        .withColumn("ratio", F.col("most") / F.col("weight"))
    )
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    waiting = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        ranked.withColumn("level", left / waiting)
        .withColumn("place", F.row_number().over(fullest))
        .withColumn("first_open", F.min(F.when(F.col("ratio") > F.col("level"), F.struct("place", "level"))).over(everything))
        .withColumn("target", F.least("most", F.col("weight") * F.col("first_open.level")))
        .select("source", "source_size", "target")
    )


def shard_quotas(shards: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    """Whole numbers of blocks (``quota``) for the shards of each source.

    ``shards`` has ``source``, ``shard``, ``shard_size`` and the source's
    ``source_size`` and ``target``.  Blocks that a shard gets in any case (its
    exact share less two) are given at once; the highest quotients of the next
    few decide the rest.  A shard gives its blocks at most ``max_repeats`` times.
    """
    exact = F.col("target") * F.col("shard_size") / F.col("source_size") / F.lit(block_words)
    most = F.lit(max_repeats) * F.ceil(F.col("shard_size") / F.lit(block_words))
    sized = shards.where("shard_size > 0").withColumn("exact", exact).withColumn("most", most).withColumn(
        "sure", F.least(F.greatest(F.floor("exact") - 2, F.lit(0)), F.col("most"))
    )
    highest = Window.partitionBy("source").orderBy(F.col("quotient").desc(), "shard", "seat")
    seats = (
        sized.withColumn("seat", F.explode(F.sequence(F.col("sure"), F.col("sure") + 5)))
        .where(F.col("seat") < F.col("most"))
        .withColumn("quotient", F.col("exact") / (2 * F.col("seat") + 1))
        .withColumn("place", F.row_number().over(highest))
    )
    given = Window.partitionBy("source")
    asked = sized.withColumn(
        "free", F.round(F.sum("exact").over(given)).cast("long") - F.sum("sure").over(given)
    )
    won = (
        seats.join(asked.select("source", "shard", "free").withColumnsRenamed({"source": "s", "shard": "h"}),
                   F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h")))
        .groupBy("source", "shard").agg(F.sum((F.col("place") <= F.col("free")).cast("long")).alias("won"))
        .withColumnsRenamed({"source": "s", "shard": "h"})
    )
    return (
        sized.join(won, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h")), "left")
        .select("source", "shard", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))
    )


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
    block_words: int = 64, shard_words: int = 200_000, seed: int = 7, carry: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of its source) and ``taken`` (words taken, repeats counted), one
    row per input row.  The columns named by ``carry``, such as a row number, follow
unchanged; others are ignored.  A null source is a source of its
    own.  Null and empty texts have size 0 and give nothing; an empty table
    gives an empty result.  Equal seeds give equal results however the table is
    partitioned; repeated rows stay separate rows.
    """
    sizes = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carry), "mix-sizes")
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    sources = materialize(sources, "mix-targets").withColumnRenamed("source", "s")
    place = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(seed))
    dealt = sizes.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn(
        "place", place
    ).withColumn("shard", F.pmod(F.xxhash64("place"), F.ceil(F.greatest("source_size", F.lit(1)) / F.lit(shard_words))))
    shards = dealt.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    shards = shards.select("source", "shard", "shard_size", "source_size", "target")
    quotas = materialize(
        shard_quotas(shards, block_words, max_repeats).join(
            shards.select(F.col("source").alias("s"), F.col("shard").alias("h"), "shard_size"),
            F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h")),
        ).select("s", "h", "quota", F.ceil(F.col("shard_size") / block_words).alias("blocks")),
        "mix-quotas",
    )
    order = Window.partitionBy("source", "shard").orderBy("place", F.col("doc_id").asc_nulls_first(), "size")
    stop = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("stop", stop).join(
        broadcast_if_small(quotas), F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h")), "left"
    )

    def taken_before(word: Column) -> Column:
        """Words taken from the shard's first ``word`` words: whole blocks, then part of one."""
        block = F.floor(word / F.lit(block_words))
        start = F.pmod(F.xxhash64("shard", F.lit(seed)), F.col("blocks"))

        def repeats(b: Column) -> Column:  # of the blocks before b
            return F.floor((b + start) * F.col("quota") / F.col("blocks")) - F.floor(start * F.col("quota") / F.col("blocks"))

        return repeats(block) * block_words + (word % block_words) * (repeats(block + 1) - repeats(block))

    taken = taken_before(F.col("stop")) - taken_before(F.col("stop") - F.col("size"))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, taken).otherwise(F.lit(0)).cast("long").alias("taken"), *carry,
    )
