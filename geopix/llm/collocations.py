"""Collocations: phrases whose words stand together far more often than their frequencies explain.

Counting follows the stripes pattern.  A *stripe* belongs to a prefix and counts
each word that follows it; tasks merge stripes of the same prefix entry by entry.  The
stripe of the empty prefix holds the word counts of a language, and its total
all words; that of a prefix of k words holds the phrases of k + 1 words that
extend it, and its greatest entry is the most that one more word leaves.

Stripes grow word by word.  A phrase cannot be more frequent than its parts, so a
pass counts only where the phrase without its last and without its first word
may be frequent.  That is looked up in a bitmap of fixed size; its false
hits, and a bitmap that many frequent phrases fill, cost counting but change no
result.  At worst a pass ships one entry for each word of the text.

Words and phrases are known by 64-bit hashes until the best phrases are found; a last pass finds their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopix.llm.words import Alphabet, find_words, mix, row_slices, separated_by, text_bytes
from geopix.operators.sizing import broadcast_if_small
from geopix.session import materialize

UNDETERMINED = "und"

#: Bytes that end a piece of text; phrases do not cross them.
BREAKS = b".,;:!?\n\v\f\r"
PHRASE_WORDS: Alphabet = separated_by(b" \t" + BREAKS)
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))

#: Bits of the bitmap of frequent phrases (16 MB).
FILTER_BITS = 27

#: A stripe is dealt by next word into so many slices, so that a very common prefix is not one task's.
SLICES = 64

#: Entries that a task counts together before it sends them, and characters of text for each bucket of stripes.
COUNTED_AT_ONCE, BUCKET_CHARS = 4_000_000, 4_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STRIPES = "bucket int, prefixes array<long>, sizes array<int>, words array<long>, counts array<long>"
_MERGED = "prefix long, total long, extensions array<struct<word:long,key:long,f:long>>"


def extend(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of the phrases that one more word makes of their prefixes."""
    return mix(prefix * np.uint64(3) + word * _STEP)


def _positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a bitmap: a 64-bit cell, and the bit in it."""
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))


def _bitmap(spark: SparkSession, keys: DataFrame) -> Broadcast:
    """The column ``key`` as a bitmap for all tasks; at most ``2 ** (FILTER_BITS - 6)`` rows reach the driver."""
    placed = keys.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("at"))
    cells = placed.groupBy(F.shiftright("at", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(bitmap)


def _may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cells, bits = _positions(keys)
    return bitmap[cells] & bits != 0


def _entries(languages: np.ndarray, texts: pa.Array, length: int, bitmap: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Prefix and last word of every phrase of ``length`` words that may be frequent."""
    data, offsets = text_bytes(texts)
    words, starts, _ = find_words(data, offsets, PHRASE_WORDS)
    rows = np.searchsorted(offsets, starts, "right") - 1
    prefix, count = languages[rows], len(words) - length + 1
    if length == 1 or count < 1:
        return (prefix, words) if length == 1 else (words[:0], words[:0])
    piece = np.cumsum(_IS_BREAK[data])[starts] + rows  # grows at every break and every row
    for i in range(length - 1):
        prefix = extend(prefix[: len(words) - i], words[i:])
    frequent = _may_hold(bitmap, prefix)
    at = np.flatnonzero(frequent[:count] & frequent[1 : count + 1] & (piece[:count] == piece[length - 1 :]))
    return prefix[at], words[at + length - 1]


def _count_stripes(length: int, bitmap: Broadcast | None, buckets: int):
    def send(prefix: np.ndarray, word: np.ndarray) -> pa.RecordBatch:
        _, first, counts = np.unique(extend(prefix, word), return_index=True, return_counts=True)
        prefix, word = prefix[first], word[first]
        bucket = (mix(prefix + (word % np.uint64(SLICES)) * _STEP) % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((prefix, bucket))
        prefix, word, counts, bucket = prefix[order], word[order], counts[order], bucket[order]
        ends = np.flatnonzero(np.append((prefix[1:] != prefix[:-1]) | (bucket[1:] != bucket[:-1]), True)) + 1
        sizes, heads = np.diff(ends, prepend=0), ends - 1
        used, begin = np.unique(bucket, return_index=True)
        by_entry = pa.array(np.append(begin, len(bucket)), pa.int32())
        by_stripe = pa.array(np.append(np.searchsorted(heads, begin), len(heads)), pa.int32())
        columns = [
            pa.array(used),
            pa.ListArray.from_arrays(by_stripe, pa.array(prefix[heads].view(np.int64))),
            pa.ListArray.from_arrays(by_stripe, pa.array(sizes.astype(np.int32))),
            pa.ListArray.from_arrays(by_entry, pa.array(word.view(np.int64))),
            pa.ListArray.from_arrays(by_entry, pa.array(counts)),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "prefixes", "sizes", "words", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        bits = bitmap.value if bitmap else None
        for batch in batches:
            languages, begin = batch.column("language").to_numpy().view(np.uint64), 0
            for texts in row_slices(batch.column("text")):
                found = _entries(languages[begin : begin + len(texts)], texts, length, bits)
                begin += len(texts)
                waiting.append(found)
                size += len(found[0])
                if size >= COUNTED_AT_ONCE:
                    yield send(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
        if size:
            yield send(*map(np.concatenate, zip(*waiting)))

    return count


def _merge_stripes(min_count: int):
    def merge(stripes: pa.Table) -> pa.Table:
        """Add the stripes of one bucket up, entry by entry."""
        flat = {c: stripes.column(c).combine_chunks().flatten().to_numpy() for c in ("prefixes", "sizes", "words", "counts")}
        prefix = np.repeat(flat["prefixes"].view(np.uint64), flat["sizes"])
        word = flat["words"].view(np.uint64)
        order = np.lexsort((word, prefix))
        prefix, word = prefix[order], word[order]
        first = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1])))
        counts = np.add.reduceat(flat["counts"][order], first)
        prefix, word = prefix[first], word[first]
        begin = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
        totals = np.add.reduceat(counts, begin)
        frequent = counts >= min_count
        sizes = np.add.reduceat(frequent.astype(np.int64), begin)
        entries = pa.StructArray.from_arrays(
            [pa.array(word[frequent].view(np.int64)), pa.array(extend(prefix, word)[frequent].view(np.int64)), pa.array(counts[frequent])],
            names=["word", "key", "f"],
        )
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), entries)
        return pa.table([pa.array(prefix[begin].view(np.int64)), pa.array(totals), lists], names=["prefix", "total", "extensions"])

    return merge


def _spell(wanted: Broadcast):
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in batches:
            for texts in row_slices(batch.column("text")):
                data, offsets = text_bytes(texts)
                words, starts, ends = find_words(data, offsets, PHRASE_WORDS)
                at = np.flatnonzero(_may_hold(wanted.value, words))
                found, first = np.unique(words[at], return_index=True)
                new = ~np.isin(found, seen)
                if new.any():
                    seen = np.union1d(seen, found[new])
                    spans = at[first[new]]
                    text = [data[s:e].tobytes().lower() for s, e in zip(starts[spans], ends[spans])]  # bytes: A-Z only
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[new].view(np.int64)), pa.array(text, pa.binary()).cast(pa.string())], names=["word", "spelling"]
                    )

    return spell


def frequent_phrases(documents: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of up to ``longest`` words (``lang``, ``words``, ``f``) and the number of words of each language."""
    spark = documents.sparkSession
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = chars // BUCKET_CHARS + 1
    names = documents.groupBy("language").agg(F.first("lang").alias("lang"))
    parents = materialize(names.select(F.col("language").alias("key"), "lang", F.array().cast("array<long>").alias("words")), "phrases-0")
    found = bitmap = totals = None
    for length in range(1, longest + 1):
        stripes = (
            documents.select("language", "text").mapInArrow(_count_stripes(length, bitmap, buckets), _STRIPES)
            .groupBy("bucket").applyInArrow(_merge_stripes(min_count), _MERGED)
        )
        if length > 1:
            stripes = stripes.where(F.size("extensions") > 0)
        stripes = materialize(stripes, f"stripes-{length}")
        if length == 1:
            totals = parents.join(stripes, parents["key"] == stripes["prefix"]).groupBy("lang").agg(F.sum("total").alias("n"))
        phrases = materialize(
            stripes.select("prefix", F.inline("extensions"))
            .join(parents.select(F.col("key").alias("prefix"), "lang", "words"), "prefix")
            .select("key", "lang", F.concat("words", F.array("word")).alias("words"), "f"),
            f"phrases-{length}",
        )
        found = phrases if found is None else found.unionByName(phrases)
        bitmap, parents = _bitmap(spark, phrases.select("key")), phrases
    return found.select("lang", "words", "f"), totals


def _best(rows: DataFrame, order: list[Column], limit: int, rank) -> DataFrame:
    """Each language's first rows, found in parts before they meet in one task."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = Window.partitionBy("lang", F.pmod(F.hash("words"), F.lit(parts))).orderBy(*order)
    first = rows.withColumn("rank", rank().over(part)).where(F.col("rank") <= limit)
    return first.withColumn("rank", rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= limit)


def collocations(documents: DataFrame, longest: int = 5, min_count: int = 100, subsumed_percent: int = 100, limit: int = 2000) -> DataFrame:
    """Each language's ``limit`` strongest phrases of 2 to ``longest`` words that occur ``min_count`` times or more.

    ``documents`` has ``lang`` and ``text``; other columns are ignored.  A-Z count as
    a-z.  Phrases do not cross ``. , ; : ! ?`` or the end of a line or text.  A null text
    is empty, a null language ``und``; repeated rows count each time.  No words give no rows.

    A phrase occurs ``a`` times and its language has ``n`` words.  Cutting it in two,
    whose parts occur ``l`` and ``r`` times, gives ``floor(1000 * a * n / (l * r))``; its
    ``score`` is the least of all cuts, the first on ties.  A phrase is left out if a
    longer one holds it and has at least ``subsumed_percent`` of its occurrences.
    ``rank`` runs by score, then ``a``, then the phrase's bytes.
    """
    spark = documents.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.coalesce("text", F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(texts, longest, min_count)

    # One more word, before or after, is enough to look at: still longer phrases are no more frequent.
    size = F.size("words")
    inner = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    covered = phrases.where(size > 2).select("lang", inner.alias("words"), "f").groupBy("lang", "words").agg(F.max("f").alias("most"))
    kept = phrases.where(size > 1).join(covered, ["lang", "words"], "left").where(
        F.col("most").isNull() | (F.col("most") * 100 < F.col("f") * subsumed_percent)
    )
    cuts = kept.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, cut)"), "right": F.expr("slice(words, cut + 1, size(words) - cut)")})
    part = phrases.where(size < longest)
    exact = "cast({} as decimal(38, 0))"
    score = F.expr(f"({exact.format(1000)} * a * n) div ({exact.format('l')} * r)")
    scored = (
        cuts.join(part.select("lang", F.col("words").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(part.select("lang", F.col("words").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .join(broadcast_if_small(totals), "lang")
        .groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
        .select("lang", "words", "a", "least.l", "least.r", "n", "least.score")
    )
    strongest = [F.desc("score"), F.desc("a")]
    best = materialize(_best(scored, strongest, limit, F.rank).drop("rank"), "best-phrases")  # ties at the end included

    used = best.select(F.explode("words").alias("word")).distinct()
    wanted = _bitmap(spark, used.withColumnRenamed("word", "key"))
    spelled = texts.select("text").mapInArrow(_spell(wanted), "word long, spelling string")
    spelled = spelled.groupBy("word").agg(F.min("spelling").alias("spelling"))
    words = best.select("lang", "words", F.posexplode("words").alias("place", "word")).join(spelled, "word")
    phrase = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "spelling"))), lambda w: w["spelling"]), " ")
    named = best.join(words.groupBy("lang", "words").agg(phrase.alias("phrase")), ["lang", "words"])
    ranked = _best(named, [*strongest, F.asc("phrase")], limit, F.row_number)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
