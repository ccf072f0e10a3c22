"""Stupid-backoff scores of all documents under a word pair model of the corpus.

The score of a word after another is the number of times the pair stands in the
other documents, divided by the first word's count in the corpus; where no other
document has the pair, it is 0.4 times the word's share of the corpus.  All
counts are exact at every size of the corpus.

Documents are read in slices.  The distinct words and pairs of a slice, known by
64-bit hashes and already counted within it, are dealt by ranges of the hash into buckets.  A
bucket holds all counts of its words and pairs; it adds them up and answers each
slice with the totals it asked for, and the slice's documents are scored from
these.  A word or pair comes once from each slice, however frequent it is, so no
bucket is larger than the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopix.llm.mixing import word_count
from geopix.llm.words import BLANK_SEPARATED, hash_words, mix, row_slices, text_bytes

SLICE_BYTES = 1 << 22
BACKOFF = 0.4
_START = np.uint64(0x5EED0FA11C0DE5)  # stands before the first word of a text
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_DEALT = "bucket long, slice long, ids array<long>, sizes array<long>, text binary, grams binary, counts binary"


def _pack(numbers: np.ndarray) -> bytes:
    """Small 64-bit numbers with all their lowest bytes first, which compresses well."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<i8").ravel()


class SliceGrams:
    """The distinct words and pairs of a slice of texts, as hashes (``grams``, words first) with their ``counts``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, buckets: int):
        words, rows = hash_words(data, offsets, BLANK_SEPARATED)
        self.n_words = np.diff(rows)
        known, number = np.unique(np.append(words, _START), return_inverse=True)
        number, start = number[:-1], number[-1]
        before = np.append(start, number[:-1])[: len(number)]
        before[rows[:-1][self.n_words > 0]] = start
        counts = np.bincount(number, minlength=len(known))
        counts[start] += np.count_nonzero(self.n_words)
        pairs, self.pair, times = np.unique(before * len(known) + number, return_inverse=True, return_counts=True)
        self.first, self.second = np.divmod(pairs, len(known))
        self.grams = np.concatenate([known, mix(known[self.first] * _FACTORS[0] + known[self.second] * _FACTORS[1])])
        self.counts = np.concatenate([counts, times])
        order = np.argsort(self.grams)
        bucket = ((self.grams[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        #: Places in ``grams`` of what each bucket gets, by rising hash.
        self.dealt = dict(zip(bucket[cuts].tolist(), np.split(order, cuts[1:])))

    def log_scores(self, totals: np.ndarray, corpus_words: int) -> np.ndarray:
        """Sum of the words' log scores for each text, from the corpus counts of ``grams``."""
        of_word, of_pair = np.split(totals, [len(totals) - len(self.first)])
        document = np.repeat(np.arange(len(self.n_words)), self.n_words)
        own, times = np.unique(document * max(len(of_pair), 1) + self.pair, return_counts=True)
        document, pair = np.divmod(own, max(len(of_pair), 1))
        others = of_pair[pair] - times
        backoff = BACKOFF * of_word[self.second[pair]] / max(corpus_words, 1)
        score = np.where(others > 0, others / of_word[self.first[pair]], backoff)
        return np.bincount(document, np.log(score) * times, len(self.n_words))


def _deal_grams(buckets: int):
    def deal_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = [("bucket", pa.int64()), ("slice", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                  ("text", pa.binary()), ("grams", pa.binary()), ("counts", pa.binary())]
        for batch in batches:
            rows, ids, begin = batch.column("row").to_numpy(), batch.column("doc_id"), 0
            for column in row_slices(batch.column("text"), SLICE_BYTES):
                data, offsets = text_bytes(column)
                found, number = SliceGrams(data, offsets, buckets), int(rows[begin])
                text = pa.compress(data.tobytes(), codec="zstd", asbytes=True)
                out = [(number % buckets, number, ids.slice(begin, len(column)).to_pylist(), np.diff(offsets).tolist(), text, None, None)]
                out += [(k, number, None, None, None, _pack(np.diff(found.grams[places], prepend=np.uint64(0))), _pack(found.counts[places]))
                        for k, places in found.dealt.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*out), schema)], names=[n for n, _ in schema])
                begin += len(column)

    return deal_grams


def _count_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of a bucket, with counts in the corpus in place of those in the slice."""
    asked = rows["grams"].notna()
    if asked.any():
        packed = rows.loc[asked, "grams"]
        _, number = np.unique(np.concatenate([np.cumsum(_unpack(g)) for g in packed]), return_inverse=True)
        counts = np.concatenate([_unpack(c) for c in rows.loc[asked, "counts"]])
        totals = np.zeros(number.max() + 1, np.int64)
        np.add.at(totals, number, counts)
        ends = np.cumsum(packed.str.len() // 8)
        rows.loc[asked, "counts"] = pd.Series([_pack(c) for c in np.split(totals[number], ends[:-1])], packed.index, object)
    return rows.drop(columns="grams")


def _score_slice(buckets: int, corpus_words: int):
    def score_slice(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["ids"].notna()].iloc[0]
        offsets = np.concatenate([[0], np.cumsum(head["sizes"])]).astype(np.int64)
        data = np.frombuffer(pa.decompress(head["text"], int(offsets[-1]), codec="zstd", asbytes=True), np.uint8)
        found = SliceGrams(data, offsets, buckets)
        totals = np.zeros(len(found.grams), np.int64)
        answers = rows[rows["counts"].notna()]
        for bucket, counts in zip(answers["bucket"], answers["counts"]):
            totals[found.dealt[bucket]] = _unpack(counts)
        ids = pd.array([None if pd.isna(i) else int(i) for i in head["ids"]], "Int64")
        return pd.DataFrame({"doc_id": ids, "n_words": found.n_words, "log_score": found.log_scores(totals, corpus_words)})

    return score_slice


def score_documents(documents: DataFrame, pairs_per_bucket: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (sum of the words' natural log scores) and ``perplexity`` per row.

    Null texts and texts without words have no words, log score 0 and a null
    perplexity.  Repeated rows count as other documents of each other.  An empty
    table gives an empty result.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select("doc_id", "text")
    corpus_words = texts.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    buckets = corpus_words // pairs_per_bucket + 1
    sums = (
        texts.withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(_deal_grams(buckets), _DEALT)
        .groupBy("bucket").applyInPandas(_count_bucket, _DEALT.replace("grams binary, ", ""))
        .groupBy("slice").applyInPandas(_score_slice(buckets, corpus_words), "doc_id long, n_words long, log_score double")
    )
    return sums.select(
        "doc_id", "n_words", "log_score", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))).alias("perplexity")
    )
