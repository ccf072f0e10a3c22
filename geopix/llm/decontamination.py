"""Finding test items that leaked into training documents.

The test items form a BM25 inverted index; passages of the documents are the
queries.  The terms are pairs of successive words, which unrelated texts rarely
share.  Scores are divided by the score an item has with its own text, so 1
means that all its terms are there.  Every passage of every document is
queried: a sum of each term's greatest impact bounds what a passage can reach,
and where that is enough, block-max WAND finds all items above the threshold.
An item counts as leaked when the document also repeats its question and its
answer, as word sequences or word by word at one place.  One changed word never
hides an item.  Items of under five words stand in many unrelated texts by
chance, so they count only where their words are a whole line.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopix.llm.words import ALPHANUMERIC, find_words, hash_words, mix, row_slices, text_bytes

PASSAGE_WORDS = 96
STRIDE = PASSAGE_WORDS // 2
RUN = 5
_BLOCK = 32
_TABLE_BITS = 22
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
MATCH_TYPE = "item_id array<long>, score array<double>, question_overlap array<double>, answer_overlap array<double>"


def word_runs(words: np.ndarray, length: int = RUN) -> np.ndarray:
    """Hashes of all runs of ``length`` (at most five) successive words."""
    sums = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for k in range(length):
        sums += words[k : k + len(sums)] * _FACTORS[k]
    return mix(sums)


def short_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and the hashes of all lines of one to four words; ``starts`` are the places of ``words`` in ``data``."""
    begins = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == ord("\n")) + 1]))
    first = np.searchsorted(starts, begins)
    sizes = np.diff(first, append=len(starts))
    rows, hashes = [], []
    for length in range(1, RUN):
        lines = np.flatnonzero(sizes == length)
        rows.append(np.searchsorted(offsets, begins[lines], "right") - 1)
        hashes.append(word_runs(words, length)[first[lines]])
    return np.concatenate(rows), np.concatenate(hashes)


def aligned_words(text: list[int], item: list[int]) -> np.ndarray:
    """Which words of ``item`` stand in order in the part of ``text`` around their longest common run."""
    found, slack = np.zeros(len(item), bool), len(item) // 4 + 2
    run = SequenceMatcher(None, text, item, autojunk=False).find_longest_match()
    begin = run.a - run.b
    part = text[max(begin - slack, 0) : begin + len(item) + slack]
    for block in SequenceMatcher(None, part, item, autojunk=False).get_matching_blocks():
        found[block.b : block.b + block.size] = True
    return found


def aligned_shares(text: np.ndarray, item: np.ndarray) -> tuple[float, float]:
    """Shares of the item's question and answer words found at the place in ``text`` that fits both best."""
    last = max(3, len(item) // 4)  # of three words, one may differ
    ways = aligned_words(text.tolist(), item.tolist())[None]
    if len(item) <= min(STRIDE, len(text)):  # in short items, repeated words can lead the longest run astray
        ways = np.concatenate([ways, np.lib.stride_tricks.sliding_window_view(text, len(item)) == item])
    question, answer = ways[:, :-last].mean(axis=1), ways[:, -last:].mean(axis=1)
    best = np.minimum(question, answer).argmax()
    return question[best], answer[best]


def greatest_loss(pairs: np.ndarray, counts: np.ndarray, impacts: np.ndarray) -> float:
    """The most impact that one changed word takes from a segment; ``pairs`` are its terms in order, by number."""
    once = np.where(counts[pairs] == 1, impacts[pairs], 0.0)
    lost = np.append(once, 0.0) + np.append(0.0, once)
    twins = (pairs[1:] == pairs[:-1]) & (counts[pairs[1:]] == 2)
    lost[1:-1] += np.where(twins, impacts[pairs[1:]], 0.0)
    return float(lost.max())


@dataclass
class Postings:
    """Segments that hold one term, in order, with their impacts and the greatest impact of each block."""

    segments: list[int] = field(default_factory=list)
    impacts: list[float] = field(default_factory=list)
    block_max: list[float] = field(default_factory=list)
    greatest: float = 0.0


class ItemIndex:
    """BM25 index over test items, cut into segments that fit half a passage."""

    def __init__(self, ids: list[int | None], texts: list[str | None], k1: float = 1.2, b: float = 0.75):
        words, rows = hash_words(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
        self.ids, self.questions, self.answers, self.words = [], [], [], []
        self.item_of: list[int] = []
        #: Items of under five words, by the hash of all their words.
        self.short: dict[int, list[int]] = {}
        segments = []
        for item_id, begin, end in zip(ids, rows[:-1], rows[1:]):
            own = words[begin:end]
            if len(own) < RUN:
                if len(own):
                    self.short.setdefault(int(word_runs(own, len(own))[0]), []).append(len(self.ids))
                    self.ids.append(item_id)
                    self.questions.append(own)
                    self.answers.append(own)
                    self.words.append(own)
                continue
            runs = word_runs(own)
            # The last quarter of an item is its answer.
            answer = max(1, len(runs) // 4)
            self.questions.append(np.unique(runs[: max(1, len(runs) - answer)]))
            self.answers.append(np.unique(runs[-answer:]))
            for segment in np.array_split(own, -(-len(own) // STRIDE)):
                segments.append(segment)
                self.item_of.append(len(self.ids))
            self.ids.append(item_id)
            self.words.append(own)
        found = [np.unique(word_runs(s, 2), return_counts=True) for s in segments]
        terms, held = np.unique(np.concatenate([t for t, _ in found] or [np.empty(0, np.uint64)]), return_counts=True)
        rarity = dict(zip(terms.tolist(), np.log1p((len(segments) - held + 0.5) / (held + 0.5)).tolist()))
        mean = np.mean([len(s) for s in segments]) if segments else 1.0
        self.postings: dict[int, Postings] = {}
        #: Share of its impact at which a segment scores 1; below 1 where one changed word could take over half.
        self.needed: list[float] = []
        for number, (terms_of, counts) in enumerate(found):
            norm = k1 * (1 - b + b * len(segments[number]) / mean)
            impacts = np.array([rarity[t] for t in terms_of.tolist()]) * counts * (k1 + 1) / (counts + norm)
            impacts /= impacts.sum()
            loss = greatest_loss(np.searchsorted(terms_of, word_runs(segments[number], 2)), counts, impacts)
            self.needed.append(min(1.0, 1.999 * (1 - loss)))
            for term, impact in zip(terms_of.tolist(), (impacts / self.needed[-1]).tolist()):
                p = self.postings.setdefault(term, Postings())
                if len(p.segments) % _BLOCK == 0:
                    p.block_max.append(0.0)
                p.segments.append(number)
                p.impacts.append(impact)
                p.block_max[-1] = max(p.block_max[-1], impact)
                p.greatest = max(p.greatest, impact)
        # The greatest impact of any term whose hash ends up in a slot.
        self.bounds = np.zeros(1 << _TABLE_BITS, np.float32)
        if self.postings:
            slots = np.array(list(self.postings), np.uint64) >> np.uint64(64 - _TABLE_BITS)
            np.maximum.at(self.bounds, slots.astype(np.int64), [p.greatest for p in self.postings.values()])

    def search(self, terms: np.ndarray, threshold: float) -> dict[int, float]:
        """All items with a segment that scores at least ``threshold`` for a passage (block-max WAND)."""
        end = len(self.item_of)
        # A cursor is [current segment, place in the postings, postings].
        cursors = [[p.segments[0], 0, p] for t in np.unique(terms).tolist() if (p := self.postings.get(t))]
        found: dict[int, float] = {}

        def forward(cursor: list, segment: int) -> None:
            p = cursor[2]
            cursor[1] = bisect.bisect_left(p.segments, segment, cursor[1])
            cursor[0] = p.segments[cursor[1]] if cursor[1] < len(p.segments) else end

        while True:
            cursors = sorted((c for c in cursors if c[0] < end), key=lambda c: c[0])
            bound, pivot = 0.0, None
            for place, cursor in enumerate(cursors):
                bound += cursor[2].greatest
                if bound >= threshold:
                    pivot = place
                    break
            if pivot is None:
                return found
            target = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == target:
                pivot += 1
            bound, follow = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
            for cursor in cursors[: pivot + 1]:
                p = cursor[2]
                place = bisect.bisect_left(p.segments, target, cursor[1])
                if place < len(p.segments):
                    block = place // _BLOCK
                    bound += p.block_max[block]
                    follow = min(follow, p.segments[min((block + 1) * _BLOCK, len(p.segments)) - 1] + 1)
            if bound < threshold:
                for cursor in cursors[: pivot + 1]:
                    forward(cursor, max(follow, target + 1))
            elif cursors[0][0] < target:
                for cursor in cursors[: pivot + 1]:
                    forward(cursor, target)
            else:
                score = sum(c[2].impacts[c[1]] for c in cursors[: pivot + 1])
                if score >= threshold:
                    item = self.item_of[target]
                    found[item] = max(found.get(item, 0.0), score * self.needed[target])
                for cursor in cursors[: pivot + 1]:
                    forward(cursor, target + 1)

    def matches(self, texts: pd.Series, threshold: float, overlap: float) -> pd.DataFrame:
        """Leaked items of each text: parallel lists of ids, scores, and shares of question and answer found."""
        parts = [self._slice_matches(part, threshold, overlap) for part in row_slices(texts)]
        return pd.concat(parts, ignore_index=True) if parts else self._slice_matches(pa.array([], pa.string()), threshold, overlap)

    def _slice_matches(self, texts: pa.Array, threshold: float, overlap: float) -> pd.DataFrame:
        data, offsets = text_bytes(texts)
        words, starts, _ = find_words(data, offsets, ALPHANUMERIC)
        rows = np.searchsorted(starts, offsets)
        pairs = np.append(word_runs(words, 2), np.uint64(0))
        reach = np.concatenate([[0.0], np.cumsum(self.bounds[(pairs >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)], dtype=np.float64)])
        passages = np.maximum(-(-(np.diff(rows) - STRIDE) // STRIDE), 1)
        row = np.repeat(np.arange(len(texts)), passages)
        begin = rows[row] + STRIDE * (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages))
        end = np.minimum(begin + PASSAGE_WORDS, rows[row + 1])
        found: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        if self.short:
            line_rows, lines = short_lines(data, offsets, starts, words)
            for line in np.flatnonzero(np.isin(lines, np.array(list(self.short), np.uint64))):
                found[line_rows[line]] |= {item: (1.0, 1.0, 1.0) for item in self.short[int(lines[line])]}
        for i in np.flatnonzero(reach[end] - reach[begin] >= threshold - 1e-6):
            for item, score in self.search(pairs[begin[i] : end[i] - 1], threshold).items():
                length = len(self.words[item])
                near = words[max(begin[i] - length, rows[row[i]]) : min(end[i] + length, rows[row[i] + 1])]
                around = word_runs(near)
                question = np.isin(self.questions[item], around).mean()
                answer = np.isin(self.answers[item], around).mean()
                if question < 1 or answer < 1:
                    aligned = aligned_shares(near, self.words[item])
                    question, answer = max(question, aligned[0]), max(answer, aligned[1])
                if question >= overlap and answer >= overlap:
                    found[row[i]][item] = max(found[row[i]].get(item, (0.0,)), (score, question, answer))
        return pd.DataFrame({
            "item_id": [[self.ids[i] for i in f] for f in found],
            **{name: [[float(m[k]) for m in f.values()] for f in found]
               for k, name in enumerate(("score", "question_overlap", "answer_overlap"))},
        })


def item_indexes(items: DataFrame, max_items: int = 20_000) -> Iterator[ItemIndex]:
    """Indexes over all test items, at most about ``max_items`` in each, so that each can be broadcast."""
    blocks = max(1, -(-items.count() // max_items))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").orderBy("item_id", "text").collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows])


def leaks_of(spark: SparkSession, index: ItemIndex, text: Column, threshold: float = 0.5, overlap: float = 0.5) -> Column:
    """A struct of parallel arrays with the test items that a text repeats; empty arrays where there are none."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(MATCH_TYPE)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.matches(texts, threshold, overlap)

    return match(text)


def leaked_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and test item that it repeats.

    ``documents`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored.  Returns ``doc_id``, ``item_id``, ``score`` (share of
    the item's BM25 weight in the best passage) and the shares of the question
    and of the answer that are found, in five-word runs or in aligned words, whichever is more.  Items of under five words
    match lines that hold just their words.  Null texts and items without words match nothing; repeated documents are reported each, repeated items once for
    each row of theirs.
    """
    parts = [
        documents.select("doc_id", leaks_of(documents.sparkSession, index, F.col("text")).alias("m"))
        .where(F.size("m.item_id") > 0)
        .select("doc_id", F.explode(F.arrays_zip("m.item_id", "m.score", "m.question_overlap", "m.answer_overlap")).alias("m"))
        .select("doc_id", "m.*")
        for index in item_indexes(items)
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that repeat no test item, with all their columns."""
    for index in item_indexes(items):
        documents = documents.where(F.size(leaks_of(documents.sparkSession, index, F.col("text"))["item_id"]) == 0)
    return documents
