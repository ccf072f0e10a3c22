"""Toxicity of whole texts: a bidirectional gated recurrent network over words.

Every word enters the network with word inputs (how much oftener the word
itself stands in toxic texts than in others, and how rare it is) and with
character inputs (the same for its character trigrams), so that unseen forms of
a known stem are recognised.  The network reads overlapping windows of 32
words; attention pools the states of a window into one score.  A text scores as
high as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopix.llm.documents import bounded_sample
from geopix.llm.networks import Adam, Parameters, gru_backward, gru_forward, gru_parameters
from geopix.llm.words import ALPHANUMERIC, find_words, mix, row_slices, text_bytes

WINDOW, STRIDE, HIDDEN, INPUTS = 32, 16, 8, 4
BATCH = 2048
_WORD_BITS, _GRAM_BITS = 20, 18
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of hashed words and trigrams, and the network's parameters."""

    words: np.ndarray
    grams: np.ndarray
    forward: Parameters
    backward: Parameters
    output: Parameters  # attention: 1 x states, score: 1 x states, bias


@dataclass(frozen=True)
class Vocabulary:
    """The distinct words of some texts: their buckets, and those of their trigrams, one word after the other."""

    words: np.ndarray
    grams: np.ndarray
    gram_starts: np.ndarray


def _read_words(column) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The vocabulary of a text column, the number of each word in it, and the n + 1 row offsets."""
    data, offsets = text_bytes(column)
    hashes, starts, ends = find_words(data, offsets, ALPHANUMERIC)
    rows = np.searchsorted(starts, offsets)
    unique, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
    begin, length = starts[first], ends[first] - starts[first]
    gram_starts = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(gram_starts, length)
    at, stop = np.repeat(begin, length) + place, np.repeat(begin + length, length)
    codes = np.append(ALPHANUMERIC.codes[data], np.zeros(2, np.uint64))
    # A trigram past the word's end is filled up with zeros; the first of a word differs from others.
    gram = codes[at] * _FACTORS[0] + (place == 0).astype(np.uint64)
    for k in (1, 2):
        gram += np.where(at + k < stop, codes[at + k], np.uint64(0)) * _FACTORS[k]
    grams = (mix(gram) >> np.uint64(64 - _GRAM_BITS)).astype(np.int64)
    return Vocabulary((unique >> np.uint64(64 - _WORD_BITS)).astype(np.int64), grams, gram_starts), numbers, rows


def _inputs(words: np.ndarray, grams: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Network inputs (inputs, words) of a vocabulary; one more column of zeros pads windows."""
    out = np.zeros((INPUTS, len(vocabulary.words) + 1), np.float32)
    if len(vocabulary.words):
        odds = grams[vocabulary.grams]
        length = np.diff(np.append(vocabulary.gram_starts, len(odds)))
        out[0, :-1] = words[vocabulary.words]
        out[1, :-1] = np.add.reduceat(odds, vocabulary.gram_starts) / length
        out[2, :-1] = np.maximum.reduceat(odds, vocabulary.gram_starts)
        out[3, :-1] = 1
    return out


def _windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last word (exclusive) of all windows; texts without words have none."""
    n = np.diff(rows)
    count = np.where(n > 0, np.maximum(-(-(n - STRIDE) // STRIDE), 1), 0)
    row = np.repeat(np.arange(len(n)), count)
    begin = rows[row] + STRIDE * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    return row, begin, np.minimum(begin + WINDOW, rows[row + 1])


def _gather(table: np.ndarray, numbers: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (time, inputs, windows) and mask (time, windows) of some windows."""
    place = begin + np.arange(WINDOW)[:, None]
    mask = place < end
    word = np.where(mask, numbers[np.minimum(place, len(numbers) - 1)], table.shape[1] - 1)
    return np.ascontiguousarray(table[:, word].transpose(1, 0, 2)), mask.astype(np.float32)


def _pool(output: Parameters, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention (time, windows), pooled states and the logit of each window."""
    weight = np.einsum("h,thb->tb", output["attention"], states)
    weight = np.exp(weight - weight.max(axis=0)) * mask
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", weight, states)
    return weight, pooled, output["score"] @ pooled + output["bias"]


def _logits(model: ToxicityModel, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    ahead, behind = gru_forward(model.forward, x, mask), gru_forward(model.backward, x[::-1], mask[::-1])
    return _pool(model.output, np.concatenate([ahead, behind[::-1]], axis=1), mask)[2]


def _window_logits(model: ToxicityModel, table: np.ndarray, numbers: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    parts = [
        _logits(model, *_gather(table, numbers, begin[i : i + BATCH], end[i : i + BATCH])) for i in range(0, len(begin), BATCH)
    ]
    return np.concatenate(parts) if parts else np.empty(0, np.float32)


def _log_odds(bucket: np.ndarray, row: np.ndarray, toxic: np.ndarray, bits: int) -> np.ndarray:
    """Log-odds of each bucket to stand in toxic rather than other texts, counting each text once."""
    pairs = np.unique(bucket * len(toxic) + row)
    bucket, row = np.divmod(pairs, len(toxic))
    counts = [np.bincount(bucket[toxic[row] == k], minlength=1 << bits) for k in (0, 1)]
    odds = np.log((counts[1] + 0.5) / (toxic.sum() + 1)) - np.log((counts[0] + 0.5) / ((~toxic).sum() + 1))
    return np.where(counts[0] + counts[1] > 0, odds, 0).astype(np.float32)


def _step(model: ToxicityModel, optimisers: list[Adam], x: np.ndarray, mask: np.ndarray, toxic: np.ndarray) -> None:
    ahead, behind, output = [], [], model.output
    states = np.concatenate(
        [gru_forward(model.forward, x, mask, ahead), gru_forward(model.backward, x[::-1], mask[::-1], behind)[::-1]], axis=1
    )
    weight, pooled, logit = _pool(output, states, mask)
    slope = (1 / (1 + np.exp(-logit)) - toxic) / len(toxic)
    by_pooled = output["score"][:, None] * slope
    by_weight = np.einsum("hb,thb->tb", by_pooled, states)
    by_weight = weight * (by_weight - (weight * by_weight).sum(axis=0))
    by_state = weight[:, None] * by_pooled + by_weight[:, None] * output["attention"][:, None]
    gradients = [
        gru_backward(model.forward, x, mask, ahead, by_state[:, :HIDDEN]),
        gru_backward(model.backward, x[::-1], mask[::-1], behind, by_state[::-1, HIDDEN:]),
        {"attention": np.einsum("tb,thb->h", by_weight, states), "score": pooled @ slope, "bias": slope.sum(keepdims=True)},
    ]
    for optimiser, gradient in zip(optimisers, gradients):
        optimiser.step(gradient)


def train_toxicity_model(
    labelled: DataFrame, max_texts_per_label: int = 1_500, max_chars: int = 20_000, steps: int = 240, seed: int = 3
) -> ToxicityModel | None:
    """Learn from rows of ``text`` and ``toxic`` (0 or 1), at most about ``max_texts_per_label`` of each label.

    A text of more than ``max_chars`` characters gives a part a tenth as long, at a place that a hash of the text decides:
    with all its many words, one long text would make rare words look toxic.  Passes go on until ``steps`` batches are learned; in each
    a text is represented by its worst window so far and one other.  Without
    texts of both labels there is no model.
    """
    begin = F.pmod(F.xxhash64("text"), F.length("text") - max_chars // 10 + 1).cast("int") + 1
    piece = F.when(F.length("text") <= max_chars, F.col("text")).otherwise(F.substring("text", begin, F.lit(max_chars // 10)))
    usable = labelled.where(F.length("text") > 0).withColumn("text", piece)
    sample = bounded_sample(usable, "toxic", "doc_id", max_texts_per_label)
    rows = sorted((r["text"], r["toxic"]) for r in sample.select("text", "toxic").collect())
    toxic = np.array([t > 0 for _, t in rows], bool)
    if toxic.all() or not toxic.any():
        return None
    vocabulary, numbers, offsets = _read_words(pa.array([t for t, _ in rows], pa.large_string()))
    row_of = np.repeat(np.arange(len(rows)), np.diff(offsets))
    length = np.diff(np.append(vocabulary.gram_starts, len(vocabulary.grams)))
    pairs = np.unique(numbers * len(rows) + row_of)
    word, row = np.divmod(pairs, len(rows))
    flat = np.arange(length[word].sum()) + np.repeat(vocabulary.gram_starts[word] - np.cumsum(length[word]) + length[word], length[word])
    words = _log_odds(vocabulary.words[word], row, toxic, _WORD_BITS)
    grams = _log_odds(vocabulary.grams[flat], np.repeat(row, length[word]), toxic, _GRAM_BITS)

    rng = np.random.default_rng(seed)
    output = {
        "attention": rng.normal(0, 0.3, 2 * HIDDEN).astype(np.float32),
        "score": rng.normal(0, 0.3, 2 * HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32),
    }
    model = ToxicityModel(words, grams, gru_parameters(rng, INPUTS, HIDDEN), gru_parameters(rng, INPUTS, HIDDEN), output)
    optimisers = [Adam(p, 0.01) for p in (model.forward, model.backward, output)]
    table = _inputs(words, grams, vocabulary)
    row, begin, end = _windows(offsets)
    # Before the first pass the worst window is the one with the highest sum of inputs.
    sums = np.concatenate([[0.0], np.cumsum(table[0, numbers] + table[1, numbers], dtype=np.float64)])
    badness = sums[end] - sums[begin]
    done = 0
    while optimisers[0].steps < steps:
        done += 1
        if done % 4 == 0:
            badness = _window_logits(model, table, numbers, begin, end)
        order = np.lexsort((badness, row))
        worst = order[np.append(np.diff(row[order]) > 0, True)]
        clean = np.flatnonzero(~toxic[row])
        chosen = np.concatenate([worst, rng.choice(clean, min(len(clean), len(worst)), replace=False)])
        rng.shuffle(chosen)
        for part in np.array_split(chosen, max(1, len(chosen) // 256)):
            _step(model, optimisers, *_gather(table, numbers, begin[part], end[part]), toxic[row[part]])
    return model


def score_texts(model: ToxicityModel, texts: pd.Series) -> pd.Series:
    """Toxicity from 0 to 1 of each text's worst window; 0 for null texts and texts without words."""
    scores = []
    for column in row_slices(texts):
        vocabulary, numbers, offsets = _read_words(column)
        row, begin, end = _windows(offsets)
        logits = _window_logits(model, _inputs(model.words, model.grams, vocabulary), numbers, begin, end)
        worst = np.full(len(column), -np.inf)
        np.maximum.at(worst, row, logits)
        scores.append(1 / (1 + np.exp(-np.clip(worst, -700, 700))) * np.isfinite(worst))
    return pd.Series(np.concatenate(scores) if scores else np.empty(0), dtype=float)


def toxicity_of(spark: SparkSession, model: ToxicityModel | None, text: Column) -> Column:
    """The toxicity score of a text column; 0 everywhere without a model."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield score_texts(shared.value, texts)

    return score(text)
