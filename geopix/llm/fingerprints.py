"""Fingerprints of texts as multisets of paragraphs, and their likeness.

Every paragraph (line) is hashed into a wide vector, and a text's fingerprint
is the sum of its paragraphs' vectors modulo powers of two.  Sums don't depend
on order, so texts with the same paragraphs have the same fingerprint, and a
paragraph is inserted or deleted by adding or subtracting its own fingerprint.

The vector has two sections.  The first holds four 64-bit hashes of the exact
paragraph; it decides equality.  The second holds 128 signed 32-bit counters,
to which each three-word shingle of the paragraph adds plus or minus one; the
angle between two such sections estimates how much text is shared.  No text
that fits a row has enough words to overflow a counter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from geopix.llm.words import BLANK_SEPARATED, LINES, hash_words, mix, row_slices, text_bytes

COUNTERS = 128
_EXACT = 4
_WIDTH = 8 * _EXACT + 4 * COUNTERS
_SEEDS = np.random.default_rng(811).integers(1, 1 << 63, _EXACT, dtype=np.uint64)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _vectors(column) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    lines, of_row = hash_words(data, offsets, LINES)
    sums = np.zeros((len(lines) + 1, _EXACT), np.uint64)
    np.cumsum(mix(lines[:, None] ^ _SEEDS), axis=0, out=sums[1:])
    exact = sums[of_row[1:]] - sums[of_row[:-1]]
    breaks = np.flatnonzero(data == 10)  # empty paragraphs count too
    exact[:, 0] += np.diff(np.searchsorted(breaks, offsets)).astype(np.uint64) * _FACTORS[0]

    words, of_row = hash_words(data, offsets, BLANK_SEPARATED)
    _, of_line = hash_words(data, np.unique(np.concatenate([offsets, breaks + 1])), BLANK_SEPARATED)
    place = np.arange(len(words))
    left = np.repeat(of_line[1:], np.diff(of_line)) - place  # words to the end of the paragraph
    shingles = words * _FACTORS[0]
    for k in (1, 2):
        shingles[:-k] += np.where(left[:-k] > k, words[k:] * _FACTORS[k], np.uint64(0))
    # A shorter rest of a paragraph counts only where the paragraph has no longer shingle.
    first = np.repeat(of_line[:-1], np.diff(of_line)) == place
    shingles, counts = mix(shingles), (left >= 3) | first
    sign = np.where(counts, (shingles & np.uint64(1)).astype(np.int64) * 2 - 1, 0)
    row = np.repeat(np.arange(len(of_row) - 1), np.diff(of_row))
    lane = row * COUNTERS + (shingles >> np.uint64(64 - 7)).astype(np.int64)
    counters = np.bincount(lane, sign, (len(of_row) - 1) * COUNTERS).astype(np.int64).astype(np.int32)
    return exact, counters.reshape(-1, COUNTERS)


def fingerprint_texts(texts: pd.Series) -> pd.Series:
    """Fingerprints as lowercase hex; a null text counts as empty."""
    found: list[str] = []
    for part in row_slices(texts):
        exact, counters = _vectors(part)
        content = np.hstack([exact.astype("<u8").view(np.uint8), counters.astype("<i4").view(np.uint8)])
        found += [row.tobytes().hex() for row in content]
    return pd.Series(found, dtype=object)


def _read(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    content = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(-1, _WIDTH)
    exact = np.ascontiguousarray(content[:, : 8 * _EXACT]).view("<u8")
    return exact, np.ascontiguousarray(content[:, 8 * _EXACT :]).view("<i4")


def combine(one: str, other: str, sign: int = 1) -> str:
    """The fingerprint after adding (``sign=1``) or removing (``-1``) whole lines, line breaks included."""
    (a, x), (b, y) = _read(pd.Series([one])), _read(pd.Series([other]))
    with np.errstate(over="ignore"):
        exact = a + b if sign > 0 else a - b
        counters = x + y if sign > 0 else x - y
    return exact.astype("<u8").tobytes().hex() + counters.astype("<i4").tobytes().hex()


def likeness_of(one: pd.Series, other: pd.Series) -> pd.Series:
    """Likeness from 0 to 1: 1 for equal fingerprints, else the cosine of the counters, 0 where negative."""
    (a, x), (b, y) = _read(one), _read(other)
    x, y = x.astype(np.float64), y.astype(np.float64)
    sizes = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.divide((x * y).sum(axis=1), sizes, out=np.zeros(len(x)), where=sizes > 0)
    same = (a == b).all(axis=1) & (x == y).all(axis=1)
    return pd.Series(np.where(same, 1.0, np.clip(cosine, 0, 1)))


def _fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield fingerprint_texts(texts)


def _likeness(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for one, other in batches:
        yield likeness_of(one, other)


def fingerprint(text: Column) -> Column:
    """Fingerprint column of a text column; null and empty texts have the all-zero fingerprint."""
    return F.pandas_udf(_fingerprint, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """Likeness (0 to 1) of two columns of fingerprints, neither with nulls."""
    return F.pandas_udf(_likeness, "double")(one, other)
