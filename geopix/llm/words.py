"""Hashes of the words of whole Arrow text columns, computed on their UTF-8 bytes.

A word is a longest run of *word bytes*; which bytes those are, and which
bytes count as equal, is given by an :class:`Alphabet`.  Work runs over pieces
of about a megabyte, so memory stays flat for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20240917).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class Alphabet:
    """``is_word[b]``: byte b belongs to words; ``codes[b]``: the number it counts as."""

    is_word: np.ndarray
    codes: np.ndarray


def separated_by(separators: bytes, fold_case: bool = True) -> Alphabet:
    """Words of all bytes but ``separators``, with A-Z as a-z unless told otherwise."""
    is_word = np.ones(256, bool)
    is_word[np.frombuffer(separators, np.uint8)] = False
    counted_as = np.arange(256)
    if fold_case:
        counted_as[ord("A") : ord("Z") + 1] += 32
    return Alphabet(is_word, BYTE_CODES[counted_as])


#: Words between blanks (space and the control characters 9 to 13), A-Z as a-z.
BLANK_SEPARATED = separated_by(b" \t\n\v\f\r")
#: Runs of ASCII letters, digits and all non-ASCII characters, A-Z as a-z.
ALPHANUMERIC = separated_by(bytes(b for b in range(128) if not chr(b).isalnum()))

#: Whole lines, exactly as written.
LINES = separated_by(b"\n", fold_case=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(column, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """The column in order, in slices of about ``max_bytes`` of text; a longer row stands alone."""
    if isinstance(column, pd.Series):
        column = pa.array(column, pa.large_string(), from_pandas=True)
    _, offsets = text_bytes(column)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + max_bytes, "right")) - 1)
        yield column.slice(begin, end - begin)
        begin = end


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_FORWARD, _BACKWARD = _powers(MULTIPLIER, 2 * PIECE_BYTES + 1), _powers(INVERSE, 2 * PIECE_BYTES + 1)


def _piece_end(data: np.ndarray, offsets: np.ndarray, begin: int, is_word: np.ndarray) -> int:
    """A place about a megabyte after ``begin`` where no word continues."""
    end = begin + PIECE_BYTES
    if end >= len(data):
        return len(data)
    row_end = int(offsets[np.searchsorted(offsets, end)])
    while end < row_end:
        gaps = np.flatnonzero(~is_word[data[end : min(end + 4096, row_end)]])
        if len(gaps):
            return end + int(gaps[0])
        end = min(end + 4096, row_end)
    return row_end


def hash_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the n + 1 offsets of each row's words among them."""
    hashes, starts, _ = find_words(data, offsets, alphabet)
    return hashes, np.searchsorted(starts, offsets)


def find_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where in ``data`` each word starts and ends."""
    hashes, places, lengths, begin = [], [], [], 0
    while begin < len(data):
        end = _piece_end(data, offsets, begin, alphabet.is_word)
        piece = data[begin:end]
        inside = alphabet.is_word[piece]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        rows = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, end)] - begin
        first[rows] |= inside[rows]
        last[rows - 1] |= inside[rows - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        forward, backward = _FORWARD, _BACKWARD
        if len(piece) >= len(forward):
            forward, backward = _powers(MULTIPLIER, len(piece) + 1), _powers(INVERSE, len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(alphabet.codes[piece] * forward[: len(piece)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * backward[starts] + (ends - starts).astype(np.uint64)))
        places.append(starts + begin)
        lengths.append(ends - starts)
        begin = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.concatenate(places)
    return np.concatenate(hashes), starts, starts + np.concatenate(lengths)
