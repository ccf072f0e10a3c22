"""Finding personal data in whole texts: fixed patterns, and a character tagger.

Email addresses, IP addresses, card numbers and phone numbers are found by
pattern, as are secrets: values given to a password, token or key, and private keys.  A character-level bidirectional LSTM with CRF transitions adds forms
that the patterns miss, such as ``name [at] host [dot] org``.  It is trained in
numpy on a bounded sample of texts, whose pattern matches are the labelled
spans; half of the spans are rewritten to such forms first.

The tagger reads every text in overlapping windows.  Each window is decoded,
the margins where it lacks context are left to its neighbours, and spans are
read from the joined labels of the whole text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopix.llm.documents import bounded_sample
from geopix.llm.networks import Adam, Parameters, crf_decode, crf_loss, lstm_backward, lstm_forward, lstm_parameters

KINDS = ("email", "ip", "card", "phone", "secret")
SECRET = KINDS.index("secret")
FOUND_TYPE = "n_email long, n_ip long, n_card long, n_phone long, base string, spans string"

Span = tuple[int, int, int]  # start, kind, end

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A quoted value, or a bare one of 16 characters or more, after the name of a credential.
_CREDENTIAL = re.compile(
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']?\s*+[:=]\s*+(?:"([^"\s]{8,})"|'([^'\s]{8,})'|([\w+/.=-]{16,}))"""
)
_PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=:,\s]*+(?:-----END [A-Z ]*PRIVATE KEY-----)?")

WINDOW, MARGIN, HIDDEN, BATCH = 256, 16, 6, 1024
OUTSIDE, ADDRESS, NUMBER = 0, 1, 2
#: Symbol of each code point below 128; 0 pads, 1 is any other character.
_SYMBOLS = np.ones(129, np.int64)
_SYMBOLS[[ord(c) for c in string.ascii_lowercase]] = np.arange(2, 28)
_SYMBOLS[[ord(c) for c in string.ascii_uppercase]] = 28
_SYMBOLS[[ord(c) for c in string.digits]] = 29
_SYMBOLS[[ord(c) for c in string.whitespace]] = 30
_SYMBOLS[[ord(c) for c in string.punctuation]] = np.arange(31, 31 + len(string.punctuation))
_N_SYMBOLS = 31 + len(string.punctuation)


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Spans found by pattern, by start and then kind: leftmost and without overlap within a kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def secret_spans(text: str) -> list[Span]:
    """Values of credentials and whole private keys; a bare value needs a digit, so that plain words don't count."""
    found = [(m.start(), SECRET, m.end()) for m in _PRIVATE_KEY.finditer(text)]
    for m in _CREDENTIAL.finditer(text):
        if m[3] is None or any(c in string.digits for c in m[3]):
            found.append((m.start(m.lastindex), SECRET, m.end(m.lastindex)))
    return sorted(found)


def write_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


@dataclass(frozen=True)
class Tagger:
    forward: Parameters
    backward: Parameters
    output: Parameters  # w: labels x states, b: labels x 1, moves: label to label


def _symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _SYMBOLS[np.minimum(codes, 128)]


def _states(tagger: Tagger, symbols: np.ndarray) -> np.ndarray:
    ahead, behind = lstm_forward(tagger.forward, symbols), lstm_forward(tagger.backward, symbols[::-1])
    return np.concatenate([ahead, behind[::-1]], axis=1)


def _vary(kind: int, value: str, rng: np.random.Generator) -> str:
    """A form of a value that the patterns don't know."""
    if kind == 0:
        at, dot = [(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" (at) ", " (dot) ")][rng.integers(4)]
        name, _, host = value.partition("@")
        return name + at + host.replace(".", dot)
    if kind == 2:
        return ".".join(value[i : i + 4] for i in range(0, len(value), 4))
    if kind == 3:
        digits = "".join(filter(str.isdigit, value))[-10:]
        return [f"({digits[:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"{digits[:-7]}.{digits[-7:-4]}.{digits[-4:]}"][rng.integers(2)]
    return value


def _examples(texts: list[str], length: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols and labels, each (time, windows): around every span, and one anywhere in each text."""
    windows, labels = [], []
    for text in texts:
        parts, marks, at = [], [], 0
        for start, kind, end in pattern_spans(text):
            if start < at:
                continue
            value = text[start:end] if rng.random() < 0.5 else _vary(kind, text[start:end], rng)
            parts += [text[at:start], value]
            marks += [np.zeros(start - at, np.int64), np.full(len(value), ADDRESS if kind < 2 else NUMBER)]
            at = end
        own = _symbols("".join([*parts, text[at:]]))
        mark = np.concatenate([*marks, np.zeros(len(text) - at, np.int64)])
        starts = np.flatnonzero(np.diff(mark, prepend=0) > 0)
        for place in [*(starts - rng.integers(0, length // 2, len(starts))), rng.integers(0, max(1, len(own) - length))]:
            part = slice(max(0, place), max(0, place) + length)
            missing = (0, length - len(own[part]))
            windows.append(np.pad(own[part], missing))
            labels.append(np.pad(mark[part], missing))
    return np.array(windows).T, np.array(labels).T


def train_tagger(
    documents: DataFrame, max_texts: int = 1_500, max_chars: int = 20_000, steps: int = 150, seed: int = 5
) -> Tagger | None:
    """Train on at most about ``max_texts`` texts that hold an ``@`` or a digit.

    A text of more than ``max_chars`` characters gives that many, from shortly before its first ``@`` or digit.
    Without any such text there is no tagger, and patterns alone find spans.
    """
    begin = F.greatest(F.regexp_instr("text", F.lit("@|[0-9]")) - 200, F.lit(1))
    piece = F.when(F.length("text") <= max_chars, F.col("text")).otherwise(F.substring("text", begin, F.lit(max_chars)))
    likely = documents.where(F.col("text").rlike("@|[0-9]")).withColumn("text", piece)
    sample = bounded_sample(likely.withColumn("all", F.lit(1)), "all", "doc_id", max_texts)
    texts = sorted(r["text"] for r in sample.select("text").collect())
    if not texts:
        return None
    rng = np.random.default_rng(seed)
    symbols, labels = _examples(texts, 96, rng)
    output = {
        "w": rng.normal(0, 0.3, (3, 2 * HIDDEN)).astype(np.float32),
        "b": np.zeros((3, 1), np.float32), "moves": np.eye(3, dtype=np.float32),
    }
    tagger = Tagger(lstm_parameters(rng, _N_SYMBOLS, HIDDEN), lstm_parameters(rng, _N_SYMBOLS, HIDDEN), output)
    optimisers = [Adam(p, 0.02) for p in (tagger.forward, tagger.backward, output)]
    while optimisers[0].steps < steps:
        order = rng.permutation(symbols.shape[1])
        for chosen in np.array_split(order, max(1, len(order) // 128)):
            x, ahead, behind = symbols[:, chosen], [], []
            states = np.concatenate(
                [lstm_forward(tagger.forward, x, ahead), lstm_forward(tagger.backward, x[::-1], behind)[::-1]], axis=1
            )
            _, slope, moves = crf_loss(output["w"] @ states + output["b"], output["moves"], labels[:, chosen])
            back = output["w"].T @ slope
            gradients = [
                lstm_backward(tagger.forward, x, ahead, back[:, :HIDDEN]),
                lstm_backward(tagger.backward, x[::-1], behind, back[::-1, HIDDEN:]),
                {"w": np.einsum("tkb,thb->kh", slope, states), "b": slope.sum(axis=(0, 2))[:, None], "moves": moves},
            ]
            for optimiser, gradient in zip(optimisers, gradients):
                optimiser.step(gradient)
    return tagger


def tag_texts(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """One label per character of each text, from windows that overlap by twice the margin."""
    labels = [np.zeros(len(t), np.int8) for t in texts]
    step, waiting, places = WINDOW - 2 * MARGIN, [], []

    def decode() -> None:
        windows = np.zeros((WINDOW, len(waiting)), np.int64)
        for i, part in enumerate(waiting):
            windows[: len(part), i] = part
        scores = tagger.output["w"] @ _states(tagger, windows) + tagger.output["b"]
        decoded = crf_decode(scores, tagger.output["moves"]).T
        for (row, begin), part, own in zip(places, waiting, decoded):
            left = MARGIN if begin else 0
            labels[row][begin + left : begin + len(part)] = own[left : len(part)]
        waiting.clear()
        places.clear()

    for row, text in enumerate(texts):
        symbols = _symbols(text)
        for begin in range(0, max(1, len(symbols) - 2 * MARGIN), step):
            waiting.append(symbols[begin : begin + WINDOW])
            places.append((row, begin))
            if len(waiting) == BATCH:
                decode()
    if waiting:
        decode()
    return labels


def _added_spans(text: str, labels: np.ndarray, known: list[Span]) -> list[Span]:
    """Tagged spans that overlap no known span and hold what their kind needs."""
    edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
    found = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if labels[start] == OUTSIDE:
            continue
        while start < end and text[start].isspace():
            start += 1
        while start < end and text[end - 1] in " \t\r\n,;:.":
            end -= 1
        value = text[start:end].lower()
        digits = sum(c in string.digits for c in value)
        if any(start < e and s < end for s, _, e in known):
            continue
        if labels[start] == ADDRESS and re.search(r"\S\s?[\[(\s]at[\])\s]\s?\S.*(?:\.|dot)", value):
            found.append((start, 0, end))
        elif labels[start] == NUMBER and 9 <= digits <= 19 and not re.search("[^0-9+(). -]", value):
            found.append((start, 3 if digits <= 11 else 2, end))
    return found


def find_spans(tagger: Tagger | None, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the spans found by pattern, and all spans."""
    tagged = tag_texts(tagger, texts) if tagger else [np.zeros(len(t), np.int8) for t in texts]
    for text, labels in zip(texts, tagged):
        base = pattern_spans(text)
        known = base + secret_spans(text)
        yield base, sorted(known + _added_spans(text, labels, known) if labels.any() else known)


def _text_groups(texts: pd.Series, max_chars: int = 2_000_000) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= max_chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def personal_data_in(spark: SparkSession, tagger: Tagger | None, text: Column) -> Column:
    """A struct with the number of pattern spans of each kind, those spans, and all spans, as ``kind:start:end``.

    Positions count characters from 0, the end is exclusive.  A null text counts as empty.
    """
    shared = spark.sparkContext.broadcast(tagger)

    @F.pandas_udf(FOUND_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [
                (*(sum(s[1] == k for s in base) for k in range(SECRET)), write_spans(base), write_spans(spans))
                for group in _text_groups(texts) for base, spans in find_spans(shared.value, group)
            ]
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])

    return find(text)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are replaced as one."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(spark: SparkSession, tagger: Tagger | None, text: Column) -> Column:
    """The text without its personal data; null stays null."""
    shared = spark.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            done = [redact(t, spans) for group in _text_groups(texts) for t, (_, spans) in zip(group, find_spans(shared.value, group))]
            yield pd.Series(done, dtype=object).where(texts.notna().to_numpy(), None)

    return clean(text)
