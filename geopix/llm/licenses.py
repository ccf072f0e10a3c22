"""Finding license notices in texts by patience alignment with templates.

A text and a template are aligned on the words that occur exactly once in both:
the longest run of such anchors that stand in the same order is kept, and the
gaps between them are aligned in the same way.  The share of the template's
words that end up aligned is its coverage.

Only places dense in a template's words can reach the coverage, so the
alignment runs on those places; they are found by a running count over the whole
text.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopix.llm.words import ALPHANUMERIC, hash_words, row_slices, text_bytes

#: Names that texts give licenses, by SPDX identifier.
LICENSE_NAMES = {
    "Apache-2.0": "Apache License 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-2.0": "GNU General Public License v2.0",
    "GPL-3.0": "GNU General Public License v3.0",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License v2.1",
    "LGPL-3.0": "GNU Lesser General Public License v3.0",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License 2.0",
}
#: One-line notices and short license texts by name, with the standard headers and full texts of the folder ``license_texts``.
LICENSE_TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                "subject to the following conditions: The above copyright notice and this permission notice shall be "
                "included in all copies or substantial portions of the Software.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
} | {path.stem: path.read_text("utf-8") for path in (Path(__file__).parent / "license_texts").glob("*.txt")}
LICENSE_TEMPLATES |= {f"{i}-name": name for i, name in LICENSE_NAMES.items()}
LICENSE_TEMPLATES |= {f"{i}-identifier": f"SPDX-License-Identifier: {i}" for i in LICENSE_NAMES}
NOTICE_TYPE = "license array<string>, coverage array<double>, first_word array<int>, last_word array<int>"


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by their first number, whose second numbers rise."""
    tops, ends, before = [], [], [-1] * len(pairs)
    for i, (_, value) in enumerate(pairs):
        pile = bisect.bisect_left(tops, value)
        before[i] = ends[pile - 1] if pile else -1
        tops[pile : pile + 1] = [value]
        ends[pile : pile + 1] = [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def patience_alignment(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Aligned places (in text, in template), in order."""
    found, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:  # equal words at either end of a gap are aligned at once
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if in_template[w] == 1 and in_text[w] == 1}
        anchors = _longest_increasing([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        found += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:])]
    return sorted(found)


def _best_of_each_place(found: list[tuple[str, float, int, int]], sizes: dict[str, int]) -> list[tuple[str, float, int, int]]:
    """Of notices that share over half of their words' places, such as two versions of a header, the one with most words aligned.

    What lies inside another notice, such as the license's name, is part of it.
    """
    kept: list[tuple[str, float, int, int]] = []
    for notice in sorted(found, key=lambda n: -round(n[1] * sizes[n[0]])):
        _, _, a, b = notice
        if not any((c <= a and b <= d) or 2 * (min(b, d) - max(a, c) + 1) > max(b - a, d - c) + 1 for _, _, c, d in kept):
            kept.append(notice)
    return sorted(kept, key=lambda n: (n[0], n[2]))


class Templates:
    """Hashed words of the templates."""

    def __init__(self, texts: dict[str, str]):
        self.names = sorted(texts)
        words, rows = hash_words(*text_bytes(pa.array([texts[n] for n in self.names], pa.string())), ALPHANUMERIC)
        self.words = [words[a:b] for a, b in zip(rows[:-1], rows[1:])]
        self.sizes = dict(zip(self.names, np.diff(rows).tolist()))
        # The word of each template that the fewest templates have.
        shared = Counter(w for template in self.words for w in set(template.tolist()))
        self.rarest = [min(template.tolist(), key=shared.__getitem__, default=0) for template in self.words]

    def find(self, words: np.ndarray, least: float) -> list[tuple[str, float, int, int]]:
        """(name, coverage, first word, last word) of every notice with at least the coverage ``least``."""
        found = []
        present = set(words[np.isin(words, np.array(self.rarest, np.uint64))].tolist())
        for name, template, rarest in zip(self.names, self.words, self.rarest):
            if not len(template) or len(words) < least * len(template):
                continue
            if len(template) - 1 < least * len(template) and rarest not in present:
                continue  # so short that no word may be missing
            reach = len(template) + len(template) // 4 + 2
            known = np.isin(words, template)
            sums = np.concatenate([[0], np.cumsum(known)])
            start = np.flatnonzero(known)
            dense = start[sums[np.minimum(start + reach, len(words))] - sums[start] >= least * len(template)]
            done = 0
            for begin in dense.tolist():
                if begin < done:
                    continue
                aligned = patience_alignment(words[begin : begin + 2 * reach].tolist(), template.tolist())
                coverage = len(aligned) / len(template)
                if coverage >= least:
                    done = begin + aligned[-1][0] + 1
                    found.append((name, coverage, begin + aligned[0][0], done - 1))
                else:  # each word further on can add one aligned word at most
                    done = begin + int(least * len(template) - len(aligned))
        return _best_of_each_place(found, self.sizes) if len(found) > 1 else found


def license_notices(spark: SparkSession, text: Column, templates: dict[str, str] | None = None, least: float = 0.9) -> Column:
    """A struct of parallel arrays with the notices in a text, empty for null texts and those without any."""
    shared = spark.sparkContext.broadcast(Templates(LICENSE_TEMPLATES if templates is None else templates))

    @F.pandas_udf(NOTICE_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for column in row_slices(texts):
                words, offsets = hash_words(*text_bytes(column), ALPHANUMERIC)
                rows += [shared.value.find(words[a:b], least) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pd.DataFrame({
                name: [[notice[k] for notice in row] for row in rows]
                for k, name in enumerate(("license", "coverage", "first_word", "last_word"))
            })

    return scan(text)


def scan_licenses(documents: DataFrame, templates: dict[str, str] | None = None, least: float = 0.9) -> DataFrame:
    """One row per license notice: ``doc_id``, ``license``, ``coverage`` and the first and last word it covers.

    Words count from 0 and are runs of letters and digits.  Null texts and texts
    without a notice give no row; repeated rows are reported each.
    """
    notices = license_notices(documents.sparkSession, F.col("text"), templates, least)
    return (
        documents.select("doc_id", notices.alias("n")).where(F.size("n.license") > 0)
        .select("doc_id", F.explode(F.arrays_zip("n.license", "n.coverage", "n.first_word", "n.last_word")).alias("n"))
        .select("doc_id", "n.*")
    )
