"""Operators that read one text at a time: round trips, held-out accuracy and odd rows."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from geopix.llm.chat import format_conversations, parse_transcript
from geopix.llm.decontamination import ItemIndex, leaked_items, without_leaks
from geopix.llm.fingerprints import combine, fingerprint_texts, likeness_of
from geopix.llm.licenses import LICENSE_TEMPLATES, Templates, patience_alignment, scan_licenses
from geopix.llm.mixing import mix_sources
from geopix.llm.personal_data import find_spans, pattern_spans, personal_data_in, redacted, train_tagger
from geopix.llm.toxicity import score_texts, train_toxicity_model
from geopix.llm.words import ALPHANUMERIC, hash_words, text_bytes

ODD = [None, "", " \n", "12 34 !", "x" * 300_000]


def test_transcripts_read_back(spark):
    # Made up for the test: texts that look like the markup itself.
    rows = [(1, 0, "user", "a <b> </turn>\n<turn user>x</turn>\n"), (1, 1, "assistant", "<\\/turn> <\\\\turn <tur"),
            (1, 2, "odd >\nrole", None), (2, None, None, ""), (None, 1, "assistant", "\\" * 5000 + "</turn>"),
            (3, 1, "assistant", "</turn>\n"), (3, 1, "assistant", "</turn>\n")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, formatted string")
    found = format_conversations(turns).withColumn("turns", parse_transcript(F.col("formatted"))).collect()
    assert {r["conv_id"] for r in found} == {1, 2, 3, None}
    for r in found:
        assert [(t["role"], t["text"]) for t in r["turns"]] == [(x[2] or "", x[3] or "") for x in rows if x[0] == r["conv_id"]]


def test_toxic_words_and_their_unseen_forms(spark):
    rng = np.random.default_rng(0)
    plain = [f"{a}{b}" for a in ("ta", "mo", "li", "ser") for b in ("na", "rek", "do", "vi", "pu")]
    def text(toxic, endings):  # "grobix" is an insult made up for the test
        own = list(rng.choice(plain, 60))
        return " ".join(own[:30] + ["grobix" + str(rng.choice(endings))] * toxic + own[30:])
    rows = [(i, text(i % 2, ["a", "en", "ul"]), i % 2) for i in range(400)]
    model = train_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    scores = score_texts(model, pd.Series([text(k % 2, ["ost", "im"]) for k in range(100)] + ODD))
    assert (scores[1:100:2] >= 0.7).mean() > 0.95 and (scores[:100:2] < 0.7).mean() > 0.95
    assert list(scores[100:103]) == [0, 0, 0] and scores.between(0, 1).all()
    assert train_toxicity_model(spark.createDataFrame([(1, "a", 0)], "doc_id long, text string, toxic int")) is None


def test_toxicity_is_learned_from_long_texts(spark):
    rng = np.random.default_rng(1)
    text = lambda toxic, n: " ".join(rng.choice(["ta", "mo", "li", "ser", "nek"] + ["grobix"] * toxic, n))  # the insult is made up
    rows = [(i, text(i % 2, 400), i % 2) for i in range(200)]
    model = train_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), max_chars=1000)
    scores = score_texts(model, pd.Series([text(0, 50), text(1, 50)]))
    assert scores[0] < 0.5 < scores[1]


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_search(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if (kind == 0 or (kind == 1 and all(int(p) <= 255 for p in m[0].split(".")))
                    or (kind == 2 and 12 <= len(digits) <= 19 and luhn % 10 == 0) or (kind == 3 and 9 <= len(digits) <= 15)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_pattern_spans_equal_a_plain_search():
    rng = np.random.default_rng(1)
    for _ in range(5000):
        text = "".join(rng.choice(list("a@.1+- ()%5"), rng.integers(1, 40)))
        assert pattern_spans(text) == plain_search(text)


def test_personal_data_forms_are_added_and_redacted(spark, table):
    # Addresses and numbers are made up for the test.
    rows = [(i, f"words before name{i}@mail.example.org and +1 (555) 010-{1000 + i} then more words") for i in range(300)]
    tagger = train_tagger(table(rows))
    base, spans = next(find_spans(tagger, ["please write to name7 [at] mail [dot] example [dot] org and more words"]))
    assert base == [] and [s[1] for s in spans] == [0]
    found = table([(1, rows[5][1]), *enumerate(ODD, 2)]).select("doc_id", personal_data_in(spark, tagger, F.col("text")).alias("p"),
                                                               redacted(spark, tagger, F.col("text")).alias("t")).collect()
    assert found[0]["p"]["n_email"] == found[0]["p"]["n_phone"] == 1
    assert found[0]["t"] == "words before <email> and <phone> then more words"
    assert [r["t"] for r in found[1:]] == ODD
    assert train_tagger(table([])) is None


def test_notices_in_texts(spark, table):
    rows = [(1, "a b\nReleased under the MIT License.\nc"), (2, "released the under license of words"), *enumerate(ODD, 3)]
    assert [tuple(r) for r in scan_licenses(table(rows)).collect()] == [(1, "MIT", 1.0, 2, 6)]
    named = ["MIT License", "This project is licensed under the MIT License", "// SPDX-License-Identifier: MIT\nint x;",
             "Licensed under the BSD 3-Clause License", "a license from MIT"]
    found = {r["doc_id"]: r["license"] for r in scan_licenses(table(enumerate(named))).collect()}
    assert found == {0: "MIT-name", 1: "MIT-name", 2: "MIT-identifier", 3: "BSD-3-Clause-name"}
    aligned = patience_alignment([1, 9, 2, 3, 3, 8, 4], [1, 2, 3, 7, 4])
    assert aligned == sorted(aligned) and {b for _, b in aligned} >= {0, 1, 4}


@pytest.mark.parametrize("name", [n for n in LICENSE_TEMPLATES if n.endswith(("-header", "-text"))])
def test_standard_headers_and_texts_are_told_apart(name):
    words, _ = hash_words(*text_bytes(pa.array([f"some code {LICENSE_TEMPLATES[name]} more code"])), ALPHANUMERIC)
    found = {n: coverage for n, coverage, _, _ in Templates(LICENSE_TEMPLATES).find(words, 0.9)}
    family = name.rsplit("-", 1)[0]
    assert found[name] == 1 and not {n for n in found if n.endswith("-text")} - {f"{family}-text"}
    assert not name.endswith("-header") or {n for n in found if n.endswith("-header")} == {name}


def test_fingerprints_add_up():
    one, two = "one two three four\nfive six\n", "seven eight nine ten\n"
    a, b, both, turned, empty, null = fingerprint_texts(pd.Series([one, two, one + two, two + one, "", None]))
    assert both == turned == combine(a, b) and combine(both, b, -1) == a and a != b and empty == null == "0" * len(a)
    near = likeness_of(pd.Series([a, a, both, empty]), pd.Series([a, b, a, empty]))
    assert near[0] == near[3] == 1 and near[1] < near[2] < 1


def test_likeness_of_long_repetitive_texts():
    line = "the same line again\n"
    whole, half = fingerprint_texts(pd.Series([line * 70_000, line * 35_000 + "quite another line\n" * 35_000]))
    assert 0.5 < likeness_of(pd.Series([whole]), pd.Series([half]))[0] < 1
    assert combine(fingerprint_texts(pd.Series([line * 40_000]))[0], fingerprint_texts(pd.Series([line * 30_000]))[0]) == whole


def test_leaked_items(spark, table):
    rng = np.random.default_rng(2)
    text = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 500, n))
    items = [(i, text(n)) for i, n in enumerate([20, 40, 130, 6])] + [(9, "too short"), (10, None)]
    rows = [(i, f"{text(150)} {t.upper()} {text(70)}") for i, t in items[:4]] + [(20, text(400)), *enumerate(ODD, 21)]
    documents, benchmark = table(rows), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in leaked_items(documents, benchmark).collect()) == [(i, i) for i in range(4)]
    kept = without_leaks(documents, benchmark)
    assert kept.columns == documents.columns and sorted(r["doc_id"] for r in kept.collect()) == list(range(20, 26))[0:1] + list(range(21, 26))
    assert leaked_items(documents, benchmark.limit(0)).collect() == []


def test_items_with_any_one_word_changed_are_found():
    rng = np.random.default_rng(3)
    text = lambda n: [f"w{k}" for k in rng.integers(0, 500, n)]
    items = [text(n) for n in (5, 6, 7, 9, 12, 20, 43, 49, 130)] + ["a b a b a".split(), "x y y y z".split()]
    index = ItemIndex(list(range(len(items))), [" ".join(i) for i in items])
    changed = [(k, text(60) + item[:place] + ["other"] + item[place + 1 :] + text(60)) for k, item in enumerate(items) for place in range(len(item))]
    found = index.matches(pd.Series([" ".join(t) for _, t in changed]), 0.5, 0.5)["item_id"]
    assert [k in f for (k, _), f in zip(changed, found)] == [True] * len(changed)
    assert not any(index.matches(pd.Series([" ".join(text(400)) for _ in range(50)]), 0.5, 0.5)["item_id"])


def test_short_items_match_whole_lines():
    texts = ["Red. \n\nblue green", "so\nblue, GREEN!", "blue green red", "one two three four", "one two three four five", "", None, "red"]
    items = ["blue green", "red", "one two three four", "", None, "red", "?"]
    found = ItemIndex(list(range(len(items))), items).matches(pd.Series(texts), 0.5, 0.5)["item_id"]

    def plain(text):
        lines = [re.findall(r"\w+", line.lower()) for line in (text or "").split("\n")]
        return [i for i, item in enumerate(items) if re.findall(r"\w+", item or "") and re.findall(r"\w+", item) in lines]

    assert [sorted(f) for f in found] == [plain(t) for t in texts]


def test_mix_meets_its_targets(spark, table):
    documents = table([(i, "w " * (i % 90)) for i in range(600)], source="a").unionByName(table([(i, "w " * 50) for i in range(300)], source="b"))
    documents = documents.unionByName(table([(None, "w w"), (1, None), (1, "")]))
    found = mix_sources(documents, shard_words=3000).collect()
    again = mix_sources(documents.repartition(7), shard_words=3000).collect()
    order = lambda rows: sorted(map(str, rows))
    assert len(found) == 903 and order(found) == order(again)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    targets = {r["source"]: r["target"] for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    for source, target in targets.items():
        assert sum(r["taken"] for r in found if r["source"] == source) == pytest.approx(target, rel=0.03, abs=4)
    assert mix_sources(table([])).collect() == []
