"""Operators that compare documents with each other, against brute force on small rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from geopix.llm import shingle_join
from geopix.llm.components import connected_components
from geopix.llm.ngram_scores import score_documents
from geopix.llm.shingle_join import SizeClasses, near_copies, prefix_join, prefix_parts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def random_texts(seed, n):
    """Random word sequences, many of them edited copies of earlier ones, with odd rows."""
    rng = np.random.default_rng(seed)
    texts = [None, "", " \n", "One", "one", "two words", "x" * 200_000, "é É é a"]
    for _ in range(n):
        if len(texts) > 12 and rng.random() < 0.7:
            own = words(texts[rng.integers(8, len(texts))])
            for _ in range(rng.integers(0, 4)):
                own[rng.integers(len(own))] = f"w{rng.integers(60)}"
        else:
            own = [f"w{k}" for k in rng.integers(0, 60, rng.integers(3, 120))]
        texts.append(" ".join(own))
    return texts


def brute_force_groups(rows, width, percent):
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("width, percent, block_shingles", [(3, 90, 2_000_000), (5, 80, 300)])
def test_near_copies_equal_brute_force(spark, table, width, percent, block_shingles):
    rows = [(100 - i, t) for i, t in enumerate(random_texts(width, 80))]
    found = near_copies(table(rows), width, percent, block_shingles).collect()
    assert sorted(tuple(r) for r in found) == brute_force_groups(rows, width, percent)


def test_near_copies_of_repeated_null_and_no_rows(spark, table):
    text = "a b c d e f g h"
    found = near_copies(table([(1, text), (1, text), (None, text), (2, "other words")])).collect()
    assert sorted(r["component_id"] for r in found) == [1, 1, 1, 2]
    assert near_copies(table([])).collect() == []


def test_prefix_join_links_through_members():
    sets = [np.arange(a, a + 20, dtype=np.uint64) for a in (0, 1, 2, 3, 50)]
    assert list(prefix_join(sets, 90)) == [0, 0, 0, 0, 4]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (90, 91)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def direct_scores(rows):
    """Log score of each text, counted word by word."""
    pairs, single = Counter(), Counter()
    for _, text in rows:
        w = words(text)
        single.update(["^", *w] if w else [])
        pairs.update(zip(["^", *w], w))
    total = sum(single.values()) - single["^"]
    return [
        sum(n * math.log((pairs[p] - n) / single[p[0]] if pairs[p] > n else 0.4 * single[p[1]] / total)
            for p, n in Counter(zip(["^", *words(text)], words(text))).items())
        for _, text in rows
    ]


@pytest.mark.parametrize("pairs_per_bucket", [2_000_000, 7])
def test_backoff_scores_equal_direct_counts(spark, table, pairs_per_bucket):
    rows = [(i, t) for i, t in enumerate(["the cat sat on the mat", "the cat sat", "The dog", None, "", "the cat sat"])]
    found = {r["doc_id"]: r for r in score_documents(table(rows), pairs_per_bucket).collect()}
    assert len(found) == len(rows)
    for (i, text), score in zip(rows, direct_scores(rows)):
        assert found[i]["n_words"] == len(words(text))
        assert found[i]["log_score"] == pytest.approx(score, abs=1e-9)
        assert (found[i]["perplexity"] is None) == (not words(text))
    assert found[1]["log_score"] > found[2]["log_score"]  # copies are known from each other
    assert score_documents(table([])).collect() == []


def test_rare_words_keep_their_own_counts_in_a_large_vocabulary(spark, table):
    rows = [(i, " ".join(f"w{k}" for k in range(5000 * i, 5000 * i + 5001))) for i in range(80)]
    found = {r["doc_id"]: r["log_score"] for r in score_documents(table(rows), 50_000).collect()}
    assert [found[i] for i, _ in rows] == pytest.approx(direct_scores(rows), rel=1e-9)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_part_of_their_prefixes(percent):
    rng = np.random.default_rng(percent)
    classes, similar = SizeClasses(percent), 0
    for _ in range(3000):
        own = rng.integers(0, 1 << 64, rng.integers(1, 150), dtype=np.uint64)
        kept = own[rng.random(len(own)) >= rng.choice([0, 0.05, 0.15])]
        other = np.append(kept, rng.integers(0, 1 << 64, rng.integers(0, 1 + len(own) // 8), dtype=np.uint64))
        a, b = np.unique(own), np.unique(other)
        common = len(np.intersect1d(a, b))
        if common < max(len(a), len(b)) and 100 * common >= percent * len(np.union1d(a, b)):
            similar += 1
            assert len(np.intersect1d(prefix_parts(a, classes), prefix_parts(b, classes)))
    assert similar > 300


def test_prefix_parts_travel_in_eleven_bytes_and_still_meet():
    parts = [np.arange(1, 1001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.array([7 << 40, 9 << 41], np.uint64)]
    parts.append(parts[1][:1])
    sent = shingle_join._meetings([11, 22, 33], parts, 4).to_pandas()
    assert sent["parts"].map(len).sum() + sent["nodes"].map(len).sum() == 11 * (1002 + 2)
    met = [tuple(sorted(x)) for _, rows in sent.groupby("bucket") for x in shingle_join._meet(rows).to_numpy().tolist()]
    assert met == [(22, 33)]
