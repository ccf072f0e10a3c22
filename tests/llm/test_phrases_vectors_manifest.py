"""Collocations, vector search and the Merkle manifest against plain versions on small made-up rows."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopix.llm import collocations as phrases
from geopix.llm.collocations import collocations
from geopix.llm.manifest import address, folded_root, leaf_digest, merkle_manifest, subtree_size
from geopix.llm.vector_search import Tile, quantised, resolutions, segment_statistics, top_products

# --- collocations ----------------------------------------------------------------


def plain_collocations(documents, longest, min_count, percent, limit):
    counts, n = {}, Counter()
    for lang, text in documents:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + longest, len(words)) + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:j])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        most = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        most[p[i:j]] = max(most[p[i:j]], a)
        rows = []
        for p, a in candidates.items():
            if 100 * most[p] < percent * a:
                score, cut = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:limit], 1):
            found.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


PHRASE_ROWS = [
    ("en", "New York is big. New York, new\tYORK! york new york"),
    ("en", "new york\nis big; is big is big: is\x0cbig"),
    ("en", "aa aa aa aa aa aa aa"),  # overlapping occurrences
    ("fr", "Été ÉTÉ été là, été là? été là"),  # only A-Z are folded
    (None, "new york new york"), ("und", "new york"),
    ("en", None), ("en", ""), ("en", " . , \n\t"), (None, None),
    ("de", "ja"),
]


@pytest.mark.parametrize("min_count, percent, limit", [(2, 100, 2000), (1, 100, 5), (2, 60, 3)])
def test_collocations_equal_plain_counting(spark, min_count, percent, limit):
    rows = PHRASE_ROWS + PHRASE_ROWS[:2]
    table = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, f int, words string")
    found = collocations(table, 5, min_count, percent, limit)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, min_count, percent, limit)


def test_collocations_of_a_long_text_in_many_buckets(spark, monkeypatch):
    rng = np.random.default_rng(3)
    text = " ".join(f"w{i}" for i in rng.zipf(1.5, 60_000) % 50)
    monkeypatch.setattr(phrases, "BUCKET_CHARS", 10_000)
    table = spark.createDataFrame([("en", text)], "lang string, text string")
    assert sorted(map(tuple, collocations(table, 3, 50, 100, 50).collect())) == plain_collocations([("en", text)], 3, 50, 100, 50)


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


# --- vector search -----------------------------------------------------------------


def plain_top(vectors, asked, k):
    found = []
    for q, v in asked:
        width = max(len(v), max(len(w) for _, w in vectors))
        pad = lambda w: [*w, *[0] * (width - len(w))]
        scores = sorted((-sum(a * b for a, b in zip(pad(v), pad(w))), i) for i, w in vectors if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.integers(-9, 10, 12).tolist()) for i in range(300)]
    vectors += [(1000 + i, vectors[i % 3][1]) for i in range(40)]  # ties
    vectors += [(2000, [3, -4]), (2001, []), (2002, [1 << 38] * 12), (2003, [(1 << 20) + 1] * 12)]
    table = spark.createDataFrame(vectors, "id long, vector array<long>")
    asked = [row for row in vectors if row[0] % 50 == 0 or row[0] == 2003]
    found = top_products(table.where("id % 50 = 0 or id = 2003"), table, 5)
    assert sorted(map(tuple, found.select("query_id", "rank", "vec_id", "score").collect())) == plain_top(vectors, asked, 5)


def test_few_candidates_and_unusable_vectors(spark):
    rows = [(0, [0.5, 1.0]), (1, [0.25, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding", 256)
    assert sorted(map(tuple, table.collect())) == [(0, [128, 256]), (1, [64, -1])]
    assert list(map(tuple, top_products(table.where("id = 0"), table).collect())) == [(0, 1, 1, 128 * 64 - 256)]
    assert top_products(table.limit(0), table).collect() == []
    assert top_products(table, table.limit(0)).collect() == []


def test_statistics_bound_products_and_distances():
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 50, 23)) * [[[1]], [[30]]]
    for segments in resolutions(23):
        x, y = segment_statistics(a, segments), segment_statistics(b, segments)
        assert (x @ y.T >= a @ b.T - 1e-9).all()
        assert (np.linalg.norm(x[:, None] - y, axis=2) <= np.linalg.norm(a[:, None] - b, axis=2) + 1e-9).all()


def test_candidates_that_cannot_win_are_pruned():
    rng = np.random.default_rng(9)
    near, far = rng.integers(90, 110, (8192, 16)), rng.integers(-110, -90, (8192, 16))
    tile = Tile(np.arange(16384), np.concatenate([near, far]))
    _, found, _ = tile.best(np.array([-1]), np.full((1, 16), 100), 5)
    assert len(found) == 5 and found.max() < 8192


# --- Merkle manifest ------------------------------------------------------------------


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    proofs, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, i in enumerate(places):
            run = i - i % 3
            proofs[leaf].append(("".join(level[run:i]), "".join(level[i + 1 : run + 3])))
            places[leaf] = i // 3
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 3, 5, 8])
def test_addresses_fill_the_array_once(levels):
    places = np.concatenate([address(levels, d, np.arange(3**d)) for d in range(levels)])
    assert sorted(places) == list(range(subtree_size(levels)))


def test_lower_subtrees_are_contiguous():
    below = np.concatenate([address(4, 2, np.arange(3)), address(4, 3, np.arange(9))])  # below the first node of level 1
    first = address(4, 2, np.array([0]))[0]
    assert sorted(below[[0, 3, 4, 5]]) == list(range(first, first + 4))


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_plain_trees(spark, height):
    sizes = {None: 4, "": 1, "a": 28, "b": 27, "é": 3, "Z": 10}
    rows = [(i, tree, digest(str(tree), str(i)), "x") for tree, n in sizes.items() for i in range(n)]
    rows += [(None, "a", digest("no id"), "x"), (5, "a", digest("same id"), "x"), rows[7]]
    table = spark.createDataFrame(rows, "id long, tree string, leaf string, position string").repartition(5)
    found = merkle_manifest(table, "tree", "id", "leaf", height)
    assert found.columns == ["id", "tree", "leaf", "position", "subroot", "root", "proof"]

    names = sorted(sizes, key=lambda t: (t is not None, (t or "").encode()))
    members = {t: sorted((r for r in rows if r[1] == t), key=lambda r: (r[0] is not None, r[0], r[2])) for t in names}
    trees = {t: plain_tree([r[2] for r in members[t]]) for t in names}
    root, above = plain_tree([trees[t][0] for t in names])
    expected = [
        (str(r[0]), t, r[2], trees[t][0], root, path + up)
        for t, up in zip(names, above) for r, path in zip(members[t], trees[t][1])
    ]
    got = [(str(r.id), r.tree, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert found.where(folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.where(folded_root(F.lit(digest("forged")), F.col("proof")) == F.col("root")).count() == 0


def test_manifest_of_nothing_and_of_one_row(spark):
    table = spark.createDataFrame([(1, None, "ab")], "id long, tree string, leaf string")
    assert merkle_manifest(table.limit(0), "tree", "id", "leaf").collect() == []
    row = merkle_manifest(table, "tree", "id", "leaf").first()
    assert (row.subroot, row.root, row.proof) == ("ab", "ab", [])


def test_leaves_tell_null_from_text_and_fields_apart(spark):
    table = spark.createDataFrame([(None, "é"), ("-", "é"), ("a", "bc"), ("ab", "c")], "x string, y string")
    found = [r[0] for r in table.select(leaf_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [digest("-", "2:é"), digest("1:-", "2:é"), digest("1:a", "2:bc"), digest("2:ab", "1:c")]
