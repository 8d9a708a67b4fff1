"""Spelling variants, the Jaccard join and whitening against brute force. All texts and vectors are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbflow.llm import eigen, shingle_join, spelling, whitening


def groups_of(ids, linked):
    group = {k: k for k in ids}
    for a, b in linked:
        if group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    return group


# ------------------------------------------------------------------ spelling
def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1 :] == b[start + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[start:] == b[start + 1 :])


def test_spelling_variants(spark):
    rng = random.Random(7)
    base = ["".join(rng.choice("abcé") for _ in range(rng.randint(3, 9))) for _ in range(60)]
    tokens = ["aaaa"] * 500 + ["aaab"] * 40 + ["aabb"] * 3
    for word in base:
        tokens += [word] * rng.choice([1, 2, 30, 400])
        for _ in range(3):
            k, letter = rng.randrange(len(word)), rng.choice("abcé")
            tokens += [rng.choice([word[:k] + word[k + 1 :], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1 :]])] * rng.choice([1, 2, 3])
    rng.shuffle(tokens)
    table = spark.createDataFrame([(t, 1) for t in [*tokens, None, ""]], "word string, n int")  # a column that the result has too

    n = {w: c for w, c in Counter(tokens).items() if len(w) >= 4 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) if near[w] else None for w in n}
    form = {w: f if f and n[f] >= 10 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = {r.word: r for r in spelling.spelling_variants(table, 4, 2, 10).collect()}
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in found.items()} == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert found["aabb"].root == "aaaa"
    assert spelling.spelling_variants(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(table, ratio=1)


def test_word_runs(spark):
    texts = ["Über-straße x÷y ABC123def", None, "", "b" * 5000]
    found = spelling.word_runs(spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, word string"))
    runs = [(k, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for k, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted((r.doc_id, r.word) for r in found.collect()) == sorted(runs)


# --------------------------------------------------------------- jaccard join
@pytest.fixture(scope="module")
def copies():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcde") for _ in range(4))
    out, bases = {}, [[word() for _ in range(size)] for size in (3, 4, 5, 6, 12, 40, 41, 200, 900)]
    for k in range(150):
        own = list(bases[k % len(bases)])
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(own))
            own[at : at + rng.randrange(2)] = [word()]
        out[k] = " ".join(own)
    shared = " ".join(bases[5])
    out |= {k: f"{shared} {' '.join(word() for _ in range(12))}" for k in range(150, 170)}  # a common passage, but no copies
    return out | {170: None, 171: "", 172: " \n ", 173: out[8], 174: "A B c", 175: "a b C", 176: "x " * 500}


@pytest.mark.parametrize("block", [4000, 4])
def test_jaccard_groups(spark, copies, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", block)
    words = {k: (t or "").lower().split() for k, t in copies.items()}
    sets = {k: {tuple(w[a : a + 5]) for a in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()} for k, w in words.items()}
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = groups_of(sets, linked)
    table = spark.createDataFrame([(k, t, 1) for k, t in copies.items()] + [(None, copies[8], 1), (8, copies[8], 1)], "doc_id long, text string, n_shingles int").repartition(4)
    rows = [r for r in shingle_join.jaccard_groups(table).collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(rows) == len(copies) + 2 and len({group[k] for k in group}) < len(group) - 50


def test_jaccard_of_empty_tables(spark):
    assert shingle_join.jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bitmaps_bound_the_overlap():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64))
    b = np.unique(np.concatenate([a[:200], rng.integers(0, 2**63, 90, dtype=np.uint64)]))
    for bits in (64, 1024):
        x, y = shingle_join.bitmaps([a, b], bits)
        assert (len(a) + len(b) - int(np.bitwise_count(x ^ y).sum())) / 2 >= len(np.intersect1d(a, b))


# ------------------------------------------------------------------ whitening
@pytest.mark.parametrize("matrix", [np.eye(9), np.zeros((4, 4)), np.diag([3.0, 3, 3, 1, 1, 0]), np.kron(np.eye(3), np.cov(np.random.default_rng(2).normal(size=(6, 9)))), np.cov(np.random.default_rng(3).normal(size=(40, 99))), np.full((1, 1), 7.0)])
def test_eigenpairs(matrix):
    values, vectors = eigen.leading_eigenpairs(matrix, 5)
    scale = max(np.abs(matrix).max(), 1)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:5], abs=1e-13 * scale)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale


def test_whitening(spark):
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(300, 8)) * np.arange(1, 9)).astype(np.float32).tolist()
    rows[7] = rows[6]
    odd = [None, [], [1.0], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [3e38] * 8]
    table = spark.createDataFrame([(k, v, "kept") for k, v in enumerate(rows + odd)], "vec_id long, embedding array<float>, whitened string")
    vectors = whitening.on_grid(table).repartition(5)
    model = whitening.fit_whitening(vectors, 6)
    found = sorted(whitening.whiten(vectors, model).collect())
    x = np.floor(np.float64(rows) * 64).astype(int) + 1_000_000
    apart = len(x) * x - x.sum(axis=0)
    assert [r.vec_id for r in found] == list(range(300)) and [r.deviation for r in found] == (apart**2).sum(axis=1).tolist()
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ components[:, :1:-1] / np.sqrt(values[:1:-1])
    assert np.abs(np.abs([r.whitened for r in found]) - np.abs(expected)).max() < 1e-9
    assert model.explained == pytest.approx((values[:1:-1] / values.sum()).tolist()) and whitening.identity_error(vectors, model) < 1e-9


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(3)], "vec_id long, embedding array<float>")
    same = whitening.on_grid(table)
    model = whitening.fit_whitening(same)
    assert [(r.whitened, r.deviation) for r in whitening.whiten(same, model).collect()] == [([], 0)] * 3 and whitening.identity_error(same, model) == 0
    assert whitening.fit_whitening(whitening.on_grid(table.where(F.lit(False)))) is None
