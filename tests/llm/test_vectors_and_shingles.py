"""Hard negatives, whitening and shingle groups against brute force on small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecheck.llm import characteristic, hard_negatives, shingle_groups, whitening

EMBEDDINGS = "vec_id long, embedding array<float>, label long, score string"


def embeddings(count: int, size: int = 6, seed: int = 3) -> list[tuple]:
    """Made-up vectors with ties, repeated vectors and odd rows."""
    rng = random.Random(seed)
    rows = [(k, [rng.randint(-3, 6) / 4 for _ in range(size)], rng.randint(0, 2), "x") for k in range(count)]
    rows += [(count + k, rows[k][1], rows[k][2], "copy") for k in range(20)]
    return rows + [
        (count + 100, None, 1, "no vector"),
        (count + 101, [1.0, None] + [0.0] * (size - 2), 1, "null entry"),
        (count + 102, [float("nan")] * size, 1, "not a number"),
        (count + 103, [float("inf")] * size, 1, "infinite"),
        (count + 104, [0.5] * (size - 1), 1, "short"),
    ]


def whole(rows: list[tuple], scale: int) -> list[tuple]:
    size = max(len(r[1]) for r in rows if r[1])
    kept = [r for r in rows if r[1] is not None and all(v is not None and math.isfinite(v) for v in r[1])]
    return [(r[0], [math.floor(scale * v) for v in r[1]] + [0] * (size - len(r[1])), r[2]) for r in kept]


def brute_negatives(rows: list[tuple], every: int) -> list[tuple]:
    found = []
    kept = [r for r in whole(rows, 256) if r[2] is not None]
    for a, v, label in kept:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, w, other in kept if b != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus][:3]
            found += [(a, positive, k + 1, s[1], -minus, -s[0]) for k, s in enumerate(fits)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rows = embeddings(300) + [(900, [1.0] * 6, None, "no label"), (None, [1.0] * 6, 1, "no id")]
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    table = spark.createDataFrame(rows, EMBEDDINGS)
    found = hard_negatives.hard_negatives(table, every=10)
    assert sorted(map(tuple, found.collect())) == brute_negatives([r for r in rows if r[0] is not None], 10)


def test_negatives_with_the_score_of_a_positive_of_zero(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (5, [0.0, 1.0], 1, ""), (3, [0.0, 2.0], 2, ""), (7, [-1.0, 0.0], 2, "")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, EMBEDDINGS)).collect()
    assert [tuple(r) for r in found] == [(0, 5, 1, 3, 0, 0)]


def test_scores_are_exact_beyond_single_and_double_precision():
    for top in (2**11, 2**25, 2**29):
        a = np.random.default_rng(top).integers(-top, top, (5, 9))
        assert (hard_negatives.scores(a, a).astype(object) == a.astype(object) @ a.T.astype(object)).all()


def test_vector_operators_take_empty_tables(spark):
    table = spark.createDataFrame([], EMBEDDINGS)
    assert hard_negatives.hard_negatives(table).count() == 0
    assert whitening.whitened(table).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [0.5, 0.5], 1, "")] * 3, EMBEDDINGS)).count() == 0


def test_whitening_equals_a_dense_decomposition(spark):
    rows = embeddings(200)
    kept = whole(rows, 64)
    fit = np.unique(np.array([v for _, v, _ in kept]), axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = whitening.whitened(spark.createDataFrame(rows, EMBEDDINGS), most=4).orderBy("vec_id", "component").collect()
    assert [r["vec_id"] for r in found[::4]] == [k for k, _, _ in kept]
    table = np.array([r["whitened"] for r in found]).reshape(-1, 4)
    expected = (np.array([v for _, v, _ in kept]) - fit.mean(0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    signs = np.sign((table * expected).sum(0))
    assert np.abs(table - expected * signs).max() < 1e-9
    assert np.allclose([r["explained"] for r in found[:4]], values[:-5:-1] / values.sum())
    assert {r["n"] for r in found} == {len(fit)} and found[0]["identity_error"] < 1e-9
    first = sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(kept[0][1], fit.sum(0)))
    assert found[0]["deviation"] == first


def test_components_of_equal_and_nearly_equal_eigenvalues():
    # A matrix with the eigenvalues 10**12 (twice), 10**12 - 1 and 5, turned by a whole-number reflection.
    turn = np.eye(4, dtype=np.int64) * 2 - 1  # columns are orthogonal, each of length 2
    matrix = (turn @ np.diag([10**12, 10**12, 10**12 - 1, 5]) @ turn.T).astype(object)
    chosen = characteristic.primes_needed(matrix)
    polynomial = characteristic.from_remainders({p: characteristic.polynomial_modulo(matrix, p) for p in chosen})
    roots, bits = characteristic.greatest_roots(polynomial, 4, [])
    assert [round(r / 2**bits) for r in roots] == [4 * 10**12, 4 * 10**12, 4 * 10**12 - 4, 20]
    third = characteristic.null_vectors(matrix, roots[2], bits, 1)[0]
    assert np.allclose(np.abs(third @ turn / 2), [0, 0, 1, 0], atol=1e-15)
    pair = np.array(characteristic.null_vectors(matrix, roots[0], bits, 2))
    assert np.allclose(pair @ pair.T, np.eye(2), atol=1e-15) and np.allclose(pair @ turn[:, 2:], 0, atol=1e-14)


def test_characteristic_polynomial_of_a_matrix_with_a_gap_below_the_diagonal():
    matrix = np.array([[3, 0, 0], [0, 4, 1], [0, 1, 4]], object)
    assert characteristic.polynomial_modulo(matrix, 2**31 - 1) == [(-45) % (2**31 - 1), 39, 2**31 - 1 - 11, 1]
    assert characteristic.roots_above([-45, 39, -11, 1], 3) == 1 and characteristic.roots_above([-45, 39, -11, 1], 2) == 3


def brute_groups(texts: list[tuple]) -> list[tuple]:
    sets = []
    for _, text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    parent = list(range(len(texts)))

    def top(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[top(i)] = top(j)
    least: dict[int, int] = {}
    for k, (doc_id, _) in enumerate(texts):
        least[top(k)] = min(doc_id, least.get(top(k), doc_id))
    return sorted((d, len(sets[k]), least[top(k)], d == least[top(k)]) for k, (d, _) in enumerate(texts))


def edited_texts(count: int) -> list[tuple]:
    """Made-up texts: copies of a few originals in which some words are replaced, and odd rows."""
    rng = random.Random(5)
    originals = [[f"w{rng.randint(0, 500)}" for _ in range(rng.choice([6, 40, 120]))] for _ in range(12)]
    texts = []
    for k in range(count):
        words = list(originals[min(rng.randint(0, 20), 11)])
        for _ in range(rng.randint(0, max(1, len(words) // 18))):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**6)}"
        texts.append((k, " ".join(words)))
    odd = [None, "", " \n", "one", "ONE", "one two three", "One  Two\tThree", "one two three four", "É é a b", "a\x85b c d e f"]
    return texts + [(count + k, t) for k, t in enumerate(odd)]


@pytest.mark.parametrize("block", [shingle_groups.BLOCK_SETS, 16])
def test_shingle_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_groups, "BLOCK_SETS", block)
    texts = edited_texts(500)
    table = spark.createDataFrame(texts, "doc_id long, text string").withColumn("label", F.lit(1))
    assert sorted(map(tuple, shingle_groups.shingle_groups(table).collect())) == brute_groups(texts)


def test_shingle_groups_of_an_empty_table_and_of_missing_ids(spark):
    schema = "doc_id long, text string"
    assert shingle_groups.shingle_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "")]
    found = shingle_groups.shingle_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 0, None, False)]))
