"""Searches of vectors and texts, each compared with a plain search of everything."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens.llm.negatives import bit_planes, hard_negatives, scores, subset_sums
from sessionlens.llm.ranked_search import ranked_documents
from sessionlens.llm.vectors import near_vectors

VECTORS = "vec_id long, embedding array<float>, label int, node string, n int"


def made_up_vectors(n=1200, size=24):
    """Random vectors with pairs at the edge of similarity, a chain, a large group of near copies and exact copies."""
    rng = np.random.default_rng(1)

    def near(x, cosine):
        other = rng.standard_normal(size)
        other -= other @ x * x / (x @ x)
        return cosine * x / np.linalg.norm(x) + math.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)

    rows = [rng.standard_normal(size) for _ in range(n)]
    rows += [near(rows[i], rng.choice([0.88, 0.901, 0.92, 0.97])) for i in range(200)]
    for _ in range(20):
        rows.append(near(rows[-1], 0.93))
    rows += [near(rows[5], 0.99) for _ in range(150)] + [rows[7]] * 80 + [rows[8] * 1e3, rows[8] * 1e-3]
    return [[float(x) for x in np.float32(r)] for r in rows]


def linked(vectors, similarity):
    """Links and smallest reachable position of every vector, from all pairs."""
    x = np.array(vectors, np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= similarity
    least = np.arange(len(x))
    while True:
        spread = np.where(near, least, len(x)).min(axis=1)
        if (spread == least).all():
            return near.sum(axis=1) - 1, least
        least = spread


def test_near_vectors_equal_a_comparison_of_all_pairs(spark):
    vectors = made_up_vectors()
    odd = [None, [], [0.0] * 24, [1.0, None], [math.nan] * 24, [math.inf] + [1.0] * 23, [1.0, 0.0], [2.0, 0.0]]
    rows = [(i, v, i % 3, "x", 1) for i, v in enumerate(vectors + odd)]
    found = near_vectors(spark.createDataFrame(rows, VECTORS), cell_size=60).orderBy("vec_id").collect()
    n, least = linked(vectors, 0.9)
    missed = [r for r, k in zip(found, n) if r["n_links"] < k]
    assert len(missed) <= 0.01 * (n > 0).sum()
    assert all(r["n_links"] <= k for r, k in zip(found, n))
    same = [r["component_id"] == c for r, c in zip(found, least)]
    assert sum(same) >= 0.99 * len(same)
    first = len(vectors)
    assert [(r["vec_id"] - first, r["n_links"], r["component_id"] - first, r["kept"]) for r in found[first:]] == [
        *((i, 0, i, True) for i in range(6)), (6, 1, 6, True), (7, 1, 6, False)]


def test_near_vectors_with_null_and_repeated_ids_and_without_rows(spark):
    rows = [(None, [1.0, 1.0]), (4, [1.0, 1.0]), (4, [1.0, 1.0]), (None, None), (3, [-1.0, 0.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert Counter(tuple(r) for r in found.collect()) == Counter(
        [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 0, None, True), (3, 0, 3, True)])
    assert near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(2)
    for limit in (1, 2, 300, 1 << 20):
        anchors, rows = (rng.integers(-limit, limit, (n, 24)) for n in (5, 40))
        assert (scores(bit_planes(rows), subset_sums(anchors)) == rows @ anchors.T).all()


def plain_negatives(rows, anchors, positives, negatives):
    """Hard negatives from a sorted list of all scores per anchor."""
    out = []
    for a, (own, vector) in rows.items():
        if a not in anchors:
            continue
        ranked = sorted(((int(np.dot(v, vector)), b, label) for b, (label, v) in rows.items() if b != a), key=lambda x: (-x[0], x[1]))
        for score, p, _ in [x for x in ranked if x[2] == own][:positives]:
            within = [x for x in ranked if x[2] != own and 30 * score <= 100 * x[0] <= 90 * score]
            out += [(a, p, rank, b, score, s) for rank, (s, b, _) in enumerate(within[:negatives], 1)]
    return out


def test_hard_negatives_equal_a_search_of_all_rows(spark):
    rng = np.random.default_rng(3)
    # Few different values, so that many scores tie.
    vectors = [[float(x) for x in rng.integers(-2, 4, 11) / 256 + 1 / 1024] for _ in range(300)]
    good = [(i, v, int(rng.integers(3)), "x", 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1, "x", 1), (1010, vectors[0], None, "x", 1), (1020, [math.nan] * 11, 1, "x", 1),
           (None, vectors[0], 1, "x", 1), (1030, [None] * 11, 1, "x", 1)]
    df = spark.createDataFrame(good + odd + good[:20], VECTORS).repartition(5)
    rows = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, v, label, *_ in good}
    expected = plain_negatives(rows, {i for i in rows if i % 10 == 0}, 5, 10)
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)
    assert len(expected) > 500
    assert hard_negatives(df, F.col("vec_id") < 0).count() == 0
    assert hard_negatives(df.limit(0), F.col("vec_id") > 0).count() == 0


def plain_ranking(docs, items, k=10):
    """The best documents for each item, scoring every document."""
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found)

    counted = [(i, terms(t)) for i, t in docs]
    n, words = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        ranked = []
        for i, c in counted:
            if i is None or not c:
                continue
            length = 25 + 75 * sum(c.values()) * n // words
            score = sum(q * int(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                        for t, q in terms(text).items() if c[t])
            ranked += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(ranked)[:k], 1)]
    return out


@pytest.mark.parametrize("n", [0, 1, 700])
def test_ranked_documents_equal_a_scan_of_all_documents(spark, n):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "ÜNÏ", "x1", "X1", "日本"]
    weights = 1 / np.arange(1, len(words) + 1)

    def text(size):
        return rng.choice([" ", "-", "\n", "_"]).join(rng.choice(words, size, p=weights / weights.sum()))

    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(n)]
    docs += [(n, None), (n + 1, ""), (n + 2, "..."), (n + 3, "w1 " * 30_000), (None, "w2 w3"), *docs[:3]] if n > 1 else []
    items = [(i, text(8)) for i in range(30)] + [(30, None), (31, "unknown"), (32, "w1 w1 w2"), (33, "")]
    found = ranked_documents(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(3),
                             spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items))
