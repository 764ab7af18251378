"""Nearest neighbours against a comparison of every query with every row."""

from __future__ import annotations

import numpy as np
import pytest

from eventscope.llm import nearest_vectors as near

SCHEMA = "vec_id long, vector array<float>, query boolean, score string, rank int"


def search(spark, points, k, asks=lambda i: i % 5 == 0):
    """Results by query, and the true neighbours: pairs of (id, score)."""
    rows = [(i, None if p is None else [float(x) for x in p], asks(i), "other", 0) for i, p in enumerate(points)]
    got = near.nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), k).toPandas()
    assert list(got.columns) == ["query_id", "rank", "vec_id", "score"]
    found = {}
    for query, part in got.sort_values("rank").groupby("query_id"):
        assert part["rank"].tolist() == list(range(1, len(part) + 1))
        found[query] = list(zip(part.vec_id, part.score))
    return found


def truth(points, k, asks=lambda i: i % 5 == 0):
    points = np.asarray(points, np.float32).astype(float)
    best = {}
    for i in filter(asks, range(len(points))):
        scores = (points[i] * points).sum(axis=1)
        order = [int(j) for j in np.lexsort((np.arange(len(points)), -scores)) if j != i][:k]
        best[i] = [(j, scores[j]) for j in order]
    return best


def recall(found, want):
    assert found.keys() == want.keys() and all(len(found[q]) == len(want[q]) for q in want)
    pairs = sum(len(w) for w in want.values())
    return sum(len({j for j, _ in found[q]} & {j for j, _ in want[q]}) for q in want) / pairs


@pytest.mark.parametrize("spread", [0.2, 3.0], ids=["clusters", "no structure"])
def test_recall_and_exact_scores(spark, spread):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(15, 24))[rng.integers(0, 15, 1500)] + spread * rng.normal(size=(1500, 24))
    points *= rng.uniform(0.5, 2, size=(1500, 1))  # lengths matter to inner products
    found = search(spark, points, 10)
    assert recall(found, truth(points, 10)) >= 0.9
    stored = points.astype(np.float32).astype(float)
    for query, hits in found.items():
        ids, scores = map(np.array, zip(*hits))
        assert np.allclose(scores, stored[ids] @ stored[query], rtol=1e-13, atol=1e-13)
        assert (np.diff(scores) <= 0).all()


def test_crowded_blocks_and_longer_names(spark, monkeypatch):
    """A third of all rows are nearly equal, blocks are tiny and names have two axes."""
    monkeypatch.setattr(near, "BLOCK_ROWS", 40)
    monkeypatch.setattr(near, "BUCKET_ROWS", 20)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 6))
    points[::3] = points[0] + 1e-3 * rng.normal(size=(300, 6))
    assert recall(search(spark, points, 5), truth(points, 5)) >= 0.9


def test_equal_vectors_are_ordered_by_id(spark):
    points = np.repeat(np.random.default_rng(3).normal(size=(4, 8)), 30, axis=0)[np.argsort(np.arange(120) % 30, kind="stable")]
    found, want = search(spark, points, 7), truth(points, 7)
    assert {q: [j for j, _ in hits] for q, hits in found.items()} == {q: [j for j, _ in hits] for q, hits in want.items()}


def test_few_rows_give_all_others(spark):
    points = np.random.default_rng(4).normal(size=(8, 5))
    assert recall(search(spark, points, 20), truth(points, 20)) == 1
    assert search(spark, points[:1], 20) == {}
    assert search(spark, points, 3, asks=lambda i: False) == {}
    assert search(spark, [], 3) == {}


def test_unusable_vectors_take_no_part(spark):
    good = np.random.default_rng(6).normal(size=(30, 3)).tolist()
    odd = [None, [], [0, 0, 0], [float("nan"), 1, 1], [float("inf"), 1, 1], [1, 2], [-float("inf")] * 3]
    found = search(spark, good + odd, 40, asks=lambda i: i % 5 == 0 or i >= 30)
    assert found.keys() == set(range(0, 30, 5))
    assert all({j for j, _ in hits} == set(range(30)) - {q} for q, hits in found.items())
