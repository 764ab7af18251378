"""Whitening against numpy's eigenvectors, and the small decomposition behind it."""

from __future__ import annotations

import numpy as np
import pytest

from eventscope.llm.bidiagonal import right_singular_vectors
from eventscope.llm.whitening import fixed_point, whiten

rng = np.random.default_rng(5)
turned = lambda d: np.linalg.qr(rng.normal(size=(d, d)))[0]


@pytest.mark.parametrize(
    "matrix",
    [
        np.array([[3.0]]),
        rng.normal(size=(2, 2)),
        rng.normal(size=(70, 70)),
        np.zeros((4, 4)),
        np.eye(9),
        turned(30) * np.repeat([5.0, 3, 1], 10) @ turned(30),
        rng.normal(size=(20, 3)) @ rng.normal(size=(3, 20)),
        np.diag([3.0, 3, 2, 2, 0, 0, 1]),
        np.c_[rng.normal(size=(8, 7)), np.zeros(8)],
    ],
    ids=["one", "two", "seventy", "zero", "identity", "repeated", "low rank", "diagonal", "empty column"],
)
def test_singular_vectors(matrix):
    squares, vectors = right_singular_vectors(matrix)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    size = max(want[0], 1e-9)
    assert np.abs(squares - want).max() < 1e-12 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares).max() < 1e-12 * size


def test_small_values_keep_their_digits():
    """A graded bidiagonal matrix: its least value is known from its determinant."""
    diagonal = 10.0 ** -np.arange(0, 12, 2.0)
    matrix = np.diag(diagonal) + np.diag(diagonal[:-1] / 3, 1)
    squares, _ = right_singular_vectors(matrix)
    assert np.prod(np.sqrt(squares)) == pytest.approx(np.prod(diagonal), rel=1e-12)


def whitened(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string, n int").repartition(5)
    vectors = df.select("vec_id", fixed_point(df["embedding"], 64, 1000).alias("vector"), "n")
    return whiten(vectors, **options).toPandas()


def test_equals_numpy(spark):
    data = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf"), *[0.0] * 5], [1e30] * 6]
    rows = [(i, v.tolist(), "other", 1) for i, v in enumerate(data)]
    rows += [(1000 + i, v, "other", 1) for i, v in enumerate(odd)]
    got = whitened(spark, rows, most=4)
    assert sorted(set(got.vec_id)) == list(range(400)) and len(got) == 1600 and set(got.n) == {400}

    x = np.floor(64 * data.astype(float)).astype(np.int64) + 1000
    exact = np.square(400 * x - x.sum(axis=0)).sum(axis=1)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * want[:, :4]).sum(axis=0))
    assert np.abs(table * signs - want[:, :4]).max() < 1e-9
    assert (got.sort_values(["component", "vec_id"]).deviation.to_numpy()[:400] == exact).all()
    share = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(share, values[::-1][:4] / values.sum()) and got.identity_error.max() < 1e-10


def test_rows_without_variance(spark):
    assert whitened(spark, []).empty
    assert whitened(spark, [(1, None, "", 0)]).empty
    assert whitened(spark, [(i, [0.5, 0.5], "", 0) for i in range(9)]).empty
    line = whitened(spark, [(i, [float(i % 3), 0.0, 0.0], "", 0) for i in range(9)])
    assert set(line.component) == {1} and line.whitened.var(ddof=0) == pytest.approx(1)


def test_deviations_beyond_a_long_are_null(spark):
    got = whitened(spark, [(i, [float(i) * 1e9], "", 0) for i in range(3)])
    assert got.sort_values("vec_id").deviation.isna().tolist() == [True, False, True]
