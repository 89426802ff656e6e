"""Whitening against numpy, and eigenvectors of matrices whose eigenvalues nearly agree."""

import numpy as np
import pytest

from cabflow.llm import whitening


@pytest.mark.parametrize("gaps", [[1.0], [1e-3, 1e-9], [0.0, 1e-7, 1e-12], [0.0]])
def test_eigenvectors_of_close_eigenvalues(gaps):
    rng = np.random.default_rng(5)
    size = 24
    q = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):  # orthonormal to extended precision
        q = q + q @ (np.eye(size) - q.T @ q) / 2
    true = np.cumsum(np.resize(gaps + [0.5], size).astype(np.longdouble)) + 1
    matrix = q @ np.diag(true) @ q.T
    values, vectors = whitening.eigenvectors(matrix)
    assert np.abs(values - true[::-1]).max() < 1e-16 * size
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-16
    assert np.abs(matrix @ vectors - values * vectors).max() < 1e-16 * size
    for i in range(size):  # a vector lies in the space of the eigenvalues that equal its own
        near = np.abs(true - values[i]) < 1e-14
        gap = np.abs(true - values[i])[~near].min(initial=1)
        assert abs(np.linalg.norm((q[:, near].T @ vectors[:, i]).astype(float)) - 1) < 1e-15 + (1e-17 / gap) ** 2
        if near.sum() == 1:
            assert min(np.abs(q[:, near][:, 0] - s * vectors[:, i]).max() for s in (1, -1)) < 1e-15 + 1e-17 / gap


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    data = (rng.normal(size=(700, 12)) @ np.diag([3, 3, 2, 1, 1, 1, .5, .5, .2, .1, .1, 0])).astype(np.float32)
    data[600:] = data[:100]  # repeats count once
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(data)] + [(None, data[0].tolist(), 0, "x")]
    odd = [None, [], [1.0], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11, [1e30] * 12]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, whitened string").repartition(5)
    got = whitening.whitened_components(vectors, 8).toPandas()
    x = np.floor(data.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    values, turned = values[::-1], turned[:, ::-1]
    assert len(got) == 701 * 8 and (got.n == n).all() and (got.identity_error < 1e-9).all()
    for component, part in got[got.vec_id.notna()].groupby("component"):
        part = part.sort_values("vec_id")
        expected = (x - sums / n) @ turned[:, component - 1] / np.sqrt(values[component - 1])
        assert min(np.abs(part.whitened - s * expected).max() for s in (1, -1)) < 1e-8
        assert part.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert np.allclose(part.explained, values[component - 1] / values.sum(), rtol=1e-9)
    assert got[got.vec_id.isna()].component.tolist() == list(range(1, 9))


def test_tables_without_variance_have_no_components(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened_components(one).count() == 0
    assert whitening.whitened_components(one.limit(0)).count() == 0
