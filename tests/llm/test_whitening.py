"""Whitening against a full eigendecomposition. All vectors are made up."""

import numpy as np
import pytest

from tidemark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def table(spark, vectors):
    """Also with columns named like those of results."""
    return spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(vectors)], SCHEMA)


def check(found, vectors, wanted=8):
    """``found`` against numpy's eigenvectors of the rows ``vectors`` (id to vector)."""
    x = np.floor(1024 * np.array(list(vectors.values()), np.float32).astype(float)) + 5
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    n, sums = len(x), x.sum(axis=0)
    rows = {(r.vec_id, r.component): r for r in found.collect()}
    assert len(rows) == n * wanted
    for k in range(wanted):
        own = np.array([rows[i, k + 1].whitened for i in vectors])
        want = (x - x.mean(axis=0)) @ axes[:, k] / np.sqrt(values[k])
        assert np.allclose(own * np.sign(own @ want), want, atol=1e-6)
        assert rows[next(iter(vectors)), k + 1].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
    for i, v in zip(vectors, x):
        assert int(rows[i, 1].deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums))
    assert all(r.identity_error < 1e-9 and r.n == n for r in rows.values())


def test_flat_and_steep_spectra_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    for scales in (np.ones(48), 0.8 ** np.arange(48)):
        vectors = (rng.standard_normal((400, 48)) * scales).astype(np.float32).tolist()
        odd = [None, [None] * 48, [float("nan")] * 48, [float("inf")] * 48, [], [1.0, 2.0]]
        found = whitening.whiten(table(spark, vectors + odd))
        check(found, dict(enumerate(vectors)))


def test_few_dimensions_repeated_vectors_and_nothing(spark):
    line = [[float(i), 2.0 * i, 0.0] for i in range(5)] * 2
    found = whitening.whiten(table(spark, line))
    check(found, dict(enumerate(line)), wanted=1)
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 9)).count() == 0
    assert whitening.whiten(table(spark, [])).count() == 0


def test_sums_of_many_tasks(spark):
    vectors = np.random.default_rng(5).standard_normal((600, 4)).astype(np.float32).tolist()
    found = whitening.whiten(table(spark, vectors).repartition(300))
    check(found, dict(enumerate(vectors)), wanted=4)
