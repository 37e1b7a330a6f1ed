"""Updated spectra and whitened vectors against a direct eigendecomposition."""

import numpy as np
import pytest

from tabprice.llm.whitening import Spectrum, whiten


@pytest.mark.parametrize("size, rows", [(1, 5), (4, 3), (12, 200)])
def test_updated_spectrum_equals_a_direct_one(size, rows):
    x = np.floor(np.random.default_rng(size).normal(size=(rows, size)) * 9)
    x[-1] = x[0]
    halves = [Spectrum(size), Spectrum(size)]
    for i, row in enumerate(x):
        halves[i % 2].add(row)
    halves[0].merge(halves[1])
    s, centred = halves[0], x - x.mean(axis=0)
    assert s.count == rows and np.allclose(s.mean, x.mean(axis=0))
    assert np.allclose(s.vectors * s.values @ s.vectors.T, centred.T @ centred, atol=1e-8 * max(s.values.max(), 1))
    assert np.allclose(s.vectors.T @ s.vectors, np.eye(size), atol=1e-9)


def test_whitened_vectors_equal_a_direct_computation(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2]).astype("float32").tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:50] + odd)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(7), components=4).toPandas()
    x = np.floor(np.array(vectors) * 64).astype("int64") + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(set(found.vec_id)) == list(range(350)) and len(found) == 350 * 4
    assert (found.n == n).all() and (found.identity_error < 1e-9).all()
    for k, part in found.groupby("component"):
        part = part.sort_values("vec_id")[:300]
        direct = (x - sums / n) @ basis[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(part.whitened - direct).max(), np.abs(part.whitened + direct).max()) < 1e-7
        assert np.allclose(part.explained, values[-k] / values.sum(), rtol=1e-9)
        assert part.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_vectors_without_spread_give_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(rows).count() == 0
    assert whiten(rows.where("false")).count() == 0
