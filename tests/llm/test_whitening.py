"""Whitening and eigenpairs against a dense solution."""

import numpy as np
import pytest

from churnkit.llm.eigenpairs import leading_eigenpairs
from churnkit.llm.whitening import fit_whitening, whiten


@pytest.mark.parametrize(("size", "rows", "kind"), [(64, 5000, "alike"), (64, 3000, "clusters"), (3, 10, "alike"), (200, 900, "alike"), (64, 40, "alike"), (1, 5, "alike"), (300, 900, "falling")])
def test_eigenpairs_equal_a_dense_solution(size, rows, kind):
    rng = np.random.default_rng(size)
    data = rng.standard_normal((rows, size))
    if kind == "clusters":
        data += rng.standard_normal((10, size))[rng.integers(0, 10, rows)]
    if kind == "falling":
        data /= np.sqrt(np.arange(1, size + 1))
    matrix = data.T @ data / rows
    values, vectors, residual = leading_eigenpairs(lambda columns: matrix @ columns, size, 8)
    dense, turned = np.linalg.eigh(matrix)
    assert residual < 1e-13 and np.allclose(values, dense[::-1][:8], rtol=1e-12)
    assert np.allclose(np.abs((vectors * turned[:, ::-1][:, :8]).sum(axis=0)), 1, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    data = np.floor(rng.standard_normal((700, 12)) * rng.uniform(50, 200, 12)) + 1e6
    data[300:500] = data[300]
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0], []]
    rows = [(i, v, "clash") for i, v in enumerate([*data.tolist(), *odd])]
    vectors = spark.createDataFrame(rows, "id int, vector array<double>, whitened string").repartition(5)
    model = fit_whitening(vectors, components=5)
    found = whiten(vectors, model).orderBy("id").collect()
    assert [r.whitened for r in found[700:]] == [None] * 6
    centred = data - data.mean(axis=0)
    values, turned = np.linalg.eigh(centred.T @ centred / 700)
    dense = centred @ turned[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    own = np.array([r.whitened for r in found[:700]])
    assert np.allclose(own * np.sign((own * dense).sum(axis=0)), dense, atol=1e-9)
    assert (model.count, model.sums.tolist()) == (700, data.sum(axis=0).tolist())
    assert model.identity_error < 1e-10 and np.isclose(model.total_variance, values.sum())


def test_tables_without_spread(spark):
    schema = "vector array<float>"
    for rows in ([], [(None,)], [([1.0, 2.0],)] * 4):
        vectors = spark.createDataFrame(rows, schema)
        found = whiten(vectors, fit_whitening(vectors)).collect()
        assert [r.whitened for r in found] == [[] if r[0] else None for r in rows]
