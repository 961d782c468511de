"""Whitened embeddings against NumPy's own eigenvectors, and vectors that can't be used."""

from __future__ import annotations

import numpy as np
import pytest

from fleetledger.llm import whitening as W
from fleetledger.llm.eigen import leading_pairs

SCHEMA = "vec_id long, embedding array<float>, steps int, label int"


def test_eigenpairs_of_close_and_equal_values():
    random = np.random.default_rng(0)
    turn = np.linalg.qr(random.standard_normal((40, 40)))[0]
    for values in (np.arange(40.0), [3.0] * 40, [9.0] * 5 + [9 - 1e-9] * 5 + [2.0] * 30, [5.0] + [0.0] * 39):
        matrix = turn @ np.diag(values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = leading_pairs(matrix, 12)
        assert np.allclose(found, np.sort(values)[::-1][:12], atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)


def test_whitened_vectors(spark):
    random = np.random.default_rng(4)
    vectors = (random.standard_normal((300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(vectors)]
    rows += [(900 + i, vectors[0].tolist(), 1, 1) for i in range(200)]  # copies don't count again
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12, [1.0, 2.0]]
    df = spark.createDataFrame(rows + [(2000 + i, v, 1, 1) for i, v in enumerate(odd)], SCHEMA).repartition(4)
    steps = W.whole_steps(df)
    model = W.learn(steps, 5)
    got = {r.vec_id: r for r in W.apply(steps, model).collect()}
    assert set(got) == {r[0] for r in rows}

    x = np.unique(np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000, axis=0)
    assert model.count == len(x) and model.sums.tolist() == x.sum(axis=0).tolist()
    values, parts = np.linalg.eigh(np.cov(x.T, bias=True))
    values, parts = values[::-1][:5], parts[:, ::-1][:, :5]
    assert np.allclose(model.values, values, rtol=1e-10) and model.identity_error < 1e-10
    for i, v in enumerate(vectors):
        own = np.floor(64 * v.astype(np.float64)).astype(np.int64) + 1_000_000
        assert int(got[i].deviation) == sum(int(d) ** 2 for d in len(x) * own - x.sum(axis=0))
        assert np.allclose(np.abs(got[i].whitened), np.abs((own - x.mean(axis=0)) @ parts / np.sqrt(values)), atol=1e-7)
    assert got[900].whitened == got[0].whitened


def test_deviations_beyond_64_bits():
    steps = np.array([[1 << 40, 5], [3, 1 << 39]])
    sums = np.array([1 << 70, 12], dtype=object)
    assert W._deviations(steps, 10**9, sums).tolist() == [[10**9 * int(v) - s for v, s in zip(row, sums)] for row in steps]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]])
def test_nothing_to_scale(spark, vectors):
    steps = W.whole_steps(spark.createDataFrame([(i, v, 1, 1) for i, v in enumerate(vectors)], SCHEMA))
    model = W.learn(steps)
    assert model is None or (model.count == 1 and not len(model.values) and W.apply(steps, model).first().whitened == [])
