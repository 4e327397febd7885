import numpy as np
import pytest

from rivulet.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def result(spark, vectors, k=8):
    """Rows by vector and component."""
    rows = [(i, v, 7, "clash") for i, v in vectors]
    return {(r.vec_id, r.component): r for r in whiten(spark, spark.createDataFrame(rows, SCHEMA), k).collect()}


@pytest.mark.parametrize("width,k", [(64, 8), (300, 5), (6, 8), (1, 1)])
def test_eigenpairs_equal_a_full_decomposition(width, k):
    rng = np.random.default_rng(width)
    data = rng.standard_normal((500, width)) @ rng.standard_normal((width, width))
    matrix = data.T @ data
    matrix = (matrix + matrix.T) / 2
    calls = []
    values, found = leading_eigenpairs(lambda x: calls.append(x) or matrix @ x, width, k)
    wanted = np.linalg.eigvalsh(matrix)[::-1][:k]
    assert np.allclose(values, wanted, rtol=1e-12)
    assert np.abs(matrix @ found - found * values).max() < 1e-12 * values[0] * width
    assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-12)
    assert len(calls) < 100


def test_whitened_vectors_equal_plain_numpy(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((400, 12)) * np.linspace(1, 3, 12)).astype(np.float32)
    got = result(spark, [(i, v.tolist()) for i, v in enumerate(data)])
    x = np.floor(data.astype(float) * 1024).astype(int) + 100_000
    sums = [int(s) for s in x.sum(0)]
    centred = x - x.mean(0)
    cov = centred.T @ centred / len(x)
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    assert len(got) == 8 * len(x)
    white = np.array([[got[i, c].whitened for c in range(1, 9)] for i in range(len(x))])
    wanted = centred @ vectors / np.sqrt(values)
    assert np.allclose(white * np.sign((white * wanted).sum(0)), wanted, atol=1e-9)
    for c in range(8):
        assert got[0, c + 1].explained == pytest.approx(values[c] / np.trace(cov), rel=1e-9)
    assert all(r.n == 400 and r.identity_error < 1e-10 for r in got.values())
    assert all(r.deviation == sum((400 * int(v) - s) ** 2 for v, s in zip(x[r.vec_id], sums)) for r in got.values())


def test_odd_vectors(spark):
    rng = np.random.default_rng(4)
    good = [(i, rng.standard_normal(4).tolist()) for i in range(30)]
    odd = [(100, None), (101, [1.0, None, 2.0, 3.0]), (102, [float("nan")] * 4), (103, [float("inf"), 0.0, 0.0, 0.0])]
    got = result(spark, good + odd + [good[0]])
    assert {i for i, _ in got} == set(range(30)) and {r.n for r in got.values()} == {31}
    got = result(spark, good + [(200, [1.0]), (201, []), (202, [3e38, 0.0, 0.0, 0.0])])
    assert {200, 201, 202} < {i for i, _ in got}
    assert got[202, 1].deviation == 2**63 - 1


def test_nothing_to_whiten(spark):
    assert result(spark, []) == {}
    assert result(spark, [(1, None)]) == {}
    assert result(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == {}
