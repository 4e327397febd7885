import numpy as np
import pytest

from rivulet.llm import top_k as module
from rivulet.llm.top_k import FEW, best, possible, top_k


def brute(vectors, ids, query, k):
    """All scores of one query, sorted."""
    rows = sorted((-int(query[1] @ v), i) for i, v in zip(ids, vectors) if i != query[0])
    return [(i, -s) for s, i in rows[:k]]


@pytest.mark.parametrize("kind", ["spread", "skewed", "ties", "huge"])
def test_best_equals_all_scores(kind):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-20, 20, (700, 16)).astype(np.float32)
    if kind == "skewed":
        vectors[:, 1:] //= 20
    if kind == "ties":
        vectors[100:600] = vectors[5]
    if kind == "huge":
        vectors = np.array([[int(x) * 2**24 for x in row] for row in vectors], object)[:60]
    ids = rng.permutation(len(vectors)).astype(np.int64)
    asks = np.flatnonzero(ids % 20 == 0)
    q, v, s = best(vectors[asks], vectors, ids[asks], ids, 20)
    for a in asks:
        mine = q == ids[a]
        assert list(zip(v[mine].tolist(), s[mine].tolist())) == brute(vectors, ids, (ids[a], vectors[a]), 20)


def test_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "QUERY_BLOCK", 4)
    monkeypatch.setattr(module, "VECTOR_BLOCK", 50)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8)], "x") for i in range(200)]
    odd = [(300, None, "x"), (320, [float("nan")] * 8, "x"), (340, [None] + [1.0] * 7, "x"), (360, [float("inf")] * 8, "x"), (380, [1.0], "x"), (0, rows[0][1], "x")]
    got = top_k(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string"), "vec_id % 20 = 0", 5).collect()
    ids = [i for i, *_ in rows] + [380]
    vectors = [np.floor(np.float32(v).astype(float) * 64) for _, v, _ in rows] + [np.array([64.0] + [0] * 7)]
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == i)
            assert [m[1:] for m in mine] == brute(vectors, ids, (i, v), 5)
    assert {r.query_id for r in got} == {i for i in ids if i % 20 == 0}


def test_bounds_leave_few_rows():
    vectors = np.floor(np.random.default_rng(3).normal(0, 8, (2000, 64))).astype(np.float32)
    own = np.arange(0, 2000, 20)[:, None] == np.arange(2000)[None, :]
    left = possible(vectors[::20], vectors, own, 20)
    assert left.mean() <= FEW and (left.sum(1) >= 20).all()
