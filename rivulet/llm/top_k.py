"""Exact top-k inner products by no-random-access aggregation of sorted lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.sinks import materialize
from rivulet.sources.tables import table_path

SCALE = 64
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192
DEPTHS = (0.25, 0.5, 0.75, 0.9)  # of the lists, after which bounds are compared; then the lists are read to their ends
FEW = 0.05  # share of rows still possible at which their final scores are resolved one by one


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``data``: floor(64 * component) of each ``embedding``, as doubles.

    Vectors that are null or hold a null or non-finite component are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, data = [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                values = vector.values
                if values is None or values.null_count:
                    continue
                values = np.floor(values.to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
                if np.isfinite(values).all():
                    ids.append(vec_id)
                    data.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(data, pa.binary())], ["vec_id", "data"])

    return vectors.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(convert, "vec_id long, data binary")


def top_k(spark: SparkSession, vectors: DataFrame, queries: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    ``queries`` is the condition on ``vec_id`` that a query row meets.  Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the smaller
    vec_id, a query never finds its own vec_id, and one with fewer than ``k``
    candidates gets all.  A shorter vector counts as filled up with zeros.
    Rows that repeat a vec_id count once, and a score beyond a long's range becomes its end.

    Queries and vectors are cut into blocks of fixed size, and each pair of
    blocks is one turn of a task, so memory is bounded at any size.
    """
    ready = materialize(scaled(vectors).groupBy("vec_id").agg(F.min("data").alias("data")), spark, "vectors")
    counts = ready.agg(F.count("*").alias("n"), F.count_if(F.expr(queries)).alias("q")).first()
    rows, columns = -(-counts.q // QUERY_BLOCK) or 1, -(-counts.n // VECTOR_BLOCK) or 1
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = ready.where(queries).select("vec_id", "data", F.lit(True).alias("asks"), spread(rows).alias("i"), every(columns).alias("j"))
    asked = ready.select("vec_id", "data", F.lit(False).alias("asks"), spread(columns).alias("j"), every(rows).alias("i"))
    turns = asking.unionByName(asked).withColumn("turn", F.col("i").cast("long") * columns + F.col("j"))
    turns = turns.repartition(min(max(rows * columns, 2), 20_000), "turn").sortWithinPartitions("turn")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _turns(batches):
            asks = table.column("asks").to_numpy()
            ids, data = table.column("vec_id").to_numpy(), table.column("data").to_pylist()
            found = best(*_matrices(data, asks), ids[asks], ids[~asks], k)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    found = turns.select("turn", "vec_id", "data", "asks").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        turn = batch.column("turn").to_numpy()
        cuts = [0, *(np.flatnonzero(turn[1:] != turn[:-1]) + 1), len(turn)]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if held and hi > lo and held[0].column("turn")[0].as_py() != turn[lo]:
                yield pa.Table.from_batches(held)
                held = []
            if hi > lo:
                held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def _matrices(data: list[bytes], asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Queries and vectors as matrices of a type that holds every score exactly."""
    width = max(map(len, data)) // 8
    both = np.frombuffer(b"".join(x.ljust(width * 8, b"\0") for x in data)).reshape(len(data), width)
    largest = float(np.abs(both).max(initial=0)) ** 2 * width
    if largest < 2**53:
        both = both.astype(np.float32 if largest < 2**24 else np.float64)
    else:
        both = np.array([[int(x) for x in row] for row in both], object).reshape(both.shape)
    return both[asks], both[~asks]


def possible(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which vectors the bounds leave among each query's ``k`` best; ``own`` marks those that are the query itself."""
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    lists = np.sort(vectors, axis=0)
    alive = ~own
    if len(vectors) > 2 * k + 2 and vectors.shape[1]:
        for depth in DEPTHS:
            read = max(1, int(depth * len(vectors)))
            high, low = lists[-read], lists[read - 1]
            upper = weights @ np.hstack([np.maximum(vectors, high), np.minimum(vectors, low)]).T
            lower = weights @ np.hstack(
                [np.where(vectors >= high, vectors, lists[0]), np.where(vectors <= low, vectors, lists[-1])]
            ).T
            lower[~alive] = lower.min() - 1
            bar = np.partition(lower, len(vectors) - k, axis=1)[:, len(vectors) - k]
            alive &= upper >= bar[:, None]
            if alive.mean() <= FEW:
                break
    return alive


def best(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, vec_ids: np.ndarray, k: int) -> tuple:
    """Query ids, vector ids and scores of each query's ``k`` best.

    There is one sorted list for each component, read from the top where the
    query's weight is positive and from the bottom where it is negative.  Down
    to the depth read, a row's components are known; below it, each lies
    between the last value read and the list's end.  That bounds every score.
    A row whose upper bound is under the k-th best lower bound is out.
    """
    if not len(queries) or not len(vectors):
        return [], [], []
    own = query_ids[:, None] == vec_ids[None, :]
    alive = possible(queries, vectors, own, k)
    q, v = np.nonzero(alive)
    if alive.mean() <= FEW:
        scores = np.concatenate([(queries[q[i : i + 65536]] * vectors[v[i : i + 65536]]).sum(1) for i in range(0, len(q), 65536)] or [np.empty(0)])
    else:
        scores = (queries @ vectors.T)[q, v]
    order = np.lexsort((vec_ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    first = np.searchsorted(q, q)
    top = np.arange(len(q)) - first < k
    scores = np.clip(scores[top], -(2**63), 2**63 - 1) if scores.dtype == object else scores[top]
    return query_ids[q[top]], vec_ids[v[top]], scores.astype(np.int64)


def embeddings_top_20(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return top_k(spark, spark.read.parquet(table_path(folder, "embeddings")), "vec_id % 20 = 0")
