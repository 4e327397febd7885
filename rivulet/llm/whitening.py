"""Embedding whitening on leading eigenvectors, found by the Jacobi-Davidson method."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.sinks import materialize
from rivulet.sources.tables import table_path

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
LARGEST = 2**40  # entries beyond this size count as this size, so that sums of a batch can't overflow
INNER_STEPS, INNER_GAIN = 4, 0.05  # of a correction: at most so many products, or until its error is this share
SUBSPACE = 12  # times as many directions as components are searched before a restart
MAX_ROUNDS = 500
EXACT = 16 * np.finfo(float).eps  # times the root of the dimensions: rounding error of a product, against the largest eigenvalue


@dataclass(frozen=True)
class Centre:
    """Number of vectors and exact sums of their entries."""

    n: int
    sums: tuple[int, ...]

    def apart(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each entry's distance from the whole part of its mean, and the means' remainders in nths."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return vectors - whole, np.array([s % self.n for s in self.sums], np.int64)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        distance, rest = self.apart(vectors)
        return distance - rest / self.n

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """The sum of (n * entry - sum)^2 over each vector; the largest long if it is beyond that."""
        distance, rest = self.apart(vectors)
        if (float(np.abs(distance).max(initial=0)) + 1) ** 2 * float(self.n) ** 2 * vectors.shape[1] < 2**62:
            return ((distance * self.n - rest) ** 2).sum(1)
        exact = ((distance.astype(object) * self.n - rest.astype(object)) ** 2).sum(1)
        return np.array([min(d, 2**63 - 1) for d in exact], np.int64)


def whole_vectors(spark: SparkSession, vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id`` and ``data``: floor(1024 * entry) + 100000 of each ``embedding``, as longs; and the number of dimensions.

    Vectors that are null or hold a null or non-finite entry are left out.  A
    shorter vector is filled up with entries of 0.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(width, 0)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("embedding")))
            lengths = pc.list_value_length(batch.column("embedding")).to_numpy()
            entries = np.zeros((len(lengths), width))
            entries[np.arange(width) < lengths[:, None]] = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            good = np.isfinite(entries).all(1)
            whole = np.clip(np.floor(entries[good] * SCALE) + OFFSET, -LARGEST, LARGEST).astype(np.int64)
            ids = batch.column("vec_id").filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([ids, pa.array([row.tobytes() for row in whole], pa.binary())], ["vec_id", "data"])

    found = vectors.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, data binary")
    return materialize(found, spark, "whole-vectors"), width


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The batch's vectors as rows, without a copy."""
    _, places, data = batch.column("data").buffers()
    first = np.frombuffer(places, np.int32)[batch.column("data").offset]
    return np.frombuffer(data, np.int64, batch.num_rows * width, first).reshape(-1, width)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> list:
    """The sum over all vectors of the entries that ``part`` returns for some of them, in order.

    Each task adds up its own part first, so only one row per entry and task is shuffled.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch, width)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    parts = vectors.select("data").mapInArrow(add, f"entry long, value {kind}")
    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    return [row.value for row in parts.groupBy("entry").agg(F.sum(value).alias("value")).orderBy("entry").collect()]


def centre_of(vectors: DataFrame, width: int) -> Centre:
    n = vectors.count()
    return Centre(n, tuple(int(s) for s in _summed(vectors, lambda x: x.sum(0), width, "long")) or (0,) * width)


def covariance_product(vectors: DataFrame, centre: Centre) -> Callable[[np.ndarray], np.ndarray]:
    """Multiplies directions (as columns) by the vectors' covariance, without ever forming it."""
    width = len(centre.sums)

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = centre.centred(x)
            return centred.T @ (centred @ directions)

        return np.array(_summed(vectors, part, width, "double")).reshape(width, -1) / centre.n

    return product


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix known by its products.

    Each round takes the best approximations from a search space (Rayleigh-Ritz),
    locks those whose residual is down to rounding error, and adds a correction
    for each of the others.  One product serves all directions of a step.
    """
    k = min(k, width)
    most = min(width, max(SUBSPACE * k, 2 * k))
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, k + 4))))[0]
    image = product(space)
    for _ in range(MAX_ROUNDS):
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found, residuals = space @ turn[:, :k], image @ turn[:, :k] - space @ turn[:, :k] * values[:k]
        open_ = np.linalg.norm(residuals, axis=0) > EXACT * np.sqrt(width) * max(values[0], 0)
        if not open_.any() or space.shape[1] == width:
            return np.maximum(values[:k], 0), found
        if space.shape[1] + open_.sum() > most:
            keep = turn[:, : k + 4]
            space, image = space @ keep, image @ keep
        steps = _corrections(product, found, values[:k][open_], residuals[:, open_])
        for _ in range(2):  # once more, as the first pass leaves rounding errors of what it takes away
            steps -= space @ (space.T @ steps)
            steps /= np.maximum(np.linalg.norm(steps, axis=0), np.finfo(float).tiny)
        basis, size, _ = np.linalg.svd(steps, full_matrices=False)
        new = basis[:, size > 1e-8][:, : width - space.shape[1]]
        if not new.shape[1]:  # the products of the searched space stay in it
            return np.maximum(values[:k], 0), found
        new = np.linalg.qr(new - space @ (space.T @ new))[0]
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"no eigenvectors to full precision after {MAX_ROUNDS} rounds")


def _corrections(product: Callable, found: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve (I - QQ')(A - value)(I - QQ') t = -residual by MINRES for each column, with one product a step for all."""
    project = lambda x: x - found @ (found.T @ x)
    right = -project(residuals)
    size = np.linalg.norm(right, axis=0)
    basis, bands = [right / np.maximum(size, np.finfo(float).tiny)], []
    steps = np.zeros_like(right)
    for step in range(INNER_STEPS):
        # Lanczos: the operator on the space of the first directions is a band of three diagonals.
        image = project(product(basis[-1]) - basis[-1] * values)
        if step:
            image -= basis[-2] * bands[-1][1]
        middle = (basis[-1] * image).sum(0)
        image -= basis[-1] * middle
        side = np.linalg.norm(image, axis=0)
        bands.append((middle, side))
        errors = np.zeros(len(values))
        for j in range(len(values)):
            band = np.zeros((step + 2, step + 1))
            for i, (a, b) in enumerate(bands):
                band[i, i], band[i + 1, i] = a[j], b[j]
                if i < step:
                    band[i, i + 1] = b[j]
            goal = np.eye(step + 2)[0] * size[j]
            weights = np.linalg.lstsq(band, goal, rcond=None)[0]
            steps[:, j] = sum(w * b[:, j] for w, b in zip(weights, basis))
            errors[j] = np.linalg.norm(band @ weights - goal)
        if (errors <= INNER_GAIN * size).all():
            break
        basis.append(image / np.maximum(side, np.finfo(float).tiny))
    return steps


def whiten(spark: SparkSession, vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """Each vector of ``vec_id`` and ``embedding`` on the ``k`` leading principal components, scaled to unit variance.

    Entries become whole numbers, floor(1024 * entry) + 100000; vectors that are
    null or hold a null or non-finite entry are left out, shorter ones are filled
    up with 0, and entries beyond a billion count as about that.  Repeated rows
    count as often as they occur.  Returns for each vector and component (from 1,
    by falling variance): ``n`` (vectors), ``deviation`` (squared distance from
    the mean, times n^2, exact up to the largest long), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error`` (how far
    the results' covariance is from the identity, at most).  Components without
    variance are left out, so equal vectors or an empty table give no rows.
    """
    ready, width = whole_vectors(spark, vectors)
    centre = centre_of(ready, width)
    schema = "vec_id long, deviation long, whitened array<double>"
    values, found, explained, error = np.zeros(0), np.zeros((width, 0)), [], 0.0
    if centre.n and width:
        product = covariance_product(ready, centre)
        values, found = leading_eigenpairs(product, width, k)
        real = values > EXACT * width * values[0]
        values, found = values[real], found[:, real]
    if len(values):
        trace = _summed(ready, lambda x: (centre.centred(x) ** 2).sum(keepdims=True), width, "double")[0] / centre.n
        explained = [float(e / trace) for e in values]
        found = found / np.sqrt(values)
        error = float(np.abs(found.T @ product(found) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(values):
                x = _matrix(batch, width)
                white = centre.centred(x) @ found
                rows = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(values), white.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(centre.deviations(x)), rows], ["vec_id", "deviation", "whitened"])

    each = ready.mapInArrow(project, schema).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error"),
    )


def embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight leading components."""
    return whiten(spark, spark.read.parquet(table_path(folder, "embeddings")))
