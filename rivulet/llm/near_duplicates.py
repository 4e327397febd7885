"""Near-duplicate documents: b-bit MinHash signatures joined by a multi-index Hamming search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.groups import linked_members
from rivulet.operators.sinks import materialize
from rivulet.sources.tables import table_path

WIDTH = 5  # words in a shingle
# A signature has CHUNKS * VALUES minimum hashes of 16 bits.  With ERRORS allowed in a chunk, two signatures that
# differ in fewer than CHUNKS * (ERRORS + 1) values agree on some chunk but for ERRORS values, and so share a key.
CHUNKS, VALUES, ERRORS = 8, 6, 1
FARTHEST = 22  # differing values above which a pair that shares a key isn't looked at again

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, CHUNKS * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, CHUNKS * VALUES, dtype=np.uint64)
_PLACES = _rng.integers(1, 2**63, (CHUNKS, VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more (intersection over union).

    Reads ``doc_id`` and ``text`` and returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over such links) and
    ``kept`` (whether the document is that one).

    Words are runs of anything but ASCII white space, with A-Z lowered.  Null,
    empty and blank texts have no shingle and are linked with nothing; a text
    of fewer than five words is one shingle.  Rows without a doc_id are left
    out, rows that repeat one count once, other columns are ignored, and an
    empty table gives an empty result.

    Documents with equal sets are grouped first and go on as one.  The others
    are candidates if their signatures share a key; groups of candidates then
    meet with their full sets, and exact overlaps decide.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = materialize(
        docs.mapInArrow(_sketch, "doc_id long, n_shingles long, content binary, signature binary")
        .groupBy("doc_id").agg(*[F.min(c).alias(c) for c in ("n_shingles", "content", "signature")]),
        spark, "sketches",
    )
    classes = materialize(
        sketches.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("class_id")), spark, "classes"
    )
    signatures = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id").select(
        F.col("doc_id").alias("id"), F.col("signature").alias("data")
    )
    near = components(spark, _candidates(spark, signatures))
    sizes = near.groupBy("component").agg(F.count("*").alias("n"))
    members = near.join(sizes, "component").select(F.col("component").alias("grp"), F.col("node").alias("doc_id"), "n")
    # The candidates may be any share of the documents, so the texts always meet them by a shuffle.
    sets = (
        docs.join(members.hint("merge"), "doc_id")
        .dropDuplicates(["doc_id"])
        .select("grp", F.col("doc_id").alias("id"), "n", F.col("text").alias("data"))
    )
    sets = sets.mapInArrow(_with_sets, sets.schema)
    linked = components(spark, linked_members(sets, lambda data: overlap(data, percent)))
    found = classes.join(linked.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "content", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        sketches.join(found, "content", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    Documents without text, and rows without a doc_id, stay; of rows that
    repeat a doc_id, one stays.
    """
    gone = near_duplicates(spark, docs, percent).where("not kept").select("doc_id")
    named = docs.where("doc_id is not null").join(gone.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, at an overlap of 85 percent."""
    return near_duplicates(spark, spark.read.parquet(table_path(folder, "documents")), percent=85)


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WIDTH, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * _STEP
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The lowest 16 bits, after mixing, of the minimum under each hash function."""
    least = np.full(len(_FACTORS), ~np.uint64(0))
    for lo in range(0, len(hashes), 2048):
        part = hashes[lo : lo + 2048]
        np.minimum(least, (part[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]).min(1), out=least)
    return ((least * _STEP) >> np.uint64(48)).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, contents, signatures = [], [], []
        for text in batch.column("text").to_pylist():
            hashes = shingles(text)
            sizes.append(len(hashes))
            contents.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            signatures.append(signature(hashes).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
             pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "content", "signature"],
        )


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text).tobytes() for text in batch.column("data").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())], batch.schema.names)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's hash without every possible choice of ERRORS values."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("data").to_pylist()), np.uint16).astype(np.uint64)
        parts = (values.reshape(-1, CHUNKS, VALUES) + np.uint64(1)) * _PLACES
        whole = parts.sum(2, dtype=np.uint64)
        ids = batch.column("id")
        for no, dropped in enumerate(combinations(range(VALUES), ERRORS)):
            keys = whole - parts[:, :, list(dropped)].sum(2, dtype=np.uint64)
            keys = (keys ^ (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(VALUES**ERRORS) + np.uint64(no))) * _STEP
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(ids.to_numpy(), CHUNKS))], ["key", "id"]
            )


def _candidates(spark: SparkSession, signatures: DataFrame) -> DataFrame:
    """Links between documents that share a key and whose signatures are close."""
    signatures = materialize(signatures, spark, "signatures")
    keys = signatures.mapInArrow(_keys, "key long, id long")
    shared = keys.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo != hi").select("key")
    members = materialize(keys.join(shared, "key", "left_semi"), spark, "key-members")
    # Near copies share many keys; of the keys with the same members, one is enough.
    same = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")]
    chosen = members.groupBy("key").agg(*same).groupBy("n", "x", "y").agg(F.min("key").alias("key"))
    grouped = members.join(chosen.select("key", "n"), "key").join(signatures, "id")
    return linked_members(grouped.select(F.col("key").alias("grp"), "id", "n", "data"), _close).distinct()


def _close(data: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(data), np.uint16).reshape(len(data), -1)
    return np.stack([(rows != row).sum(1) <= FARTHEST for row in rows])


def overlap(data: list[bytes], percent: int) -> np.ndarray:
    """Which sets of hashes share at least ``percent`` of their union."""
    sets = [np.frombuffer(x, np.uint64) for x in data]
    sizes = np.array([len(x) for x in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column[count[column] > 1], kind="stable")
    row, column = row[count[column] > 1][order], column[count[column] > 1][order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0) if len(column) else column
    common = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        at = slice(*np.searchsorted(column, [lo, lo + 4096]))
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[at], column[at] - lo] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common.astype(np.int64) >= percent * union.astype(np.int64)
