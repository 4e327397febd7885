"""Batch decoding of length-prefixed frames, with every stream cut into segments.

Where a frame starts depends on all frames before it, but only through one
number: where the one before it ends.  So streams are cut into segments of
bytes, and a fixed number of passes decodes them, however long streams and
frames are:

1. Chunks are placed by a running sum of their lengths and joined per segment.
   A stream of at most one segment needs no more than the last pass.
2. Each segment reports where frames that start in it could end in a later one,
   whatever byte they start at.  These are all places where a later segment can be entered.
3. Each segment is walked from all of its possible entries at once; kept are
   the walks that leave it for another segment.
4. One pass per stream over these walks, sorted by entry, follows those that start at the stream's first byte.
5. Each segment decodes the frames from its entry on.

A task of the first three and of the last pass holds one segment at a time.
The fourth holds two numbers, and reads one small row per possible entry.
Few bytes that don't start a frame look like a length that ends within the
stream, unless the stream is longer than 16 MB.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import order
from rivulet.operators.frames import DECODED_SCHEMA, join_bytes, payload_row
from rivulet.operators.sinks import materialize

SEGMENT_BYTES = 1 << 20
BEYOND = 8  # bytes after a segment that it also sees: length, tag and value of a frame that starts at its last byte
# Decoded frames leave a task in tables of so many, however many its segments hold.
TABLE_FRAMES = 20_000

FRAMES_SCHEMA = T.StructType([*DECODED_SCHEMA, T.StructField("size", T.LongType())])
_LENGTH = struct.Struct("<i")


def _segments(spark: SparkSession, chunks: DataFrame, size: int) -> DataFrame:
    """``stream_id``, ``seg``, ``bytes`` and ``total``, the length of the stream, of every segment."""
    placed = place_chunks(chunks)
    first = F.greatest(F.lit(0), F.floor((F.col("start") - BEYOND) / size))
    rows = placed.select("*", F.explode(F.sequence(first, F.floor((F.col("end") - 1) / size))).alias("seg"))
    skipped = F.greatest(F.lit(0), F.col("seg") * size - F.col("start"))
    upto = F.least("end", (F.col("seg") + 1) * size + BEYOND)
    piece = F.substr("chunk", (skipped + 1).cast("int"), (upto - F.col("start") - skipped).cast("int"))
    joined = join_bytes(rows.select("stream_id", "seg", "start", piece.alias("piece")), by=["stream_id", "seg"], order_by="start", value="piece")
    ends = joined.select("stream_id", "seg", "bytes", (F.col("seg") * size + F.octet_length("bytes")).alias("upto"))
    cut = materialize(ends, spark, "frame-segments")
    totals = cut.groupBy("stream_id").agg(F.max("upto").alias("total"))
    return cut.drop("upto").join(totals, "stream_id")


def place_chunks(chunks: DataFrame) -> DataFrame:
    """The chunks that hold bytes, with the stream's positions ``start`` and ``end`` (exclusive) of each."""
    length = F.octet_length("chunk").cast("long")
    bucket = F.floor(F.col("seq") / 4096)
    placed = order.running(chunks.where(length > 0), {"end": ("sum", length)}, by=["stream_id"], order_by=["seq"], bucket=bucket)
    return placed.withColumn("start", F.col("end") - length)


class _Ends:
    """The frames that could start at each byte of a segment."""

    def __init__(self, data: bytes, seg: int, total: int, size: int):
        self.low = seg * size
        n = min(size, total - self.low)
        padded = np.zeros(n + 3, np.uint32)
        padded[: len(data)] = np.frombuffer(data, np.uint8)[: n + 3]
        lengths = (padded[:n] | padded[1 : n + 1] << 8 | padded[2 : n + 2] << 16 | padded[3:] << 24).view(np.int32)
        #: Where the frame that starts at a byte ends.
        self.ends = self.low + np.arange(n) + 4 + lengths
        whole = (lengths >= 0) & (self.ends <= total)
        self.inside = whole & (self.ends < self.low + n)
        #: Whether it ends in a later segment.
        self.leaves = whole & (self.ends >= self.low + size) & (self.ends < total)

    def last_frames(self) -> tuple[np.ndarray, np.ndarray]:
        """For the walk from each byte, its last frame start in the segment and the number of frames before that.

        Each turn doubles the frames that a step covers.
        """
        step = np.where(self.inside, self.ends - self.low, np.arange(len(self.ends)))
        before = self.inside.astype(np.int64)
        while not np.array_equal(further := step[step], step):
            before += before[step]
            step = further
        return step, before


def _entries(size: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = _Ends(row.bytes, row.seg, row.total, size)
                yield pd.DataFrame({"stream_id": row.stream_id, "entry": np.unique(ends.ends[ends.leaves])})

    return find


def _walks(size: int):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = _Ends(row.bytes, row.seg, row.total, size)
                last, before = ends.last_frames()
                entries = np.asarray(row.entries, np.int64)
                at = last[entries - ends.low]
                walks = pd.DataFrame(
                    {"stream_id": row.stream_id, "entry": entries, "leaves_to": ends.ends[at], "frames": before[entries - ends.low] + 1}
                )
                yield walks[ends.leaves[at]]

    return walk


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each stream's own walk enters its segments, from walks sorted by stream and entry."""
    stream, position, frames = None, 0, 0
    for batch in batches:
        found = []
        for row in batch.itertuples():
            if row.stream_id != stream:
                stream, position, frames = row.stream_id, 0, 0
            if row.entry == position:
                position, frames = row.leaves_to, frames + row.frames
                found.append((stream, position, frames))
        yield pd.DataFrame(found, columns=["stream_id", "entry", "frame_no"])


def _frames(data: bytes, low: int, high: int, total: int, start: int) -> Iterator[tuple]:
    """Offset, kind, value, error and size of the frames that start between ``start`` and ``high``."""
    while start < min(high, total):
        at = start - low
        length = _LENGTH.unpack_from(data, at)[0] if total - start >= 4 else 0
        if length < 0:
            yield start, None, None, "negative_length", None
            return
        if total - start - 4 < length:
            yield start, None, None, "truncated", None
            return
        yield start, *payload_row(data[at + 4 : at + 4 + min(length, 5)]), 4 + length
        start += 4 + length


def _decode(size: int):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = (
                (row.stream_id, row.frame_no + i, *frame)
                for row in batch.itertuples()
                for i, frame in enumerate(_frames(row.bytes, row.seg * size, (row.seg + 1) * size, row.total, row.entry))
            )
            while some := list(islice(rows, TABLE_FRAMES)):
                yield pd.DataFrame(some, columns=FRAMES_SCHEMA.names).astype({"value": "Int32", "size": "Int64"})

    return decode


def decode_frames(spark: SparkSession, chunks: DataFrame, *, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """One row per frame or stopping error of each stream: ``stream_id, frame_no, offset, kind, value, error, size``.

    ``chunks`` holds one row per distinct ``(stream_id, seq)`` with ``chunk``;
    other columns are left aside.  A negative length stops a stream with
    ``negative_length``; an incomplete last frame (or 1 to 3 stray bytes) gives
    ``truncated`` and is never decoded; a complete frame whose payload is bad
    gives ``unknown_tag`` or ``short_payload`` and decoding goes on.  ``size``
    counts a frame's bytes with its length header; it is null where a stream
    stops.  Null and empty chunks add nothing.  Results depend neither on where
    chunks were cut nor on ``segment_bytes``.
    """
    if segment_bytes < BEYOND:
        raise ValueError(f"segments must have at least {BEYOND} bytes")
    size = int(segment_bytes)
    segments = _segments(spark, chunks.select("stream_id", "seq", "chunk"), size)

    split = segments.where(F.col("total") > size)
    found = split.mapInPandas(_entries(size), "stream_id long, entry long").distinct()
    entries = found.union(split.where("seg = 0").select("stream_id", F.lit(0).cast("long")))
    per_segment = entries.groupBy("stream_id", F.floor(F.col("entry") / size).alias("seg")).agg(F.collect_list("entry").alias("entries"))
    walks = split.join(per_segment, ["stream_id", "seg"]).mapInPandas(
        _walks(size), "stream_id long, entry long, leaves_to long, frames long"
    )
    sorted_walks = walks.repartition("stream_id").sortWithinPartitions("stream_id", "entry")
    entered = sorted_walks.mapInPandas(_follow, "stream_id long, entry long, frame_no long")

    starts = segments.join(entered.withColumn("seg", F.floor(F.col("entry") / size)), ["stream_id", "seg"], "left")
    first = F.when(F.col("seg") == 0, 0)
    starts = starts.withColumns({c: F.coalesce(first, c) for c in ("entry", "frame_no")}).where("entry is not null")
    return starts.mapInPandas(_decode(size), FRAMES_SCHEMA)
