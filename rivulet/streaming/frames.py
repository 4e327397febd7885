"""Frame decoding over a chunk stream that arrives out of order and across batches.

Per stream, the state holds the next chunk number to decode, chunks that
arrived ahead of a gap, and the decoder's own state: a partial frame head (at
most nine bytes) and the count of payload bytes still to skip.  Chunks are fed
in ``seq`` order as soon as they are contiguous, so every complete frame is
emitted in the batch that completes it.  A stream idle for ``idle`` of arrival
time (an event-time timeout on the ``received_at`` watermark) is closed: chunks
still waiting behind a gap are fed in order and the tail is reported.  The
decoder's place stays in the state: a stream that paused between two frames
goes on with the next one, and one whose tail was reported as an error stays
closed, so no frame number is given twice.  Resent chunks are recognised by
their ``seq`` and ignored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from rivulet.operators.frames import DECODED_SCHEMA, StreamDecoder

STATE_SCHEMA = T.StructType(
    [
        T.StructField("next_seq", T.LongType()),
        T.StructField("last_seen_ms", T.LongType()),
        T.StructField("waiting_seqs", T.ArrayType(T.LongType())),
        T.StructField("waiting_chunks", T.ArrayType(T.BinaryType())),
        T.StructField("pending", T.BinaryType()),
        T.StructField("start", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("skip", T.LongType()),
        T.StructField("frame_size", T.LongType()),
        T.StructField("held_kind", T.StringType()),
        T.StructField("held_value", T.IntegerType()),
        T.StructField("held_error", T.StringType()),
        T.StructField("has_held", T.BooleanType()),
        T.StructField("stopped", T.BooleanType()),
    ]
)


def _restore(stream_id: int, s: tuple) -> tuple[StreamDecoder, int, int, dict]:
    (next_seq, last_seen, seqs, chunks, pending, start, frame_no, skip, frame_size,
     held_kind, held_value, held_error, has_held, stopped) = s
    d = StreamDecoder(stream_id)
    d.pending = bytes(pending or b"")
    d.start, d.frame_no, d.skip, d.frame_size, d.stopped = start, frame_no, skip, frame_size, stopped
    if has_held:
        d.held = (stream_id, frame_no, start, held_kind, held_value, held_error)
    waiting = {int(q): bytes(c) for q, c in zip(seqs or [], chunks or [])}
    return d, next_seq, last_seen, waiting


def _save(d: StreamDecoder, next_seq: int, last_seen: int, waiting: dict) -> tuple:
    order = sorted(waiting)
    held = d.held or (None, None, None, None, None, None)
    return (
        next_seq, last_seen, order, [waiting[q] for q in order], d.pending, d.start, d.frame_no, d.skip,
        d.frame_size, held[3], held[4], held[5], d.held is not None, d.stopped,
    )


def _rows(rows: list[tuple]):
    if rows:
        yield pd.DataFrame.from_records(rows, columns=DECODED_SCHEMA.names)


def _step(key, batches, state):
    stream_id = int(key[0])
    if state.exists:
        d, next_seq, last_seen, waiting = _restore(stream_id, state.get)
    else:
        d, next_seq, last_seen, waiting = StreamDecoder(stream_id), 0, 0, {}
    out = []
    if state.hasTimedOut:
        for q in sorted(waiting):
            out += d.feed(waiting[q])
            next_seq = q + 1
        tail = d.finish()
        d.stopped = d.stopped or bool(tail)
        state.update(_save(d, next_seq, last_seen, {}))
        yield from _rows(out + tail)
        return
    for pdf in batches:
        for q, chunk, seen in zip(pdf["seq"].tolist(), pdf["chunk"].tolist(), pdf["received_ms"].tolist()):
            last_seen = max(last_seen, int(seen))
            if q >= next_seq and q not in waiting:
                waiting[int(q)] = bytes(chunk)
    while next_seq in waiting:
        out += d.feed(waiting.pop(next_seq))
        next_seq += 1
    state.update(_save(d, next_seq, last_seen, waiting))
    # The watermark is already ``idle`` behind the newest arrival.
    state.setTimeoutTimestamp(max(last_seen, state.getCurrentWatermarkMs()) + 1)
    yield from _rows(out)


def decode_frame_stream(chunks: DataFrame, idle: str = "1 hour") -> DataFrame:
    """Frames and stopping errors of each stream, emitted as chunks arrive.

    ``chunks`` is a streaming DataFrame of ``stream_id, seq, received_at,
    chunk``.  Rows equal those of the batch decoder; a stream's tail error,
    and frames behind a chunk that never came, appear when the stream has been
    idle for ``idle``.
    """
    timed = chunks.withWatermark("received_at", idle).select(
        "stream_id", "seq", "received_at", (F.unix_micros("received_at") / 1000).cast("long").alias("received_ms"),
        "chunk",
    )
    return timed.groupBy("stream_id").applyInPandasWithState(
        _step, DECODED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
