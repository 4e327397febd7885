"""Length-prefixed frames over chunked byte streams, and the ping/pong message codec.

Wire format.  A frame is a 4-byte little-endian signed length ``L`` followed by
``L`` payload bytes.  A message payload is one tag byte (1 ping, 2 pong) and a
little-endian signed int32; bytes after the fifth are ignored.

Decoding is a fold over a stream's bytes in chunk order: where a frame starts
depends on every frame before it.  :class:`StreamDecoder` is that fold for chunks
that arrive one by one; it holds at most one partial frame head (nine bytes) and
a count of payload bytes still to skip, so memory does not grow with the stream
or with a frame's declared length.  Whole tables are decoded by
:func:`rivulet.operators.segmented.decode_frames`.

Encoding is row-local and stays in built-in expressions.
"""

from __future__ import annotations

import struct

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Message tags on the wire.
TAG_PING = 1
TAG_PONG = 2
KINDS = {TAG_PING: "ping", TAG_PONG: "pong"}

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("stream_id", T.LongType(), False),
        T.StructField("frame_no", T.LongType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("kind", T.StringType(), True),
        T.StructField("value", T.IntegerType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

_HEAD = struct.Struct("<i")
# Bytes of a payload that matter: the tag and the int32 after it.
_PAYLOAD_HEAD = 5


def payload_row(payload: bytes) -> tuple[str | None, int | None, str | None]:
    """(kind, value, error) for a complete frame's payload head."""
    if len(payload) == 0:
        return None, None, "short_payload"
    tag = payload[0]
    if tag not in KINDS:
        return None, None, "unknown_tag"
    if len(payload) < _PAYLOAD_HEAD:
        return None, None, "short_payload"
    return KINDS[tag], _HEAD.unpack_from(payload, 1)[0], None


class StreamDecoder:
    """Decodes one stream's bytes as they are fed, chunk by chunk.

    ``feed`` returns the rows completed by a chunk; ``finish`` returns the
    error row for an unterminated tail, if any.  Rows are tuples in the
    order of :data:`DECODED_SCHEMA`.
    """

    def __init__(self, stream_id: int):
        self.stream_id = stream_id
        self.pending = b""  # bytes of the current frame not yet consumed, at most a frame head
        self.start = 0  # stream offset of the current frame
        self.frame_no = 0
        self.skip = 0  # payload bytes of the current frame still to arrive
        self.held: tuple | None = None  # decoded row of a frame whose payload is still arriving
        self.frame_size = 0  # header plus payload bytes of the held frame
        self.stopped = False

    def _row(self, kind, value, error):
        return (self.stream_id, self.frame_no, self.start, kind, value, error)

    def feed(self, data: bytes) -> list[tuple]:
        out: list[tuple] = []
        if self.stopped or not data:
            return out
        pos = 0
        n = len(data)
        if self.skip:
            used = min(self.skip, n)
            self.skip -= used
            pos = used
            if self.skip:
                return out
            out.append(self.held)
            self.held = None
            self.start += self.frame_size
            self.frame_no += 1
        buf = self.pending + data[pos:] if self.pending else data[pos:]
        self.pending = b""
        p = 0
        end = len(buf)
        while end - p >= 4:
            length = _HEAD.unpack_from(buf, p)[0]
            if length < 0:
                out.append(self._row(None, None, "negative_length"))
                self.stopped = True
                return out
            if end - p - 4 >= length:
                out.append(self._row(*payload_row(buf[p + 4 : p + 4 + min(length, _PAYLOAD_HEAD)])))
                p += 4 + length
                self.start += 4 + length
                self.frame_no += 1
                continue
            head = min(length, _PAYLOAD_HEAD)
            if end - p - 4 >= head:
                # The head is complete; the rest of the payload is only counted.
                self.held = self._row(*payload_row(buf[p + 4 : p + 4 + head]))
                self.frame_size = 4 + length
                self.skip = length - (end - p - 4)
                return out
            break
        self.pending = bytes(buf[p:])
        return out

    def finish(self) -> list[tuple]:
        if self.stopped:
            return []
        if self.skip or self.pending:
            return [self._row(None, None, "truncated")]
        return []


def le32(value: Column) -> Column:
    """A 32-bit integer column as 4 little-endian bytes."""
    v = value.cast("long")
    return F.concat(*[F.unhex(F.lpad(F.hex(F.shiftright(v, 8 * i).bitwiseAND(0xFF)), 2, "0")) for i in range(4)])


def encode_message(kind: Column, value: Column) -> Column:
    """The 5-byte message payload: tag byte, then the value as a little-endian int32."""
    tag = F.when(kind == "ping", F.lit(TAG_PING)).when(kind == "pong", F.lit(TAG_PONG))
    return F.concat(F.unhex(F.lpad(F.hex(tag), 2, "0")), le32(value))


def add_length_header(payload: Column) -> Column:
    """Prefix a payload with its length as a 4-byte little-endian int; the header is not counted."""
    return F.concat(le32(F.octet_length(payload)), payload)


def join_bytes(
    df: DataFrame, *, by: str | list[str], order_by: str, value: str, name: str = "bytes"
) -> DataFrame:
    """Concatenate each key's binary values in ``order_by`` order into one value.

    Keyed ``listagg`` of binary: one pass, one value per key; empty values add
    nothing.  Also returns ``parts``, the number of rows joined.
    """
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("parts"),
        F.coalesce(
            F.expr(f"listagg({value}) WITHIN GROUP (ORDER BY {order_by})"), F.lit(b"").cast("binary")
        ).alias(name),
    )
