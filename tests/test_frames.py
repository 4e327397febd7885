import datetime as dt
import random
import struct

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.operators import segmented
from rivulet.operators.frames import DECODED_SCHEMA, StreamDecoder
from rivulet.operators.segmented import decode_frames
from rivulet.plans import frames
from tests.compare import assert_same, rows_of

ORACLE = [
    ("decode_frame_streams", frames.DECODE_FRAME_STREAMS_SQL),
    ("frame_stream_bytes", frames.FRAME_STREAM_BYTES_SQL),
    ("ping_pong_replies", frames.PING_PONG_REPLIES_SQL),
    ("encode_message_frames", frames.ENCODE_MESSAGE_FRAMES_SQL),
    ("frame_stream_integrity", frames.FRAME_STREAM_INTEGRITY_SQL),
    ("frame_stream_gaps", frames.FRAME_STREAM_GAPS_SQL),
    ("frame_stream_latency", frames.FRAME_STREAM_LATENCY_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE, ids=[n for n, _ in ORACLE])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(frames, name)(spark, folder), folder, sql)


def whole_decode(data: bytes) -> list[tuple]:
    """Brute-force decoder over a whole stream held in memory."""
    rows, off, no = [], 0, 0
    while off < len(data):
        if len(data) - off < 4:
            return rows + [(no, off, None, None, "truncated")]
        length = struct.unpack_from("<i", data, off)[0]
        if length < 0:
            return rows + [(no, off, None, None, "negative_length")]
        if len(data) - off - 4 < length:
            return rows + [(no, off, None, None, "truncated")]
        payload = data[off + 4 : off + 4 + length]
        if not payload:
            rows.append((no, off, None, None, "short_payload"))
        elif payload[0] not in (1, 2):
            rows.append((no, off, None, None, "unknown_tag"))
        elif len(payload) < 5:
            rows.append((no, off, None, None, "short_payload"))
        else:
            kind = "ping" if payload[0] == 1 else "pong"
            rows.append((no, off, kind, struct.unpack_from("<i", payload, 1)[0], None))
        off += 4 + length
        no += 1
    return rows


frame = st.one_of(
    st.tuples(st.sampled_from([1, 2]), st.integers(-(2**31), 2**31 - 1)).map(
        lambda t: struct.pack("<iBi", 5, t[0], t[1])
    ),
    st.binary(max_size=12).map(lambda b: struct.pack("<i", len(b)) + b),
    st.integers(1, 40).map(lambda n: struct.pack("<i", n + 60) + bytes(n)),
    st.just(struct.pack("<i", -3)),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(frame, max_size=12), st.binary(max_size=3), st.randoms(use_true_random=False))
def test_any_chunking_decodes_like_whole_stream(parts, tail, rnd):
    data = b"".join(parts) + tail
    cuts = sorted(rnd.sample(range(len(data) + 1), k=min(len(data) + 1, rnd.randint(0, 8))))
    pieces = [data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)])]
    dec = StreamDecoder(7)
    got = []
    for piece in pieces:
        got += dec.feed(piece)
    got += dec.finish()
    assert [r[1:] for r in got] == whole_decode(data)


def test_reencoded_streams_decode_to_the_same_messages(spark, small):
    messages = frames.decoded(spark, small).where("error IS NULL")
    encoded = frames.encode_message_frames(spark, small)
    chunked = encoded.selectExpr("stream_id", "0L AS seq", "bytes AS chunk")
    again = decode_frames(spark, chunked)
    assert again.where("error IS NOT NULL").count() == 0
    plain = messages.select("stream_id", "kind", "value").orderBy("stream_id", "frame_no")
    back = again.select("stream_id", "kind", "value").orderBy("stream_id", "frame_no")
    assert rows_of(plain) == rows_of(back)


def test_replies_are_nine_bytes():
    # A ping with value 1 is answered by length 5, tag 2, then 1 as little-endian int32.
    dec = StreamDecoder(1)
    rows = dec.feed(struct.pack("<iBi", 5, 1, 1))
    assert rows == [(1, 0, 0, "ping", 1, None)]
    assert bytes.fromhex("05000000" "02" "01000000") == struct.pack("<iBi", 5, 2, 1)


def test_shuffled_chunks_decode_the_same(spark, small):
    base = frames.chunks(spark, small)
    shuffled = base.repartition(7, "seq").sortWithinPartitions("chunk")
    a = rows_of(decode_frames(spark, base).orderBy("stream_id", "frame_no"))
    b = rows_of(decode_frames(spark, shuffled).orderBy("stream_id", "frame_no"))
    assert a == b


def crafted_streams():
    """Made-up streams for the test: long frames across segments, stops, tails and exact ends."""

    def ping(v):
        return struct.pack("<iBi", 5, 1, v)

    def pong(v):
        return struct.pack("<iBi", 5, 2, v)

    long_frame = struct.pack("<i", 300) + bytes(range(256)) + bytes(44)
    return {
        1: b"".join(ping(i) for i in range(40)),
        2: ping(1) + long_frame + pong(2) + long_frame + ping(3),
        3: ping(1) + pong(2) + struct.pack("<i", -5) + ping(3),
        4: b"".join(pong(i) for i in range(20)) + struct.pack("<i", 500) + bytes(20),
        5: ping(7) + b"\x01\x02",
        6: struct.pack("<iBi", 9, 3, 4) + bytes(4) + struct.pack("<i", 2) + b"\x01\x00" + ping(9),
        7: struct.pack("<i", 70) + bytes(70) + struct.pack("<i", 200) + bytes(200) + ping(5),
    }


def cut(spark, streams: dict[int, bytes], length: int):
    rows = [(sid, i // length, data[i : i + length]) for sid, data in streams.items() for i in range(0, len(data), length)]
    return spark.createDataFrame(rows, "stream_id long, seq long, chunk binary")


@pytest.mark.parametrize("size", [8, 64, 100, 1 << 20])
def test_segments_decode_like_whole_streams(spark, size):
    want = sorted((sid, *r) for sid, data in crafted_streams().items() for r in whole_decode(data))
    got = decode_frames(spark, cut(spark, crafted_streams(), 7), segment_bytes=size)
    assert sorted(rows_of(got.select(DECODED_SCHEMA.names))) == want


def test_random_bytes_decode_like_whole_streams(spark):
    # Made-up streams: small numbers as lengths, so that nearly every byte could start a frame.
    rnd = random.Random(3)
    streams = {sid: bytes(rnd.choice([0, 0, 0, 0, 1, 2, 9, 40]) for _ in range(rnd.randint(1, 900))) for sid in range(60)}
    want = sorted((sid, *r) for sid, data in streams.items() for r in whole_decode(data))
    got = decode_frames(spark, cut(spark, streams, 50), segment_bytes=16)
    assert sorted(rows_of(got.select(DECODED_SCHEMA.names)), key=repr) == sorted(want, key=repr)


def test_frame_lengths_do_not_change_the_number_of_jobs(spark):
    def jobs(streams) -> int:
        group = f"frames-{len(streams[1])}-{streams[1][0]}"
        spark.sparkContext.setJobGroup(group, group)
        decode_frames(spark, cut(spark, streams, 500), segment_bytes=64).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    short = b"".join(struct.pack("<iBi", 5, 1, i) for i in range(1000))
    long = b"".join(struct.pack("<iBi", 196, 1, i) + bytes(191) for i in range(45))
    assert jobs({1: short}) == jobs({1: long})


def test_no_chunks_give_no_frames(spark):
    empty = spark.createDataFrame([(1, 0, b""), (2, 0, None)], "stream_id long, seq long, chunk binary")
    assert decode_frames(spark, empty).collect() == []


def test_stream_gaps_by_hand(spark):
    # Made-up chunk numbers for the test: gaps at the start, inside and between repeats.
    present = {1: [0, 1, 2, 5, 6, 9], 2: [3, 4, 4, 8], 3: [0, 1, 2], 4: [7]}
    rows = [(sid, seq) for sid, seqs in present.items() for seq in seqs]
    df = spark.createDataFrame(rows, "stream_id long, seq long")
    want = []
    for sid, seqs in present.items():
        have = set(seqs)
        missing = [q for q in range(max(have) + 1) if q not in have]
        run = []
        for q in missing + [None]:
            if run and (q is None or q != run[-1] + 1):
                want.append((sid, run[0], run[-1], len(run)))
                run = []
            if q is not None:
                run.append(q)
    assert sorted(rows_of(frames.stream_gaps(df))) == sorted(want)


def test_delays_by_hand(spark):
    # Made-up chunks for the test: a frame over three chunks whose middle one came last, a late report, and an undecoded frame.
    at = lambda second: dt.datetime(2025, 1, 1, 0, 0, second)
    data = struct.pack("<iBi", 5, 1, 1) * 3
    chunks = [(1, 0, at(1), data[:2]), (1, 1, at(9), data[2:5]), (1, 2, at(3), data[5:18]), (1, 3, at(4), data[18:]), (2, 0, at(1), b"")]
    pieces = spark.createDataFrame(chunks, "stream_id long, seq long, received_at timestamp, chunk binary")
    reports = [(1, 0, at(2)), (1, 1, at(10)), (1, 2, at(12)), (1, 2, at(11)), (1, 2, at(11))]
    progress = spark.createDataFrame(reports, "stream_id long, through_seq long, decoded_at timestamp")
    # The first frame waits from 9 to 11, the second from 3 to 11.
    assert sorted(rows_of(frames.frame_delays(spark, pieces, progress))) == [(1, 3, 1, ("f", 5.0), ("f", 8.0)), (2, 0, 0, None, None)]


def test_decoded_frames_leave_in_small_tables():
    message = bytes([5, 0, 0, 0, 1, 7, 0, 0, 0])
    streams = pd.DataFrame(
        {"stream_id": [1, 2], "seg": 0, "bytes": [message * 30_000] * 2, "total": len(message) * 30_000, "entry": 0, "frame_no": 0}
    )
    tables = list(segmented._decode(segmented.SEGMENT_BYTES)(iter([streams])))
    assert max(map(len, tables)) <= segmented.TABLE_FRAMES
    found = pd.concat(tables)
    assert found.groupby("stream_id")["frame_no"].agg(list).tolist() == [list(range(30_000))] * 2
    assert set(found["value"]) == {7} and set(found["kind"]) == {"ping"}
