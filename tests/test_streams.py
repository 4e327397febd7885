"""Keyed user logic over a stream equals the same logic over the table."""

import datetime as dt
import os
import tempfile

from rivulet.operators.custom import process_by_key
from rivulet.plans.sensors import STATUS_RUNS_SCHEMA, StatusRuns
from rivulet.streaming.keyed import process_by_key_stream
from tests.compare import rows_of

SCHEMA = "sensor_key string, seq long, ts timestamp, status string"


def test_keyed_logic_stream_equals_table(spark):
    # Made-up readings for the test, landing in three files out of order.
    t0 = dt.datetime(2025, 3, 1)
    statuses = ["ok", "ok", "error", "error", None, "ok", "calibrating", "ok"]
    rows = [(k, i, t0 + dt.timedelta(minutes=i), statuses[(i + len(k)) % len(statuses)])
            for k in ("a/x", "b/y") for i in range(12)]
    batches = [rows[5:12] + rows[17:], rows[:5] + rows[12:17], []]
    closing = [("zz", 0, dt.datetime(2100, 1, 1), "ok")]
    folder = tempfile.mkdtemp(prefix="keyed-landing-")
    out_dir = tempfile.mkdtemp(prefix="keyed-out-")
    ckpt = tempfile.mkdtemp(prefix="keyed-ckpt-")
    for i, batch in enumerate(batches[:2] + [closing]):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder + "/*")
    result = process_by_key_stream(
        stream, StatusRuns(), STATUS_RUNS_SCHEMA, by=["sensor_key"], order_by=["ts", "seq"], event_time="ts",
        lateness="1 hour", idle_ms=3_600_000,
    )
    for _ in range(2):
        q = (result.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    got = [r for r in rows_of(spark.read.parquet(out_dir)) if r[0] != "zz"]
    table = spark.createDataFrame(rows, SCHEMA)
    want = rows_of(process_by_key(table, StatusRuns(), STATUS_RUNS_SCHEMA, by=["sensor_key"], order_by=["ts", "seq"]))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _land_readings(spark, folder, slices=3):
    """The reading table in arrival-time slices, then a closing reading far in the future."""
    from pyspark.sql import functions as F

    from rivulet.sources.tables import SCHEMAS, read_table

    landing = tempfile.mkdtemp(prefix="reading-landing-")
    df = read_table(spark, folder, "sensor_readings")
    cuts = df.select(F.unix_micros("received_at").alias("m")).approxQuantile("m", [i / slices for i in range(1, slices)], 0.0)
    bounds = [None, *cuts, None]
    m = F.unix_micros("received_at")
    for i in range(slices):
        part = df
        if bounds[i] is not None:
            part = part.where(m >= int(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(m < int(bounds[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(landing, f"s{i}"))
    closing = [("~closing", 0, dt.datetime(2100, 1, 1), dt.datetime(2100, 1, 1), None, None)]
    spark.createDataFrame(closing, SCHEMAS["sensor_readings"]).write.parquet(os.path.join(landing, f"s{slices}"))
    return landing, SCHEMAS["sensor_readings"]


def _run_stream(spark, frame):
    out_dir, ckpt = tempfile.mkdtemp(prefix="ordered-out-"), tempfile.mkdtemp(prefix="ordered-ckpt-")
    for _ in range(2):
        q = (frame.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return [r for r in rows_of(spark.read.parquet(out_dir)) if r[0] != "~closing"]


def test_stream_running_sum_equals_batch(spark, small):
    from rivulet.plans.sensors import sensor_running_sum
    from rivulet.streaming.ordered import stream_running_sum

    landing, schema = _land_readings(spark, small)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing + "/*")
    got = _run_stream(spark, stream_running_sum(stream, lateness="30 days"))
    want = rows_of(sensor_running_sum(spark, small))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_stream_quotas_equal_batch(spark, small):
    from rivulet.plans import sensors
    from rivulet.streaming.ordered import stream_quota

    landing, schema = _land_readings(spark, small)
    for policy in ("drop_new", "drop_head", "drop_tail", "drop_buffer"):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing + "/*")
        got = _run_stream(spark, stream_quota(stream, policy, 3, lateness="30 days"))
        want = rows_of(getattr(sensors, f"quota_{policy}")(spark, small))
        assert sorted(got, key=repr) == sorted(want, key=repr), policy


def test_stream_take_while_equals_batch(spark, small):
    from rivulet.plans.sensors import sensor_take_while_ok
    from rivulet.streaming.ordered import stream_take_while_ok

    landing, schema = _land_readings(spark, small)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing + "/*")
    got = _run_stream(spark, stream_take_while_ok(stream, lateness="30 days"))
    want = rows_of(sensor_take_while_ok(spark, small))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _pausing_stream(spark, schema, batches):
    """Made-up rows that land file by file, the files in order of arrival."""
    folder = tempfile.mkdtemp(prefix="pausing-landing-")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")


def test_readings_go_on_after_a_long_pause(spark):
    from rivulet.streaming.ordered import stream_running_sum, stream_take_while_ok

    t0 = dt.datetime(2025, 3, 1)

    def reading(minute, key="a/x", status="ok"):
        return (key, minute, t0 + dt.timedelta(minutes=minute), 1.0, status)

    # One sensor pauses from minute 2 to 600, while another moves the time on.
    batches = [[reading(0), reading(1), reading(2, status="error")], [reading(300, "b/y")], [reading(400, "b/y")],
               [reading(600), reading(601)], [reading(5000, "~closing")], [reading(9000, "~closing")]]
    schema = "sensor_key string, seq long, ts timestamp, value double, status string"
    sums = [r for r in _run_stream(spark, stream_running_sum(_pausing_stream(spark, schema, batches))) if r[0] == "a/x"]
    assert sorted(r[1] for r in sums) == [0, 1, 2, 3, 4, 5]
    kept = [r for r in _run_stream(spark, stream_take_while_ok(_pausing_stream(spark, schema, batches))) if r[0] == "a/x"]
    assert sorted(r[2] for r in kept) == [0, 1]


def test_frames_go_on_after_a_long_pause(spark):
    from rivulet.streaming.frames import decode_frame_stream

    t0 = dt.datetime(2025, 3, 1)
    frame = (5).to_bytes(4, "little") + b"\x01" + (7).to_bytes(4, "little")

    def chunk(stream, seq, minute, data):
        return (stream, seq, t0 + dt.timedelta(minutes=minute), bytearray(data))

    # Made-up chunks: stream 1 pauses between two frames, stream 2 inside its second one.
    batches = [[chunk(1, 0, 0, frame), chunk(2, 0, 0, frame + frame[:6])], [chunk(9, 0, 200, b"")], [chunk(9, 1, 300, b"")],
               [chunk(1, 1, 400, frame), chunk(2, 1, 400, frame[6:])], [chunk(9, 2, 5000, b"")], [chunk(9, 3, 9000, b"")]]
    schema = "stream_id long, seq long, received_at timestamp, chunk binary"
    got = _run_stream(spark, decode_frame_stream(_pausing_stream(spark, schema, batches)))
    assert sorted((r[0], r[1], r[2], r[5]) for r in got) == [(1, 0, 0, None), (1, 1, 9, None), (2, 0, 0, None), (2, 1, 9, "truncated")]


class _CountTogether:
    """Emits how many rows each call gets."""

    def start(self, key):
        return key[0]

    def steps(self, key, columns):
        return key, [(key, len(columns["seq"]))]

    def finish(self, key):
        return []


def test_rows_of_a_window_reach_the_logic_together(spark):
    from pyspark.sql import types as T

    # Made-up readings for the test: three in one hour over two files, one of them repeated, and two in the next.
    t0 = dt.datetime(2025, 3, 1)
    rows = [("a/x", i, t0 + dt.timedelta(minutes=m), "ok") for i, m in enumerate((5, 20, 59, 60, 90))]
    landing = tempfile.mkdtemp(prefix="window-landing-")
    for i, part in enumerate((rows[1:4], [rows[0], rows[2], rows[4]], [("zz", 0, dt.datetime(2100, 1, 1), "ok")])):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"s{i}"))
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing + "/*")
    output = T.StructType([T.StructField("sensor_key", T.StringType()), T.StructField("n", T.LongType())])
    counted = process_by_key_stream(
        stream, _CountTogether(), output, by=["sensor_key"], order_by=["ts", "seq"], event_time="ts", lateness="1 day", window="1 hour"
    )
    assert sorted(_run_stream(spark, counted)) == [("a/x", 2), ("a/x", 3)]


def test_running_sum_steps_equal_single_steps():
    from rivulet.streaming.ordered import RunningSum

    values = [1.5, None, float("nan"), -4.0, 2.25]
    logic = RunningSum(10.0)
    one, want = logic.start(("a/x",)), []
    for seq, value in enumerate(values):
        one, out = logic.step(one, {"seq": seq, "value": value})
        want += out
    many, first = logic.steps(logic.start(("a/x",)), {"seq": (0, 1), "value": values[:2]})
    many, rest = logic.steps(many, {"seq": (2, 3, 4), "value": values[2:]})
    assert (many, first + rest) == (one, want)
