"""Operators on small hand-built rows with known answers."""

import datetime as dt
import struct

import pytest
from pyspark.sql import functions as F

from rivulet.functions import http
from rivulet.operators import custom, frames, order, rate, segmented
from rivulet.plans import requests as rq
from rivulet.plans.sensors import window_stats
from tests.compare import rows_of

T0 = dt.datetime(2025, 3, 1)


def one_window(spark, values):
    rows = [("k", i, T0 + dt.timedelta(seconds=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, seq long, ts timestamp, value double").withColumn(
        "window_start", rate.window_start("ts")
    )


@pytest.mark.parametrize(
    "policy,kept",
    [("drop_new", [1, 2, 3]), ("drop_head", [6, 7, 8]), ("drop_tail", [1, 2, 8]), ("drop_buffer", [7, 8])],
)
def test_quotas_of_eight_arrivals(spark, policy, kept):
    df = one_window(spark, range(1, 9))
    out = rate.apply_quota(df, policy, 3, by=["key"], window_col="window_start", order_by=["ts", "seq"])
    assert sorted(int(r["value"]) for r in out.collect()) == kept


def test_quota_violation_is_reported(spark):
    df = one_window(spark, range(1, 9))
    out = rate.quota_violations(df, 3, by=["key"], window_col="window_start").collect()
    assert len(out) == 1


def test_population_statistics(spark):
    df = one_window(spark, [2, 4, 4, 4, 5, 5, 7, 9]).withColumnRenamed("key", "sensor_key")
    row = window_stats(df).collect()[0]
    assert (row["size"], row["mean"], row["stddev"]) == (8, 5.0, 2.0)


def test_forward_fill_and_drift(spark):
    ticks = [(T0, 1.5), (T0 + dt.timedelta(minutes=3), 2.5), (T0 + dt.timedelta(minutes=4), 4.0)]
    df = spark.createDataFrame([("k", t, v) for t, v in ticks], "key string, tick timestamp, value double")
    out = rate.forward_fill(df, ["key"], "tick").orderBy("tick").collect()
    assert [(r["value"], r["drift"]) for r in out] == [(1.5, 0), (1.5, 1), (1.5, 2), (2.5, 0), (4.0, 0)]


def test_pacing_one_per_second(spark):
    arrivals = [0, 0, 0, 5]
    rows = [("a", i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "key string, seq long, ts timestamp")
    out = rate.pace(df, by=["key"], order_by=["ts", "seq"], ts_col="ts", period_us=1_000_000,
                    bucket=F.date_trunc("hour", "ts"))
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    got = sorted((r["seq"], (r["release_us"] - start) // 1_000_000) for r in out.collect())
    assert [s for _, s in got] == [0, 1, 2, 5]


def test_chunks_and_take_while(spark):
    df = spark.createDataFrame([("k", i, i) for i in range(1, 11)], "key string, seq long, v long")
    chunks = order.chunk_rows(df.where("v <= 4"), 2, {"vs": F.col("v")}, by=["key"], order_by=["seq"],
                              bucket=F.lit(0))
    assert [r["vs"] for r in chunks.orderBy("chunk_no").collect()] == [[1, 2], [3, 4]]
    kept = order.take_while(df, F.col("v") < 5, by=["key"], order_by=["seq"], bucket=F.floor(F.col("seq") / 3))
    assert sorted(r["v"] for r in kept.collect()) == [1, 2, 3, 4]


def test_running_product_gives_factorials(spark):
    df = spark.createDataFrame([("k", i, i) for i in range(1, 11)], "key string, seq long, v long")
    out = custom.running_product(df, "v", by=["key"], order_by=["seq"])
    got = [r["product"] for r in out.orderBy("step").collect()]
    assert got == ["1", "1", "2", "6", "24", "120", "720", "5040", "40320", "362880", "3628800"]


def test_framed_ping_and_round_trip(spark):
    df = spark.createDataFrame([(1, i, "ping", i) for i in range(10)], "stream_id long, seq long, kind string, value int")
    framed = df.select("stream_id", "seq", frames.add_length_header(frames.encode_message(F.col("kind"), F.col("value"))).alias("chunk"))
    assert bytes(framed.where("seq = 1").collect()[0]["chunk"]).hex() == "05000000" + "01" + "01000000"
    decoded = segmented.decode_frames(spark, framed)
    assert [(r["kind"], r["value"]) for r in decoded.orderBy("frame_no").collect()] == [("ping", i) for i in range(10)]


def test_routes_and_rejections(spark):
    reqs = [(1, "GET", "/"), (2, "GET", "/ping"), (3, "GET", "/kermit"), (4, "PUT", "/")]
    df = spark.createDataFrame(reqs, "request_id long, method string, url string").withColumn(
        "path", http.url_path(F.col("url"))
    )
    route = rq.route_of(F.col("method"), F.col("path"))
    labels = {r[0]: (r[1], r[2]) for r in df.select("request_id", route, rq.answer_of(route)).collect()}
    assert labels == {1: ("root", "Captain on the bridge!"), 2: ("ping", "PONG!"), 3: (None, None), 4: (None, None)}
    status = {r["request_id"]: (r["status"], r["allowed"]) for r in rq.with_status(df).collect()}
    assert status[3] == (404, None) and status[4] == (405, "GET")


def test_header_and_parameters(spark):
    # Made-up request for the test.
    df = spark.createDataFrame(
        [("/?text=abcdefg&a=2&b=5", [("APIKEY", "token")])],
        "url string, headers array<struct<name:string,value:string>>",
    )
    row = df.select(
        http.header(F.col("headers"), "apiKey").alias("key"),
        F.length(http.query_param(F.col("url"), "text")).alias("n"),
        (http.parse_int(http.query_param(F.col("url"), "a")) + http.parse_int(http.query_param(F.col("url"), "b"))).alias(
            "sum"
        ),
    ).collect()[0]
    assert (row["key"], row["n"], row["sum"]) == ("token", 7, 7)


def test_path_fields_examples(spark):
    paths = ["/foo/bar/X42/edit", "/foo/bar/X/create", "/foo/bar123", "/hCAFE", "/green", "/i99999999999"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "request_id long, path string")
    got = {r[0]: (r[1], r[2], r[3]) for r in rq.typed_path_fields(df).collect()}
    assert got == {
        0: ("foo_bar_x", 42, None),
        1: ("foo_bar_x", None, None),
        2: ("foo_bar", None, "123"),
        3: ("hex", 51966, None),
        4: ("color_code", 2, None),
    }


def test_color_rule_order(spark):
    df = spark.createDataFrame([("/color/teal?r=256&g=-1&b=3",)], "url string").withColumn(
        "path", http.url_path(F.col("url"))
    )
    rec = rq.color_record(F.col("url"), F.col("path"))
    assert df.select(rec["error"]).collect()[0][0] == "red color component must be between 0 and 255"


def test_joined_text_and_bytes(spark):
    df = spark.createDataFrame([(1, 2, b"3"), (1, 0, b"1"), (1, 1, b"2")], "k long, s long, b binary")
    row = frames.join_bytes(df, by="k", order_by="s", value="b").collect()[0]
    assert bytes(row["bytes"]) == b"123"
    assert struct.unpack("<i", bytes.fromhex("05000000"))[0] == 5


def test_windows_do_not_follow_the_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 23, 50, 30),)], "ts timestamp")
    utc = df.select(F.unix_micros(rate.window_start("ts", "hour")), rate.utc_date("ts")).collect()[0]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = df.select(F.unix_micros(rate.window_start("ts", "hour")), rate.utc_date("ts")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(utc) == tuple(shifted)
