"""Errors that are skipped or stop a run.  Jobs, orders and requests are made up for the test."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from rivulet.plans import jobs, requests


def job_table(spark, folder, weights):
    rows = [(i, None, "normal", 0, "a:b", w) for i, w in enumerate(weights)]
    schema = "job_id long, submitted_at timestamp, lane string, source_no int, payload string, weight int"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/job_queue.parquet")
    return str(folder)


def nothing_in(path):
    return not list(Path(path).rglob("*.parquet"))


def test_an_unlisted_error_leaves_nothing_written(spark, tmp_path):
    folder, out = job_table(spark, tmp_path, [3, None]), str(tmp_path / "out")
    with pytest.raises(PySparkException, match="step filter: missing_value"):
        jobs.job_rates(spark, folder, skip=["arithmetic"], out_path=out)
    assert nothing_in(out)


def order_table(spark, folder, bodies):
    rows = [(i, None, None, "POST", "/order", [("Content-Encoding", e)] if e else [], b) for i, (e, b) in enumerate(bodies)]
    schema = "request_id long, ts timestamp, client_ip string, method string, url string, headers array<struct<name:string,value:string>>, body binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/request_log.parquet")
    return str(folder)


def test_guarded_routes(spark):
    cookie, key = ("COOKIE", "a=1; session="), ("apikey", "made-up")
    asked = {
        "/ping": [[], [cookie], [key], [cookie, key], [("cookie", "Session=1; xsession=2; session"), key], [(None, "session=1"), ("cookie", None), cookie, key]],
        "/nowhere": [[]], "/order": [[cookie, key]], "/color/red?r=1&g=2": [[cookie, key]],
    }
    rows = [(10 * i + j, "GET", url, url.split("?")[0], h) for i, (url, each) in enumerate(asked.items()) for j, h in enumerate(each)]
    df = spark.createDataFrame(rows, "request_id long, method string, url string, path string, headers array<struct<name:string,value:string>>")
    got = {r.request_id: (r.status, r.message) for r in requests.guarded(df).collect()}
    no_cookie, no_key = (400, "No cookies, no service!!!"), (403, "You're out of your depth!")
    assert got == {
        0: no_cookie, 1: no_key, 2: no_cookie, 3: (200, None), 4: no_cookie, 5: (200, None), 10: (404, "Not here!"),
        20: (405, "Can't do that! Supported: POST!"), 30: (500, "That wasn't valid! malformed parameter b"),
    }
