"""Jobs that write for other systems: deliveries, upserts and reports, over made-up rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rivulet.operators.sinks import deliver_once
from rivulet.plans import sensors, tweets
from rivulet.sources.tables import SCHEMAS
from tests.compare import rows_of

T0 = dt.datetime(2025, 3, 1)


def folder_with(spark, **tables):
    folder = tempfile.mkdtemp(prefix="made-up-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_failed_run_and_reruns_deliver_each_key_once(spark):
    """The receiver keeps one file for each key, as a service that honours idempotency keys would."""
    inbox, attempts = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="attempts-")
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/sent"
    due = spark.range(40).select(F.col("id").alias("tweet_id"), F.lit("a@example.org").alias("email"))

    def send(frame):
        for tweet_id in frame["tweet_id"]:
            open(os.path.join(inbox, str(tweet_id)), "a").close()
            open(os.path.join(attempts, f"{tweet_id}-{os.getpid()}-{len(os.listdir(attempts))}"), "a").close()

    def failing(frame):
        send(frame.head(len(frame) // 2))
        if TaskContext.get().partitionId() == 0:
            raise RuntimeError("the mail service went away")

    with pytest.raises(Exception, match="went away"):
        deliver_once(due, spark, ["tweet_id"], ledger, failing)
    deliver_once(due, spark, ["tweet_id"], ledger, send)
    tried = len(os.listdir(attempts))
    again = deliver_once(due, spark, ["tweet_id"], ledger, send)
    assert len(os.listdir(attempts)) == tried
    assert sorted(os.listdir(inbox), key=int) == [str(i) for i in range(40)]
    assert again.count() == spark.read.parquet(ledger).count() == 40


def test_notifications_are_recorded_over_runs(spark, small):
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/sent"
    first = rows_of(tweets.tag_author_emails(spark, small, ledger=ledger))
    again = rows_of(tweets.tag_author_emails(spark, small, ledger=ledger))
    assert sorted(first) == sorted(again) == sorted(rows_of(spark.read.parquet(ledger)))


def test_directory_merges_into_its_table(spark):
    def version(author, day, op="upsert"):
        return (author, f"h{day}", None, None, op, T0 + dt.timedelta(days=day))

    table = tempfile.mkdtemp(prefix="directory-") + "/current"
    new = folder_with(spark, author_directory=[version(1, 5), version(2, 3), version(2, 6, "delete")])
    old = folder_with(spark, author_directory=[version(1, 4), version(2, 2), version(3, 1)])
    assert [r[0] for r in rows_of(tweets.author_directory_current(spark, new, table))] == [1]
    assert sorted((r[0], r[1]) for r in rows_of(tweets.author_directory_current(spark, old, table))) == [(1, "h5"), (3, "h1")]
    size = spark.read.parquet(table).count()
    tweets.author_directory_current(spark, new, table)
    assert spark.read.parquet(table).count() == size == 3


def test_skipped_lookups_are_reported(spark):
    posts = [(i, author, "h", T0, T0, None, None) for i, author in enumerate([1, 1, 2, 3])]
    authors = [(1, "h", "a@example.org", None, "upsert", T0), (3, "h", None, None, "delete", T0)]
    report = tempfile.mkdtemp(prefix="report-") + "/skipped"
    found = tweets.email_lookup_resume(spark, folder_with(spark, tweets=posts, author_directory=authors), report)
    assert sorted(r[0] for r in rows_of(found)) == [0, 1]
    assert rows_of(spark.read.parquet(report)) == [(2,)]


def test_sums_after_a_reset_keep_their_digits(spark):
    values = [(1e15, "ok"), (None, "ok"), (0.1, "ok"), (0.2, "ok"), (1.0, "error"), (0.3, "ok")]
    rows = [("a/x", i, T0 + dt.timedelta(milliseconds=700 * i), T0, v, s) for i, (v, s) in enumerate(values)]
    got = sensors.sensor_scan_restart(spark, folder_with(spark, sensor_readings=rows)).orderBy("step").collect()
    assert [r["running_sum"] for r in got] == [0.0, 1e15, 0.0, 0.1, 0.1 + 0.2, 0.0, 0.3]


def test_plans_read_and_sort_no_more_than_needed(spark, small):
    from rivulet.plans.requests import route_labels

    totals = sensors.sensor_totals(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sensor_key:string,seq:bigint,value:double>" in totals
    assert "Sort" not in route_labels(spark, small)._jdf.queryExecution().executedPlan().toString()
