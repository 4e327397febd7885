"""Ordered operators: the answer does not depend on how rows are partitioned or laid out."""

import itertools

from pyspark.sql import functions as F

from rivulet.operators import order, rate
from rivulet.plans.sensors import readings
from rivulet.streaming.ordered import keep_ranks
from tests.compare import rows_of


def _positions(df):
    out = order.with_index(
        df, by=["sensor_key"], order_by=["ts", "seq"], bucket=F.date_trunc("hour", "ts"), name="pos"
    )
    return sorted(rows_of(out.select("sensor_key", "seq", "pos")))


def _take_while(df):
    out = order.take_while(
        df, F.col("status") == "ok", by=["sensor_key"], order_by=["ts", "seq"],
        bucket=F.date_trunc("hour", "ts"), position="pos",
    )
    return sorted(rows_of(out.select("sensor_key", "seq", "pos")))


def test_shuffled_input_gives_the_same_answer(spark, small):
    base = readings(spark, small, "ts", "status")
    shuffled = base.repartition(13, "seq").sortWithinPartitions(F.rand(7))
    single = base.coalesce(1)
    for op in (_positions, _take_while):
        want = op(base)
        assert op(shuffled) == want
        assert op(single) == want


def test_stream_quota_ranks_equal_batch_rule(spark):
    cases = [(n, c) for n, c in itertools.product(range(1, 13), range(1, 5))]
    rows = [(n, c, r) for n, c in cases for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, c long, r long")
    for policy in ("drop_new", "drop_head", "drop_tail", "drop_buffer"):
        got = {}
        for c in range(1, 5):
            kept = df.where(F.col("c") == c).where(rate.quota_keep(policy, c)).select("n", "r").collect()
            for row in kept:
                got.setdefault((row["n"], c), []).append(row["r"])
        for n, c in cases:
            assert sorted(got.get((n, c), [])) == keep_ranks(policy, c, n), (policy, n, c)


def test_bodies_of_spaces_have_no_token(spark):
    from rivulet.functions.text import space_tokens

    df = spark.createDataFrame([("",), ("   ",), (" a  b ",), (None,)], "body string")
    assert [r[0] for r in df.select(space_tokens("body")).collect()] == [[""], [], ["", "a", "", "b"], None]


def test_window_sizes_come_with_the_ranks(spark):
    # Made-up readings: a window over three seconds, one of a single row, and rows without a key or a time.
    rows = [("a", 5, 1), ("a", 5, 2), ("a", 6, 3), ("a", 59, 4), ("a", 60, 5), ("b", 7, 6), (None, 5, 7), ("b", None, 8)]
    df = spark.createDataFrame(rows, "k string, s long, seq long").selectExpr("k", "timestamp_seconds(s) AS ts", "seq")
    df = df.withColumn("minute", rate.window_start("ts"))
    ranked = rate.rank_in_window(df, ["k"], "minute", ["ts", "seq"], bucket=rate.window_start("ts", "second"))
    got = sorted(tuple(r) for r in ranked.select("seq", "r", "n").collect())
    assert got == [(1, 1, 4), (2, 2, 4), (3, 3, 4), (4, 4, 4), (5, 1, 1), (6, 1, 1)]
    # The rows are used for their ranks and the bucket totals, and not a third time for the sizes.
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1
