"""How late rows arrive, as a basis for the lateness bounds of continuous jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import order
from rivulet.sources.tables import read_records

BOUNDS = [0, 60, 600, 3600, 21600, 86400, 259200]  # seconds

LATENESS_BOUNDS_SQL = f"""
WITH r AS (
  SELECT 'posts' AS feed, received_at, created_at AS event FROM (SELECT DISTINCT tweet_id, received_at, created_at FROM tweets)
  UNION ALL
  SELECT 'readings', received_at, ts FROM (SELECT DISTINCT sensor_key, seq, received_at, ts FROM sensor_readings)
), l AS (
  SELECT feed, epoch_us(max(event) OVER (PARTITION BY feed ORDER BY received_at
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) - epoch_us(event) AS late FROM r
)
SELECT feed, bound_s, count(*) AS total, count(*) FILTER (late > bound_s * 1000000) AS lost,
       count(*) FILTER (late > bound_s * 1000000) / count(*) AS share
FROM l, (SELECT unnest({BOUNDS})::BIGINT AS bound_s) GROUP BY feed, bound_s
"""


def lateness_bounds(spark: SparkSession, folder: str, bounds: Sequence[int] = BOUNDS) -> DataFrame:
    """For posts and for readings, how many rows each lateness bound (in seconds) would lose."""
    posts = read_records(spark, folder, "tweets", columns=["received_at", "created_at"])
    readings = read_records(spark, folder, "sensor_readings", columns=["received_at", "ts"])
    arrivals = posts.select(F.lit("posts").alias("feed"), "received_at", F.col("created_at").alias("event")).union(
        readings.select(F.lit("readings"), "received_at", "ts")
    )
    return lost_rows(arrivals, bounds)


def lost_rows(arrivals: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """``feed``, ``bound_s``, ``total``, ``lost`` and ``share`` of rows with ``feed``, ``received_at`` and ``event``.

    A row is as late as its event lies behind the newest event that arrived
    before it.  Rows of one instant don't make each other late, so the newest
    event is worked out per instant, in buckets of a minute.
    """
    rows = arrivals.groupBy("feed", "received_at", "event").agg(F.count("*").alias("n"))
    instants = rows.groupBy("feed", "received_at").agg(F.max("event").alias("event"))
    placing = {"by": ["feed"], "order_by": ["received_at"], "bucket": F.floor(F.unix_seconds("received_at") / 60)}
    newest = order.running(instants, {"newest": ("max", F.col("event"))}, **placing)
    before = order.with_previous(newest, F.col("newest"), **placing).select("feed", "received_at", "previous.value")
    late = F.unix_micros("value") - F.unix_micros("event")
    lost = [F.coalesce(F.sum(F.when(late > bound * 1_000_000, F.col("n"))), F.lit(0)).alias(f"_{bound}") for bound in bounds]
    counts = rows.join(before, ["feed", "received_at"]).groupBy("feed").agg(F.sum("n").alias("total"), *lost)
    each = F.array(*[F.struct(F.lit(bound).cast("long").alias("bound_s"), F.col(f"_{bound}").alias("lost")) for bound in bounds])
    return counts.select("feed", "total", F.inline(each)).select(
        "feed", "bound_s", "total", "lost", (F.col("lost") / F.col("total")).alias("share")
    )
