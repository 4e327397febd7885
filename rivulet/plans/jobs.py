"""Jobs over the work queue (``job_queue``): fan-in, fan-out, sharding and dispatch.

A job is one distinct ``job_id`` (repeats are exact copies).  Queue order is
``(submitted_at, job_id)``; the two lanes are ``priority`` and ``normal``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import combine, order, policy, rate
from rivulet.operators.sinks import key_hash_shard
from rivulet.session import new_folder
from rivulet.sources.tables import read_records, read_table

JOB_ORDER = ["submitted_at", "job_id"]
LANES = ("priority", "normal")


def minute_bucket() -> Column:
    """Jobs of one submission minute form one bucket of the two-pass ordered plans."""
    return rate.window_start("submitted_at")


def jobs(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One row per distinct job: ``job_id`` and ``columns``."""
    return read_records(spark, folder, "job_queue", columns=columns)


MERGE_JOB_SOURCES_SQL = "SELECT * FROM job_queue"


def merge_job_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the three job inputs (by ``source_no``) into one feed, repeats kept."""
    raw = read_table(spark, folder, "job_queue")
    inputs = [raw.where(F.col("source_no") == i) for i in range(3)]
    return combine.merge_all(inputs)


CONCAT_LANES_SQL = """
SELECT row_number() OVER (ORDER BY CASE lane WHEN 'priority' THEN 0 ELSE 1 END, submitted_at, job_id) - 1 AS pos,
       CASE lane WHEN 'priority' THEN 0 ELSE 1 END AS input_no, job_id, submitted_at
FROM (SELECT DISTINCT job_id, lane, submitted_at FROM job_queue)
"""


def concat_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """All priority jobs, then all normal jobs, each in queue order, with positions."""
    j = jobs(spark, folder, "lane", "submitted_at")
    lanes = [j.where(F.col("lane") == lane) for lane in LANES]
    out = combine.concat_ordered(lanes, order_by=JOB_ORDER, bucket=minute_bucket())
    return out.select("pos", "input_no", "job_id", "submitted_at")


MERGE_PREFERRED_SQL = """
SELECT row_number() OVER (ORDER BY date_trunc('minute', submitted_at),
         CASE lane WHEN 'priority' THEN 0 ELSE 1 END, submitted_at, job_id) - 1 AS pos,
       date_trunc('minute', submitted_at) AS window_start, lane, job_id
FROM (SELECT DISTINCT job_id, lane, submitted_at FROM job_queue)
"""


def preferred_order(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs with their position when priority jobs go first within each minute."""
    j = jobs(spark, folder, "lane", "submitted_at", "payload", "weight")
    return combine.merge_preferred(
        j, preferred=F.col("lane") == "priority", window=minute_bucket(), order_by=JOB_ORDER
    )


def merge_preferred(spark: SparkSession, folder: str) -> DataFrame:
    """Merge priority and normal jobs, priority first within each submission minute."""
    return preferred_order(spark, folder).select("pos", "window_start", "lane", "job_id")


PRIORITY_DISPATCH_SQL = f"""
SELECT job_id, pos, CAST(pos % 2 AS INTEGER) AS worker,
       upper(split_part(payload, ':', 1)) AS kind, weight * 10 AS cost
FROM (SELECT m.*, j.payload, j.weight FROM ({MERGE_PREFERRED_SQL}) m
      JOIN (SELECT DISTINCT job_id, payload, weight FROM job_queue) j USING (job_id))
"""


def stand_in_worker(df: DataFrame) -> DataFrame:
    """Work done per job: the payload's kind upper-cased and ten times its weight."""
    return df.withColumns(
        {"kind": F.upper(F.substring_index("payload", ":", 1)), "cost": (F.col("weight") * 10).cast("int")}
    )


def priority_dispatch(spark: SparkSession, folder: str, workers: int = 2, worker=stand_in_worker) -> DataFrame:
    """Merge the lanes as :func:`merge_preferred`, then hand each job to one of ``workers``.

    The worker of a job is fixed by its position, so a retried task hands out
    the same jobs again and each job is handled exactly once.
    """
    ranked = preferred_order(spark, folder)
    dispatched = combine.round_robin(ranked, "pos", workers, name="worker")
    return dispatched.transform(worker).select("job_id", "pos", "worker", "kind", "cost")


def balance_shards(spark: SparkSession, folder: str, n: int = 4, out_path: str | None = None) -> DataFrame:
    """Send each job to one of ``n`` shards by a hash of its id; one folder per shard.

    The shard depends only on ``job_id``, so reruns agree.  Returns the
    written table read back.
    """
    target = out_path or new_folder(spark, "job-shards")
    j = jobs(spark, folder).select("job_id", key_hash_shard(["job_id"], n).alias("shard"))
    j.write.mode("error").partitionBy("shard").parquet(target)
    return spark.read.parquet(target).select("job_id", F.col("shard").cast("int"))


FAN_OUT_LANES_SQL = """
SELECT 'all' AS sink, job_id, lane FROM (SELECT DISTINCT job_id, lane FROM job_queue)
UNION ALL SELECT lane AS sink, job_id, lane FROM (SELECT DISTINCT job_id, lane FROM job_queue)
"""


def fan_out_lanes(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Deliver every job to an all-jobs table and to its lane's table, from one read."""
    target = out_path or new_folder(spark, "job-lanes")
    j = jobs(spark, folder, "lane")
    combine.fan_out_tables(j, {"all": F.lit(True), "priority": F.col("lane") == "priority",
                               "normal": F.col("lane") == "normal"}, target)
    return spark.read.parquet(target).select("sink", "job_id", "lane")


BRANCH_MERGE_JOBS_SQL = """
SELECT job_id, 0 AS branch, weight + 30 AS result FROM (SELECT DISTINCT job_id, weight FROM job_queue) WHERE weight IS NOT NULL
UNION ALL
SELECT job_id, 1 AS branch, weight * 10 AS result FROM (SELECT DISTINCT job_id, weight FROM job_queue) WHERE weight IS NOT NULL
"""


def branch_merge_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Split each weighted job into two branches (weight + 30, weight x 10) and merge them."""
    j = jobs(spark, folder, "weight").where(F.col("weight").isNotNull())
    branches = [F.col("weight") + 30, F.col("weight") * 10]
    return combine.branch_merge(j, ["job_id"], branches, name="result")


DUPLICATE_JOBS_SQL = """
SELECT job_id, c AS copy, payload FROM job_queue, (VALUES (0), (1)) t(c)
"""


def duplicate_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Every input row twice, copy 0 then copy 1."""
    raw = read_table(spark, folder, "job_queue").select("job_id", "payload")
    return combine.duplicate(raw, name="copy").select("job_id", "copy", "payload")


# Errors that a job's rate can meet.
RATE_ERRORS = ["arithmetic", "missing_value"]

JOB_RATES_SQL = """
SELECT job_id, weight, CAST(trunc(100.0 / (5 - weight)) AS INTEGER) AS rate
FROM (SELECT DISTINCT job_id, weight FROM job_queue WHERE weight IS NOT NULL AND weight NOT IN (0, 5))
WHERE trunc(100.0 / weight) < 50
"""


def rated(df: DataFrame) -> DataFrame:
    """Jobs with ``100 / weight`` under 50, and their ``rate``, 100 / (5 - weight); errors in these two steps are rows."""
    weight = F.col("weight")
    return policy.run_steps(df, [
        policy.Step("filter", [("missing_value", weight.isNull()), ("arithmetic", weight == 0)], keep=F.expr("100 div weight < 50")),
        policy.Step("rate", [("arithmetic", weight == 5)], add={"rate": F.expr("cast(100 div (5 - weight) as int)")}),
    ])


def job_rates(spark: SparkSession, folder: str, skip=RATE_ERRORS, out_path: str | None = None) -> DataFrame:
    """The rates of all jobs that have one.

    Jobs with an error of a kind in ``skip`` are dropped and counted with their
    step; any other error stops the run, which then leaves nothing at ``out_path``.
    """
    target = out_path or new_folder(spark, "job-rates")
    return policy.publish(rated(jobs(spark, folder, "weight")), spark, target, {"filter": skip, "rate": skip})
