import pytest
from pyspark.sql import functions as F

from rivulet.plans import jobs
from tests.compare import assert_same, duck

ORACLE_JOBS = [
    ("merge_job_sources", jobs.MERGE_JOB_SOURCES_SQL),
    ("concat_lanes", jobs.CONCAT_LANES_SQL),
    ("merge_preferred", jobs.MERGE_PREFERRED_SQL),
    ("priority_dispatch", jobs.PRIORITY_DISPATCH_SQL),
    ("fan_out_lanes", jobs.FAN_OUT_LANES_SQL),
    ("branch_merge_jobs", jobs.BRANCH_MERGE_JOBS_SQL),
    ("duplicate_jobs", jobs.DUPLICATE_JOBS_SQL),
    ("job_rates", jobs.JOB_RATES_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_JOBS, ids=[n for n, _ in ORACLE_JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)


def test_shards_are_even_and_stable(spark, medium):
    first = jobs.balance_shards(spark, medium, n=4)
    counts = {r["shard"]: r["count"] for r in first.groupBy("shard").count().collect()}
    total = sum(counts.values())
    _, distinct = duck(medium, "SELECT count(DISTINCT job_id) FROM job_queue")
    assert total == distinct[0][0]
    assert set(counts) == {0, 1, 2, 3}
    mean = total / 4
    assert all(0.9 * mean <= c <= 1.1 * mean for c in counts.values()), counts
    again = jobs.balance_shards(spark, medium, n=4)
    assert first.exceptAll(again).count() == 0


def test_dispatch_uses_every_worker_once_per_job(spark, small):
    out = jobs.priority_dispatch(spark, small, workers=3)
    assert out.groupBy("job_id").count().where(F.col("count") != 1).count() == 0
    assert {r["worker"] for r in out.select("worker").distinct().collect()} == {0, 1, 2}
