import pytest

from rivulet.plans import sensors
from rivulet.sources.tables import SCHEMAS
from tests.compare import assert_same, rows_of

ORACLE_JOBS = [
    ("sensor_status_runs", sensors.SENSOR_STATUS_RUNS_SQL),
    ("sensor_totals", sensors.SENSOR_TOTALS_SQL),
    ("sensor_deviation", sensors.SENSOR_DEVIATION_SQL),
    ("reading_branches", sensors.READING_BRANCHES_SQL),
    ("sensor_alerts", sensors.SENSOR_ALERTS_SQL),
    ("readings_converted", sensors.READINGS_CONVERTED_SQL),
    ("readings_run_metrics", sensors.READINGS_RUN_METRICS_SQL),
    ("sensor_first_reading", sensors.SENSOR_FIRST_READING_SQL),
    ("sensor_pairs_zip", sensors.SENSOR_PAIRS_ZIP_SQL),
    ("sensor_max_of_three", sensors.SENSOR_MAX_OF_THREE_SQL),
    ("sensor_running_sum", sensors.SENSOR_RUNNING_SUM_SQL),
    ("sensor_take_while_ok", sensors.SENSOR_TAKE_WHILE_OK_SQL),
    ("sensor_skip_warmup", sensors.SENSOR_SKIP_WARMUP_SQL),
    ("recover_reading_values", sensors.RECOVER_READING_VALUES_SQL),
    ("readings_quarantine", sensors.READINGS_QUARANTINE_SQL),
    ("sensor_window_stats", sensors.SENSOR_WINDOW_STATS_SQL),
    ("sensor_window_counts", sensors.SENSOR_WINDOW_COUNTS_SQL),
    ("sensor_forward_fill", sensors.SENSOR_FORWARD_FILL_SQL),
    ("sensor_staleness", sensors.SENSOR_STALENESS_SQL),
    ("quota_drop_new", sensors.QUOTA_DROP_NEW_SQL),
    ("quota_drop_head", sensors.QUOTA_DROP_HEAD_SQL),
    ("quota_drop_tail", sensors.QUOTA_DROP_TAIL_SQL),
    ("quota_drop_buffer", sensors.QUOTA_DROP_BUFFER_SQL),
    ("quota_violations", sensors.QUOTA_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_JOBS, ids=[n for n, _ in ORACLE_JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(sensors, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_status_runs_by_hand(spark, request, which):
    import duckdb

    from rivulet.plans.sensors import status_runs
    from tests.compare import rows_of

    folder = request.getfixturevalue(which)
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT sensor_key, seq, ts, status FROM read_parquet('{folder}/sensor_readings.parquet') "
        "ORDER BY sensor_key, ts, seq"
    ).fetchall()
    want, run = [], None
    for key, seq, ts, status in rows:
        if run and run[0] == key and run[2] == status:
            run[4], run[5], run[7] = seq, run[5] + 1, ts
            continue
        if run:
            want.append(tuple(run))
        run_no = run[1] + 1 if run and run[0] == key else 0
        run = [key, run_no, status, seq, seq, 1, ts, ts]
    if run:
        want.append(tuple(run))
    want = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in r) for r in want]
    assert sorted(rows_of(status_runs(spark, folder)), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_status_runs_native_equals_keyed_logic(spark, request, which):
    from rivulet.plans.sensors import sensor_status_runs, status_runs
    from tests.compare import rows_of

    folder = request.getfixturevalue(which)
    assert sorted(rows_of(sensor_status_runs(spark, folder)), key=repr) == sorted(
        rows_of(status_runs(spark, folder)), key=repr
    )


def test_metrics_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["sensor_readings"]).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    assert tuple(sensors.readings_run_metrics(spark, str(tmp_path)).first()) == (0, 0, 0, 0, 0, None)
