"""Jobs over device measurements (``sensor_readings``).

A reading is one distinct ``(sensor_key, seq)``; repeats are exact copies.
Per-sensor order is ``(ts, seq)``.  One sensor may carry a large share of all
readings, so order-sensitive jobs use the two-pass plans of
:mod:`rivulet.operators.order` with one bucket per sensor and second, and
window jobs group by sensor and minute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import custom, errors, order, rate
from rivulet.operators.sinks import materialize
from rivulet.session import new_folder
from rivulet.sources.tables import not_nan, read_records, read_table

READING_ORDER = ["ts", "seq"]
BY_SENSOR = ["sensor_key"]


def reading_bucket():
    """Buckets of the two-pass ordered plans: seconds.

    A bucket is what one task holds of a sensor in a window.
    """
    return rate.window_start("ts", "second")


def readings(spark: SparkSession, folder: str, *columns: str, where: Column | None = None) -> DataFrame:
    """One row per distinct reading: ``sensor_key``, ``seq`` and ``columns``."""
    return read_records(spark, folder, "sensor_readings", where, columns)


def _counted_value():
    """The value when it is a number, else null (null and NaN do not count)."""
    return F.when(not_nan("value"), F.col("value"))


# ---------------------------------------------------------------- totals and projections

SENSOR_TOTALS_SQL = """
SELECT sensor_key, count(*) AS readings,
       0 + coalesce(sum(CASE WHEN NOT isnan(value) THEN value END), 0) AS value_sum
FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY sensor_key
"""


def sensor_totals(spark: SparkSession, folder: str, seed: float = 0.0) -> DataFrame:
    """Per sensor, the number of readings and ``seed`` plus the sum of numeric values."""
    return readings(spark, folder, "value").groupBy("sensor_key").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.lit(float(seed)) + F.coalesce(F.sum(_counted_value()), F.lit(0.0))).alias("value_sum"),
    )


SENSOR_DEVIATION_SQL = """
WITH r AS (SELECT DISTINCT sensor_key, seq, value FROM sensor_readings),
m AS (SELECT sensor_key, avg(CASE WHEN NOT isnan(value) THEN value END) AS mean FROM r GROUP BY sensor_key)
SELECT r.sensor_key, r.seq, r.value, m.mean,
       CASE WHEN r.value IS NULL OR isnan(r.value) THEN NULL ELSE r.value - m.mean END AS deviation
FROM r JOIN m USING (sensor_key)
"""


def sensor_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's difference from its sensor's mean.

    The mean is an aggregate with a partial step, joined back to the rows
    (a per-sensor table, which adaptive execution broadcasts once its size is
    measured), rather than a window over a whole sensor.
    """
    r = readings(spark, folder, "value")
    means = r.groupBy("sensor_key").agg(F.avg(_counted_value()).alias("mean"))
    out = r.join(means, "sensor_key")
    deviation = F.when(not_nan("value"), F.col("value") - F.col("mean"))
    return out.select("sensor_key", "seq", "value", "mean", deviation.alias("deviation"))


READING_BRANCHES_SQL = """
SELECT DISTINCT sensor_key, seq, value * 2 AS scaled, sensor_key || ':' || CAST(seq AS VARCHAR) AS label
FROM sensor_readings
"""


def reading_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Split each reading into a scaled value and a text label, paired in one projection."""
    r = readings(spark, folder, "value")
    return r.select(
        "sensor_key",
        "seq",
        (F.col("value") * 2).alias("scaled"),
        F.concat_ws(":", "sensor_key", F.col("seq").cast("string")).alias("label"),
    )


SENSOR_ALERTS_SQL = """
SELECT DISTINCT sensor_key, seq, ts, CASE status WHEN 'error' THEN 'critical' ELSE 'info' END AS level
FROM sensor_readings WHERE status IN ('error', 'calibrating')
"""


def sensor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rows for readings in a failure or calibration state; the rest are dropped."""
    level = F.when(F.col("status") == "error", "critical").when(F.col("status") == "calibrating", "info")
    r = readings(spark, folder, "ts", "status", where=F.col("status").isin("error", "calibrating"))
    return r.select("sensor_key", "seq", "ts", level.alias("level"))


READINGS_CONVERTED_SQL = """
SELECT DISTINCT sensor_key, seq, value, value * 9 / 5 + 32 AS fahrenheit FROM sensor_readings
WHERE status = 'ok' AND value IS NOT NULL AND NOT isnan(value) AND value > 30.0
"""


def readings_converted(spark: SparkSession, folder: str, threshold: float = 30.0) -> DataFrame:
    """Good readings above ``threshold``, converted from Celsius to Fahrenheit."""
    warm = (F.col("status") == "ok") & not_nan("value") & (F.col("value") > F.lit(float(threshold)))
    r = readings(spark, folder, "value", where=warm)
    return r.select("sensor_key", "seq", "value", (F.col("value") * 9 / 5 + 32).alias("fahrenheit"))


READINGS_RUN_METRICS_SQL = """
SELECT (SELECT count(*) FROM sensor_readings) AS rows, count(*) AS readings,
       count(*) FILTER (WHERE status = 'error') AS errors, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT sensor_key) AS sensors, max(ts) AS max_ts
FROM (SELECT DISTINCT * FROM sensor_readings)
"""


def readings_run_metrics(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the distinct readings and gather side counts in that same pass.

    One aggregate folds the repeats, counting them, and also gives one row per
    sensor, which is counted and not written.  An ``Observation`` on its output
    collects the counts while the write runs, so the input is read once.
    Returns the one metrics row.
    """
    raw = read_table(spark, folder, "sensor_readings")
    rest = [c for c in raw.columns if c not in ("sensor_key", "seq")]
    key, seq = F.col("sensor_key"), F.col("seq")
    folded = raw.groupingSets([[key, seq], [key]], key, seq).agg(
        *[F.first(c).alias(c) for c in rest], F.count(F.lit(1)).alias("_copies"), F.grouping("seq").alias("_sensor")
    )
    reading = F.col("_sensor") == 0
    obs = Observation("reading_metrics")
    observed = folded.observe(
        obs,
        F.coalesce(F.sum(F.when(reading, F.col("_copies"))), F.lit(0)).alias("rows"),
        F.count_if(reading).alias("readings"),
        F.count_if(reading & (F.col("status") == "error")).alias("errors"),
        F.count_if(reading & F.col("value").isNull()).alias("null_values"),
        F.count_if(~reading & F.col("sensor_key").isNotNull()).alias("sensors"),
        F.max("ts").alias("max_ts"),
    )
    target = out_path or new_folder(spark, "readings-distinct")
    observed.where(reading).select("sensor_key", "seq", *rest).write.mode("error").parquet(target)
    m = obs.get
    schema = "rows bigint, readings bigint, errors bigint, null_values bigint, sensors bigint, max_ts timestamp"
    names = ["rows", "readings", "errors", "null_values", "sensors", "max_ts"]
    return spark.createDataFrame([tuple(m[name] for name in names)], schema)


SENSOR_FIRST_READING_SQL = """
SELECT sensor_key, seq, ts, value, status FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_key ORDER BY ts, seq) AS rn FROM sensor_readings)
WHERE rn = 1
"""


def sensor_first_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's reading with the least (ts, seq), value and status as stored."""
    r = read_table(spark, folder, "sensor_readings").select("sensor_key", "ts", "seq", "value", "status")
    return order.first_row(r, by=BY_SENSOR, order_by=READING_ORDER).select(
        "sensor_key", "seq", "ts", "value", "status"
    )


# ---------------------------------------------------------------- positional jobs

def _zipped(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The i-th readings of several sensors side by side: ``idx`` and a struct ``r0``, ``r1``, ... for each sensor.

    Positions that one of the sensors lacks are left out.  The table is read once.
    """
    r = readings(spark, folder, "ts", "value", where=F.col("sensor_key").isin(*keys))
    placed = order.with_index(r, by=BY_SENSOR, order_by=READING_ORDER, bucket=reading_bucket(), name="idx")
    sides = [
        F.max(F.when(F.col("sensor_key") == key, F.struct("seq", "value"))).alias(f"r{i}") for i, key in enumerate(keys)
    ]
    return placed.groupBy("idx").agg(*sides).dropna(subset=[f"r{i}" for i in range(len(keys))])


SENSOR_PAIRS_ZIP_SQL = """
WITH r AS (SELECT DISTINCT sensor_key, seq, ts, value FROM sensor_readings),
i AS (SELECT *, row_number() OVER (PARTITION BY sensor_key ORDER BY ts, seq) - 1 AS idx FROM r)
SELECT l.idx, l.seq AS left_seq, l.value AS left_value, r.seq AS right_seq, r.value AS right_value
FROM i l JOIN i r ON l.idx = r.idx
WHERE l.sensor_key = 'gw0000/boiler-1/temp' AND r.sensor_key = 'gw0000/boiler-1/pressure'
"""


def sensor_pairs_zip(
    spark: SparkSession,
    folder: str,
    left: str = "gw0000/boiler-1/temp",
    right: str = "gw0000/boiler-1/pressure",
) -> DataFrame:
    """Pair the i-th readings of two sensors; positions beyond the shorter are dropped."""
    return _zipped(spark, folder, [left, right]).select(
        "idx", F.col("r0.seq").alias("left_seq"), F.col("r0.value").alias("left_value"),
        F.col("r1.seq").alias("right_seq"), F.col("r1.value").alias("right_value"),
    )


SENSOR_MAX_OF_THREE_SQL = """
WITH r AS (SELECT DISTINCT sensor_key, seq, ts, CASE WHEN NOT isnan(value) THEN value END AS v FROM sensor_readings),
i AS (SELECT *, row_number() OVER (PARTITION BY sensor_key ORDER BY ts, seq) - 1 AS idx FROM r)
SELECT a.idx, greatest(a.v, b.v, c.v) AS greatest
FROM i a JOIN i b ON a.idx = b.idx JOIN i c ON a.idx = c.idx
WHERE a.sensor_key = 'gw0000/boiler-1/temp' AND b.sensor_key = 'gw0000/boiler-1/pressure'
  AND c.sensor_key = 'gw0000/boiler-2/temp'
"""


def sensor_max_of_three(
    spark: SparkSession,
    folder: str,
    keys: tuple[str, str, str] = ("gw0000/boiler-1/temp", "gw0000/boiler-1/pressure", "gw0000/boiler-2/temp"),
) -> DataFrame:
    """The greatest of the i-th values of three sensors, ignoring null and NaN."""
    values = [F.when(not_nan(f"r{i}.value"), F.col(f"r{i}.value")) for i in range(len(keys))]
    return _zipped(spark, folder, keys).select("idx", F.greatest(*values).alias("greatest"))


SENSOR_RUNNING_SUM_SQL = """
WITH r AS (SELECT DISTINCT sensor_key, seq, ts, value FROM sensor_readings),
s AS (SELECT sensor_key, row_number() OVER w AS step, seq,
             0 + sum(CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END) OVER w AS running_sum
      FROM r WINDOW w AS (PARTITION BY sensor_key ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT sensor_key, step, seq, running_sum FROM s
UNION ALL SELECT DISTINCT sensor_key, 0, NULL, 0.0 FROM r
"""


def _seed_rows(r: DataFrame, seed: float) -> DataFrame:
    return r.select("sensor_key").distinct().select(
        "sensor_key",
        F.lit(0).cast("long").alias("step"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(float(seed)).alias("running_sum"),
    )


def sensor_running_sum(spark: SparkSession, folder: str, seed: float = 0.0) -> DataFrame:
    """Running sum of each sensor's values from ``seed``, the seed row first.

    n readings give n + 1 rows: step 0 holds the seed, step k the seed plus the
    first k values (null and NaN add 0).
    """
    r = readings(spark, folder, "ts", "value")
    add = F.when(not_nan("value"), F.col("value")).otherwise(F.lit(0.0))
    summed = order.running(
        r,
        {"step": ("sum", F.lit(1).cast("long")), "_s": ("sum", add)},
        by=BY_SENSOR,
        order_by=READING_ORDER,
        bucket=reading_bucket(),
    )
    steps = summed.select("sensor_key", "step", "seq", (F.lit(float(seed)) + F.col("_s")).alias("running_sum"))
    return steps.unionByName(_seed_rows(r, seed))


def sensor_scan_restart(spark: SparkSession, folder: str, seed: float = 0.0) -> DataFrame:
    """Running sum per sensor that a bad reading resets to the seed.

    A reading is bad when its status is 'error' or its value is null or NaN;
    its row shows the seed, and later readings add from there.
    """
    r = readings(spark, folder, "ts", "value", "status")
    bad = (F.col("status") == "error") | ~not_nan("value")
    summed = order.sum_since_reset(
        r, F.col("value"), bad, by=BY_SENSOR, order_by=READING_ORDER, bucket=reading_bucket(), name="_sum"
    )
    steps = summed.select(
        "sensor_key", (F.col("pos") + 1).alias("step"), "seq", (F.lit(float(seed)) + F.col("_sum")).alias("running_sum")
    )
    return steps.unionByName(_seed_rows(r, seed))


def sensor_chunks(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each sensor's readings in consecutive groups of ``n``, the last possibly short."""
    r = readings(spark, folder, "ts", "value")
    out = order.chunk_rows(
        r,
        n,
        {"seqs": F.col("seq"), "values": F.col("value")},
        by=BY_SENSOR,
        order_by=READING_ORDER,
        bucket=reading_bucket(),
    )
    return out.select("sensor_key", "chunk_no", F.col("size").cast("int"), "seqs", "values")


SENSOR_TAKE_WHILE_OK_SQL = """
WITH r AS (SELECT DISTINCT sensor_key, seq, ts, value, status FROM sensor_readings),
f AS (SELECT *, row_number() OVER w - 1 AS pos,
             sum(CASE WHEN status = 'ok' THEN 0 ELSE 1 END) OVER w AS failed
      FROM r WINDOW w AS (PARTITION BY sensor_key ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT sensor_key, pos, seq, value FROM f WHERE failed = 0
"""


def sensor_take_while_ok(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's readings before its first reading whose status is not 'ok'."""
    r = readings(spark, folder, "ts", "value", "status")
    kept = order.take_while(
        r,
        F.col("status") == "ok",
        by=BY_SENSOR,
        order_by=READING_ORDER,
        bucket=reading_bucket(),
        position="pos",
    )
    return kept.select("sensor_key", "pos", "seq", "value")


SENSOR_SKIP_WARMUP_SQL = """
SELECT sensor_key, pos, seq, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_key ORDER BY ts, seq) - 1 AS pos
  FROM (SELECT DISTINCT sensor_key, seq, ts, value FROM sensor_readings)) WHERE pos >= 10
"""


def sensor_skip_warmup(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Readings at position ``n`` or later of each sensor."""
    r = readings(spark, folder, "ts", "value")
    bucket = reading_bucket()
    out = order.drop_first(r, n, by=BY_SENSOR, order_by=READING_ORDER, bucket=bucket, name="pos")
    return out.select("sensor_key", "pos", "seq", "ts", "value")


RECOVER_READING_VALUES_SQL = """
WITH r AS (SELECT DISTINCT sensor_key, seq, ts, value, status FROM sensor_readings),
g AS (SELECT *, (status = 'ok' AND value IS NOT NULL AND NOT isnan(value)) IS TRUE AS good FROM r)
SELECT sensor_key, seq, value,
       CASE WHEN good THEN value ELSE last_value(CASE WHEN good THEN value END IGNORE NULLS) OVER (
         PARTITION BY sensor_key ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS value_used,
       NOT good AS recovered
FROM g
"""


def recover_reading_values(spark: SparkSession, folder: str) -> DataFrame:
    """Replace failed readings by the sensor's latest earlier good value.

    The latest good value is a running maximum over ``(ts, seq, value)``
    structs of good rows; a bad row's struct is null, so it never wins.
    """
    r = readings(spark, folder, "ts", "value", "status")
    good = F.coalesce((F.col("status") == "ok") & not_nan("value"), F.lit(False))
    r = r.withColumn("_good", good)
    mark = F.when(F.col("_good"), F.struct("ts", "seq", "value"))
    bucket = reading_bucket()
    latest = order.running(r, {"_last": ("max", mark)}, by=BY_SENSOR, order_by=READING_ORDER, bucket=bucket)
    used = F.when(F.col("_good"), F.col("value")).otherwise(F.col("_last.value"))
    return latest.select("sensor_key", "seq", "value", used.alias("value_used"), (~F.col("_good")).alias("recovered"))


def sensor_hour_series(spark: SparkSession, folder: str, limit: int = 100_000) -> DataFrame:
    """Each sensor-hour's readings as a list ordered by (ts, seq).

    A sensor-hour holding more than ``limit`` readings fails the run; a list is
    never cut short.
    """
    r = readings(spark, folder, "ts", "value").withColumn("hour", rate.window_start("ts", "hour"))
    label = F.concat_ws(" ", "sensor_key", F.col("hour").cast("string"))
    return order.collect_bounded(
        r,
        ["sensor_key", "hour"],
        F.struct("seq", "ts", "value"),
        F.struct("ts", "seq"),
        limit,
        "points",
        label,
    )


# ---------------------------------------------------------------- failures

READINGS_QUARANTINE_SQL = """
WITH c AS (SELECT sensor_key, seq, ts, value, status, count(*) AS copies
           FROM sensor_readings GROUP BY ALL),
first AS (SELECT sensor_key, seq, ts, value, status,
          CASE WHEN value IS NULL THEN 'null_value' WHEN isnan(value) THEN 'nan_value'
               WHEN status = 'error' THEN 'error_status' WHEN status IS NULL THEN 'missing_status' END AS reason
          FROM c),
dups AS (SELECT sensor_key, seq, ts, value, status, 'duplicate' AS reason
         FROM c, range(copies - 1))
SELECT *, reason IS NULL AS good FROM first UNION ALL SELECT *, false FROM dups
"""


def quarantine_readings(raw: DataFrame) -> DataFrame:
    """Every input row with the first rule it fails, or null for a good row.

    Copies are counted with one aggregate; one copy of each reading is judged
    by the value and status rules and the others are marked 'duplicate', their
    rows expanded over many tasks when a reading has many copies.
    """
    rest = [c for c in raw.columns if c not in ("sensor_key", "seq")]
    folded = raw.groupBy("sensor_key", "seq").agg(
        *[F.first(c).alias(c) for c in rest], F.count(F.lit(1)).alias("_copies")
    )
    reason = errors.first_failed(
        [
            ("null_value", F.col("value").isNull()),
            ("nan_value", F.isnan("value")),
            ("error_status", F.col("status") == "error"),
            ("missing_status", F.col("status").isNull()),
        ]
    )
    cols = ["sensor_key", "seq", "ts", "value", "status"]
    judged = folded.select(*cols, reason.alias("reason"))
    extra = folded.select(*cols, (F.col("_copies") - 1).alias("_extra"))
    dups = errors.expand_copies(extra, "_extra").select(*cols, F.lit("duplicate").alias("reason"))
    out = judged.unionByName(dups)
    return out.withColumn("good", F.col("reason").isNull())


def readings_quarantine(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Split readings into a clean table and a quarantine table with the first failed rule.

    Writes ``clean`` (good rows, unique in (sensor_key, seq)) and
    ``quarantine`` (the rest, with reason) under the output folder and returns
    all rows with their reason.
    """
    out = materialize(
        quarantine_readings(read_table(spark, folder, "sensor_readings")), spark, "readings-judged"
    )
    target = out_path or new_folder(spark, "readings-quarantine")
    good, bad = errors.split_quarantine(out)
    good.drop("reason", "good").write.mode("error").parquet(f"{target}/clean")
    bad.drop("good").write.mode("error").parquet(f"{target}/quarantine")
    return out


def validate_readings_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every reading, keep none, and fail at a reading with status 'error'.

    The check is a filter over all rows, so no pruning skips it.  The result
    is empty when no such reading exists.
    """
    r = read_table(spark, folder, "sensor_readings").select("sensor_key", "seq", "status")
    message = F.concat(
        F.lit("error-status reading: sensor_key="), F.col("sensor_key"), F.lit(" seq="), F.col("seq").cast("string")
    )
    return errors.stop_and_keep_none(r, F.col("status") == "error", message).select("sensor_key", "seq")


# ---------------------------------------------------------------- windows

SENSOR_WINDOW_STATS_SQL = """
SELECT sensor_key, date_trunc('minute', ts) AS window_start, count(*) AS size, avg(value) AS mean,
       stddev_pop(value) AS stddev
FROM (SELECT DISTINCT sensor_key, seq, ts, value FROM sensor_readings)
WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
"""


def window_stats(r: DataFrame) -> DataFrame:
    """Population standard deviation, mean and size per sensor-minute of numeric values."""
    counted = r.where(not_nan("value")).withColumn("window_start", rate.window_start("ts"))
    return counted.groupBy("sensor_key", "window_start").agg(
        F.count(F.lit(1)).alias("size"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev")
    )


def sensor_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC minute: size, mean and population standard deviation."""
    return window_stats(readings(spark, folder, "ts", "value"))


SENSOR_WINDOW_COUNTS_SQL = """
SELECT sensor_key, date_trunc('minute', ts) AS window_start, count(*) AS readings
FROM (SELECT DISTINCT sensor_key, seq, ts FROM sensor_readings) GROUP BY ALL
"""


def sensor_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor per UTC minute of measurement time; empty minutes give no row."""
    r = readings(spark, folder, "ts").withColumn("window_start", rate.window_start("ts"))
    return r.groupBy("sensor_key", "window_start").agg(F.count(F.lit(1)).alias("readings"))


def sensor_window_sample(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each sensor-minute's first reading, plus a repeatable ``fraction`` of the others.

    The sample is a seeded hash of ``(sensor_key, seq)``, so reruns keep the
    same rows.  The first reading is a ``min`` over ``(ts, seq)`` per
    sensor-minute, an aggregate with a partial step, joined back.
    """
    r = readings(spark, folder, "ts", "value")
    r = r.withColumn("window_start", rate.window_start("ts"))
    firsts = r.groupBy("sensor_key", "window_start").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    marked = r.join(firsts, ["sensor_key", "window_start"])
    is_first = (F.col("_first.ts") == F.col("ts")) & (F.col("_first.seq") == F.col("seq"))
    keep = is_first | (rate.hashed_fraction(["sensor_key", "seq"], seed) < F.lit(float(fraction)))
    return marked.where(keep).select("sensor_key", "seq", "ts", "value", is_first.alias("is_first"))


def _filled(spark: SparkSession, folder: str) -> DataFrame:
    r = readings(spark, folder, "ts", "value", where=not_nan("value")).withColumn("tick", rate.window_start("ts"))
    latest = r.groupBy("sensor_key", "tick").agg(F.max(F.struct("ts", "seq", "value")).alias("_last"))
    latest = latest.select("sensor_key", "tick", F.col("_last.value").alias("value"))
    return rate.forward_fill(latest, BY_SENSOR, "tick")


SENSOR_STALENESS_SQL = """
WITH r AS (SELECT DISTINCT sensor_key, seq, ts, value FROM sensor_readings WHERE value IS NOT NULL AND NOT isnan(value)),
last AS (SELECT sensor_key, date_trunc('minute', ts) AS tick, arg_max(value, (ts, seq)) AS value FROM r GROUP BY ALL),
spans AS (SELECT *, lead(tick) OVER (PARTITION BY sensor_key ORDER BY tick) AS nxt FROM last),
g AS (SELECT sensor_key, value, tick AS src, unnest(generate_series(tick, coalesce(nxt - INTERVAL 1 MINUTE, tick), INTERVAL 1 MINUTE)) AS t FROM spans)
SELECT sensor_key, t AS tick, value, CAST(date_diff('minute', src, t) AS BIGINT) AS drift FROM g
"""

SENSOR_FORWARD_FILL_SQL = f"SELECT sensor_key, tick, value FROM ({SENSOR_STALENESS_SQL})"


def sensor_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """A value for every minute of each sensor's span, repeating the last reading."""
    return _filled(spark, folder).select("sensor_key", "tick", "value")


def sensor_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-filled minute values with their age in whole minutes."""
    return _filled(spark, folder).select("sensor_key", "tick", "value", "drift")


# ---------------------------------------------------------------- quotas


def _quota(spark: SparkSession, folder: str, policy: str, c: int) -> DataFrame:
    r = readings(spark, folder, "ts", "value")
    r = r.withColumn("window_start", rate.window_start("ts"))
    kept = rate.apply_quota(
        r,
        policy,
        c,
        by=BY_SENSOR,
        window_col="window_start",
        order_by=READING_ORDER,
        bucket=reading_bucket(),
    )
    return kept.select("sensor_key", "window_start", "seq", F.col("r").cast("int"), "value")


def _quota_sql(keep: str) -> str:
    return f"""
SELECT sensor_key, window_start, seq, CAST(r AS INTEGER) AS r, value FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_key, window_start ORDER BY ts, seq) AS r,
         count(*) OVER (PARTITION BY sensor_key, window_start) AS n
  FROM (SELECT DISTINCT sensor_key, seq, ts, value, date_trunc('minute', ts) AS window_start FROM sensor_readings))
WHERE {keep}
"""


QUOTA_DROP_NEW_SQL = _quota_sql("r <= 3")
QUOTA_DROP_HEAD_SQL = _quota_sql("r > n - 3")
QUOTA_DROP_TAIL_SQL = _quota_sql("r < 3 OR r = n")
QUOTA_DROP_BUFFER_SQL = _quota_sql("r > ((n - 1) // 3) * 3")


def quota_drop_new(spark: SparkSession, folder: str, c: int = 3) -> DataFrame:
    """Cap each sensor-minute at ``c`` readings, dropping arrivals once full."""
    return _quota(spark, folder, "drop_new", c)


def quota_drop_head(spark: SparkSession, folder: str, c: int = 3) -> DataFrame:
    """Cap each sensor-minute at ``c`` readings, dropping the oldest when full."""
    return _quota(spark, folder, "drop_head", c)


def quota_drop_tail(spark: SparkSession, folder: str, c: int = 3) -> DataFrame:
    """Cap each sensor-minute at ``c`` readings; an arrival replaces the youngest held."""
    return _quota(spark, folder, "drop_tail", c)


def quota_drop_buffer(spark: SparkSession, folder: str, c: int = 3) -> DataFrame:
    """Cap each sensor-minute at ``c`` readings; a full queue is emptied by the next arrival."""
    return _quota(spark, folder, "drop_buffer", c)


QUOTA_VIOLATIONS_SQL = """
SELECT sensor_key, date_trunc('minute', ts) AS window_start, count(*) AS readings, count(*) - 3 AS excess
FROM (SELECT DISTINCT sensor_key, seq, ts FROM sensor_readings) GROUP BY ALL HAVING count(*) > 3
"""


def quota_violations(spark: SparkSession, folder: str, c: int = 3, strict: bool = False) -> DataFrame:
    """Sensor-minutes holding more than ``c`` readings; in strict mode the run fails instead."""
    r = readings(spark, folder, "ts").withColumn("window_start", rate.window_start("ts"))
    return rate.quota_violations(r, c, by=BY_SENSOR, window_col="window_start", strict=strict)


# ---------------------------------------------------------------- user logic with keyed state

STATUS_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_key", T.StringType()),
        T.StructField("run_no", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("readings", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)


class StatusRuns:
    """Collapses each sensor's readings into runs of one status; the open run is flushed at the end.

    The state is the run being built; a reading with another status (null
    counts as a status of its own) closes it and starts the next.
    """

    def start(self, key: tuple) -> dict:
        return {"key": key[0], "run_no": -1, "n": 0}

    def _row(self, s: dict) -> tuple:
        return (s["key"], s["run_no"], s["status"], s["first"], s["last"], s["n"], s["t0"], s["t1"])

    def step(self, s: dict, row: dict) -> tuple[dict, list[tuple]]:
        if s["n"] and row["status"] == s["status"]:
            s.update(last=row["seq"], n=s["n"] + 1, t1=row["ts"])
            return s, []
        out = [self._row(s)] if s["n"] else []
        s.update(run_no=s["run_no"] + 1, status=row["status"], first=row["seq"], last=row["seq"], n=1,
                 t0=row["ts"], t1=row["ts"])
        return s, out

    def finish(self, s: dict) -> list[tuple]:
        out = [self._row(s)] if s["n"] else []
        s["n"] = 0
        return out


def status_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's readings, in (ts, seq) order, collapsed into runs of equal status."""
    r = readings(spark, folder, "ts", "status")
    return custom.process_by_key(r, StatusRuns(), STATUS_RUNS_SCHEMA, by=BY_SENSOR, order_by=READING_ORDER)


SENSOR_STATUS_RUNS_SQL = """
WITH r AS (SELECT DISTINCT sensor_key, seq, ts, status FROM sensor_readings),
p AS (SELECT *, row_number() OVER w AS pos, lag(status) OVER w AS prev FROM r
      WINDOW w AS (PARTITION BY sensor_key ORDER BY ts, seq)),
m AS (SELECT *, CAST(sum(CASE WHEN pos = 1 OR status IS DISTINCT FROM prev THEN 1 ELSE 0 END)
                OVER (PARTITION BY sensor_key ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) - 1 AS BIGINT) AS run_no
      FROM p)
SELECT sensor_key, run_no, any_value(status) AS status, arg_min(seq, pos) AS first_seq, arg_max(seq, pos) AS last_seq,
       count(*) AS readings, min(ts) AS started_at, max(ts) AS ended_at
FROM m GROUP BY sensor_key, run_no
"""


def sensor_status_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of equal status per sensor, as :func:`status_runs` gives, computed without a per-sensor task.

    A run starts where the status differs from that of the reading before (null
    counts as a status), and the running count of starts numbers the runs.  A
    run's summary is an aggregate with a partial step, so a sensor, or a run,
    holding a third of all readings is spread over many tasks.
    """
    r = readings(spark, folder, "ts", "status")
    place = {"by": BY_SENSOR, "order_by": READING_ORDER, "bucket": reading_bucket()}
    previous = order.with_previous(r, F.col("status"), **place)
    starts = F.col("previous").isNull() | ~F.col("status").eqNullSafe(F.col("previous.value"))
    numbered = order.running(previous, {"_run": ("sum", starts.cast("long"))}, **place)
    runs = numbered.groupBy("sensor_key", (F.col("_run") - 1).alias("run_no")).agg(
        F.any_value("status").alias("status"),
        F.min(F.struct("ts", "seq")).alias("_first"),
        F.max(F.struct("ts", "seq")).alias("_last"),
        F.count(F.lit(1)).alias("readings"),
    )
    return runs.select(
        "sensor_key", "run_no", "status", F.col("_first.seq").alias("first_seq"), F.col("_last.seq").alias("last_seq"),
        "readings", F.col("_first.ts").alias("started_at"), F.col("_last.ts").alias("ended_at"),
    )
