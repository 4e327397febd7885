"""Ordered per-sensor operators in streaming form: running sums and window quotas.

Each is a keyed logic for :func:`rivulet.streaming.keyed.process_by_key_stream`
and gives, once the watermark has passed, the rows the batch job gives over
the same readings: ``sensor_running_sum`` and the four ``quota_*`` policies.
"""

from __future__ import annotations

import math
from itertools import accumulate, count, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.streaming.keyed import process_by_key_stream

RUNNING_SUM_SCHEMA = T.StructType(
    [
        T.StructField("sensor_key", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("running_sum", T.DoubleType()),
    ]
)

QUOTA_SCHEMA = T.StructType(
    [
        T.StructField("sensor_key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("r", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)


def _number(v) -> float:
    """A reading's contribution: null and NaN add nothing."""
    return 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


class RunningSum:
    """Seed row first (step 0), then the seed plus the values so far."""

    def __init__(self, seed: float = 0.0):
        self.seed = float(seed)

    def start(self, key: tuple) -> dict:
        return {"key": key[0], "sum": self.seed, "step": 0}

    def step(self, s: dict, row: dict) -> tuple[dict, list[tuple]]:
        out = [(s["key"], 0, None, self.seed)] if s["step"] == 0 else []
        s["sum"] += _number(row["value"])
        s["step"] += 1
        out.append((s["key"], s["step"], int(row["seq"]), s["sum"]))
        return s, out

    def steps(self, s: dict, columns: dict) -> tuple[dict, list[tuple]]:
        """``step`` for many readings at once."""
        out = [(s["key"], 0, None, self.seed)] if s["step"] == 0 else []
        sums = list(accumulate(map(_number, columns["value"]), initial=s["sum"]))
        out += zip(repeat(s["key"]), count(s["step"] + 1), columns["seq"], sums[1:])
        s.update(sum=sums[-1], step=s["step"] + len(sums) - 1)
        return s, out

    def finish(self, s: dict) -> list[tuple]:
        return []


def keep_ranks(policy: str, c: int, n: int) -> list[int]:
    """1-based ranks a queue of capacity ``c`` keeps from ``n`` arrivals in one window."""
    if policy == "drop_new":
        return list(range(1, min(n, c) + 1))
    if policy == "drop_head":
        return list(range(max(1, n - c + 1), n + 1))
    if policy == "drop_tail":
        return sorted({*range(1, min(n, c)), n})
    if policy == "drop_buffer":
        return list(range(((n - 1) // c) * c + 1, n + 1))
    raise ValueError(f"unknown policy {policy!r}")


class WindowQuota:
    """Holds one sensor-minute's readings and, when the next minute starts, keeps those the policy keeps."""

    def __init__(self, policy: str, c: int):
        if c < 1:
            raise ValueError("capacity must be at least 1")
        keep_ranks(policy, c, 1)
        self.policy, self.c = policy, c

    def start(self, key: tuple) -> dict:
        return {"key": key[0], "window": None, "rows": []}

    def _close(self, s: dict) -> list[tuple]:
        rows = s["rows"]
        kept = keep_ranks(self.policy, self.c, len(rows))
        return [(s["key"], s["window"], int(rows[r - 1]["seq"]), r, rows[r - 1]["value"]) for r in kept]

    def step(self, s: dict, row: dict) -> tuple[dict, list[tuple]]:
        window = row["ts"].replace(second=0, microsecond=0)
        out = []
        if s["window"] is not None and window != s["window"]:
            out = self._close(s)
            s["rows"] = []
        s["window"] = window
        s["rows"].append(row)
        return s, out

    def finish(self, s: dict) -> list[tuple]:
        out = self._close(s) if s["rows"] else []
        s.update(window=None, rows=[])
        return out


def stream_running_sum(readings: DataFrame, seed: float = 0.0, lateness: str = "10 minutes", window: str = "1 minute") -> DataFrame:
    """Running sums per sensor in (ts, seq) order over a reading stream, released a ``window`` at a time."""
    return process_by_key_stream(
        readings.select("sensor_key", "seq", "ts", "value"), RunningSum(seed), RUNNING_SUM_SCHEMA,
        by=["sensor_key"], order_by=["ts", "seq"], event_time="ts", lateness=lateness, window=window,
    )


def stream_quota(readings: DataFrame, policy: str, c: int, lateness: str = "10 minutes") -> DataFrame:
    """Per sensor-minute quota of ``c`` readings under ``policy`` over a reading stream.

    Values cross to Python as text, since the pandas round trip would turn
    NaN into null; they are cast back afterwards.
    """
    rows = readings.select("sensor_key", "seq", "ts", F.col("value").cast("string").alias("value"))
    kept = process_by_key_stream(
        rows, WindowQuota(policy, c), QUOTA_SCHEMA,
        by=["sensor_key"], order_by=["ts", "seq"], event_time="ts", lateness=lateness,
    )
    return kept.withColumn("value", F.col("value").cast("double"))


TAKE_WHILE_SCHEMA = T.StructType(
    [
        T.StructField("sensor_key", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


class TakeWhileOk:
    """Readings before a sensor's first reading whose status is not 'ok'; nothing after it."""

    def start(self, key: tuple) -> dict:
        return {"key": key[0], "pos": 0, "stopped": False}

    def step(self, s: dict, row: dict) -> tuple[dict, list[tuple]]:
        if s["stopped"] or row["status"] != "ok":
            s["stopped"] = True
            return s, []
        out = [(s["key"], s["pos"], int(row["seq"]), row["value"])]
        s["pos"] += 1
        return s, out

    def finish(self, s: dict) -> list[tuple]:
        return []


def stream_take_while_ok(readings: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Each sensor's readings, with positions, until its first reading that is not 'ok'."""
    rows = readings.select("sensor_key", "seq", "ts", "status", F.col("value").cast("string").alias("value"))
    kept = process_by_key_stream(
        rows, TakeWhileOk(), TAKE_WHILE_SCHEMA,
        by=["sensor_key"], order_by=["ts", "seq"], event_time="ts", lateness=lateness,
    )
    return kept.withColumn("value", F.col("value").cast("double"))
