"""A run audit for streams: how each run ended (completed, stopped or failed, with the error).

:func:`run_and_record` starts a stream, waits for its end, and appends one row
to an audit table.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import StreamingQueryException

AUDIT_SCHEMA = (
    "name string, query_id string, run_id string, status string, error string, batches long, "
    "started_at timestamp, ended_at timestamp"
)


def run_and_record(
    spark: SparkSession,
    name: str,
    start: Callable[[], StreamingQuery],
    audit_table: str,
    *,
    stop_after_batches: int | None = None,
    timeout_seconds: float = 600.0,
) -> dict:
    """Run one stream to its end and append how it ended to ``audit_table``.

    ``completed``: the stream finished by itself (an ``availableNow`` run);
    ``stopped``: it was stopped, after ``stop_after_batches`` batches or at
    the timeout; ``failed``: it raised, and ``error`` holds the message.
    """
    started = dt.datetime.now(dt.timezone.utc)
    query = start()
    status, error = "completed", None
    deadline = time.monotonic() + timeout_seconds
    try:
        if stop_after_batches is None:
            if not query.awaitTermination(timeout_seconds):
                query.stop()
                status = "stopped"
        else:
            while query.isActive and time.monotonic() < deadline:
                progress = query.lastProgress
                if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
                    break
                time.sleep(0.2)
            if query.isActive:
                query.stop()
                status = "stopped"
            query.awaitTermination()
    except StreamingQueryException as exc:
        status, error = "failed", str(exc)
    if status != "failed" and query.exception() is not None:
        status, error = "failed", str(query.exception())
    batches = len(query.recentProgress)
    record = {
        "name": name,
        "query_id": str(query.id),
        "run_id": str(query.runId),
        "status": status,
        "error": error,
        "batches": batches,
        "started_at": started,
        "ended_at": dt.datetime.now(dt.timezone.utc),
    }
    spark.createDataFrame([record], AUDIT_SCHEMA).write.mode("append").parquet(audit_table)
    return record


def read_audit(spark: SparkSession, audit_table: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_table)
