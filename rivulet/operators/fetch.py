"""Bulk HTTP fetches of a URL table: per-host pools, retries, one response or failure per request.

Rows are hash-partitioned by ``(host, sub_pool)``: each host's requests are
spread over ``sub_pools_per_host`` tasks, so one busy host does not sit in a
single task, and each task keeps a pool of ``pool_size`` connections per host.
At most ``sub_pools_per_host * pool_size`` requests reach one host at a time.
A failed attempt is retried up to ``retries`` times with exponential backoff
when the failure is transient (timeout, refused or reset connection, 5xx);
an unknown host or a malformed URL fails at once.  Only the status and the
body's length are kept, never the body.
"""

from __future__ import annotations

import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("length", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

_HOST = "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]+)"


class Transient(Exception):
    """A failure worth another attempt."""


def http_get(url: str, timeout: float) -> tuple[int, int]:
    """GET ``url``; (status, body length).  Raises :class:`Transient` for retryable failures."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, len(resp.read())
    except urllib.error.HTTPError as exc:
        if exc.code >= 500:
            raise Transient(f"HTTP {exc.code}") from exc
        return exc.code, len(exc.read() or b"")
    except urllib.error.URLError as exc:
        if isinstance(exc.reason, socket.gaierror):
            raise
        raise Transient(str(exc.reason)) from exc
    except (TimeoutError, ConnectionError) as exc:
        raise Transient(str(exc)) from exc


def _attempt(fetcher: Callable, url: str, timeout: float, retries: int, backoff: float):
    """(attempts, status, length, error) for one URL."""
    for attempt in range(1, retries + 2):
        try:
            status, length = fetcher(url, timeout)
            return attempt, status, length, None
        except Transient as exc:
            if attempt > retries:
                return attempt, None, None, f"gave up: {exc}"
            time.sleep(backoff * (2 ** (attempt - 1)))
        except Exception as exc:
            return attempt, None, None, f"{type(exc).__name__}: {exc}"
    return retries + 1, None, None, "gave up"


def fetch_urls(
    df: DataFrame,
    *,
    id_col: str = "request_id",
    url_col: str = "url",
    fetcher: Callable[[str, float], tuple[int, int]] = http_get,
    pool_size: int = 4,
    retries: int = 5,
    backoff_seconds: float = 0.1,
    timeout_seconds: float = 10.0,
    sub_pools_per_host: int = 8,
) -> DataFrame:
    """One row per input row: attempts made, final status and body length, or the error."""
    rows = df.select(
        F.col(id_col).cast("long").alias("request_id"),
        F.col(url_col).alias("url"),
        F.lower(F.regexp_extract(url_col, _HOST, 1)).alias("host"),
    )
    spread = rows.withColumn("_pool", F.pmod(F.xxhash64("request_id"), F.lit(sub_pools_per_host)))
    spread = spread.repartition("host", "_pool").drop("_pool")

    def run(batches):
        pools: dict[str, ThreadPoolExecutor] = {}
        try:
            for pdf in batches:
                futures = []
                for rid, url, host in zip(pdf["request_id"], pdf["url"], pdf["host"]):
                    if not host:
                        futures.append((rid, url, host, None))
                        continue
                    pool = pools.get(host)
                    if pool is None:
                        pool = pools[host] = ThreadPoolExecutor(max_workers=pool_size)
                    futures.append(
                        (rid, url, host, pool.submit(_attempt, fetcher, url, timeout_seconds, retries, backoff_seconds))
                    )
                out = []
                for rid, url, host, fut in futures:
                    if fut is None:
                        out.append((rid, url, host, 0, None, None, "no host in URL"))
                    else:
                        out.append((rid, url, host, *fut.result()))
                yield pd.DataFrame.from_records(out, columns=FETCH_SCHEMA.names)
        finally:
            for pool in pools.values():
                pool.shutdown()

    return spread.mapInPandas(run, FETCH_SCHEMA)
