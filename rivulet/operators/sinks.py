"""Sinks: written tables, delivery that can be rerun, and draining."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import new_folder


def materialize(df: DataFrame, spark: SparkSession, purpose: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    This cuts the lineage: later actions read the written files instead of
    recomputing, and a lost executor costs a re-read, not a recomputation.
    """
    target = path or new_folder(spark, purpose)
    df.write.mode("error").parquet(target)
    return spark.read.parquet(target)


def drain(df: DataFrame) -> None:
    """Evaluate every row and keep nothing (the ``noop`` sink evaluates all columns)."""
    df.write.format("noop").mode("overwrite").save()


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def deliver_once(
    df: DataFrame, spark: SparkSession, key: Sequence[str], ledger: str, send: Callable[[pd.DataFrame], None] | None = None
) -> DataFrame:
    """Deliver each row of ``df`` once over all runs that share ``ledger``; returns the rows of ``df``.

    ``ledger`` is a table of the rows delivered so far; those whose ``key`` is
    in it are skipped.  The others go through ``send``, which gets pandas
    frames on the executors, and into the ledger in the same pass.  Without
    ``send`` the ledger is an outbox for another system to read.

    A task that is lost after sending, or a run that ends before the ledger is
    written, sends its rows again with the same ``key``: a receiver that takes
    the key as its idempotency key handles each row once.
    """
    key = list(key)
    due = materialize(df, spark, "deliveries-due")
    pending = due.join(read_if_written(spark, ledger, due.schema).select(*key), key, "left_anti").select(due.columns)

    def push(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                send(frame)
            yield frame

    sent = pending if send is None else pending.mapInPandas(push, due.schema)
    sent.write.mode("append").parquet(ledger)
    return due


def key_hash_shard(cols: Sequence[str], n: int) -> F.Column:
    """A shard number in ``0..n-1`` that depends only on the key columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n)).cast("int")
