"""Fan-in and fan-out: merges, ordered concatenation, preferred merges, branches and sinks.

Merges never deduplicate.  Orders that span several inputs are positions
computed with the two-pass plan of :mod:`rivulet.operators.order`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators import order


def merge_all(inputs: Sequence[DataFrame]) -> DataFrame:
    """Union of the inputs by column name, every row kept."""
    if not inputs:
        raise ValueError("nothing to merge")
    return reduce(lambda a, b: a.unionByName(b), inputs)


def concat_ordered(
    inputs: Sequence[DataFrame], *, order_by: Sequence[str], bucket: Column, name: str = "pos"
) -> DataFrame:
    """All rows of the first input, then the next, each in ``order_by`` order.

    Adds ``input_no`` and the 0-based position ``name`` over the whole result.
    ``bucket`` must not decrease along ``order_by`` inside an input.
    """
    tagged = merge_all([df.withColumn("input_no", F.lit(i)) for i, df in enumerate(inputs)])
    return order.with_index(
        tagged,
        order_by=["input_no", *order_by],
        bucket=F.struct(F.col("input_no"), bucket.alias("b")),
        name=name,
    )


def merge_preferred(
    df: DataFrame, *, preferred: Column, window: Column, order_by: Sequence[str], name: str = "pos"
) -> DataFrame:
    """Positions when, within each window, preferred rows come before the others.

    Adds ``window_start`` and the 0-based position ``name``; the window is
    also the bucket of the ordered plan, so one window fits in one task.
    """
    ranked = df.withColumn("window_start", window).withColumn(
        "_preferred_rank", F.when(F.coalesce(preferred, F.lit(False)), 0).otherwise(1)
    )
    out = order.with_index(
        ranked, order_by=["window_start", "_preferred_rank", *order_by], bucket=F.col("window_start"), name=name
    )
    return out.drop("_preferred_rank")


def round_robin(df: DataFrame, position: str, n: int, name: str = "worker") -> DataFrame:
    """Assign row ``position`` to worker ``position mod n``: even, and fixed per row."""
    if n < 1:
        raise ValueError("need at least one worker")
    return df.withColumn(name, F.pmod(F.col(position), F.lit(n)).cast("int"))


def fan_out_tables(df: DataFrame, sinks: dict[str, Column], target: str) -> None:
    """Write every row to each sink whose condition holds, in one pass.

    Each row is exploded into one copy per matching sink and the copies are
    written as ``target/sink=<name>``: one read of the input and one write,
    with no cache to hold.
    """
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sinks.items()])
    copies = df.withColumn("sink", F.explode(F.filter(names, lambda s: s.isNotNull())))
    copies.write.mode("error").partitionBy("sink").parquet(target)


def branch_merge(df: DataFrame, keys: Sequence[str], branches: Sequence[Column], name: str = "result") -> DataFrame:
    """Apply each branch expression to every row and merge the results.

    Branches that only project need no union: one ``explode`` of an array of
    ``(branch, value)`` structs reads the input once.
    """
    arms = F.array(*[F.struct(F.lit(i).alias("branch"), b.alias("value")) for i, b in enumerate(branches)])
    out = df.select(*keys, F.inline(arms))
    return out.select(*keys, "branch", F.col("value").alias(name))


def duplicate(df: DataFrame, copies: int = 2, name: str = "copy") -> DataFrame:
    """Each row ``copies`` times side by side, numbered from 0."""
    return df.select("*", F.posexplode(F.array_repeat(F.lit(0), copies)).alias(name, "_unused")).drop("_unused")
