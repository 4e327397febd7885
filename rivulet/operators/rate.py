"""Rate adaptation over event time: window summaries, quotas, sampling and gap filling.

The operators are defined over event-time windows rather than over how fast a
consumer pulls, so reruns agree.  Quotas give what a queue of capacity ``c``
holds when it is emptied only as the window closes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.timegrid import utc_date, window_start
from rivulet.operators import order
from rivulet.operators.sinks import materialize

QUOTA_POLICIES = ("drop_new", "drop_head", "drop_tail", "drop_buffer")


def rank_in_window(
    df: DataFrame, by: Sequence[str], window_col: str, order_by: Sequence[str], bucket: Column | None = None
) -> DataFrame:
    """Add ``r`` (1-based rank by ``order_by``) and ``n`` (row count) per key and window.

    With ``bucket`` (monotone along ``order_by``, finer than the window) the
    rank and ``n`` come from the two-pass ordered plan, so a key-window holding
    a large share of all rows is spread over its buckets.  Without it, one
    window per key-window.
    """
    part = [*by, window_col]
    if bucket is None:
        w = Window.partitionBy(*part).orderBy(*order_by)
        return df.withColumn("r", F.row_number().over(w)).withColumn(
            "n", F.count(F.lit(1)).over(Window.partitionBy(*part))
        )
    ranked = order.with_index(df, by=part, order_by=order_by, bucket=bucket, name="r", size="n")
    return ranked.withColumn("r", F.col("r") + 1)


def quota_keep(policy: str, c: int) -> Column:
    """Which ranked rows a full queue of capacity ``c`` keeps under ``policy``.

    ``drop_new`` refuses arrivals once full; ``drop_head`` drops the oldest;
    ``drop_tail`` lets an arrival replace the youngest held row; ``drop_buffer``
    empties the queue when an arrival finds it full.
    """
    if c < 1:
        raise ValueError("capacity must be at least 1")
    r, n = F.col("r"), F.col("n")
    if policy == "drop_new":
        return r <= c
    if policy == "drop_head":
        return r > n - c
    if policy == "drop_tail":
        return (r < c) | (r == n)
    if policy == "drop_buffer":
        return r > F.floor((n - 1) / c) * c
    raise ValueError(f"unknown policy {policy!r}; use one of {QUOTA_POLICIES}")


def apply_quota(
    df: DataFrame,
    policy: str,
    c: int,
    *,
    by: Sequence[str],
    window_col: str,
    order_by: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Rows kept when each key and window is capped at ``c`` rows under ``policy``."""
    if policy == "drop_new":
        first = order.take_first(df, c, by=[*by, window_col], order_by=order_by, name="r")
        return first.withColumn("r", F.col("r") + 1)
    ranked = rank_in_window(df, by, window_col, order_by, bucket)
    return ranked.where(quota_keep(policy, c)).drop("n")


def quota_violations(
    df: DataFrame, c: int, *, by: Sequence[str], window_col: str, strict: bool = False
) -> DataFrame:
    """Windows holding more than ``c`` rows, with the count and the excess.

    In strict mode a violation fails the run: the check sits in a filter, so it
    is evaluated for every window however the result is used.
    """
    counts = df.groupBy(*by, window_col).agg(F.count(F.lit(1)).alias("readings"))
    over = counts.where(F.col("readings") > c).withColumn("excess", F.col("readings") - c)
    if strict:
        label = F.concat_ws(" ", *[F.col(k).cast("string") for k in by], F.col(window_col).cast("string"))
        message = F.concat(F.lit("quota exceeded: "), label, F.lit(" holds "), F.col("readings").cast("string"))
        over = over.where(F.raise_error(message).isNull())
    return over


def hashed_fraction(cols: Sequence[str], seed: int) -> Column:
    """A repeatable number in [0, 1) that depends only on ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def forward_fill(
    latest: DataFrame, by: Sequence[str], tick_col: str, step_minutes: int = 1
) -> DataFrame:
    """Expand per-tick latest values to every tick up to the key's last one.

    ``latest`` holds at most one row per key and tick: the tick and its value
    columns.  Each row is repeated for every tick until the key's next row;
    ``drift`` counts the ticks since the row's own tick.  The window runs over
    this per-tick table, whose size per key is bounded by the key's time span,
    not by its number of raw rows.
    """
    w = Window.partitionBy(*by).orderBy(tick_col)
    step = F.expr(f"INTERVAL {int(step_minutes)} MINUTES")
    nxt = F.lead(tick_col).over(w)
    last_tick = F.coalesce(nxt - step, F.col(tick_col))
    spans = latest.withColumn("_ticks", F.sequence(F.col(tick_col), last_tick, step))
    values = [c for c in latest.columns if c not in (*by, tick_col)]
    out = spans.select(*by, *values, F.posexplode("_ticks").alias("drift", "_tick"))
    return out.select(*by, F.col("_tick").alias(tick_col), *values, F.col("drift").cast("long"))


def pace(
    df: DataFrame, *, by: Sequence[str], order_by: Sequence[str], ts_col: str, period_us: int, bucket: Column
) -> DataFrame:
    """Release times at most one per ``period_us`` per key, never before a row's own time.

    With rows in ``order_by`` order, release_k is the later of ts_k and
    release_(k-1) + period, which unrolls to ``k * period + max over j <= k of
    (ts_j - j * period)``: a position, then a running maximum, both with the
    two-pass ordered plan.  Adds ``pos`` and ``release_us``.  The positions
    are written once, as the running maximum reads them twice.
    """
    indexed = order.with_index(df, by=by, order_by=order_by, bucket=bucket, name="pos")
    indexed = materialize(indexed, df.sparkSession, "paced-positions")
    slack = F.unix_micros(ts_col) - F.col("pos") * F.lit(int(period_us))
    paced = order.running(indexed, {"_base": ("max", slack)}, by=by, order_by=order_by, bucket=bucket)
    return paced.withColumn("release_us", F.col("_base") + F.col("pos") * F.lit(int(period_us))).drop("_base")
