"""Order-sensitive operators: positions, running folds, take-while, chunks.

A DataFrame has no order, so every operator here takes ``order_by`` (unique
within a key) and optional key columns ``by``.

Running values are computed with a two-pass plan, never with one window over a
whole key: a key may hold a third of all rows, and ``Window.partitionBy(key)``
would send all of them to one task.  Instead rows are cut into buckets by a
column that is monotone in ``order_by`` (a time truncation, for instance):

1. each ``(key, bucket)`` is totalled by a partial-then-final hash aggregate;
2. the small bucket table gets exclusive prefix totals per key;
3. rows get a window inside their own ``(key, bucket)`` only, and add the
   prefix of the buckets before theirs.

Only one bucket of one key has to fit in a task.  The join of step 3 is on
``(key, bucket)``, which is also the partitioning of the row window, so the big
side is shuffled once; adaptive execution turns the small side into a
broadcast when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_BUCKET = "_bucket"


def _cols(names) -> list[str]:
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


def _order_cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]


_KINDS = {"sum": F.sum, "max": F.max, "min": F.min}


def _placed(df: DataFrame, by: list[str], bucket: Column) -> DataFrame:
    """The rows that have a place in the order, with their bucket.

    Leaving out rows with a null key or bucket up front gives both uses of the
    rows the same filter, so their scans and shuffles are one and the same
    exchange.
    """
    placed = F.col(_BUCKET).isNotNull()
    for c in by:
        placed = placed & F.col(c).isNotNull()
    return df.withColumn(_BUCKET, bucket).where(placed)


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind == "sum":
        return F.coalesce(before, F.lit(0)) + inside
    if kind == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def running(
    df: DataFrame,
    aggs: dict[str, tuple[str, Column]],
    *,
    by: Sequence[str] = (),
    order_by: Sequence,
    bucket: Column,
    finals: dict[str, str] | None = None,
) -> DataFrame:
    """Add inclusive running aggregates, in ``order_by`` order within ``by``.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind ``sum``,
    ``max`` or ``min``.  ``bucket`` must not decrease along ``order_by`` within a
    key; its granularity bounds the rows one task holds.  A ``sum`` of no
    non-null values is 0; ``max`` and ``min`` of none are null.  Rows whose
    key or bucket is null are left out.

    ``finals`` maps an output name to one of ``aggs``, whose value at the key's
    last row is added to each row.  It comes from the bucket totals, so the rows
    aren't read or shuffled again for it.
    """
    finals = finals or {}
    by = _cols(by)
    order = _order_cols(order_by)
    rows = _placed(df, by, bucket)
    for name, (_, expr) in aggs.items():
        rows = rows.withColumn(f"_in_{name}", expr)

    totals = rows.groupBy(*by, _BUCKET).agg(
        *[_KINDS[kind](f"_in_{name}").alias(f"_tot_{name}") for name, (kind, _) in aggs.items()]
    )
    buckets = Window.partitionBy(*by).orderBy(_BUCKET)
    before_w = buckets.rowsBetween(Window.unboundedPreceding, -1)
    whole_w = buckets.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prefix = totals.select(
        *by,
        _BUCKET,
        *[
            _KINDS[kind](f"_tot_{name}").over(before_w).alias(f"_pre_{name}")
            for name, (kind, _) in aggs.items()
        ],
        *[_KINDS[aggs[name][0]](f"_tot_{name}").over(whole_w).alias(f"_all_{final}") for final, name in finals.items()],
    )

    inside_w = (
        Window.partitionBy(*by, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    local = rows.select(
        "*",
        *[
            _KINDS[kind](f"_in_{name}").over(inside_w).alias(f"_loc_{name}")
            for name, (kind, _) in aggs.items()
        ],
    )
    joined = local.join(prefix, [*by, _BUCKET], "inner")
    out = joined.select(
        *df.columns,
        *[
            _combine(kind, F.col(f"_pre_{name}"), F.col(f"_loc_{name}")).alias(name)
            for name, (kind, _) in aggs.items()
        ],
        *[F.col(f"_all_{final}").alias(final) for final in finals],
    )
    return out


def with_previous(
    df: DataFrame, value: Column, *, by: Sequence[str] = (), order_by: Sequence, bucket: Column, name: str = "previous"
) -> DataFrame:
    """Add ``name``, a struct whose field ``value`` is ``value`` in the row before; null in a key's first row.

    The row before is either in the same bucket or the last one of the bucket
    before, so the plan is that of :func:`running`.
    """
    by = _cols(by)
    order = _order_cols(order_by)
    rows = _placed(df, by, bucket).withColumn("_here", F.struct(value.alias("value")))
    last = rows.groupBy(*by, _BUCKET).agg(F.max_by("_here", F.struct(*order)).alias("_last"))
    before = last.select(*by, _BUCKET, F.lag("_last").over(Window.partitionBy(*by).orderBy(_BUCKET)).alias("_before"))
    local = rows.withColumn("_inside", F.lag("_here").over(Window.partitionBy(*by, _BUCKET).orderBy(*order)))
    joined = local.join(before, [*by, _BUCKET])
    return joined.select(*df.columns, F.coalesce("_inside", "_before").alias(name))


def as_of(
    df: DataFrame, versions: DataFrame, *, by: Sequence[str], time: str, since: str, bucket: Callable[[str], Column], name: str
) -> DataFrame:
    """Add ``name``, the latest of ``versions`` that is no newer than the row; null where there is none.

    ``versions`` has the columns ``by``, its time ``since``, unique within a
    key, and what else the struct ``name`` shall hold.  Rows and versions are
    put into one order.  A row's version is in its own bucket of time or is the
    last one of the buckets before, so a key with many rows is spread over as
    many tasks as it has buckets.  ``bucket`` turns a time column into its bucket.
    """
    by = _cols(by)
    rest = [c for c in versions.columns if c not in by]
    rows = df.select(*by, F.col(time).alias("_at"), F.lit(1).alias("_row"), F.struct(*df.columns).alias("_kept"))
    changes = versions.select(*by, F.col(since).alias("_at"), F.lit(0).alias("_row"), F.struct(*rest).alias("_version"))
    both = rows.unionByName(changes, allowMissingColumns=True).withColumn(_BUCKET, bucket("_at"))

    last = both.groupBy(*by, _BUCKET).agg(F.max_by("_version", F.when(F.col("_row") == 0, F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(*by, _BUCKET, F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    inside = Window.partitionBy(*by, _BUCKET).orderBy("_at", "_row").rowsBetween(Window.unboundedPreceding, 0)
    local = both.withColumn("_inside", F.last("_version", ignorenulls=True).over(inside)).where("_row = 1")
    return local.join(before, [*by, _BUCKET]).select("_kept.*", F.coalesce("_inside", "_before").alias(name))


def sum_since_reset(
    df: DataFrame,
    value: Column,
    reset: Column,
    *,
    by: Sequence[str] = (),
    order_by: Sequence,
    bucket: Column,
    name: str = "sum",
    position: str = "pos",
) -> DataFrame:
    """Add the running sum of ``value`` since the latest row where ``reset`` holds, and the row's 0-based position.

    A row that resets has the sum 0.  Only values since the reset are added up,
    so large earlier ones cost no digits.  Each bucket hands on its number of
    rows, whether it resets, and its sum at its end; those combine over the
    buckets before a row's own.
    """
    by = _cols(by)
    order = _order_cols(order_by)
    resets = F.coalesce(reset, F.lit(False))
    rows = _placed(df, by, bucket).withColumns(
        {"_reset": resets.cast("long"), "_value": F.when(resets, 0.0).otherwise(F.coalesce(value, F.lit(0.0)))}
    )
    inside = Window.partitionBy(*by, _BUCKET).orderBy(*order)
    local = rows.withColumns(
        {"_at": F.row_number().over(inside), "_part": F.sum("_reset").over(inside.rowsBetween(Window.unboundedPreceding, 0))}
    )
    since = Window.partitionBy(*by, _BUCKET, "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    local = local.withColumn("_sum", F.sum("_value").over(since))

    ends = local.groupBy(*by, _BUCKET).agg(
        F.max("_at").alias("_rows"), F.max("_part").alias("_resets"), F.max_by("_sum", "_at").alias("_end")
    )
    buckets = Window.partitionBy(*by).orderBy(_BUCKET)
    so_far = buckets.rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.withColumns(
        {"_span": F.sum((F.col("_resets") > 0).cast("long")).over(so_far), "_upto": F.sum("_rows").over(so_far)}
    )
    in_span = Window.partitionBy(*by, "_span").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.withColumn("_held", F.sum("_end").over(in_span))
    prefix = ends.select(
        *by, _BUCKET, F.coalesce(F.lag("_held").over(buckets), F.lit(0.0)).alias("_carried"),
        (F.col("_upto") - F.col("_rows")).alias("_earlier"),
    )
    total = F.when(F.col("_part") == 0, F.col("_carried") + F.col("_sum")).otherwise(F.col("_sum"))
    return local.join(prefix, [*by, _BUCKET]).select(
        *df.columns, total.alias(name), (F.col("_earlier") + F.col("_at") - 1).alias(position)
    )


def with_index(
    df: DataFrame, *, by: Sequence[str] = (), order_by: Sequence, bucket: Column, name: str = "idx", size: str | None = None
) -> DataFrame:
    """Pair each row with its 0-based position within its key and, with ``size``, the key's number of rows."""
    finals = {size: name} if size else None
    out = running(df, {name: ("sum", F.lit(1).cast("long"))}, by=by, order_by=order_by, bucket=bucket, finals=finals)
    return out.withColumn(name, F.col(name) - 1)


def take_while(
    df: DataFrame,
    predicate: Column,
    *,
    by: Sequence[str] = (),
    order_by: Sequence,
    bucket: Column,
    position: str | None = None,
) -> DataFrame:
    """Rows before the first one failing ``predicate`` (a null predicate fails).

    With ``position``, also the row's 0-based position.
    """
    bad = F.when(F.coalesce(predicate, F.lit(False)), 0).otherwise(1).cast("long")
    aggs = {"_failed": ("sum", bad)}
    if position:
        aggs[position] = ("sum", F.lit(1).cast("long"))
    out = running(df, aggs, by=by, order_by=order_by, bucket=bucket).where(F.col("_failed") == 0)
    if position:
        out = out.withColumn(position, F.col(position) - 1)
    return out.drop("_failed")


def drop_first(
    df: DataFrame, n: int, *, by: Sequence[str] = (), order_by: Sequence, bucket: Column, name: str = "pos"
) -> DataFrame:
    """All but the first ``n`` rows of each key, with their positions."""
    return with_index(df, by=by, order_by=order_by, bucket=bucket, name=name).where(F.col(name) >= n)


def take_first(df: DataFrame, n: int, *, by: Sequence[str], order_by: Sequence, name: str = "pos") -> DataFrame:
    """The first ``n`` rows of each key, with their positions.

    A rank with a small bound: Spark keeps at most ``n`` rows a key in each
    task before the shuffle, so a hot key sends no more than others.
    """
    rank = F.row_number().over(Window.partitionBy(*_cols(by)).orderBy(*_order_cols(order_by)))
    return df.withColumn(name, rank).where(F.col(name) <= n).withColumn(name, F.col(name) - 1)


def first_row(df: DataFrame, *, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order_by``; an empty key gives no row.

    ``min`` over a struct led by the order columns is an ordinary aggregate with
    a partial step, so a hot key is reduced before the shuffle.
    """
    by = _cols(by)
    order = _cols(order_by)
    rest = [c for c in df.columns if c not in by]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in rest])
    first = df.groupBy(*by).agg(F.min(packed).alias("_first"))
    return first.select(*by, *[F.col(f"_first._v_{c}").alias(c) for c in rest])


def chunk_rows(
    df: DataFrame,
    n: int,
    values: dict[str, Column],
    *,
    by: Sequence[str] = (),
    order_by: Sequence,
    bucket: Column,
) -> DataFrame:
    """Consecutive groups of ``n`` rows per key; the last may be short.

    Returns ``by``, ``chunk_no``, ``size`` and one ordered array per entry of
    ``values``.  Nulls are kept: the arrays are built from structs, which
    ``collect_list`` never drops.  A group never exceeds ``n`` rows.
    """
    if n < 1:
        raise ValueError("chunk size must be at least 1")
    by = _cols(by)
    indexed = with_index(df, by=by, order_by=order_by, bucket=bucket, name="_idx")
    packed = F.struct(F.col("_idx"), *[expr.alias(name) for name, expr in values.items()])
    grouped = indexed.groupBy(*by, (F.col("_idx") / n).cast("long").alias("chunk_no")).agg(
        F.array_sort(F.collect_list(packed)).alias("_items")
    )
    return grouped.select(
        *by,
        "chunk_no",
        F.size("_items").alias("size"),
        *[F.transform("_items", _field(name)).alias(name) for name in values],
    )


def _field(name: str):
    """A one-argument lambda taking field ``name`` of a struct."""
    return lambda x: x[name]


def collect_bounded(
    df: DataFrame,
    group: Sequence,
    item: Column,
    sort_key: Column,
    limit: int,
    name: str,
    label: Column,
) -> DataFrame:
    """Gather each group's items into an array ordered by ``sort_key``.

    A group of more than ``limit`` rows fails the run, naming it by ``label``;
    a list is never cut short.  The sizes are checked in a first pass, so no
    oversized group is ever gathered into one task.
    """
    group_cols = _order_cols(group)
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), F.first(label).alias("_label"))
    over = sizes.where(F.col("_n") > limit).select("_label", "_n").limit(1).collect()
    if over:
        raise ValueError(f"group {over[0]['_label']} holds {over[0]['_n']} rows, over the limit of {limit}")
    packed = F.struct(sort_key.alias("_k"), item.alias("_item"))
    return df.groupBy(*group_cols).agg(
        F.transform(F.array_sort(F.collect_list(packed)), lambda x: x["_item"]).alias(name)
    )
