"""User logic with private per-key state: a step per row in order, and a final flush.

For folds that are not associative, such as state machines, parsers or
run-length encoders, keys are processed in parallel and each key front to
back.  The plan is one shuffle by key, a sort by ``(key, order)`` inside each
partition, and one Python pass (``mapInPandas``) that keeps only the state of
the key it is on, so memory does not grow with a key's length.  A key's rows
are read in one task; a logic whose state can be combined across pieces
should be written as built-in aggregates instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedLogic(Protocol):
    """What a keyed processor supplies.  Output rows are tuples in the output schema's order.

    In a stream, a key may go on after a pause that ended with ``finish``, from
    the same state; ``finish`` therefore takes out of the state what it emits.
    """

    def start(self, key: tuple) -> Any: ...

    def step(self, state: Any, row: dict) -> tuple[Any, list[tuple]]: ...

    def finish(self, state: Any) -> list[tuple]: ...


def process_by_key(
    df: DataFrame, logic: KeyedLogic, schema: T.StructType, *, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Run ``logic`` over each key's rows in ``order_by`` order; ``finish`` flushes each key at its end.

    Rows reach the logic through pandas, where a null number becomes NaN and
    an output NaN becomes null; pass numbers as text where the two differ.
    """
    by, order_by = list(by), list(order_by)
    ordered = df.repartition(*by).sortWithinPartitions(*by, *order_by)
    names = schema.names

    def run(batches):
        current, state = None, None
        for pdf in batches:
            out: list[tuple] = []
            keys = pdf[by].itertuples(index=False, name=None)
            for key, row in zip(keys, pdf.to_dict("records")):
                if key != current:
                    if current is not None:
                        out += logic.finish(state)
                    current, state = key, logic.start(key)
                state, emitted = logic.step(state, row)
                out += emitted
            if out:
                yield pd.DataFrame.from_records(out, columns=names)
        if current is not None:
            tail = logic.finish(state)
            if tail:
                yield pd.DataFrame.from_records(tail, columns=names)

    return ordered.mapInPandas(run, schema)


class _RunningProduct:
    """Exact running product of an integer column, the seed first; a null value leaves it unchanged."""

    def __init__(self, value: str, by: list[str], keep: list[str], seed: int):
        self.value, self.by, self.keep, self.seed = value, by, keep, seed

    def start(self, key: tuple) -> dict:
        return {"key": key, "product": self.seed, "step": 0}

    def step(self, state: dict, row: dict) -> tuple[dict, list[tuple]]:
        out = []
        if state["step"] == 0:
            out.append((*state["key"], 0, *[None] * len(self.keep), str(self.seed)))
        v = row["_digits"]
        if v is not None:
            state["product"] *= int(v)
        state["step"] += 1
        out.append((*state["key"], state["step"], *[row[c] for c in self.keep], str(state["product"])))
        return state, out

    def finish(self, state: dict) -> list[tuple]:
        return []


def running_product(
    df: DataFrame,
    value: str,
    *,
    by: Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str] = (),
    seed: int = 1,
    name: str = "product",
) -> DataFrame:
    """Exact running product per key as a decimal string, emitting the seed first (step 0).

    Products of integers outgrow every fixed-width type, so they are carried
    as Python integers; ``F.product`` is a double and would round.  Values
    reach Python as decimal text, which no pandas conversion can round.
    """
    by, keep = list(by), list(keep)
    df = df.withColumn("_digits", F.col(value).cast("string"))
    fields = [df.schema[c] for c in by] + [T.StructField("step", T.LongType())]
    fields += [df.schema[c] for c in keep] + [T.StructField(name, T.StringType())]
    logic = _RunningProduct(value, by, keep, seed)
    return process_by_key(df, logic, T.StructType(fields), by=by, order_by=order_by)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: T.StructType) -> DataFrame:
    """A one-to-many step: ``fn`` turns each row (a dict) into zero or more output tuples.

    Runs in ``mapInPandas``, one Arrow batch at a time, with no shuffle; use
    built-in expressions such as ``explode`` when they can say the same.
    """
    names = schema.names

    def run(batches):
        for pdf in batches:
            out = [t for row in pdf.to_dict("records") for t in fn(row)]
            if out:
                yield pd.DataFrame.from_records(out, columns=names)

    return df.mapInPandas(run, schema)
