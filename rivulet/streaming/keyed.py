"""Keyed user logic over a stream: rows released in order once the watermark passes them.

The logic is the one :func:`rivulet.operators.custom.process_by_key` runs on
tables (``start``, ``step``, ``finish``).  Rows of a key may arrive out of
order and across batches.  A windowed aggregation holds them, so the rows that
wait are spread over all tasks, and a batch touches only the windows it has rows for.
Once the watermark has passed a window, its rows go on as one row with an
array for each column, and are stepped through in order.  Rows that arrive behind the
watermark are dropped, as they can no longer be placed, and so are repeats
(``order_by`` is unique within a key).  A key idle for ``idle_ms`` of event time
is flushed with ``finish``.  The logic's own state stays, so a key that goes on
after a pause goes on from where it was; one small state per key is kept.

A logic may also have ``steps(state, columns)``, which does what ``step`` does for
many rows in a row, given as a sequence for each column, with times in microseconds.
One key's rows are stepped through by one task, so this is what a key with most of the rows takes.
"""

from __future__ import annotations

import datetime as dt
import pickle
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rivulet.operators.custom import KeyedLogic
from rivulet.session import use_disk_state

_PROGRESS = "logic binary, released binary, flush_ms long"
_EPOCH, _MICROSECOND = dt.datetime(1970, 1, 1), dt.timedelta(microseconds=1)


class _InOrder(StatefulProcessor):
    """Runs the logic on the rows of a key, which come window by window once the watermark has passed them."""

    def __init__(self, logic: KeyedLogic, by: list[str], rows: T.StructType, output: T.StructType, order_by: list[str], event_time: str, idle_ms: int):
        self.logic, self.by, self.names, self.output, self.idle_ms = logic, by, rows.names, output, idle_ms
        self.times = [i for i, field in enumerate(rows) if isinstance(field.dataType, T.TimestampType)]
        self.place = itemgetter(*map(rows.names.index, order_by))
        self.event = rows.names.index(event_time)
        self.by_time = order_by[0] == event_time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.progress = handle.getValueState("progress", _PROGRESS)

    def _in_order(self, windows: Iterator[Row]) -> Iterator[list[tuple]]:
        """The rows of each window, sorted.  Windows that wait for earlier ones are kept as bytes, which take a fraction of the memory."""
        waiting = sorted((window["_closed"], pickle.dumps([window[name] for name in self.names])) for window in windows)
        parts = (list(zip(*pickle.loads(columns))) for _, columns in waiting)
        for part in parts if self.by_time else [[row for part in parts for row in part]]:
            yield sorted(part, key=self.place)

    def _row(self, key: dict, values: tuple) -> dict:
        row = key | dict(zip(self.names, values))
        for i in self.times:
            if values[i] is not None:
                row[self.names[i]] = _EPOCH + values[i] * _MICROSECOND
        return row

    def _packed(self, emitted: list[tuple]) -> list[Row]:
        """The emitted rows as one, with an array for each column."""
        return [Row(**dict(zip(self.output.names, zip(*emitted))))] if emitted else []

    def _step(self, state, key: dict, rows: list[tuple]) -> tuple[Any, list[tuple]]:
        if hasattr(self.logic, "steps"):
            return self.logic.steps(state, dict(zip(self.names, zip(*rows))))
        out = []
        for values in rows:
            state, emitted = self.logic.step(state, self._row(key, values))
            out += emitted
        return state, out

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if self.progress.exists():
            logic, released, flush = self.progress.get()
            state, last = pickle.loads(logic), released and pickle.loads(released)
        else:
            state, last, flush = self.logic.start(tuple(key)), None, None
        named, out, newest = dict(zip(self.by, key)), [], None
        for part in self._in_order(rows):
            new = []
            for values in part:
                place = self.place(values)
                if last is None or place > last:
                    new.append(values)
                    last = place
            if new:
                state, emitted = self._step(state, named, new)
                out += self._packed(emitted)
                newest = new[-1][self.event]
        if newest is not None:
            if flush is not None:
                self.handle.deleteTimer(flush)
            flush = newest // 1000 + self.idle_ms
            if flush <= timerValues.getCurrentWatermarkInMs():
                out += self._packed(self.logic.finish(state))
                flush = None
            else:
                self.handle.registerTimer(flush)
            self.progress.update((pickle.dumps(state), pickle.dumps(last), flush))
        return iter(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        logic, released, _ = self.progress.get()
        state = pickle.loads(logic)
        out = self._packed(self.logic.finish(state))
        self.progress.update((pickle.dumps(state), released, None))
        return iter(out)


def process_by_key_stream(
    stream: DataFrame,
    logic: KeyedLogic,
    schema: T.StructType,
    *,
    by: Sequence[str],
    order_by: Sequence[str],
    event_time: str,
    lateness: str = "10 minutes",
    idle_ms: int = 3_600_000,
    window: str = "1 minute",
) -> DataFrame:
    """Run ``logic`` per key over a streaming DataFrame, in ``order_by`` order, appending its output.

    Rows without an event time are left out.  Those of one ``window`` of event
    time are released together, so the first of them wait that much longer than
    ``lateness``; longer windows cost less time where a key has few rows in each.
    State is kept on disk, so the session's state store is set to RocksDB.
    """
    use_disk_state(stream.sparkSession)
    placed = stream.where(F.col(event_time).isNotNull()).withWatermark(event_time, lateness)
    keys = [f"_key{i}" for i in range(len(by))]
    rows = T.StructType([f for f in stream.schema if f.name not in by or f.name in (event_time, *order_by)])
    # Times go to Python as numbers, which are far faster to read there.
    values = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in rows]
    spans = placed.groupBy(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.window(event_time, window).alias("_window"))
    held = spans.agg(F.collect_list(F.struct(*values)).alias("_rows"))
    closed = held.select(*keys, F.window_time("_window").alias("_closed"), *[F.col("_rows")[name].alias(name) for name in rows.names])
    packed = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in schema])
    processor = _InOrder(logic, list(by), rows, schema, list(order_by), event_time, idle_ms)
    out = closed.groupBy(*keys).transformWithState(processor, packed, "append", "eventTime")
    return out.select(F.inline(F.arrays_zip(*schema.names)))
