"""UTC-aligned time grids computed on epoch time, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds in each unit of a UTC-aligned window.
_UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def window_start(ts, unit: str = "minute") -> Column:
    """Start of the UTC-aligned window of ``unit`` (second, minute, hour, day) holding ``ts``.

    Computed on epoch microseconds, so it does not depend on the session's
    time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = F.lit(_UNIT_MICROS[unit])
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step).cast("long") * step)


def utc_date(ts) -> Column:
    """The UTC calendar date of ``ts``, whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_UNIT_MICROS["day"])).cast("int"))
