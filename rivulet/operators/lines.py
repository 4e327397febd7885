"""Delimited lines from binary payloads, cut on raw bytes with built-in expressions.

A payload is decoded as ISO-8859-1, which maps each byte to one character and
never fails, so splitting on the delimiter cuts exactly at the delimiter's
bytes and ``length`` of a piece is its size in bytes.  Each line is then
re-encoded and read as UTF-8, with invalid bytes replaced by U+FFFD.  Everything
stays inside one row, so a part is never spread over tasks and never gathered
either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LATIN1 = "ISO-8859-1"


def utf8_text(raw_latin1: Column) -> Column:
    """A byte string held as ISO-8859-1 text, read as UTF-8 with bad bytes as U+FFFD."""
    return F.make_valid_utf8(F.encode(raw_latin1, _LATIN1).cast("string"))


def binary_text(content: Column) -> Column:
    """Binary content read as UTF-8 with bad bytes as U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def _split_pattern(sep: str) -> str:
    """A regex matching ``sep`` literally; a plain character stays plain, which Java splits fastest."""
    if len(sep) == 1 and sep not in ".$|()[]{}^?*+\\":
        return sep
    return "\\Q" + sep + "\\E"


def cut_lines(
    df: DataFrame,
    content: str,
    keys: list[str],
    *,
    delimiter: str = "\n",
    max_bytes: int = 256,
    allow_truncation: bool = True,
) -> DataFrame:
    """One row per line or error of each payload: ``keys``, ``line_no``, ``line``, ``error``.

    Bytes are cut at each delimiter, which is not part of the line.  A line
    longer than ``max_bytes`` gives an error row ``too_long`` and ends the
    payload.  A non-empty tail with no delimiter after it is a line when
    ``allow_truncation`` holds, else an error row ``truncated``.  ``line`` is
    null on error rows.  Each array is built in its own projection, so every
    step is linear in the payload.
    """
    sep = delimiter.encode("utf-8").decode(_LATIN1)
    pieces = df.select(*keys, F.split(F.decode(F.col(content), _LATIN1), _split_pattern(sep), -1).alias("_p"))
    last = F.size("_p") - 1

    def judge(piece, i):
        is_tail = i == last
        error = F.when(F.length(piece) > max_bytes, F.lit("too_long")).when(
            is_tail & F.lit(not allow_truncation), F.lit("truncated")
        )
        return F.struct(
            i.cast("long").alias("line_no"),
            piece.alias("_raw"),
            error.alias("error"),
            (is_tail & (F.length(piece) == 0)).alias("_empty_tail"),
        )

    judged = pieces.select(*keys, F.filter(F.transform("_p", judge), lambda x: ~x["_empty_tail"]).alias("_j"))
    stops = judged.select(
        *keys,
        "_j",
        F.array_min(F.transform(F.filter("_j", lambda x: x["error"].isNotNull()), lambda x: x["line_no"])).alias(
            "_stop"
        ),
    )
    kept = F.filter("_j", lambda x: F.col("_stop").isNull() | (x["line_no"] <= F.col("_stop")))
    items = F.transform(
        kept,
        lambda x: F.struct(
            x["line_no"].alias("line_no"),
            F.when(x["error"].isNull(), utf8_text(x["_raw"])).alias("line"),
            x["error"].alias("error"),
        ),
    )
    return stops.select(*keys, F.inline(items))


def split_fields(line: Column, sep: str = ",") -> Column:
    """Fields of an unquoted delimited line; trailing empty fields are dropped.

    ``'a,b,,'`` gives ``[a, b]``, ``',,'`` gives ``[]`` and an empty line
    gives ``['']``; a carriage return stays in the last field.
    """
    quoted = _split_pattern(sep)
    trimmed = F.regexp_replace(line, "(" + quoted + ")+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, quoted, -1))
    )
