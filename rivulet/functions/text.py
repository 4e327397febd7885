"""Tokens and hashtags of post bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(body) -> Column:
    """Tokens of ``body`` split on the single space character.

    Empty tokens at the end are dropped (inner ones, from double spaces, stay);
    an empty body gives one empty token, a body of spaces none, and a null body null.  Tabs and
    newlines are part of tokens.
    """
    body = _col(body)
    # ' +\z' removes the trailing spaces that would make trailing empty tokens.
    trimmed = F.regexp_replace(body, " +\\z", "")
    none = F.array().cast("array<string>")
    return F.when((trimmed == "") & (body != ""), none).otherwise(F.split(trimmed, " ", -1))


def hashtags(body) -> Column:
    """The distinct tokens starting with '#', sorted by code point.

    Case, punctuation and Unicode are kept.  A null or empty body gives an
    empty array.
    """
    tokens = F.coalesce(F.split(_col(body), " ", -1), F.array().cast("array<string>"))
    tags = F.array_distinct(F.filter(tokens, lambda t: t.startswith("#")))
    return F.array_sort(tags)
