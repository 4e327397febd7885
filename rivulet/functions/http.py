"""Column expressions for logged HTTP requests: paths, query parameters and headers.

All are built-in expressions, so they run inside whole-stage code generation
and apply to batch and streaming DataFrames alike.  Headers are an
``array<struct<name, value>>`` in arrival order, since names may repeat.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and authority of an absolute URL; a URL may also be a bare path.
_PATH = "^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)"
# Text after '?' up to any fragment.
_QUERY = "^[^?#]*\\?([^#]*)"
# Optional minus and ASCII digits; the value must also fit in an int32.
INT_TEXT = "^-?[0-9]+\\z"


def url_path(url: Column) -> Column:
    """The path of a URL or bare path, without query or fragment, not decoded."""
    return F.regexp_extract(url, _PATH, 1)


def url_query(url: Column) -> Column:
    """The raw query string of a URL; empty when there is none."""
    return F.regexp_extract(url, _QUERY, 1)


def form_decode(text: Column) -> Column:
    """Percent-decoding with '+' as space; null when the escapes are malformed."""
    return F.try_url_decode(text)


def query_param(url: Column, name: str) -> Column:
    """First value of query parameter ``name``, percent-decoded; null when absent.

    A parameter with no '=' has the empty value.
    """
    pairs = F.split(url_query(url), "&", -1)
    named = F.filter(pairs, lambda p: form_decode(F.substring_index(p, "=", 1)) == F.lit(name))
    first = F.get(named, 0)
    raw_value = F.when(first.contains("="), F.substring(first, F.locate("=", first) + 1, F.length(first))).otherwise(F.lit(""))
    return F.when(first.isNotNull(), form_decode(raw_value))


def parse_int(text: Column) -> Column:
    """An int32 from optional '-' and digits, nothing else; null otherwise."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def header(headers: Column, name: str) -> Column:
    """Value of the first header named ``name``, compared case-insensitively; else null."""
    return F.get(header_values(headers, name), 0)


def header_values(headers: Column, name: str) -> Column:
    """Values of all headers named ``name`` (case-insensitive), in header order."""
    wanted = F.lit(name.lower())
    return F.transform(F.filter(headers, lambda h: F.lower(h["name"]) == wanted), lambda h: h["value"])


def has_cookie(headers: Column, name: str) -> Column:
    """Whether any ``Cookie`` header has a pair called ``name`` (case-sensitive), even with an empty value."""
    pairs = F.flatten(F.transform(header_values(headers, "cookie"), lambda v: F.coalesce(F.split(v, ";", -1), F.array(F.lit("")))))
    return F.coalesce(F.exists(pairs, lambda pair: F.trim(pair).startswith(f"{name}=")), F.lit(False))


def basic_user(headers: Column) -> Column:
    """User name of the first Basic ``Authorization`` header; null if absent or undecodable.

    The password part is never returned.
    """
    basic = F.get(F.filter(header_values(headers, "authorization"), lambda v: v.startswith("Basic ")), 0)
    raw = F.try_to_binary(F.substring(basic, 7, 1 << 30), F.lit("base64"))
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), F.substring_index(text, ":", 1))
