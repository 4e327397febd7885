"""Quality rules judged per document and per host."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.sinks import materialize
from rivulet.sources.tables import table_path

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word windows
# Milder rules, which only count against a document on a host where failures are common.
MAX_SYMBOLS = 10  # symbols per 100 words
MAX_DUP_LINES = 30  # repeated lines per 100 lines
WORD_CHARS = (3, 12)  # mean length of words
POOR_HOST = 0.3  # shrunk share of failing documents from which a host counts as poor

_SYMBOLS = re.compile(rb"[#*$%&|<>]")
_LATER_BYTES = bytes(range(0x80, 0xC0))  # bytes after the first of a code point
_FIGURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measure(text: bytes | None) -> tuple[int, ...]:
    """The figures that the rules use.  Words are runs of anything but ASCII white space."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        sum(map(len, words)) - (0 if text.isascii() else len(text) - len(text.translate(None, _LATER_BYTES))),
        len(_SYMBOLS.findall(text)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    seen, repeated = set(), set()
    if len(set(windows)) == len(windows):
        return 0
    for window in windows:
        (repeated if window in seen else seen).add(window)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if window in repeated:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in _FIGURES]))
def _measures(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(x) for x in text], columns=_FIGURES, dtype="int64")


def _base_failed(m: Column) -> Column:
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED * m.n_words)


def _mild_failed(m: Column) -> Column:
    return (
        (100 * m.n_symbols > MAX_SYMBOLS * m.n_words)
        | (100 * m.n_dup_lines > MAX_DUP_LINES * m.n_lines)
        | ~m.word_chars.between(WORD_CHARS[0] * m.n_words, WORD_CHARS[1] * m.n_words)
    )


def host_rates(spark: SparkSession, judged: DataFrame, host: str, failed: Column) -> DataFrame:
    """Each host's share of failing rows, shrunk towards all hosts: ``host``, ``n_docs``, ``failure_rate``.

    The prior is a beta distribution fitted to the hosts' own shares by their
    mean and variance, so a host with few rows stays near the common rate.
    What chance alone adds to the variance, most of all on small hosts, is taken
    off first; if nothing is left, all hosts have the common rate.
    Null is a host like any other.
    """
    hosts = materialize(
        judged.groupBy(F.col(host).alias("host")).agg(
            F.count("*").alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed")
        ),
        spark, "hosts",
    )
    share = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(share).alias("mean"), F.var_samp(share).alias("var"), F.avg(1 / F.col("n_docs")).alias("chance")).first()
    mean = prior["mean"] or 0.0
    spread = mean * (1 - mean)
    var = (prior["var"] or 0.0) - spread * (prior["chance"] or 0.0)
    weight = max(spread / var - 1, 0.0) if var > 0 else None
    rate = F.lit(mean) if weight is None else (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.select("host", "n_docs", rate.alias("failure_rate"))


def judge(spark: SparkSession, docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Add a struct ``quality`` to every row: the figures, ``base_failed``, ``host_rate`` and ``kept``.

    A document fails outright with under 50 words, or with over half of them in
    repeated three-word windows.  The milder rules (many symbols, many repeated
    lines, words too short or too long on average) count towards its host's
    failure rate, and reject a document only if its host is poor; a clean
    document on a poor host stays.

    Rows are neither dropped nor merged, repeated rows included; null and empty
    texts have no word and fail.  An existing column ``quality`` is replaced.
    The text is read twice, once for the hosts and once for the documents,
    which spares a shuffle of the texts.
    """
    m = F.col("quality")
    judged = docs.withColumn("quality", _measures(F.col(text).cast("binary")))
    hosts = host_rates(spark, judged, host, _base_failed(m) | _mild_failed(m))
    hosts = hosts.select(F.struct("host", "failure_rate").alias("_host"))
    poor = F.col("_host.failure_rate") >= POOR_HOST
    return judged.join(hosts, F.col(host).eqNullSafe(F.col("_host.host")), "left").withColumn(
        "quality",
        m.withField("base_failed", _base_failed(m))
        .withField("host_rate", F.col("_host.failure_rate"))
        .withField("kept", ~_base_failed(m) & ~(poor & _mild_failed(m))),
    ).drop("_host")


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = judge(spark, docs.select("*", F.struct(*docs.columns).alias("_row"))).where("quality.kept")
    return judged.select("_row.*")


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rule figures and the verdict of every document."""
    judged = judge(spark, spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"]
    return judged.select("doc_id", *[F.col(f"quality.{name}").alias(name) for name in names])
