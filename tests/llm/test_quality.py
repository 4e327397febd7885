import random
import re
import statistics
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rivulet.llm.quality import POOR_HOST, documents_quality, host_rates, judge, keep_good, measure
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, quality string, host string"
CLEAN = " ".join(f"word{i}" for i in range(80))
SYMBOLS = " ".join(f"word{i}$$$" for i in range(80))


def plain(text):
    """The figures, straight from their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(inside))


@given(st.text(alphabet="ab é \x85\x1c\n\t#$日", max_size=80))
def test_figures_follow_their_definitions(text):
    assert measure(text.encode()) == plain(text)


def test_only_faulty_documents_of_poor_hosts_are_rejected(spark):
    rows = [(i, SYMBOLS if i % 2 else CLEAN, "poor") for i in range(40)]
    rows += [(100 + i, CLEAN if i else SYMBOLS, "good") for i in range(40)]
    rows += [(200, None, None), (201, "", "good"), (202, "short", "good"), (203, "a b c " * 30, "good"), (204, CLEAN, None)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    kept = {r.doc_id for r in keep_good(spark, docs).collect()}
    assert kept == {i for i in range(40) if i % 2 == 0} | set(range(100, 140)) | {204}
    assert keep_good(spark, docs).columns == docs.columns
    assert judge(spark, docs).count() == len(rows)


def test_small_hosts_are_shrunk_towards_the_rest(spark):
    rows = [("big", i < 10) for i in range(100)] + [("tiny", True)] + [("other", i < 30) for i in range(100)]
    rates = {r.host: r.failure_rate for r in host_rates(spark, spark.createDataFrame(rows, "h string, bad boolean"), "h", F.col("bad")).collect()}
    assert rates["tiny"] < 1 and rates["big"] < rates["other"] < rates["tiny"]


def test_empty_table(spark):
    assert judge(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_document_has_a_row(spark, small):
    got = documents_quality(spark, small)
    assert got.count() == spark.read.parquet(f"{small}/documents.parquet").count()


def test_equal_hosts_are_all_near_the_common_rate(spark):
    """Chance differences between small hosts aren't taken for poor hosts."""
    rng = random.Random(1)
    rows = [(f"h{i}", rng.random() < 0.18) for i in range(3000) for _ in range(rng.randint(1, 3))]
    rates = host_rates(spark, spark.createDataFrame(rows, "h string, bad boolean"), "h", F.col("bad"))
    assert rates.where(f"failure_rate >= {POOR_HOST}").count() == 0


def test_rates_follow_the_fitted_prior(spark):
    rows = [(f"h{i}", k < i % 10) for i in range(40) for k in range(10 + i)]
    shares = {f"h{i}": (i % 10, 10 + i) for i in range(40)}
    each = [bad / n for bad, n in shares.values()]
    mean = statistics.mean(each)
    between = statistics.variance(each) - mean * (1 - mean) * statistics.mean(1 / n for _, n in shares.values())
    weight = mean * (1 - mean) / between - 1
    got = {r.host: r.failure_rate for r in host_rates(spark, spark.createDataFrame(rows, "h string, bad boolean"), "h", F.col("bad")).collect()}
    assert got == pytest.approx({h: (bad + mean * weight) / (n + weight) for h, (bad, n) in shares.items()})
