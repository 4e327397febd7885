import re

import pytest

from rivulet.llm.mixing import documents_mix, mix, plan_mix, source_targets

SCHEMA = "doc_id long, text string, source string, mix string, target string, size string"


def shared(sizes):
    """Targets by sharing again and again until no source is above three times its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, free = {}, float(sum(sizes.values())), set(names)
    while free:
        part = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if part[s] > 3 * sizes[s]}
        if not full:
            return target | part
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3.0 * sizes[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10_000, "b": 5, "c": 7, "d": 90, None: 40}, {"Z": 3, "a": 0, "é": 900}, {"x": 8},
    {"a": 1, "b": 0, "c": 0}, {"a": 0},
])
def test_targets_equal_repeated_sharing(spark, sizes):
    got = source_targets(spark, spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(shared(sizes))


def test_documents_are_repeated_by_rate(spark):
    rows = [(i, "one two  three", ["a", "b", None][i % 3]) for i in range(3000)] + [(9000, None, "a"), (9001, "", "zz"), (1, "one two  three", "b")]
    docs = spark.createDataFrame([(*r, "m", "t", "s") for r in rows], SCHEMA)
    plan = plan_mix(spark, docs).select("doc_id", "source", "mix.*").collect()
    assert len(plan) == len(rows)
    for source in ("a", "b", None):
        mine = [r for r in plan if r.source == source]
        assert sum(r.size * r.copies for r in mine) == pytest.approx(mine[0].target, rel=0.1)
    mixed = mix(spark, docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan)


def test_whole_table_and_reruns(spark, small):
    first, again = (sorted(documents_mix(spark, small).collect()) for _ in range(2))
    assert first == again
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert {r.doc_id: r["size"] for r in first} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    assert all(r.taken <= 3 * r["size"] for r in first)


def test_empty_table(spark):
    assert mix(spark, spark.createDataFrame([], SCHEMA)).collect() == []
