import random

import pytest

from rivulet.llm.components import components
from rivulet.llm.groups import linked_members
from rivulet.llm.near_duplicates import drop_near_duplicates, near_duplicates, overlap, shingles

SCHEMA = "doc_id long, text string, n long, component_id string"


def made_up_documents():
    """Invented texts: copies with a few changed words, chains of edits, and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows, no = [], 0
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([60, 200, 400]))
        for _ in range(rng.choice([1, 3, 12])):
            rows.append((no, " ".join(words)))
            no += 1
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rows += [(no, None), (no + 1, ""), (no + 2, " \n\t"), (no + 3, "two words"), (no + 4, "TWO  words\n"),
             (no + 5, "two words"), (no + 6, "a b c d e"), (no + 6, "a b c d e"), (no + 7, "x" * 50_000)]
    return rows


def expected(rows, percent):
    """Component and set size by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_all_pairs(spark, percent):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    got = near_duplicates(spark, docs, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, percent)
    assert len(got) == len({i for i, _ in rows})
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e f", 1, "x"), (2, "A b c d e f", 2, "y"), (2, "A b c d e f", 2, "y"), (3, None, 3, "z"),
         (None, "a b c d e f", 4, None)], SCHEMA,
    )
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.n for r in kept.collect()) == [1, 3, 4]


def test_empty_table(spark):
    assert near_duplicates(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*path, *star, (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in components(spark, links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 260)]}}


def test_blocks_of_a_large_group_miss_no_link(spark):
    """Each member is only like the next one, so every pair has to be compared."""
    texts = [" ".join(f"w{k}" for k in range(i, i + 60)).encode() for i in range(90)]
    rows = [(1, i, len(texts), bytearray(shingles(t).tobytes())) for i, t in enumerate(texts)]
    members = spark.createDataFrame(rows, "grp long, id long, n long, data binary")
    links = linked_members(members, lambda data: overlap(data, 96), block=16)
    assert {r.component for r in components(spark, links).collect()} == {0}
    assert components(spark, links).count() == 90
