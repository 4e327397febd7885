import random

from rivulet.llm import line_dedup
from rivulet.llm.line_dedup import documents_repeated_lines, drop_repeated_lines, repeated_lines

SCHEMA = "doc_id long, text string, n_chars long, line string, removed string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), "x", "y") for i, t in rows], SCHEMA)


def test_one_occurrence_of_each_group_stays(spark):
    rng = random.Random(4)
    long = " ".join(rng.choices([f"word{i}" for i in range(900)], k=300))
    near = long.replace(long.split()[150], "other", 1)
    rows = [
        (1, f"Same line here\n\n{long}\nonly one"), (2, f"SAME line, here!\n{near}\n---\nonly two"), (3, "same line here"),
        (4, None), (5, ""), (6, "***"), (7, "twice\ntwice\nend"), (None, "same line here"), (8, f"start\n{long} \nmiddle\nSame line here"),
    ]
    got = drop_repeated_lines(spark, frame(spark, rows))
    assert got.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts == {
        1: rows[0][1], 2: "---\nonly two", 4: None, 5: "", 6: "***", 7: "twice\nend", None: "same line here", 8: "start\nmiddle",
    }
    assert all(r.n_chars == len(r.text or "") for r in got.collect())


def test_different_lines_stay(spark):
    rng = random.Random(5)
    rows = [(i, "\n".join(" ".join(rng.choices([f"w{k}" for k in range(500)], k=12)) for _ in range(20))) for i in range(30)]
    assert repeated_lines(spark, frame(spark, rows)).where("not kept").count() == 0
    assert repeated_lines(spark, frame(spark, [])).count() == 0


def test_every_document_has_a_row_and_exact_copies_go(spark, small):
    got = {r.doc_id: r for r in documents_repeated_lines(spark, small).collect()}
    seen = set()
    docs = sorted(spark.read.parquet(f"{small}/documents.parquet").collect())
    assert len(got) == len(docs)
    for doc in docs:
        for pos, line in enumerate((doc.text or "").split("\n")):
            if any(c.isalnum() for c in line):
                assert line not in seen or pos in got[doc.doc_id].removed_lines
                seen.add(line)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def first_of_each_group(texts):
    """The smallest position in each group of similar texts, from comparing all pairs."""
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and edits(texts[i], texts[j]) <= max(len(texts[i]), len(texts[j])) // 10:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return set(group)


def kept(spark, texts):
    docs = frame(spark, [(i, " ".join(line)) for i, line in enumerate(texts)])
    return {r.doc_id for r in repeated_lines(spark, docs).where("kept").collect()}


def test_variants_are_grouped_as_by_comparing_all_pairs(spark):
    rng = random.Random(6)
    texts = []
    for start in range(3):
        line = [f"w{start}x{rng.randrange(400)}" for _ in range(60)]
        for _ in range(40):
            line = list(line)
            for at in rng.sample(range(60), rng.choice([1, 4, 7])):
                line[at] = f"new{rng.randrange(400)}"
            texts.append(line)
    expected = first_of_each_group(texts)
    assert kept(spark, texts) == expected and 3 <= len(expected) < len(texts)


def test_every_variant_at_the_edit_limit_is_found(spark):
    rng = random.Random(7)
    texts, firsts = [], set()
    for size in (10, 11, 19, 20, 35, 50, 100):
        for _ in range(20):
            line = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            near, far = list(line), list(line)
            for k, at in enumerate(rng.sample(range(size), size // 10)):
                near[at] = f"new{k}"
            if rng.random() < 0.5:
                near = list(line)
                for at in sorted(rng.sample(range(size), size // 10), reverse=True):
                    del near[at]
            for k, at in enumerate(rng.sample(range(size), size // 10 + 1)):
                far[at] = f"far{k}x{rng.randrange(10**6)}"
            firsts |= {len(texts), len(texts) + 2}
            texts += [line, near, far]
    assert kept(spark, texts) == firsts


def test_lines_of_mostly_one_word_are_compared_with_each_other(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(15):
        line = ["0"] * 24 + [str(rng.randrange(1, 10**6)) for _ in range(16)]
        rng.shuffle(line)
        near = list(line)
        near[near.index("0")] = "1"
        texts += [line, near]
    assert kept(spark, texts) == set(range(0, 30, 2))


def test_a_line_may_have_any_number_of_words(spark):
    line = ["many"] * 100_000
    assert kept(spark, [line, ["other"], line]) == {0, 1}


def test_a_repeated_row_is_compared_as_one(spark):
    rng = random.Random(4)
    line = rng.choices([f"word{i}" for i in range(900)], k=300)
    near = line[:150] + ["other"] + line[151:]
    rows = [(1, " ".join(line)), (2, " ".join(near)), (2, " ".join(near))]
    assert sorted((r.doc_id, r.kept) for r in repeated_lines(spark, frame(spark, rows)).collect()) == [(1, True), (2, False)]


def test_lines_with_the_same_words_in_another_order_make_no_pairs(spark, monkeypatch):
    rng = random.Random(9)
    blocks = [[f"w{k}x{rng.randrange(10**6)}" for _ in range(5)] for k in range(12)]
    texts = [[word for block in rng.sample(blocks, 12) for word in block] for _ in range(60)]
    texts += [texts[0][:30] + ["other"] + texts[0][31:]]
    compared, alike = [], line_dedup._alike

    def counted(pairs, texts):
        compared.append(pairs.count())
        return alike(pairs, texts)

    monkeypatch.setattr(line_dedup, "_alike", counted)
    assert kept(spark, texts) == first_of_each_group(texts) == set(range(60))
    assert len(compared) == 2 and compared[1] <= 1


def test_the_word_pairs_of_a_line_are_sorted_as_plain_numbers(spark):
    docs = frame(spark, [(1, "one two three four five six seven eight nine tenth")])
    sketched = line_dedup._sketched(docs)
    assert not sketched.schema["keys"].dataType.containsNull
    row = sketched.first()
    assert row.n == 10 and len(row.keys) == 3 and max(row.keys) < 0
