import random

from pyspark.sql import functions as F

from rivulet.llm.toxicity import classify, documents_toxicity, learn

SCHEMA = "doc_id long, text string, rude double"


def made_up(n, seed):
    """Invented texts; the rude ones hold an insult made for the test."""
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices([f"word{k}" for k in range(300)], k=rng.choice([5, 60, 400]))
        bad = i % 5 == 0
        yield i, " ".join([*words, "Blockhead!"] if bad else words), int(bad)


def test_chain_on_unseen_texts_and_odd_rows(spark):
    train = list(made_up(400, 1))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in train] + [(900, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, bad, 1 - bad) for i, _, bad in train] + [(900, 1, 0), (3, None, 1)], "doc_id long, rude int, kind int")
    chain = learn(docs, labels, ["rude", "kind"])
    rows = [(i, t, float(bad)) for i, t, bad in made_up(100, 2)] + [(500, None, 0.0), (501, "", 0.0), (502, "!?", 0.0)]
    new = spark.createDataFrame(rows, SCHEMA)
    got = new.select("rude", classify(F.col("text"), chain, ["rude", "kind"]).alias("t")).collect()
    assert len(got) == len(rows)
    assert all(r.t.is_rude == (r.rude == 1) for r in got)
    unlearned = new.select(classify(F.col("text"), learn(docs, labels.limit(0), ["rude"]), ["rude"]).alias("t"))
    assert unlearned.where("t.is_rude or t.rude is not null").count() == 0


def test_documents_without_a_label_in_the_sample_are_scored(spark, medium):
    truth = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", F.col("toxic").alias("truth"))
    got = documents_toxicity(spark, medium)
    assert got.count() == spark.read.parquet(f"{medium}/documents.parquet").count()
    both = got.join(truth, "doc_id").collect()
    assert sum(r.is_toxic == bool(r.truth) for r in both) / len(both) > 0.95
