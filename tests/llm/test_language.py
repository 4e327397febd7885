from rivulet.llm.language import documents_language, identify, learn_dictionaries
from pyspark.sql import functions as F


def test_held_out_accuracy(spark, medium):
    """Languages predicted for documents whose labels were not learned from."""
    labels = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    got = documents_language(spark, medium).join(labels, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert len(got) > 100
    assert sum(r.lang == r.lang_pred for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts_and_nothing_learned(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !?", None), (4, "hello there", "en"), (5, "½ ²", None)], "doc_id long, text string, lang string")
    learned = learn_dictionaries(docs)
    assert set(learned) == {"en"}
    found = {r.doc_id: r.p for r in docs.select("doc_id", identify(F.col("text"), learned).alias("p")).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["und", "und", "und", "en", "und"]
    assert docs.select(identify(F.col("text"), {}).alias("p")).where("p.lang_pred != 'und'").count() == 0


def test_copies_count_once_and_all_parts_of_a_text_are_learned_from(spark):
    texts = [f"text number {i}" for i in range(40)]
    long = "opening " * 500 + "ending " * 500
    rows = [(t, "en") for t in texts for _ in range(60)] + [(long, "de")]
    learned = learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(learned["en"].decode().split("\n")) == sorted(texts)
    assert b"opening" in learned["de"] and b"ending" in learned["de"] and len(learned["de"]) < 1100
