"""Toxicity by a classifier chain of linear models over the words of a text."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources.tables import table_path

SAMPLE = 6000  # labelled documents that the models are fitted on, at most
BUCKETS = 2**20  # of hashed words; bucket 0 is every text's constant
RAREST = 4  # sample documents that a word must be in to count
STEM = 5  # letters of a word's beginning
FOLDS = 4
STEPS, RIDGE = 60, 0.5

_WORD = re.compile(r"[^\W_]+")


def words(text: str | None) -> np.ndarray:
    """The distinct words and word beginnings of the whole text, lowered and hashed.

    Beginnings of five letters stand for all the forms of a word.
    """
    found = set(_WORD.findall((text or "").lower()))
    found |= {word[:STEM] + "-" for word in found if len(word) >= STEM}
    return np.array([0, *sorted({zlib.crc32(word.encode()) % (BUCKETS - 1) + 1 for word in found})], np.int64)


@dataclass
class Model:
    """One link of the chain: weights of words and of the earlier categories' probabilities, and the score to reach."""

    weights: np.ndarray
    earlier: np.ndarray
    threshold: float

    def predict(self, column: np.ndarray, starts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _probability(np.add.reduceat(self.weights[column], starts) + earlier @ self.earlier)


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word ids of many texts in one array, and where each text starts."""
    return np.concatenate(texts), np.cumsum([0, *map(len, texts[:-1])])


def fit(texts: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray) -> Model:
    """A logistic regression with a ridge, by gradient steps scaled for each weight.

    Each word counts by how unevenly it is spread over the two classes, so that
    the many words that say nothing don't add up in long texts.
    """
    column, starts = _joined(texts)
    common = np.bincount(column, minlength=BUCKETS) >= min(RAREST, len(texts))
    sizes = np.diff([*starts, len(column)])
    kept = common[column]
    row, column = np.repeat(np.arange(len(texts)), sizes)[kept], column[kept]
    starts = np.searchsorted(row, np.arange(len(texts)))
    used, column = np.unique(column, return_inverse=True)
    positive, negative = (np.bincount(column, side[row], len(used)) + 0.5 for side in (labels, 1 - labels))
    odds = np.log(positive / (labels.sum() + 1)) - np.log(negative / ((1 - labels).sum() + 1))
    spread = np.abs(odds) * np.sqrt(positive + negative) / 10
    spread[0] = 1  # the constant
    weights, extra = np.zeros(len(used)), np.zeros(earlier.shape[1])
    grown, grown_extra = np.full(len(used), 1e-8), np.full(earlier.shape[1], 1e-8)
    for _ in range(STEPS):
        error = _probability(np.add.reduceat((spread * weights)[column], starts) + earlier @ extra) - labels
        slope = spread * np.bincount(column, error[row], len(used)) + RIDGE * weights
        slope_extra = earlier.T @ error + RIDGE * extra
        grown += slope**2
        grown_extra += slope_extra**2
        weights -= 0.5 * slope / np.sqrt(grown)
        extra -= 0.5 * slope_extra / np.sqrt(grown_extra)
    every = np.zeros(BUCKETS, np.float32)
    every[used] = spread * weights
    return Model(every, extra, 0.5)


def fit_chain(texts: list[np.ndarray], labels: np.ndarray) -> list[Model]:
    """One model per column of ``labels``, in order.

    A later model also sees the earlier categories' probabilities.  It learns
    from those that models gave which had not seen the row (out of fold), so
    that it trusts them as much as they deserve on new texts.  The same
    probabilities set each model's threshold, where F1 is highest.
    """
    earlier, chain = np.zeros((len(texts), 0)), []
    fold = np.arange(len(texts)) % FOLDS
    for target in labels.T:
        unseen = np.full(len(texts), target.mean())
        for k in range(FOLDS):
            train, test = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(train) and len(test):
                model = fit([texts[i] for i in train], earlier[train], target[train])
                unseen[test] = model.predict(*_joined([texts[i] for i in test]), earlier[test])
        model = fit(texts, earlier, target)
        model.threshold = _best_threshold(unseen, target)
        chain.append(model)
        earlier = np.column_stack([earlier, unseen])
    return chain


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    choices = np.linspace(0.1, 0.9, 33)
    f1 = [2 * (labels * (scores >= c)).sum() / max(1, (scores >= c).sum() + labels.sum()) for c in choices]
    good = choices[np.array(f1) >= max(f1) - 1e-3]
    return float(good[len(good) // 2])


def learn(docs: DataFrame, labels: DataFrame, categories: list[str]) -> list[Model]:
    """Fit the chain on at most 6000 documents with all ``categories`` labelled 0 or 1, by hash order.

    ``docs`` and ``labels`` meet on ``doc_id``.  Without a labelled text there is no model.
    """
    usable = labels.where(" and ".join(f"{name} in (0, 1)" for name in categories)).select("doc_id", *categories)
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)  # few enough to broadcast
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    hashed = F.pandas_udf(lambda texts: pd.Series([words(t) for t in texts]), "array<long>")
    rows = sample.select("doc_id", hashed("text").alias("ids"), *categories).toPandas().sort_values("doc_id")
    if not len(rows):
        return []
    return fit_chain([np.asarray(ids, np.int64) for ids in rows["ids"]], rows[categories].to_numpy(float))


def classify(text: Column, chain: list[Model], categories: list[str]) -> Column:
    """A struct with each category's probability and a flag ``is_<category>`` for a text column.

    Null and empty texts are scored as texts without a word, and never flagged.
    Without a model, probabilities are null and nothing is flagged.
    """
    fields = [[T.StructField(name, T.DoubleType()), T.StructField(f"is_{name}", T.BooleanType())] for name in categories]

    @F.pandas_udf(T.StructType(sum(fields, [])))
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [words(text) for text in batch]
            found, earlier = {}, np.zeros((len(texts), 0))
            for no, name in enumerate(categories):
                if not chain or not texts:
                    found |= {name: [None] * len(texts), f"is_{name}": [False] * len(texts)}
                    continue
                chance = chain[no].predict(*_joined(texts), earlier)
                earlier = np.column_stack([earlier, chance])
                found |= {name: chance, f"is_{name}": (chance >= chain[no].threshold) & (np.array([len(t) for t in texts]) > 1)}
            yield pd.DataFrame(found)

    return scores(text)


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Low quality and toxicity of every document, in this order of the chain, learned from ``labels``."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    categories = ["low_quality", "toxic"]
    chain = learn(docs, labels, categories)
    return docs.select("doc_id", classify(F.col("text"), chain, categories).alias("t")).select("doc_id", "t.*")
