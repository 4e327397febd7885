import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from rivulet.llm import backoff
from rivulet.llm.backoff import Discounts, documents_scores, pack, score_texts, unpack

SCHEMA = "doc_id long, text string, held_out boolean, score string, piece string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


class Model:
    """Katz backoff from its definition, with dictionaries."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), defaultdict(Counter)
        for text in texts:
            self.words.update(tokens(text))
            for a, b in zip(["<start>", *tokens(text)], tokens(text)):
                self.pairs[a][b] += 1
        self.one = self.discounts(self.words.values())
        self.two = self.discounts(c for after in self.pairs.values() for c in after.values())

    @staticmethod
    def discounts(counts):
        having = Counter(counts)
        return Discounts.fitted([having[r] for r in range(1, 7)]).factors

    @staticmethod
    def kept(counts, factors):
        weights = {x: c * factors[min(c, 6)] for x, c in counts.items()}
        left = sum(counts.values()) - sum(weights.values())
        total = sum(counts.values()) + (left < 1e-9)
        return {x: w / total for x, w in weights.items()}, max(left, left < 1e-9) / total

    def word(self, w):
        known, left = self.kept(self.words, self.one)
        return known.get(w, left)

    def after(self, a, w):
        if a not in self.pairs:
            return self.word(w)
        known, left = self.kept(self.pairs[a], self.two)
        return known[w] if w in known else left * self.word(w) / (1 - sum(map(self.word, known)))


@pytest.fixture(scope="module")
def docs():
    rng = np.random.default_rng(5)
    words = ["The", "the", "É", "x" * 70, "y" * 9, "a\x00", "a", *[f"w{i}" for i in range(60)]]
    share = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(1, 60), p=share / share.sum())) for _ in range(150)]
    texts += [None, "", " \n", texts[0], texts[0], "never seen words", "the " * 30_000]
    return [(i, t, i % 5 == 0, "clash", "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("size", [100, 2_000_000])
def test_scores_equal_the_definition(spark, monkeypatch, docs, size):
    for name, value in (("TOKENS", size), ("ASKED", size), ("HOT", 10)):
        monkeypatch.setattr(backoff, name, value)
    got = {r.doc_id: r for r in score_texts(spark, spark.createDataFrame(docs, SCHEMA)).collect()}
    assert len(got) == len(docs)
    model = Model([text for _, text, held, *_ in docs if not held])
    total, different = sum(model.words.values()), len(model.words)
    chance = cache(model.after)
    for i, text, held, *_ in docs:
        words = tokens(text)
        wanted = sum(math.log10(chance(a, b)) for a, b in zip(["<start>", *words], words))
        assert got[i].score == pytest.approx(wanted, abs=1e-6)
        base = sum(math.log10((model.words[w] + 0.1) / (total + 0.1 * (different + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base, abs=1e-6)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in model.words for w in words), total)
        assert got[i].held_out == held


def test_probabilities_add_up_to_one(docs):
    model = Model([text for _, text, held, *_ in docs if not held])
    for first in ("<start>", "the", "w50", "never seen"):
        assert sum(model.after(first, w) for w in [*model.words, "unseen"]) == pytest.approx(1)


def test_nothing_learned_and_empty_table(spark):
    rows = score_texts(spark, spark.createDataFrame([(1, "a b", True, "", "")], SCHEMA)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows] == [(3, 0, 0, 0.0)]
    assert score_texts(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_held_out_texts_are_likelier_than_by_single_words(spark, small):
    rows = documents_scores(spark, small).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_packed_numbers_come_back():
    for numbers in ([], [0], [1, 255, 256, 2**40, 2**62]):
        assert unpack(pack(np.array(numbers, np.int64))).tolist() == numbers
