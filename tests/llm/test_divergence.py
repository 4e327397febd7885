import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rivulet.llm import divergence
from rivulet.llm.divergence import radix_order, shares, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count string"
LONG = "x" * 9 + "é" * 30


def plain(docs, min_docs):
    """The result straight from its definition, in Python integers."""
    counts, seen, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
        sources[lang].add(source)
    rows = []
    for lang, names in sources.items():
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        whole = sum((counts[lang, s] for s in names), Counter())

        def share(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        q = share(whole)
        for s in names:
            p = share(counts[lang, s])
            others = {o: share(counts[lang, o]) for o in names - {s}}
            pairs = [(o, sum(abs(p[t] - r[t]) for t in kept)) for o, r in others.items()]
            terms = [(t, p[t] - q[t]) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 50)):
                found = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                rows += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(found, 1)]
    return sorted(rows)


def result(spark, docs):
    rows = [(i, *doc, "clash", "clash") for i, doc in enumerate(docs)]
    return sorted(map(tuple, source_divergence(spark, spark.createDataFrame(rows, SCHEMA)).collect()))


@pytest.mark.parametrize("terms", [2, 1024])
def test_equals_the_definition(spark, monkeypatch, terms):
    monkeypatch.setattr(divergence, "MIN_DOCS", 2)
    monkeypatch.setattr(divergence, "TERMS", terms)
    rng = np.random.default_rng(1)
    words = ["a", "B", "it's", "eightlet", "ninelette", "sixteenletterswo", "seventeenletters1x", "Éa", "日本語", LONG, "7", "_", "x-y"] + [f"t{chr(97 + i)}" for i in range(26)]
    docs = [(" ".join(rng.choice(words, 30)), ["en", "de", None][i % 3], ["s", "t", None, "u"][i % 4]) for i in range(60)]
    docs += [(None, "en", "silent"), ("", "fr", "only"), ("rare", "fr", "other"), docs[0], docs[0], ("a " * 50_000, "en", "s")]
    assert result(spark, docs) == plain(docs, 2)


def test_empty_table(spark):
    assert result(spark, []) == []


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 7, 10**13])
    assert shares(counts, np.int64(3 * 10**13), 3).tolist() == [1 + 10**9 * (int(c) + 5) // (3 * 10**13 + 15) for c in counts]


def test_radix_order_is_stable():
    rng = np.random.default_rng(2)
    low, high = rng.integers(0, 2**64, 500, np.uint64) % np.uint64(3 * 2**40), rng.integers(0, 3, 500)
    assert radix_order([low, high]).tolist() == np.lexsort([low, high]).tolist()
