import hashlib
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm.tokens import TreeEncoder, default_tokenizer, round_trip


def made_up_texts():
    """Invented texts of every kind of run, whole and mixed, and odd ones."""
    rng = random.Random(5)
    parts = ["the ", "don't", "'s", "'re ", "  ", "\n\n", "\t", " ", "é", "日本語", "🙂", "12345", "!!!", "'", "''", "ab", "<|endoftext|>", "_", " ", "xylophone"]
    texts = ["".join(rng.choices(parts, k=rng.choice([3, 40, 900]))) for _ in range(120)]
    texts += ["".join(rng.choices("abcdeth", k=5000)), " " * 3000 + "x", "!" * 3000, "'" * 999 + "s", "日" * 2000, "🙂" * 700, "1" * 4000]
    return [*texts, "", " ", "<|endoftext|>" * 50]


@pytest.mark.parametrize("leaf", [50, 333, 16_384])
def test_ids_and_text_equal_the_reference_library(leaf):
    library = Tokenizer.from_file(default_tokenizer())
    encoder = TreeEncoder(default_tokenizer(), leaf)
    with ThreadPoolExecutor(2) as pool:
        for text in made_up_texts():
            ids = encoder.encode(text, pool)
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:80])
            assert encoder.decode(ids).decode() == text


def test_a_row_for_every_row(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (2, None, 5), (None, "", 5)], "doc_id long, text string, n_tokens long")
    got = round_trip(docs, default_tokenizer()).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 0), (1, 2), (1, 2), (2, 0)]
    assert {r.decoded_sha256 for r in got if not r.n_tokens} == {empty}
    ids = Tokenizer.from_file(default_tokenizer()).encode("a b").ids
    assert [r.ids_sha256 for r in got if r.doc_id == 1][0] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert round_trip(docs.limit(0), default_tokenizer()).collect() == []
