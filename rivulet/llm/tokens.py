"""Byte-level BPE encoding by tree concatenation, and decoding."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import table_path

LEAF = 16_384  # characters that are encoded in one piece
WINDOW = 32  # tokens on either side of a join that are encoded again at first

# How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TreeEncoder:
    """Encodes texts of any length with the vocabulary of a byte-level BPE ``tokenizer.json``.

    A long text is cut into leaves that are encoded in parallel threads.  Two
    neighbours are joined by encoding a window around the cut again, which
    grows until its outer quarters agree with both sides; what lies outside is
    then as in the encoding of the whole.  The time is in proportion to the
    text, also where nothing splits it.
    """

    def __init__(self, path: str, leaf: int = LEAF):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {char: byte for byte, char in enumerate(_byte_alphabet())}
        ranks = {
            bytes(byte_of[char] for char in token): rank
            for token, rank in spec["model"]["vocab"].items() if token not in special
        }
        self.bpe = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.leaf = leaf
        self.bytes_of = {rank: token for token, rank in ranks.items()} | {i: s.encode() for s, i in special.items()}

    def _piece(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special="all").astype(np.uint32)

    def encode(self, text: str, pool: ThreadPoolExecutor) -> np.ndarray:
        if len(text) <= self.leaf:
            return self._piece(text)
        parts = list(pool.map(self._piece, (text[i : i + self.leaf] for i in range(0, len(text), self.leaf))))
        while len(parts) > 1:
            joined = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2 :]
        return parts[0]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width = WINDOW
        while True:
            i, j = max(0, len(left) - width), min(len(right), width)
            while i > 0 and self._inside_character(left[i]):
                i -= 1
            while j < len(right) and self._inside_character(right[j]):
                j += 1
            window = self._piece(self.decode(np.concatenate([left[i:], right[:j]])).decode())
            edge = width // 4
            if (i == 0 or np.array_equal(window[:edge], left[i : i + edge])) and (
                j == len(right) or np.array_equal(window[-edge:], right[j - edge : j])
            ):
                return np.concatenate([left[:i], window, right[j:]])
            width *= 2

    def _inside_character(self, token: int) -> bool:
        return 0x80 <= self.bytes_of[int(token)][0] < 0xC0

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Bytes 33-126, 161-172 and 174-255 stand for themselves, the others for the code points from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


@lru_cache
def _encoder(path: str) -> TreeEncoder:
    """One for each Python worker."""
    return TreeEncoder(path)


def _small(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """The same texts, fewer at a time, since ids take more room than text."""
    return (texts[lo : lo + rows] for texts in batches for lo in range(0, len(texts), rows))


def encode_column(text: Column, path: str) -> Column:
    """The token ids of a text column; null counts as empty.

    ``path`` names the tokenizer file, which every executor can read.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(path)
        with ThreadPoolExecutor() as pool:
            for texts in _small(batches):
                yield pd.Series([encoder.encode(t or "", pool).astype(np.int32) for t in texts])

    return encode(text)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``source``, ``tokens`` and ``n_tokens`` of every row, for training."""
    encoded = docs.select("doc_id", "source", encode_column(F.col("text"), path).alias("tokens"))
    return encoded.withColumn("n_tokens", F.size("tokens"))


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode every ``text`` and decode it again; returns ``doc_id`` and what identifies ids and text.

    ``n_tokens``; ``ids_sha256``, the digest of the ids as little-endian
    unsigned 32-bit integers; ``decoded_sha256``, that of the decoded text in
    UTF-8.  Every row has its row, repeated ones and null doc_ids included; null
    texts count as empty, other columns are ignored.  No row leaves its task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(path)
        with ThreadPoolExecutor() as pool:
            for texts in _small(batches):
                rows = []
                for text in texts:
                    ids = encoder.encode(text or "", pool)
                    decoded = encoder.decode(ids)
                    rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def documents_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document."""
    return round_trip(spark.read.parquet(table_path(folder, "documents")), tokenizer or default_tokenizer())
