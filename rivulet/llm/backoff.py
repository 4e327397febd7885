"""Language-model scores of texts: word pairs with Katz backoff to single words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.spans import hashes, pieces, runs
from rivulet.operators.sinks import materialize
from rivulet.sources.tables import table_path

TOKENS = 2_000_000  # of whole texts in a piece
ASKED = 1_000_000  # words or pairs in a bucket, about
HOT = 100_000  # words with at least this part of all occurrences have their pairs spread over all buckets
RARE = 5  # counts up to this are discounted
END = np.uint64(0)  # the hash of a text's end, which is counted like a word

_WORD = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])


def pack(numbers: np.ndarray) -> bytes:
    """Non-negative whole numbers, compressed byte by byte of equal weight."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + zstandard.ZstdCompressor(level=1).compress(planes.T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), np.uint8).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : data[0]] = planes.T
    return numbers.view("<i8").ravel()


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts from how many things have each count."""

    factors: np.ndarray  # by count, from 0 to RARE + 1; larger counts keep their weight

    @classmethod
    def fitted(cls, having: list[int]) -> Discounts:
        """``having[r]`` things have the count ``r + 1``.  Where these are too few for an estimate, half a count is taken off."""
        ratio = (RARE + 1) * having[RARE] / having[0] if having[0] else 1.0
        factors = [0.0]
        for r in range(1, RARE + 1):
            share = (r + 1) * having[r] / (r * having[r - 1]) if having[r - 1] else 0.0
            factor = (share - ratio) / (1 - ratio) if ratio < 1 else 0.0
            factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
        return cls(np.array([*factors, 1.0]))

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, RARE + 1)]

    def left(self, having: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight left for the unseen, and what the total grows by: where no count is discounted, one is added for them."""
        taken = having @ (np.arange(1, RARE + 1) * (1 - self.factors[1:-1]))
        return np.where(taken > 0, taken, 1.0), np.where(taken > 0, 0.0, 1.0)


@dataclass(frozen=True)
class Words:
    """What is known of single words; all unseen ones count as one more word."""

    total: int
    different: int
    discounts: Discounts
    unseen: float
    added: float

    @classmethod
    def fitted(cls, figures: list[int]) -> Words:
        total, different, *having = figures
        discounts = Discounts.fitted(having)
        return cls(total, different, discounts, *map(float, discounts.left(np.array(having[:RARE]))))

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounts.weigh(counts), self.unseen) / (self.total + self.added)


@dataclass(frozen=True)
class Pairs:
    """The discounts of word pairs, and the figures of frequent first words, by their numbers in order."""

    discounts: Discounts
    hot: np.ndarray
    figures: np.ndarray


def _having(counts: np.ndarray) -> list[int]:
    return np.bincount(counts[(counts > 0) & (counts <= RARE + 1)], minlength=RARE + 2)[1:].tolist()


def _split(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with its places, rising."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()), "double": pa.float64()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in fields]))


_PIECE = "piece long, held_out boolean, ids array<long>, sizes binary, tokens binary, words binary, counts binary, n_words long, n_tokens long"


def _cut_texts(size: int):
    """Whole texts as pieces: their different words, the most frequent first, and each token's place among these."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[tuple]] = {False: [], True: []}

        def row(kind: bool) -> pa.RecordBatch:
            ids, sizes, tokens = (np.concatenate(x) for x in zip(*held[kind]))
            words, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            held[kind] = []
            return _batch([{
                "piece": uuid.uuid4().int >> 65, "held_out": kind, "ids": ids, "sizes": pack(sizes), "tokens": pack(place[inverse]),
                "words": pack(words[order]), "counts": pack(counts[order]), "n_words": len(words), "n_tokens": len(tokens),
            }], _PIECE)

        for batch in batches:
            for rows, data, texts in pieces(batch):
                starts, ends = runs(data, _WORD)
                text = np.searchsorted(texts, starts, "right") - 1
                sizes = np.bincount(text, minlength=len(texts)) + 1
                tokens = np.full(len(starts) + len(texts), END)
                tokens[np.arange(len(starts)) + text] = hashes(data, starts, ends - starts)
                kinds, ids = rows.column("held_out").to_numpy(zero_copy_only=False), rows.column("doc_id").to_numpy()
                for kind in (False, True):
                    here = kinds == kind
                    if here.any():
                        held[kind].append((ids[here], sizes[here], tokens[np.repeat(here, sizes)]))
                        if sum(len(x[2]) for x in held[kind]) >= size:
                            yield row(kind)
        for kind in (False, True):
            if held[kind]:
                yield row(kind)

    return cut


_ASKED_WORDS = "bucket int, piece long, held_out boolean, places binary, words binary, counts binary"
_NUMBERED = "piece long, bucket int, places binary, numbers binary, counts binary, figures array<long>"


def _ask_words(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = unpack(row["words"]).view(np.uint64), unpack(row["counts"])
                yield _batch([
                    {"bucket": b, "piece": row["piece"], "held_out": row["held_out"], "places": pack(np.diff(at, prepend=0)),
                     "words": pack(words[at]), "counts": pack(counts[at])}
                    for b, at in _split((words % np.uint64(buckets)).astype(np.int64))
                ], _ASKED_WORDS)

    return ask


def _number_words(buckets: int):
    """Count the words of a bucket over all learned texts, and number them so that frequent ones get small numbers."""

    def number(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        words = [unpack(row["words"]) for row in rows]
        counts = np.concatenate([unpack(row["counts"]) * (not row["held_out"]) for row in rows])
        _, inverse = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(inverse, counts).astype(np.int64)
        numbers = np.empty_like(total)
        numbers[np.argsort(-total, kind="stable")] = np.arange(len(total)) * buckets + rows[0]["bucket"] + 1
        found = [{"figures": [int(total.sum()), int((total > 0).sum()), *_having(total)]}]
        for row, at in zip(rows, np.split(inverse, np.cumsum([len(w) for w in words])[:-1])):
            found.append({"piece": row["piece"], "bucket": row["bucket"], "places": row["places"], "numbers": pack(numbers[at]), "counts": pack(total[at])})
        return pa.Table.from_batches([_batch(found, _NUMBERED)])

    return number


class _Piece:
    """A piece with the numbers and counts of its words, and its different pairs of successive words, dealt to buckets.

    The start of a text is a word of its own, with the number 0, as frequent as can be.
    """

    def __init__(self, piece: dict, numbered: list[dict], frequent: float, buckets: int):
        tokens, self.sizes = unpack(piece["tokens"]), unpack(piece["sizes"])
        n = int(tokens.max()) + 1
        self.numbers, self.counts = np.zeros(n + 1, np.int64), np.full(n + 1, 2**62)
        for row in numbered:
            at = np.cumsum(unpack(row["places"]))
            self.numbers[at], self.counts[at] = unpack(row["numbers"]), unpack(row["counts"])
        self.starts = np.cumsum(self.sizes) - self.sizes
        before = np.roll(tokens, 1)
        before[self.starts] = n
        self.tokens = tokens
        pairs, self.inverse, self.times = np.unique(before * (n + 1) + tokens, return_inverse=True, return_counts=True)
        self.first, self.second = np.divmod(pairs, n + 1)
        self.hot = self.counts >= frequent
        self.bucket = self.numbers[np.where(self.hot[self.first], self.second, self.first)] % buckets

    def asks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each bucket with the places of its pairs, their different first words, and how many pairs each of these has."""
        for b, at in _split(self.bucket):
            first, degrees = np.unique(self.first[at], return_counts=True)
            yield b, at, first, degrees


_ASKED_PAIRS = (
    "bucket int, piece long, held_out boolean, first binary, hot binary, degrees binary, second binary, known binary, counts binary"
)
_COUNTED = "piece long, bucket int, pair_counts binary, having binary, sums binary, figures array<long>, hot array<long>, hot_figures array<double>"


def _ask_pairs(frequent: float, buckets: int):
    def ask(piece: pa.Table, numbered: pa.Table) -> pa.Table:
        row = piece.to_pylist()[0]
        p = _Piece(row, numbered.to_pylist(), frequent, buckets)
        return pa.Table.from_batches([_batch([
            {"bucket": b, "piece": row["piece"], "held_out": row["held_out"], "first": pack(p.numbers[first]), "hot": pack(p.hot[first]),
             "degrees": pack(degrees), "second": pack(p.numbers[p.second[at]]), "known": pack(p.counts[p.second[at]]), "counts": pack(p.times[at])}
            for b, at, first, degrees in p.asks()
        ], _ASKED_PAIRS)])

    return ask


def _count_pairs(words: Words):
    """Count a bucket's pairs over all learned texts, and gather for each first word what its backoff weight needs."""

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        column = lambda name: [unpack(row[name]) for row in rows]
        firsts, seconds = column("first"), column("second")
        times = np.concatenate([c * (not row["held_out"]) for c, row in zip(column("counts"), rows)])
        names, at = np.unique(np.concatenate(firsts), return_inverse=True)
        pairs, inverse = np.unique(np.repeat(at, np.concatenate(column("degrees"))) << 40 | np.concatenate(seconds), return_inverse=True)
        total = np.bincount(inverse, times).astype(np.int64)
        likely = np.zeros(len(pairs))
        likely[inverse] = words.probability(np.concatenate(column("known")))
        first = pairs >> 40
        each = lambda where, weights=None: np.bincount(first[where], None if weights is None else weights[where], len(names))
        having = np.stack([*(each(total == r) for r in range(1, RARE + 1)), each(total > 0, total)], 1).astype(np.int64)
        sums = each(total > 0, likely)
        hot = np.zeros(len(names), bool)
        hot[at] = np.concatenate(column("hot")) > 0
        found = [{"figures": _having(total), "hot": names[hot], "hot_figures": np.column_stack([having, sums])[hot].ravel()}]
        ends, context_ends = np.cumsum([len(x) for x in seconds])[:-1], np.cumsum([len(x) for x in firsts])[:-1]
        for row, pair, context in zip(rows, np.split(inverse, ends), np.split(at, context_ends)):
            # Only texts that weren't learned from have unseen pairs, whose weight takes the sums.
            found.append({"piece": row["piece"], "bucket": row["bucket"], "pair_counts": pack(total[pair]), "having": pack(having[context].T.ravel()),
                          "sums": sums[context].tobytes() if row["held_out"] else None})
        return pa.Table.from_batches([_batch(found, _COUNTED)])

    return count


_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _evaluate(words: Words, pairs: Pairs, frequent: float, buckets: int):
    def evaluate(piece: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = piece.to_pylist()[0], answers.to_pylist()
        p = _Piece(row, [a for a in answers if a["places"] is not None], frequent, buckets)
        counted = {a["bucket"]: a for a in answers if a["places"] is None}
        counts, figures = np.zeros(len(p.first), np.int64), np.zeros((len(p.numbers), RARE + 2))
        for b, at, first, _ in p.asks():
            counts[at] = unpack(counted[b]["pair_counts"])
            figures[first, :-1] = unpack(counted[b]["having"]).reshape(RARE + 1, -1).T
            if row["held_out"]:
                figures[first, -1] = np.frombuffer(counted[b]["sums"])
        hot = np.unique(p.first[p.hot[p.first]])
        figures[hot] = pairs.figures[np.searchsorted(pairs.hot, p.numbers[hot])]

        single = words.probability(p.counts)
        left, added = pairs.discounts.left(figures[:, :RARE])
        total = figures[:, RARE] + added
        weight = np.where(figures[:, RARE] > 0, left / total / (1 - figures[:, -1]), 1.0)
        probability = np.where(counts > 0, pairs.discounts.weigh(counts) / total[p.first], weight[p.first] * single[p.second])
        base = np.log10((p.counts + 0.1) / (words.total + 0.1 * (words.different + 1)))
        summed = lambda values: pa.array(np.add.reduceat(values, p.starts))
        return pa.table({
            "doc_id": pa.array(row["ids"], pa.int64()), "held_out": pa.array([row["held_out"]] * len(p.sizes)), "n_tokens": pa.array(p.sizes),
            "n_known": summed((p.counts[p.tokens] > 0).astype(np.int64)), "base_score": summed(base[p.tokens]),
            "score": summed(np.log10(probability)[p.inverse]),
        })

    return evaluate


def _figures(answers: DataFrame, n: int) -> list[int]:
    found = answers.where("figures is not null").agg(*[F.sum(F.col("figures")[i]).alias(f"f{i}") for i in range(n)]).first()
    return [int(x or 0) for x in found]


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The log10 probability of each text of ``doc_id``, ``text`` and ``held_out``, learned from the texts that aren't held out.

    A text is its words (runs of anything but ASCII white space, with A-Z
    lowered) and one end.  A word's probability given the one before is its
    discounted share of the pairs that begin with that word; where the pair
    was never seen, the rest of the weight is spread over the unseen words in
    proportion to their own probability, so all words' probabilities add up to 1.
    Every unseen word gets what the discounts of single words leave.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that were
    learned), ``train_tokens``, ``base_score`` (single words with 0.1 added to
    each count) and ``score``.  A null or empty text is just an end; repeated
    rows are texts of their own; an empty table gives no rows; other columns are ignored.

    Texts go through as pieces of about two million tokens.  Each asks the
    table of words, then that of pairs, for the counts of what it holds, once
    for each different word or pair, so a frequent one isn't a hot key.  The
    pairs of a word are counted in one bucket, except for frequent words.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    cut = materialize(docs.mapInArrow(_cut_texts(TOKENS), _PIECE), spark, "pieces")
    size = cut.agg(F.sum("n_words").alias("words"), F.sum("n_tokens").alias("tokens")).first()
    word_buckets, pair_buckets = (n // ASKED + 1 for n in (size.words or 0, size.tokens or 0))

    asked = cut.select("piece", "held_out", "words", "counts").mapInArrow(_ask_words(word_buckets), _ASKED_WORDS)
    numbered = materialize(asked.groupBy("bucket").applyInArrow(_number_words(word_buckets), _NUMBERED), spark, "word-counts")
    words = Words.fitted(_figures(numbered, RARE + 3))

    texts = cut.select("piece", "held_out", "ids", "sizes", "tokens").groupBy("piece")
    of_pieces = numbered.where("piece is not null")
    asked = texts.cogroup(of_pieces.groupBy("piece")).applyInArrow(_ask_pairs(words.total / HOT, pair_buckets), _ASKED_PAIRS)
    counted = materialize(asked.groupBy("bucket").applyInArrow(_count_pairs(words), _COUNTED), spark, "pair-counts")

    width = RARE + 2
    hot = counted.select("hot_figures", F.posexplode("hot").alias("at", "word"))
    sums = [F.sum(F.col("hot_figures")[F.col("at") * width + i]).alias(f"f{i}") for i in range(width)]
    frequent = np.array(hot.groupBy("word").agg(*sums).orderBy("word").collect(), float).reshape(-1, width + 1)
    pairs = Pairs(Discounts.fitted(_figures(counted, RARE + 1)), frequent[:, 0].astype(np.int64), frequent[:, 1:])

    answers = of_pieces.drop("figures").unionByName(
        counted.where("piece is not null").drop("figures", "hot", "hot_figures"), allowMissingColumns=True
    )
    scored = texts.cogroup(answers.groupBy("piece")).applyInArrow(_evaluate(words, pairs, words.total / HOT, pair_buckets), _SCORES)
    return scored.withColumn("train_tokens", F.lit(words.total).cast("long"))


def documents_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of all documents, learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(spark, spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", held_out.alias("held_out")))
