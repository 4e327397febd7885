"""How the sources of each language differ in the terms they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.spans import eight_bytes, pieces, runs
from rivulet.operators.sinks import materialize
from rivulet.sources.tables import table_path

MIN_DOCS = 30  # of a language that a term must be in
ADDED = 5  # to every count
SCALE = 1_000_000_000  # shares are whole numbers of this part
TOP = 50  # terms returned for each source
TERMS = 1024  # about as many are compared in one task's turn

_LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def term_counts(docs: DataFrame, by: list[str]) -> DataFrame:
    """``term``, ``count`` and ``docs`` for each value of the string columns ``by``; several rows of a term must be summed.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowered.
    Those of up to 8 and up to 16 bytes are sorted as one and two numbers;
    longer ones as bytes, apart by length, so that one long term doesn't widen the others.
    """
    fields = [pa.field(c, pa.string()) for c in (*by, "term")] + [pa.field(c, pa.int64()) for c in ("count", "docs")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, texts in pieces(batch):
                group = np.zeros(len(texts), np.int64)
                for c in by:
                    values = rows.column(c).dictionary_encode()
                    group = group * len(values.dictionary) + values.indices.to_numpy()
                starts, ends = runs(data, _LETTERS)
                doc = np.searchsorted(texts, starts, "right") - 1
                for terms, first, n, n_docs in _counted(data, starts, ends - starts, group[doc], doc):
                    columns = [rows.column(c).take(pa.array(doc[first])) for c in by]
                    yield pa.RecordBatch.from_arrays([*columns, terms, pa.array(n), pa.array(n_docs)], schema=pa.schema(fields))

    kinds = [f"{c} string" for c in (*by, "term")]
    return docs.select(*by, "text").mapInArrow(count, ", ".join([*kinds, "count long", "docs long"]))


def _counted(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray, doc: np.ndarray) -> Iterator[tuple]:
    """The different terms of each group by length class: the terms, where each occurs first, its occurrences and documents."""
    width, low = 8, 0
    while low < lengths.max(initial=0):
        here = np.flatnonzero((lengths > low) & (lengths <= width))
        if len(here):
            at, size = starts[here], lengths[here]
            if width <= 16:
                keys = [eight_bytes(data, at + k, size - k) for k in range(0, width, 8)]
                order = radix_order([*keys[::-1], group[here]])
            else:
                keys = [_matrix(data, at, size, width).view(f"S{width}").ravel()]
                order = np.argsort(keys[0], kind="stable")
                order = order[radix_order([group[here][order]])]
            # Equal terms stay in the order of their documents.
            new = _changes([group[here], *keys], order)
            new_doc = new | _changes([doc[here]], order)
            first = np.flatnonzero(new)
            chosen = order[first]
            yield (
                _strings(_matrix(data, at[chosen], size[chosen], width), size[chosen]), here[chosen],
                np.diff(first, append=len(order)), np.add.reduceat(new_doc, first, dtype=np.int64),
            )
        low, width = width, width * 2


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order by non-negative whole numbers, the last key counting most, 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, int(key.max(initial=0)).bit_length(), 16):
            digits = (key >> key.dtype.type(shift)).astype(np.uint16)
            order = order[np.argsort(digits[order], kind="stable")]  # numpy sorts 16-bit numbers by radix
    return order


def _changes(keys: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Which places in the order differ from the one before in any key."""
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    return new


def _matrix(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` bytes for each term, filled up with zeros."""
    place = np.arange(width)
    rows = data[np.minimum(starts[:, None] + place, len(data) - 1)]
    return np.where(place < lengths[:, None], rows, np.uint8(0))


def _strings(rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
    data = rows[np.arange(rows.shape[1]) < lengths[:, None]]
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(data))


def shares(counts: np.ndarray, total: np.ndarray, kept: int) -> np.ndarray:
    """1 + floor(SCALE * (count + ADDED) / (total + ADDED * kept)), by long division, so nothing overflows."""
    whole, rest = np.divmod(counts + ADDED, total + ADDED * kept)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + ADDED * kept)
        whole = whole * 1000 + digits
    return whole + 1


def _compared(table: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over some terms of a language, and the terms that a source uses more than the language."""
    sources, used = table.filter(pc.is_null(table["term"])), table.filter(pc.is_valid(table["term"]))
    names, totals, kept = sources["source"], sources["count"].to_numpy(), sources["kept"][0].as_py()
    terms = used["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(names), len(terms.dictionary)), np.int64)
    counts[pc.index_in(used["source"], names.combine_chunks()).to_numpy(), terms.indices.to_numpy()] = used["count"].to_numpy()
    found = []

    def add(part: str, source: np.ndarray, item: pa.Array, value: np.ndarray) -> None:
        columns = [pa.array([table["lang"][0].as_py()] * len(value), pa.string()), names.take(pa.array(source)), pa.array([part] * len(value), pa.string())]
        found.append(pa.table([*columns, item, pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"]))

    p = q = counts
    if kept:
        p, q = shares(counts, totals[:, None], kept), shares(counts.sum(0), totals.sum(), kept)
    for i in range(len(names)):
        others = np.flatnonzero(np.arange(len(names)) != i)
        add("pair", np.full(len(others), i), names.take(pa.array(others)), np.abs(p - p[i]).sum(1)[others])
    source, term = np.nonzero((counts > 0) & (p > q))
    add("term", source, terms.dictionary.take(pa.array(term)), (p - q)[source, term])
    return pa.concat_tables(found)


def source_divergence(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How far apart the sources of each language are, and which terms set each one apart.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, each
    row is a document of its own, and other columns are ignored.  A language
    keeps the terms that occur in at least 30 of its documents.  Every source
    gives each kept term a share, with 5 added to all counts.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, ties by
    ``item``): for the part ``pair`` the summed differences from each other
    source, for ``term`` the 50 terms whose share is highest above the language's.
    A source without terms, or a language that keeps none, still has its
    pairs; an empty table gives an empty result.

    The texts are read twice: once to find the kept terms, once to count only these for each source.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    in_docs = term_counts(docs, ["lang"]).groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
    kept = materialize(in_docs.where(F.col("docs") >= MIN_DOCS).select("lang", "term"), spark, "kept-terms")
    counted = term_counts(docs, ["lang", "source"]).join(kept, ["lang", "term"], "left_semi")
    counts = materialize(counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count")), spark, "source-terms")

    turns = F.greatest(F.ceil(F.col("kept") / TERMS), F.lit(1)).cast("int")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    sources = docs.select("lang", "source").distinct().join(sizes, "lang", "left").fillna(0, ["kept"])
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("count"))
    sources = sources.join(totals, ["lang", "source"], "left").fillna(0, ["count"])
    heads = sources.select("lang", F.explode(F.sequence(F.lit(0), turns - 1)).alias("turn"), "source", F.lit(None).cast("string").alias("term"), "count", "kept")
    used = counts.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), turns).cast("int").alias("turn"), "source", "term", "count", "kept")
    compared = heads.union(used).groupBy("lang", "turn").applyInArrow(_compared, "lang string, source string, part string, item string, value long")
    compared = materialize(compared, spark, "compared-sources")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    pairs = compared.where("part = 'pair'").groupBy(*columns[:-1]).agg(F.sum("value").alias("value")).select(*columns, rank)
    terms = compared.where("part = 'term'").select(*columns, rank).where(F.col("rank") <= TOP)
    return pairs.union(terms)


def documents_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison of all sources of ``documents``."""
    return source_divergence(spark, spark.read.parquet(table_path(folder, "documents")))
