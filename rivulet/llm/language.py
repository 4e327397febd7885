"""Language identification by compression with a dictionary for each language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources.tables import table_path

SAMPLE_TEXTS = 50  # learned from for each language
SAMPLE_CHARS = 1000  # of each of them
SAMPLE_PIECES = 10  # that these are taken in, from all parts of the text
PIECE = 4096  # bytes that are compressed at a time, so that the dictionary counts as much in long texts
LEVEL, SHORTEST_MATCH = 6, 4  # lower levels miss too many matches with the dictionary
NARROW = 0.02  # share by which the runner-up must be longer for a prediction to be certain
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")  # and a few number signs, such as a half
_RESULT = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("certain", T.BooleanType())
])


def _sample(text: str) -> Column:
    """A text of up to 1000 characters, or one piece from each tenth of a longer one, at a place chosen by hash."""
    size = SAMPLE_CHARS // SAMPLE_PIECES
    part = F.floor(F.length(text) / SAMPLE_PIECES).cast("int")
    pieces = [
        F.substring(text, k * part + F.pmod(F.xxhash64(text, F.lit(k)), part - size + 1).cast("int") + 1, F.lit(size))
        for k in range(SAMPLE_PIECES)
    ]
    return F.when(F.length(text) <= SAMPLE_CHARS, F.col(text)).otherwise(F.concat_ws("\n", *pieces))


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Sample text of each language: 1000 characters of each of at most 50 different texts, taken by hash order.

    Rows with a null or empty text or a null language are left out.
    """
    usable = labelled.where(f"length({text}) > 0 and {lang} is not null").select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    hashed = usable.withColumn("h", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("h")
    chosen = hashed.select("lang", "h").distinct().withColumn("no", F.row_number().over(order)).where(F.col("no") <= SAMPLE_TEXTS)
    sample = (
        hashed.join(F.broadcast(chosen.select("lang", "h")), ["lang", "h"]).select("lang", "h", _sample("text").alias("text"))
        .groupBy("lang", "h").agg(F.min("text").alias("text"))
        .groupBy("lang").agg(F.array_sort(F.collect_list("text")).alias("texts"))
    )
    return {row.lang: "\n".join(row.texts).lower().encode() for row in sample.collect()}


def identify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``certain`` for a text column.

    Every text is lowered and compressed whole, in pieces, with each language's dictionary;
    the smallest result wins, ties going to the first name.  ``score`` is the
    share by which the runner-up is longer, and ``certain`` says whether it
    reaches 0.02.  A null text, one without a letter, and any text if no
    language was learned is ``und`` with score 0; with one language learned,
    that one is predicted with score 0.
    """
    names = sorted(dictionaries)

    @F.pandas_udf(_RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=PIECE, min_match=SHORTEST_MATCH, write_checksum=0, write_content_size=0
        )
        compressors = []
        for name in names:
            known = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))
        for texts in batches:
            yield pd.DataFrame([_best(text, names, compressors) for text in texts], columns=_RESULT.names)

    return predict(text)


def _best(text: str | None, names: list[str], compressors: list) -> tuple[str, float, bool]:
    if not names or text is None or not any(found[0].isalpha() for found in _LETTER.finditer(text)):
        return UNKNOWN, 0.0, False
    data = text.lower().encode()
    pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
    sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), name) for name, c in zip(names, compressors))
    score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 0.0
    return sizes[0][1], score, score >= NARROW


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    )
    dictionaries = learn_dictionaries(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", identify(F.col("text"), dictionaries).alias("p")).select("doc_id", "held_out", "p.*")
