"""Fuzzy line deduplication with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.operators.sinks import materialize
from rivulet.sources.tables import table_path

WORDS_PER_EDIT = 10  # of the longer line, for every edited word that two similar lines may differ in
SHORTEST = WORDS_PER_EDIT - 1  # words of a line that can be similar to a different one
RUN = 2  # successive words that make one key
ORDER = 0xAAAAAAAAAAAAAA  # tells the second word of a pair from the first, as it flips half of its hash's bits
FREQUENT = 100_000  # a line is frequent from this part of all lines on


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``pos`` and ``raw`` of every line with a letter or digit."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
    return lines.where(F.col("raw").rlike(r"[\p{L}\p{N}]"))


def _words(raw: str) -> Column:
    """A line's words, lowered: its runs of letters and digits."""
    return F.array_remove(F.split(F.lower(raw), r"[^\p{L}\p{N}]+"), "")


def _number(word: Column) -> Column:
    """56 bits of the word's hash, less its length (up to 40) above them: the longest words have the smallest numbers."""
    return F.shiftrightunsigned(F.xxhash64(word), 8) - F.shiftleft(F.least(F.length(word), F.lit(40)).cast("long"), 56)


def _runs() -> Column:
    """All pairs of successive words as numbers below 0, of which the longest pairs have the smallest; a 0 ends them.

    Without a null among them they are sorted as plain numbers, which is much faster.
    """
    pair = lambda word, after: F.coalesce(word + after.bitwiseXOR(F.lit(ORDER)), F.lit(0).cast("long"))
    return F.zip_with("words", F.slice("words", 2, F.col("n")), pair)


def _keys() -> Column:
    """Runs of a line, of which any two similar lines share one.

    An edit changes RUN runs at most, so in any order of all runs, the first
    one that two similar lines share comes after no more runs than the edits
    can change.  Long runs come first: few other lines have them, which keeps groups small.
    """
    return F.array_distinct(F.slice(F.sort_array("runs"), 1, RUN * F.floor(F.col("n") / SHORTEST).cast("int") + 1))


def _parities() -> tuple[Column, Column]:
    """64 bits, each telling whether the number of words with one remainder is odd, and the same for half of the words only.

    With the other half, which follows from both, these are 128 bits of which an edited word changes two at most.
    """
    flipped = "bits ^ shiftleft(1L, cast(word & 63 as int))"
    every = F.expr(f"aggregate(words, 0L, (bits, word) -> {flipped})")
    return every, F.expr(f"aggregate(words, 0L, (bits, word) -> if(word & 64 = 0, bits, {flipped}))")


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``pos``, ``line`` (the hash of its words), ``n``, ``even``, ``odd`` and ``keys`` of every line with a word; the last three are null for short lines."""
    long = F.col("n") >= SHORTEST
    columns = ["doc_id", "pos", "n", "line"]
    split = _lines(docs).select("doc_id", "pos", _words("raw").alias("split"))
    numbers = F.when(F.size("split") >= SHORTEST, F.transform("split", _number))
    numbered = split.select("doc_id", "pos", F.size("split").alias("n"), F.xxhash64("split").alias("line"), numbers.alias("words"))
    every, odd = _parities()
    runs = numbered.select(*columns, every.alias("every"), odd.alias("odd"), _runs().alias("runs"))
    return runs.select(*columns, F.col("every").bitwiseXOR(F.col("odd")).alias("even"), "odd", F.when(long, _keys()).alias("keys"))


def _word_signs(words: str) -> Column:
    """The line with one character for each word, so that edits are counted in words."""
    signs = F.transform(words, lambda word: F.hex(F.pmod(F.hash(word), F.lit(20_000)) + 0x4E00))
    return F.decode(F.unhex(F.array_join(signs, "")), "UTF-16BE")


def _short_signs(signs: str) -> Column:
    """The signs as one of 64 ASCII characters each: a third of the bytes, and never more edits apart than the signs are."""
    return F.array_join(F.transform(F.split(signs, ""), lambda sign: F.char(F.pmod(F.ascii(sign), F.lit(64)) + 48)), "")


def _edits(n: Column, m: Column) -> Column:
    """The edited words that similar lines of ``n`` and ``m`` words may differ in."""
    return F.floor(F.greatest(n, m) / WORDS_PER_EDIT).cast("int")


def _near(a: str, b: str) -> Column:
    """Whether the numbers of words and the parities of ``a`` and ``b`` are no further apart than edits can bring them."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    changed = sum(F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in ("even", "odd"))
    return (F.abs(n - m) <= _edits(n, m)) & (changed <= 2 * _edits(n, m))


def _similar(s: str, t: str) -> Column:
    """Whether few enough edited words lead from ``s`` to ``t``, which have one character for each word."""
    return F.call_function("levenshtein", F.col(s), F.col(t), _edits(F.length(s), F.length(t))) >= 0


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of lines whose texts are alike."""
    return pairs.join(texts.toDF("a", "s"), "a").join(texts.toDF("b", "t"), "b").where(_similar("s", "t")).select("a", "b")


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``line`` and ``signs`` of the lines at ``places``; only these are cut into words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
    # The few places are looked up as a hash table, so the texts needn't be sorted.
    found = lines.join(places.hint("shuffle_hash"), ["doc_id", "pos"]).select("line", _words("raw").alias("words"))
    # Rows that repeat a doc_id with another text have other lines there.
    signs = F.when(F.col("line") == F.xxhash64("words"), _word_signs("words"))
    return found.select("line", signs.alias("signs")).groupBy("line").agg(F.min("signs").alias("signs"))


def _shared_keys(occurrences: DataFrame, lines: DataFrame) -> DataFrame:
    """``key`` and ``line`` of the keys that different lines share.

    A line that many documents repeat gives its keys only where it first
    occurs.  At most FREQUENT lines are that frequent, so they can be sent to
    every task; the copies of others are too few to weigh on a key.
    """
    total = lines.agg(F.sum("copies")).first()[0] or 0
    frequent = lines.where((F.col("copies") > 1) & (F.col("copies") * FREQUENT >= total)).select("line", "first")
    once = occurrences.where("keys is not null").join(F.broadcast(frequent), "line", "left")
    once = once.where(F.col("first").isNull() | (F.col("first") == F.struct("doc_id", "pos")))
    same = Window.partitionBy("key")
    keyed = once.select("line", F.explode("keys").alias("key")).withColumns({"lo": F.min("line").over(same), "hi": F.max("line").over(same)})
    return keyed.where("lo != hi").select("key", "line").distinct()


def _pairs_apart(spark: SparkSession, meeting: DataFrame, linked: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of lines that share a key, aren't connected by ``linked`` and are alike in their short signs.

    Each pair is compared once, at the first key that it shares, and within the
    join, so hardly more rows than the missing links come out of a large group.
    """
    lines = meeting.select("key", "a.line", "a.n", "a.even", "a.odd")
    parts = lines.join(linked.toDF("line", "part"), "line", "left").withColumn("part", F.coalesce("part", "line"))
    differ = (F.col("a.key") == F.col("b.key")) & (F.col("a.line") != F.col("b.line")) & (F.col("a.part") != F.col("b.part")) & _near("a", "b")
    apart = materialize(parts.alias("a").join(parts.alias("b"), differ, "left_semi"), spark, "lines-apart")
    keys = apart.groupBy("line").agg(F.collect_set("key").alias("keys"))
    signed = apart.join(keys.join(texts.select("line", _short_signs("signs").alias("signs")), "line"), "line")
    once = (F.col("a.line") < F.col("b.line")) & (F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("a.key"))
    pairs = signed.alias("a").join(signed.alias("b"), differ & once & _similar("a.signs", "b.signs"))
    return pairs.select(F.col("a.line").alias("a"), F.col("b.line").alias("b"))


def _similar_lines(spark: SparkSession, docs: DataFrame, occurrences: DataFrame, lines: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the different lines whose texts are alike.

    Lines that share a key are first compared with the one of them that has the
    most copies, which is likely the original of the others.  Then every pair
    that isn't connected by that is compared, so many variants of one line need
    few pairs, and no link is missed.
    """
    shared = materialize(_shared_keys(occurrences, lines), spark, "shared-keys")
    members = shared.join(lines, "line").select("key", F.struct("copies", "line", "n", "even", "odd").alias("a"))
    # Both sides are the same columns, so Spark shuffles them once.
    left, right = members.alias("left"), members.alias("right")
    meets = (F.col("left.key") == F.col("right.key")) & (F.col("left.a.line") != F.col("right.a.line")) & _near("left.a", "right.a")
    meeting = materialize(left.join(right, meets, "left_semi"), spark, "meeting-lines")

    wanted = meeting.select("a.line").distinct()
    # Written first, so that Spark knows its size and sends it to the texts where it is small.
    places = materialize(lines.join(wanted, "line").select("line", "first.*"), spark, "line-places")
    texts = materialize(_texts(docs, places), spark, "line-texts")

    ends = [F.col("a.line").alias("a"), F.col("b.line").alias("b")]
    original = meeting.groupBy("key").agg(F.max("a").alias("b"))
    stars = meeting.join(original, "key").where((F.col("a.line") != F.col("b.line")) & _near("a", "b")).select(*ends)
    linked = components(spark, _alike(stars.distinct(), texts))
    return linked.toDF("a", "b").union(_alike(_pairs_apart(spark, meeting, linked, texts), texts))


def repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id``, ``pos`` (from 0) and ``kept``.

    Lines are alike if their letters and digits are the same, or if one edited
    word in ten or fewer leads from one to the other.  Of each group connected
    that way, the occurrence with the smallest doc_id and position is kept.
    Lines without a letter or digit take no part.  Equal lines go on as one
    before any two are compared.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    occurrences = materialize(_sketched(docs), spark, "lines")
    same = [F.any_value(c).alias(c) for c in ("n", "even", "odd")]
    first = F.min(F.struct("doc_id", "pos")).alias("first")
    lines = materialize(occurrences.groupBy("line").agg(first, F.count("*").alias("copies"), *same), spark, "distinct-lines")
    groups = components(spark, _similar_lines(spark, docs, occurrences, lines)).withColumnRenamed("node", "line")
    grouped = lines.select("line", "first").join(groups, "line", "left").select("line", "first", F.coalesce("component", "line").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("keep"))
    keep = grouped.join(firsts, "component").select("line", "keep")
    # Repeated rows are dropped after the join, where the copies of a line are together already.
    places = occurrences.select("doc_id", "pos", "line").join(keep, "line").distinct()
    return places.select("doc_id", "pos", (F.struct("doc_id", "pos") == F.col("keep")).alias("kept"))


def removed_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed``, the sorted positions of its lines that go; only documents that lose a line."""
    gone = repeated_lines(spark, docs).where("not kept")
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("pos")).alias("removed"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without the lines that ``repeated_lines`` doesn't keep, with all their columns.

    A document that keeps no line with a word goes, unless it had none before:
    then, as with a null text or doc_id, it stays as it is.  An existing column
    ``n_chars`` follows the new text.  Rows that repeat a doc_id keep the same lines.
    """
    removed = removed_lines(spark, docs).select(F.struct(F.col("doc_id").alias("id"), "removed").alias("_lines"))
    rows = docs.select(F.struct(*docs.columns).alias("_row")).join(removed.hint("merge"), F.col("_row.doc_id") == F.col("_lines.id"), "left")
    # The pieces between removed lines are cut out as slices, so the time is in proportion to the text.
    lines = rows.withColumn("_all", F.split("_row.text", "\n"))
    starts = F.concat(F.array(F.lit(-1)), "_lines.removed")
    ends = F.concat("_lines.removed", F.array(F.size("_all")))
    pieces = F.zip_with(starts, ends, lambda lo, hi: F.slice("_all", lo + 2, hi - lo - 1))
    kept = F.array_join(F.flatten(pieces), "\n")
    text = F.when(F.col("_lines").isNull(), F.col("_row.text")).otherwise(kept)
    changed = lines.select("_row", "_lines", text.alias("_text")).where(F.col("_lines").isNull() | F.col("_text").rlike(r"[\p{L}\p{N}]"))
    replaced = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        length = F.length("_text").cast(docs.schema["n_chars"].dataType)
        replaced["n_chars"] = F.when(F.col("_lines").isNull(), F.col("_row.n_chars")).otherwise(length)
    return changed.select(*[replaced.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def documents_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat others."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    removed = removed_lines(spark, docs)
    sizes = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return sizes.join(removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )
