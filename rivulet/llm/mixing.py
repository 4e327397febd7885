"""Mix sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.sinks import materialize
from rivulet.sources.tables import table_path

MAX_REPEATS = 3  # a source's target stops at so many times its size
WEIGHTS = (1, 2, 3)  # of the sources in order, repeating


def words(text: str = "text") -> Column:
    """The number of runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(spark: SparkSession, sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    The sources, ordered by code point with null last, weigh 1, 2, 3, 1, ...
    and share the sum of all sizes by weight.  A source takes three times its
    size at most, and what is left is shared again by weight, until nobody is
    above.  That ends with every target at ``level * weight`` or at its own
    maximum, whichever is less, so one pass over the sources, ordered by the
    level at which each is full, finds the level.  The windows hold one row per
    source, never documents.
    """
    per_source = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), spark, "sources")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS) + 1
    weighed = per_source.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn).alias("weight"),
        (F.col("source_size") * MAX_REPEATS).alias("most"),
    ).withColumn("full_at", F.col("most") / F.col("weight"))
    by_level = Window.orderBy("full_at", "weight", "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    # Each row's level takes the sources before it as full.  It rises while that is right and falls afterwards.
    levels = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    return materialize(levels.select("source", "source_size", target.alias("target")), spark, "targets")


def plan_mix(spark: SparkSession, docs: DataFrame, seed: int = 17) -> DataFrame:
    """Add a struct ``mix`` to every row: ``size``, ``source_size``, ``target`` and ``copies``.

    A source's rate is its target over its size.  Each document is taken
    floor(rate) times, and once more with the fraction as probability, drawn
    from a hash of its doc_id and the seed: a rerun draws the same.  Reads
    ``doc_id``, ``source`` and ``text``.  Null is a source like any other, texts
    without a word have size 0, rows that repeat a doc_id draw alike, a source
    without a word is taken 0 times, and an existing column ``mix`` is replaced.
    """
    sized = docs.withColumn("mix", F.struct(words().alias("size")))
    targets = source_targets(spark, sized.select("source", F.col("mix.size").alias("size")))
    targets = targets.select(F.struct("*").alias("_target"))
    rate = F.when(F.col("_target.source_size") > 0, F.col("_target.target") / F.col("_target.source_size")).otherwise(0.0)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) / 2.0**52
    copies = (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")).cast("int")
    return sized.join(targets, F.col("source").eqNullSafe(F.col("_target.source"))).withColumn(
        "mix",
        F.struct("mix.size", F.col("_target.source_size"), F.col("_target.target"), copies.alias("copies")),
    ).drop("_target")


def mix(spark: SparkSession, docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate says, with its own columns."""
    planned = plan_mix(spark, docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row")), seed)
    return planned.where("mix.copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "mix.copies"))).select("_row.*")


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    planned = plan_mix(spark, spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source", "text"))
    return planned.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )
