"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.sinks import materialize


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has the integer columns ``a`` and ``b``; order, repeats and self
    links don't matter, rows with a null are ignored, and an empty table gives
    an empty result.  Large-star and small-star steps alternate until nothing
    changes, which takes about as many passes as the logarithm of the longest
    path.  Each pass writes its links, so a lost executor costs a re-read.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, seen = _written(spark, links)
    while seen["n"]:
        stars, now = _written(spark, _small_star(_large_star(stars)))
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _written(spark: SparkSession, links: DataFrame) -> tuple[DataFrame, dict]:
    """The links, written, and figures by which two sets of links are told apart."""
    figures = Observation()
    marks = [F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % 2**31).alias("x"), F.sum(F.xxhash64("b", "a") % 2**31).alias("y")]
    return materialize(links.observe(figures, *marks), spark, "links"), figures.get


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.toDF("a", "b")).distinct()
