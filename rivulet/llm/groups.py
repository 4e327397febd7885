"""Compare the members of many groups pairwise, with large groups cut into blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512


def linked_members(members: DataFrame, similar: Callable[[list[bytes]], np.ndarray], block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar members of each group.

    ``members`` has ``grp`` (long), ``id`` (long), ``n`` (the group's size) and
    ``data`` (binary).  ``similar`` gets the data of some members and returns
    the square boolean matrix of those that are alike.  Every pair of a group
    is compared.  A group of over ``block`` members is cut into blocks, and
    each pair of blocks is compared in a task's turn of its own, so no task
    holds a whole large group.  Of the links found in one turn only a spanning
    forest is returned: it joins the same members and has fewer rows than they.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    turns = (
        members.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("turn"), "id", "data")
        .repartition("turn")
        .sortWithinPartitions("turn")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data in _turns(batches):
            a, b = forest(similar(data), ids)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return turns.mapInArrow(link, "a long, b long")


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The ids and data of each run of equal ``turn``, also where a run spans batches."""
    last, ids, data = None, [], []
    for batch in batches:
        turn = batch.column("turn").to_numpy()
        cuts = [0, *(np.flatnonzero(turn[1:] != turn[:-1]) + 1), len(turn)]
        all_ids = batch.column("id").to_numpy()
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if lo == hi:
                continue
            if turn[lo] != last:
                if len(data) > 1:
                    yield np.concatenate(ids), data
                last, ids, data = turn[lo], [], []
            ids.append(all_ids[lo:hi])
            data += batch.column("data").slice(lo, hi - lo).to_pylist()
    if len(data) > 1:
        yield np.concatenate(ids), data


def forest(alike: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each member to the first of its connected part, for a boolean matrix."""
    left = np.ones(len(ids), bool)
    a, b = [], []
    while left.any():
        first = int(np.argmax(left))
        part = np.zeros(len(ids), bool)
        part[first], front = True, np.array([first])
        while len(front):
            new = alike[front].any(0) & left & ~part
            part |= new
            front = np.flatnonzero(new)
        left &= ~part
        rest = part.copy()
        rest[first] = False
        a.append(np.full(rest.sum(), ids[first]))
        b.append(ids[rest])
    return np.concatenate(a), np.concatenate(b)
