"""Words of many texts at once: runs of bytes in an Arrow column, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PIECE = 4_194_304  # bytes of text that are worked on at a time, unless one text is longer
PADDING = 16  # zero bytes after the texts, so that words can be read eight bytes at a time

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MASKS = np.array([(2**64 - 1) << (64 - 8 * n) & (2**64 - 1) for n in range(9)], np.uint64)


def pieces(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Successive rows of a batch with the bytes of their texts and where each text starts.

    A-Z are lowered.  A line feed follows each text, so no word spans two.
    A null text is empty.
    """
    if not batch.num_rows:
        return
    nothing, line_feed = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    ended = pc.binary_join_element_wise(pc.fill_null(batch.column(text).cast(pa.large_string()), nothing), nothing, line_feed)
    at = np.frombuffer(ended.buffers()[1], np.int64, len(ended) + 1, 8 * ended.offset)
    data = np.frombuffer(ended.buffers()[2], np.uint8)
    first = 0
    while first < len(ended):
        last = max(first + 1, int(np.searchsorted(at, at[first] + PIECE, "right")) - 1)
        low = np.zeros(at[last] - at[first] + PADDING, np.uint8)
        np.take(_LOWER, data[at[first] : at[last]], out=low[:-PADDING])
        yield batch.slice(first, last - first), low, at[first:last] - at[first]
        first = last


def runs(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes ``b`` with ``inside[b]``, which a line feed must not be."""
    edges = np.flatnonzero(np.diff(inside[data[:-PADDING]], prepend=False))
    return edges[::2], edges[1::2]


def eight_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The up to eight bytes from each start on as one number each, in byte order, filled up with zeros."""
    windows = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    return windows[starts].astype(np.uint64) & _MASKS[np.clip(lengths, 0, 8)]


def hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    found = lengths.astype(np.uint64)
    left = np.arange(len(starts))
    for at in range(0, 64, 8):
        found[left] = _mixed(found[left] ^ eight_bytes(data, starts[left] + at, lengths[left] - at))
        left = left[lengths[left] > at + 8]
    for i in left:
        found[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return found


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number, one to one."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))
