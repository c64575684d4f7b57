"""Whole Arrow batches of text as numpy arrays, so that tasks need no per-row Python.

A batch is cut into pieces of bounded size; a piece is one byte array with the start of
every document in it.  Memory of a task follows the piece size and its longest document,
never the size of the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 20
#: Most bytes that Spark hands to a Python task at once (a longer text comes alone).
BATCH_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to cut batches for Python tasks by their bytes.

    Whole texts make large rows: by Spark's own limit each task would hold 64 MB a batch,
    several times over, in the executor and in its Python worker.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * _ODD)
_STEP = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer piece comes."""

    up = _powers(_STEP, 1)
    down = _powers(_inverse(_STEP), 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_STEP, n), _powers(_inverse(_STEP), n)
        return cls.up, cls.down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans get equal hashes wherever they lie."""
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def pieces(batch: pa.RecordBatch, text: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a batch: (rows, their UTF-8 bytes, document bounds); null text counts as empty.

    ``bounds`` has one entry more than there are rows.  A document longer than ``limit``
    forms a piece of its own and stays whole.
    """
    column = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield (slice(first, last), everything[bounds[first]:bounds[last]],
               bounds[first:last + 1] - bounds[first])
        first = last
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def parts(batch: pa.RecordBatch, limit: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``limit`` bytes of text each, or one longer document."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of bytes other than ASCII white space) that never cross documents.

    Returns starts, ends and the index of the first word of each document, closed by the
    number of words.
    """
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = word
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    starts = np.flatnonzero(word & (~before[:-1] | cut[:-1]))
    after = np.append(word[1:], False)
    ends = np.flatnonzero(word & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def sums_by_document(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per document; ``firsts`` as returned by :func:`word_spans`."""
    total = np.zeros(len(values) + 1, dtype=np.float64)
    np.cumsum(values, out=total[1:])
    return total[firsts[1:]] - total[firsts[:-1]]


def characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a piece and the document bounds counted in code points."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"),
                           dtype=np.uint32)
    lead = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=lead[1:])
    return points, lead[bounds]
