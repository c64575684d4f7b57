"""Texts as sequences of distinct chunks, for tokenizers that split before single spaces.

Byte-level BPE tokens never reach across a single space between two visible characters,
nor from an ASCII letter to a punctuation mark, so a text may be cut there and each
distinct chunk encoded once for a whole batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clickfeed.llm import buffers

#: Lead bytes of the characters beyond ASCII that count as white space; no cut beside them.
_WIDE_SPACES = (0xC2, 0xE1, 0xE2, 0xE3)


def _table(values) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(values)] = True
    return out


_BLANK = _table([*range(33), 127])
_LEAD = _table(_WIDE_SPACES)
_LETTER = _table([*range(65, 91), *range(97, 123)])
_MARK = _table([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def chunk_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of the chunks of a piece; every document starts a chunk of its own."""
    cut = np.zeros(len(data), dtype=bool)
    if len(data) > 2:
        blank = _BLANK[data]
        cut[1:-1] = (data[1:-1] == 32) & ~blank[:-2] & ~blank[2:] & ~_LEAD[data[2:]]
        lead = _LEAD[data]
        cut[2:] &= ~lead[:-2]
        cut[3:] &= ~lead[:-3]
    cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class ChunkedBatch:
    """A batch of texts as numbers of its distinct chunks."""

    def __init__(self, batch: pa.RecordBatch, text: str = "text") -> None:
        known: np.ndarray = np.zeros(0, dtype=np.uint64)
        self.chunks: list[bytes] = []
        order: list[np.ndarray] = []
        self.documents: list[tuple[np.ndarray, np.ndarray]] = []
        for _, data, bounds in buffers.pieces(batch, text, 2 * buffers.PIECE_BYTES):
            starts = chunk_bounds(data, bounds)
            ends = np.append(starts[1:], len(data))
            codes, first, where = np.unique(buffers.span_hashes(data, starts, ends),
                                            return_index=True, return_inverse=True)
            place = np.searchsorted(known, codes)
            found = np.zeros(len(codes), dtype=bool)
            found[place < len(known)] = known[place[place < len(known)]] == codes[place < len(known)]
            numbers = np.empty(len(codes), dtype=np.int32)
            if found.any():
                numbers[found] = np.concatenate(order)[place[found]]
            new = np.flatnonzero(~found)
            numbers[new] = len(self.chunks) + np.arange(len(new))
            raw = data.tobytes()
            self.chunks += [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(),
                                                     strict=True)]
            merged = np.concatenate([known, codes[new]])
            sort = np.argsort(merged, kind="stable")
            order = [np.concatenate([*order, numbers[new]])[sort].astype(np.int32)]
            known = merged[sort]
            self.documents.append((numbers[where], np.searchsorted(starts, bounds)))

    def texts(self, codes: np.ndarray, offsets: np.ndarray):
        """Per piece, all its codes and the document bounds in them.

        Chunk n has the codes from ``offsets[n]`` to ``offsets[n + 1]``.
        """
        for numbers, firsts in self.documents:
            taken, ends = gather(codes, offsets, numbers)
            yield taken, ends[firsts]


def gather(codes: np.ndarray, offsets: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the numbered spans one after another, and where each span starts."""
    sizes = np.diff(offsets)[numbers]
    ends = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.cumsum(sizes, out=ends[1:])
    step = np.ones(int(ends[-1]), dtype=np.int64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return codes[:0], ends
    begins = offsets[numbers[full]]
    step[0] = begins[0]
    step[ends[full[1:]]] = begins[1:] - (begins[:-1] + sizes[full[:-1]] - 1)
    return codes[np.cumsum(step)], ends
