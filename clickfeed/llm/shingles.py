"""Sets of word shingles of whole batches of texts, and signatures to find similar sets.

Two sets with a Jaccard similarity of at least ``SIMILAR`` differ in few shingles.  The
universe of shingles is split by hash into segments, so they agree in all segments but as
many as there are differences.  A set therefore needs to be indexed under a few segments
only: with one segment more than there may be differences, taken in an order common to all
sets, two similar sets always share one.
"""

from __future__ import annotations

import numpy as np

from clickfeed.llm import buffers

SHINGLE = 5
#: Least similarity, as a fraction of whole numbers: exact comparisons need no rounding.
SIMILAR = (3, 4)
#: Each band of set sizes has a number of segments of its own.
SMALL, BAND = 6, 4
#: Cells of the table of frequent shingles.
CELLS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, and their bounds.

    Words are runs of bytes other than ASCII white space, with A-Z as a-z.  A document with
    fewer than five words has all of them as its one shingle; without words it has none.
    """
    plain = _LOWER[data]
    starts, ends, firsts = buffers.word_spans(plain, bounds)
    codes = buffers.span_hashes(plain, starts, ends)
    words = np.diff(firsts)
    if not len(codes):
        return codes, firsts
    left = np.repeat(firsts[1:], words) - np.arange(len(codes))
    total = np.zeros(len(codes), dtype=np.uint64)
    for k in range(SHINGLE):
        shifted = np.zeros_like(codes)
        shifted[:max(0, len(codes) - k)] = codes[k:]
        shifted[left <= k] = 0
        total = buffers.mix64(total + np.uint64(k + 1)) + shifted
    first = np.zeros(len(codes), dtype=bool)
    first[firsts[:-1][words > 0]] = True
    kept = np.flatnonzero((left >= SHINGLE) | first)
    total = buffers.mix64(total[kept])
    document = np.repeat(np.arange(len(words)), words)[kept]
    order = np.lexsort((total, document))
    total, document = total[order], document[order]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (document[1:] != document[:-1])
    return total[new], np.searchsorted(document[new], np.arange(len(words) + 1))


def cells(shingles: np.ndarray) -> np.ndarray:
    """Cell of each shingle in the table of frequent shingles."""
    return (shingles >> np.uint64(44)).astype(np.int64)


def _differences(size: int, other: int) -> int:
    """Most shingles in which similar sets of these sizes differ."""
    return (SIMILAR[1] - SIMILAR[0]) * (size + other) // (SIMILAR[1] + SIMILAR[0])


def _band(size: int) -> int:
    band, limit = 0, SMALL
    while size >= limit:
        band, limit = band + 1, limit * BAND
    return band


def _segment_codes(shingles: np.ndarray, rank: np.ndarray, band: int, count: int) -> np.ndarray:
    """Codes of ``count`` segments of a set, rarest first.

    A segment is as rare as its rarest shingle.  Empty segments come last.
    """
    segments = SMALL * BAND ** band // 2
    place = (shingles % np.uint64(segments)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    place, ordered = place[order], shingles[order]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    code = buffers.mix64(np.add.reduceat(buffers.mix64(ordered + np.uint64(band)), starts))
    rare = np.minimum.reduceat(rank[order], starts)
    code = code[np.lexsort((code, rare))[:count]]
    if len(code) < count:
        empty = np.setdiff1d(np.arange(segments), place)[:count - len(code)]
        code = np.concatenate([code, buffers.mix64(empty.astype(np.uint64) + np.uint64(band << 32))])
    return code


def signatures(shingles: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Codes under which a set is indexed; similar sets share at least one.

    ``rank`` says how frequent each shingle is; any values will do as long as they are the
    same for all sets.  Sets of up to five shingles differ in one at most and are indexed
    whole and with each shingle left out.
    """
    size = len(shingles)
    if not size:
        return shingles
    larger = size * SIMILAR[1] // SIMILAR[0]
    out = []
    # As the smaller set in its own band, and as the larger one beside a set of the band below.
    for band, differences in ((_band(size), _differences(size, larger)),
                              (_band(-(-size * SIMILAR[0] // SIMILAR[1])), None)):
        if differences is None:
            if band == _band(size):
                break
            differences = _differences(size, SMALL * BAND ** band - 1)
        if band:
            out.append(_segment_codes(shingles, rank, band, differences + 1))
        else:
            mixed = buffers.mix64(shingles)
            whole = mixed.sum(dtype=np.uint64)
            out.append(buffers.mix64(np.append(whole - mixed, whole)))
    return np.concatenate(out)
