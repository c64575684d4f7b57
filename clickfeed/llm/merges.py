"""Byte-level BPE encoding and decoding by replaying the merges over a whole batch.

The distinct pieces of a batch lie in one array of tokens.  An index from each mergeable
pair to its positions lets every merge run once, in rank order, over all pieces at the
same time; only the pairs beside a merged one are looked up again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from clickfeed.llm import buffers, chunks
from clickfeed.session import table

#: Splits a text into the pieces that merges never cross; belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text whose distinct pieces are held at once.
BATCH_BYTES = 4 << 20

_NONE = np.iinfo(np.int32).max


class Codec:
    """Encodes and decodes with the ranks of a vocabulary (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.pattern = ranks, pattern
        self._ready = False

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern, "_ready": False}

    @classmethod
    def from_file(cls, path: str) -> Codec:
        """Read a rank file: one token a line, its bytes in base64 and its rank."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _prepare(self) -> None:
        if self._ready:
            return
        self.split = regex.compile(self.pattern).findall
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.width = max(self.ranks.values()) + 1
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        keys = np.array([*pairs, np.iinfo(np.int64).max], dtype=np.int64)
        ranks = np.array([*pairs.values(), _NONE], dtype=np.int32)
        order = np.argsort(keys)
        self.keys, self.results = keys[order], ranks[order]
        self.from_bytes = np.full((256, 256), _NONE, dtype=np.int32)
        at = np.arange(256)
        self.from_bytes[:] = self._rank(self.bytes[at][:, None], self.bytes[at][None, :])
        spelled = [b""] * self.width
        for token, rank in self.ranks.items():
            spelled[rank] = token
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.letter_bounds = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])
        self._ready = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.results[at], _NONE)

    def _replay(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the pieces that lie between ``bounds`` in ``data``, and their bounds."""
        size = len(data)
        token = np.append(self.bytes[data], -1).astype(np.int32)
        after = np.arange(1, size + 2, dtype=np.int32)
        before = np.arange(-1, size, dtype=np.int32)
        ends = np.zeros(size + 1, dtype=bool)  # last token of a piece
        ends[bounds[1:] - 1] = True
        pair = np.full(size + 1, _NONE, dtype=np.int32)
        inner = np.flatnonzero(~ends[:size])
        pair[inner] = self.from_bytes[data[inner], data[inner + 1]]

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(at: np.ndarray) -> None:
            ranks = pair[at]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            lower = 0
            for upper in [*cuts.tolist(), len(at)]:
                rank = int(ranks[lower])
                if rank in index:
                    index[rank].append(at[lower:upper])
                else:
                    index[rank] = [at[lower:upper]]
                    heapq.heappush(queue, rank)
                lower = upper

        if len(first := np.flatnonzero(pair != _NONE)):
            note(first)
        while queue:
            rank = heapq.heappop(queue)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[pair[at] == rank]
            if len(at) > 1 and (touching := after[at[:-1]] == at[1:]).any():
                # Of pairs that overlap, the leftmost merges, then every other one.
                run = np.concatenate([[0], np.where(touching, 0, np.arange(1, len(at)))])
                at = at[(np.arange(len(at)) - np.maximum.accumulate(run)) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follow = after[gone]
            token[at], token[gone] = rank, -1
            pair[gone] = _NONE
            ends[at] = ends[gone]
            after[at] = follow
            before[np.minimum(follow, size)] = at
            left = before[at]
            left = left[left >= 0]
            touched = np.concatenate([at, left[~ends[left]]])
            right = after[touched]
            pair[touched] = np.where(ends[touched], _NONE,
                                     self._rank(token[touched], token[np.minimum(right, size)]))
            touched = touched[pair[touched] != _NONE]
            if len(touched):
                note(touched)
        kept = np.flatnonzero(token >= 0)
        return token[kept], np.searchsorted(kept, bounds)

    def encode_chunks(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all chunks, and the bounds of each chunk in them."""
        self._prepare()
        numbers: dict[str, int] = {}
        order: list[int] = []
        firsts = [0]
        for chunk in found:
            order += [numbers.setdefault(piece, len(numbers)) for piece in self.split(chunk.decode())]
            firsts.append(len(order))
        pieces = [piece.encode() for piece in numbers]
        whole = np.array([self.ranks.get(piece, -1) for piece in pieces], dtype=np.int32)
        rest = np.flatnonzero(whole < 0)
        codes, bounds = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        if len(rest):
            data = np.frombuffer(b"".join([pieces[i] for i in rest]), dtype=np.uint8)
            codes, bounds = self._replay(data, np.concatenate([[0], np.cumsum([len(pieces[i]) for i in rest])]))
        # Whole tokens follow the replayed pieces in one table of codes.
        starts = np.empty(len(pieces), dtype=np.int64)
        sizes = np.ones(len(pieces), dtype=np.int64)
        starts[rest], sizes[rest] = bounds[:-1], np.diff(bounds)
        known = np.flatnonzero(whole >= 0)
        starts[known] = len(codes) + np.arange(len(known))
        codes = np.concatenate([codes, whole[known]])
        sizes = sizes[order] if order else np.zeros(0, dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        at = np.repeat(starts[order] - ends[:-1], sizes) + np.arange(ends[-1]) if order else []
        return codes[np.asarray(at, dtype=np.int64)], ends[firsts]

    def encode_batch(self, batch: pa.RecordBatch):
        """Per piece of the batch: the ids of its texts, and the bounds of each text."""
        for part in buffers.parts(batch, BATCH_BYTES):
            chunked = chunks.ChunkedBatch(part)
            yield from chunked.texts(*self.encode_chunks(chunked.chunks))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, and the bounds of each text in them."""
        self._prepare()
        data, ends = chunks.gather(self.letters, self.letter_bounds, ids)
        return data, ends[bounds]


def _texts(batch: pa.RecordBatch, codec: Codec):
    """For each text: its ids as little-endian unsigned 32-bit integers, and its bytes."""
    for ids, bounds in codec.encode_batch(batch):
        data, places = codec.decode(ids, bounds)
        raw, back = ids.astype("<u4").tobytes(), data.tobytes()
        edges, places = (bounds * 4).tolist(), places.tolist()
        for i in range(len(edges) - 1):
            yield raw[edges[i]:edges[i + 1]], back[places[i]:places[i + 1]]


def encode_texts(docs: DataFrame, codec: Codec) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every whole text.

    No special tokens are read or added.  A null text counts as empty and has no ids.
    """
    def encode(batches):
        for batch in batches:
            ids = [raw for raw, _ in _texts(batch, codec)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_ids(encoded: DataFrame, codec: Codec) -> DataFrame:
    """doc_id and text of rows of :func:`encode_texts`; null ids give a null text."""
    def decode(batches):
        for batch in batches:
            texts = []
            for raw in batch.column("ids").to_pylist():
                ids = np.frombuffer(raw or b"", dtype="<u4").astype(np.int64)
                data, _ = codec.decode(ids, np.array([0, len(ids)]))
                texts.append(None if raw is None else data.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def round_trips(docs: DataFrame, codec: Codec) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids and of the bytes decoded from them."""
    def digest(batches):
        for batch in batches:
            sizes, ids, back = [], [], []
            for raw, data in _texts(batch, codec):
                sizes.append(len(raw) // 4)
                ids.append(hashlib.sha256(raw).hexdigest())
                back.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()),
                "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(back, pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return round_trips(table(spark, data_dir, "documents"), Codec.from_file(ranks_path()))
