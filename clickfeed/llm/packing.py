"""Token files: ids of every document, compressed by a Re-Pair grammar per block.

Texts are encoded in document order and cut into blocks.  In each block frequent pairs of
neighbouring symbols are replaced by a new symbol, again and again; the replaced pairs are
the rules of the block's grammar.  With each rule goes the number of ids it stands for, so
a reader finds any document or id by summing lengths, without expanding what lies before.

A token file is a Parquet folder with one row per block:

=============  ====================================================================
part, before   partition in document order; ids in it before this block
tokens         number of ids in the block
doc_ids        one signed 64-bit integer per document (0 where ``unnamed``)
unnamed        one byte per document: 1 if its id is null
bounds         documents + 1 symbol positions, unsigned 32-bit
symbols        unsigned 16-bit: ids, or ``vocabulary`` + number of a rule
rules          two symbols per rule, unsigned 16-bit
lengths        number of ids each rule stands for, unsigned 32-bit
=============  ====================================================================

All integers are little-endian.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.llm import chunks
from clickfeed.session import run_dir, table

END = 2
LEAST_GAIN = 0.01  # rounds end when one saves less than this share of the symbols
RULES_PER_ROUND = 2048
LEAST_USES = 24  # a rule must replace that many pairs
WORDS = 1024  # encoded in one go
_CELLS = 20  # bits of the table that counts pairs

_BLOCK = ("part int, before long, tokens long, vocabulary int, doc_ids binary, unnamed binary, "
          "bounds binary, symbols binary, rules binary, lengths binary")


def _alternate(hits: np.ndarray) -> np.ndarray:
    """Positions of hits such that no two are neighbours, from the left of each run."""
    at = np.flatnonzero(hits)
    if len(at):
        start = np.concatenate([[True], np.diff(at) > 1])
        first = np.maximum.accumulate(np.where(start, at, 0))
        at = at[(at - first) % 2 == 0]
    return at


def compress(ids: np.ndarray, bounds: np.ndarray, vocabulary: int):
    """Replace frequent pairs inside documents: (symbols, bounds, rules, lengths)."""
    symbols = ids.astype(np.uint16)
    last = np.zeros(len(symbols), dtype=bool)
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    rules: list[np.ndarray] = []
    lengths = np.zeros(0, dtype=np.uint32)
    before = 2 * len(symbols)
    while 1 < len(symbols) <= before * (1 - LEAST_GAIN):
        before = len(symbols)
        room = min(RULES_PER_ROUND, (1 << 16) - vocabulary - len(lengths))
        if room <= 0:
            break
        pairs = symbols[:-1].astype(np.uint32) << np.uint32(16) | symbols[1:]
        cells = (pairs * np.uint32(2654435761)) >> np.uint32(32 - _CELLS)
        counts = np.bincount(cells, minlength=1 << _CELLS)
        best = np.flatnonzero(counts >= LEAST_USES)
        if len(best) > room:
            best = best[np.argpartition(-counts[best], room)[:room]]
        # One pair stands for each cell; others that fall into it wait for a later round.
        rule_of = np.full(1 << _CELLS, -1, dtype=np.int32)
        rule_of[best] = np.arange(len(best))
        number = rule_of[cells]
        near = np.flatnonzero((number >= 0) & ~last[:-1])
        pair_of = np.zeros(len(best), dtype=np.uint32)
        pair_of[number[near]] = pairs[near]
        near = near[pairs[near] == pair_of[number[near]]]
        hits = np.zeros(len(pairs), dtype=bool)
        hits[near] = True
        at = _alternate(hits)
        uses = np.bincount(number[at], minlength=len(best))
        used = np.flatnonzero(uses >= LEAST_USES)
        if not len(used):
            break
        renumber = np.full(len(best), -1, dtype=np.int32)
        renumber[used] = np.arange(len(used))
        at = at[renumber[number[at]] >= 0]
        parts = np.column_stack([pair_of[used] >> np.uint32(16), pair_of[used] & np.uint32(0xFFFF)])
        sizes = np.concatenate([np.ones(vocabulary, dtype=np.uint32), lengths])[parts].sum(axis=1)
        symbols[at] = vocabulary + len(lengths) + renumber[number[at]]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(parts.astype(np.uint16))
        lengths = np.concatenate([lengths, sizes.astype(np.uint32)])
    edges = np.zeros(len(bounds), dtype=np.int64)
    full = bounds[1:] > bounds[:-1]
    edges[1:][full] = np.flatnonzero(last) + 1
    return (symbols, np.maximum.accumulate(edges),
            np.concatenate(rules) if rules else np.zeros((0, 2), dtype=np.uint16), lengths)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that symbols stand for."""
    bounds = np.concatenate([np.arange(vocabulary + 1), vocabulary + np.cumsum(lengths, dtype=np.int64)])
    ids = np.empty(int(bounds[-1]), dtype=np.int32)
    ids[:vocabulary] = np.arange(vocabulary)
    for rule, (left, right) in enumerate(rules.tolist(), vocabulary):
        middle = bounds[rule] + bounds[left + 1] - bounds[left]
        ids[bounds[rule]:middle] = ids[bounds[left]:bounds[left + 1]]
        ids[middle:bounds[rule + 1]] = ids[bounds[right]:bounds[right + 1]]
    return chunks.gather(ids, bounds, symbols)[0]


#: Ids of common chunks, kept by a worker from task to task; bounded.
_KNOWN: dict[bytes, bytes] = {}
MOST_KNOWN = 200_000


def _encode(encoder, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all chunks, and the bounds of each chunk in them."""
    values = [_KNOWN.get(chunk) for chunk in found]
    missing = [i for i, value in enumerate(values) if value is None]
    codes, bounds = _encode_new(encoder, [found[i] for i in missing])
    raw, edges = codes.tobytes(), (bounds * 4).tolist()
    for i, start, end in zip(missing, edges[:-1], edges[1:], strict=True):
        values[i] = raw[start:end]
    for i in missing[:max(0, MOST_KNOWN - len(_KNOWN))]:
        _KNOWN[found[i]] = values[i]
    return (np.frombuffer(b"".join(values), dtype=np.int32),
            np.concatenate([[0], np.cumsum([len(v) // 4 for v in values])]).astype(np.int64))


def _encode_new(encoder, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encode chunks, words many at a time, one a line.

    The tokenizer splits at line ends, and the line ends' own id tells the words apart.
    """
    texts = [chunk.decode() for chunk in found]
    word = np.array([t[:1] == " " and t[1:].split() == [t[1:]] for t in texts], dtype=bool)
    line_end = encoder.encode("\n", add_special_tokens=False).ids
    order = np.concatenate([np.flatnonzero(word), np.flatnonzero(~word)])
    words, rest = ([texts[i] for i in np.flatnonzero(x)] for x in (word, ~word))
    joined = ["\n".join(words[i:i + WORDS]) + "\n" for i in range(0, len(words), WORDS)]
    flat = _ids(encoder, joined)[0]
    ends = np.flatnonzero(flat == line_end[0])
    if len(line_end) != 1 or len(ends) != len(words):
        raise ValueError("the tokenizer does not keep line ends apart from the words between them")
    codes, offsets = _ids(encoder, rest)
    sizes = np.concatenate([np.diff(ends, prepend=-1) - 1, np.diff(offsets)]).astype(np.int64)
    codes = np.concatenate([flat[flat != line_end[0]], codes])
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return chunks.gather(codes, np.concatenate([[0], np.cumsum(sizes)]), place)


def _ids(encoder, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = [np.array(x.ids, dtype=np.int32) for start in range(0, len(texts), 10_000)
             for x in encoder.encode_batch_fast(texts[start:start + 10_000], add_special_tokens=False)]
    return (np.concatenate([np.zeros(0, dtype=np.int32), *found]),
            np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64))


def _packer(tokenizer: str):
    """Function from batches of texts in document order to blocks."""
    def pack(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        encoder = Tokenizer.from_str(tokenizer)
        encoder.encode_special_tokens = True  # their strings in a text are ordinary text
        if _KNOWN.get(b"") != tokenizer.encode():
            _KNOWN.clear()
            _KNOWN[b""] = tokenizer.encode()  # no chunk is empty
        vocabulary, before = encoder.get_vocab_size(), 0
        for batch in batches:
            chunked = chunks.ChunkedBatch(batch)
            codes, offsets = _encode(encoder, chunked.chunks)
            row = 0
            for ids, bounds in chunked.texts(codes, offsets):
                names = batch.column("doc_id").slice(row, len(bounds) - 1)
                row += len(names)
                ids = np.insert(ids, bounds[1:], END)
                bounds = bounds + np.arange(len(bounds))
                symbols, edges, rules, lengths = compress(ids, bounds, vocabulary)
                arrays = {
                    "doc_ids": names.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"),
                    "unnamed": names.is_null().to_numpy(zero_copy_only=False).astype("u1"),
                    "bounds": edges.astype("<u4"), "symbols": symbols.astype("<u2"),
                    "rules": rules.astype("<u2"), "lengths": lengths.astype("<u4")}
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "before": pa.array([before], pa.int64()), "tokens": pa.array([len(ids)], pa.int64()),
                    "vocabulary": pa.array([vocabulary], pa.int32()),
                    **{name: pa.array([x.tobytes()], pa.binary()) for name, x in arrays.items()}})
                before += len(ids)

    return pack


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Encode every whole text, end it with id 2 and write a token file in id order.

    Null texts count as empty; documents without an id come first.  ``tokenizer_path`` is a
    file of the tokenizers library with at most 60,000 ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    ordered.mapInArrow(_packer(tokenizer), _BLOCK).write.parquet(folder)


def _unpack(block: dict):
    """Per document of a block: id, position of its first id in the partition, its ids."""
    read = {name: np.frombuffer(block[name], dtype=kind) for name, kind in (
        ("doc_ids", "<i8"), ("unnamed", "u1"), ("bounds", "<u4"), ("symbols", "<u2"), ("rules", "<u2"),
        ("lengths", "<u4"))}
    size = np.concatenate([np.ones(block["vocabulary"], dtype=np.int64), read["lengths"]])
    ends = np.concatenate([[0], np.cumsum(size[read["symbols"]])])[read["bounds"]]
    ids = expand(read["symbols"], read["rules"].reshape(-1, 2), read["lengths"], block["vocabulary"])
    for i, name in enumerate(read["doc_ids"].tolist()):
        yield (None if read["unnamed"][i] else name, block["before"] + int(ends[i]),
               ids[ends[i]:ends[i + 1]].astype("<u4"))


def _read(spark: SparkSession, folder: str, column: str, kind: str, value) -> DataFrame:
    blocks = spark.read.parquet(folder)
    sums = blocks.groupBy("part").agg(F.sum("tokens").alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for row in sums:  # one per partition of the writer
        starts[row["part"]] = total
        total += row["n"]

    def read(batches):
        for batch in batches:
            for block in batch.to_pylist():
                names, places, sizes, values = [], [], [], []
                for name, place, ids in _unpack(block):
                    names.append(name)
                    places.append(starts[block["part"]] + place)
                    sizes.append(len(ids))
                    values.append(value(ids))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(names, pa.int64()), "start": pa.array(places, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                    column: pa.array(values, pa.binary() if kind == "binary" else pa.int64())})

    return blocks.mapInArrow(read, f"doc_id long, start long, n_tokens long, {column} {kind}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids (unsigned 32-bit, little-endian) of a token file."""
    return _read(spark, folder, "ids", "binary", lambda ids: ids.tobytes())


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids of every document in a token file."""
    return _read(spark, folder, "ids_crc32", "long", lambda ids: zlib.crc32(ids.tobytes()))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file and read back where each lies and its checksum."""
    folder = run_dir(spark, "tokens")
    write_tokens(table(spark, data_dir, "documents"),
                 os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_checksums(spark, folder)
