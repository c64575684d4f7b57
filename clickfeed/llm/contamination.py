"""Benchmark passages in documents, copied or paraphrased.

Documents become overlapping passages.  An index of each item's rarest words gives every
passage that can share enough words with it.  The longest common subsequence of words then
tells a copy by itself.  A looser match counts as a paraphrase if it is also near the item in
a latent space: a randomised SVD of all passages, weighted by TF-IDF over the words of the
benchmark and computed where the passages are.  Chance matches of common words are not.

The benchmark is a fixed test set and is held by every task; documents are not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.llm import bloom, buffers
from clickfeed.session import cut_lineage, table

#: Words between the starts of passages; a passage is two steps long.
STEP = 20
DIMENSIONS = 128
#: Least cosine of a paraphrase, and least share of an item's words in common order.
COSINE = 0.45
SHARED = 0.6
#: Share of an item's words that makes a copy, whatever the words around it.
COPIED = 0.9
#: Words in more than this share of the passages tell little; each item keeps its rarest.
COMMON = 0.003
RAREST = 8
#: Rare words of an item that a text must have to be compared with it.
SURE = 5

_WORD_BYTES = np.array([c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32
                        for c in range(256)], dtype=np.uint8)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (letters and digits, A-Z as a-z), and each document's first."""
    plain = _WORD_BYTES[data]
    starts, ends, firsts = buffers.word_spans(plain, bounds)
    return buffers.span_hashes(plain, starts, ends), firsts


@dataclass
class Benchmark:
    """Items as numbers of their words; ``words`` are the sorted hashes of all of them."""

    ids: list
    items: list[np.ndarray]
    answers: list[np.ndarray]
    words: np.ndarray

    @classmethod
    def collect(cls, table: DataFrame) -> Benchmark:
        """Read items with at least one word.  A column ``answer`` may hold their answers."""
        answer = F.col("answer") if "answer" in table.columns else F.lit("")
        rows = table.select("item_id", "text", F.coalesce(answer, F.lit("")).alias("answer")).collect()
        found = []
        for row in rows:
            texts = [np.frombuffer((row[c] or "").encode(), dtype=np.uint8) for c in ("text", "answer")]
            codes = [_words(x, np.array([0, len(x)]))[0] for x in texts]
            if len(codes[0]):
                found.append((row["item_id"], *codes))
        words = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(x for _, a, b in found for x in (a, b))]))
        return cls([i for i, *_ in found], *([np.searchsorted(words, f[k]) for f in found] for k in (1, 2)), words)


def _numbered(known: np.ndarray):
    """Texts as numbers of benchmark words, -1 for all others."""
    def number(batches):
        for batch in batches:
            out = []
            for _, data, bounds in buffers.pieces(batch):
                codes, firsts = _words(data, bounds)
                at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                terms = np.where(known[at] == codes, at, -1).astype("<i4")
                out += [terms[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "terms": pa.array(out, pa.binary())})

    return number


@dataclass
class _Steps:
    """The telling words of a batch by step of ``STEP`` words; a passage is a step and the next."""

    terms: np.ndarray
    step: np.ndarray
    #: For each step: its document and whether the next one belongs to it too.
    document: np.ndarray
    joined: np.ndarray
    #: All words and the first of each document; first step of each document.
    words: np.ndarray
    firsts: np.ndarray
    first_steps: np.ndarray

    def step_of(self, at: np.ndarray) -> np.ndarray:
        """The steps of the words at these places."""
        return _step_of(at, self.firsts, self.first_steps)

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """Sums of ``rows`` (one per telling word) over each step."""
        sums = np.zeros((len(self.document), rows.shape[1]), dtype=np.float32)
        if len(rows):
            starts = np.flatnonzero(np.diff(self.step, prepend=-1))
            sums[self.step[starts]] = np.add.reduceat(rows, starts)
        return sums

    def passages(self, rows: np.ndarray) -> np.ndarray:
        """Sums of ``rows`` (one per telling word) over each passage."""
        sums = self.sums(rows)
        sums[:-1] += sums[1:] * self.joined[:-1, None]
        return sums


def _step_of(at: np.ndarray, firsts: np.ndarray, first_steps: np.ndarray) -> np.ndarray:
    own = np.searchsorted(firsts, at, side="right") - 1
    return first_steps[own] + (at - firsts[own]) // STEP


def _steps(column: pa.Array, telling: np.ndarray):
    """Batches of a bounded number of words."""
    values = column.to_pylist()
    start = 0
    while start < len(values):
        stop, size = start, 0
        while stop < len(values) and (stop == start or size + len(values[stop]) < buffers.PIECE_BYTES):
            size += len(values[stop])
            stop += 1
        words = np.frombuffer(b"".join(values[start:stop]), dtype="<i4")
        counts = np.array([len(v) // 4 for v in values[start:stop]])
        firsts = np.concatenate([[0], np.cumsum(counts)])
        steps = np.maximum(1, -(-counts // STEP))
        first_steps = np.concatenate([[0], np.cumsum(steps)])
        document = np.repeat(np.arange(len(counts)), steps)
        at = np.flatnonzero((words >= 0) & telling[words])
        yield start, _Steps(words[at], _step_of(at, firsts, first_steps), document,
                            np.append(document[1:] == document[:-1], False), words, firsts, first_steps)
        start = stop


def _idf(numbered: DataFrame, words: int) -> np.ndarray:
    """Inverse document frequency of each benchmark word over all steps of all texts."""
    def count(batches):
        uses, steps = np.zeros(words, dtype=np.int64), 0
        everything = np.ones(words, dtype=bool)
        for batch in batches:
            for _, s in _steps(batch.column("terms"), everything):
                pairs = np.unique(s.step * words + s.terms)
                uses += np.bincount(pairs % words, minlength=words)
                steps += len(s.document)
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.arange(-1, words), pa.int32()),
                                          "n": pa.array(np.concatenate([[steps], uses]), pa.int64())})

    counted = numbered.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n"))
    n = np.zeros(words + 1)
    for term, uses in counted.collect():  # as many rows as the benchmark has words
        n[term + 1] = uses
    return np.log((1 + n[0]) / (1 + n[1:]))


def _latent(numbered: DataFrame, idf: np.ndarray, telling: np.ndarray, items: list) -> np.ndarray:
    """Coordinates of the benchmark's words in the leading latent space of all passages.

    The benchmark's items count as passages too, with half of the weight, so that words
    rare in the documents have their place in the space.  With A the passages by words,
    the result is an orthonormal basis of A'A times a random matrix.  Cosines are the same in any basis of that space, so it needs no rotation to
    the singular vectors themselves.
    """
    size = min(DIMENSIONS, len(idf))
    random = np.random.default_rng(17).standard_normal((len(idf), size)).astype(np.float32)
    weight = (idf * telling).astype(np.float32)[:, None]
    random *= weight

    def project(batches):
        total = np.zeros((len(idf), size))
        for batch in batches:
            for _, s in _steps(batch.column("terms"), telling):
                if not len(s.terms):
                    continue
                found = s.passages(random[s.terms])
                found[1:] += found[:-1] * s.joined[:-1, None]  # each step lies in two passages
                order = np.argsort(s.terms, kind="stable")
                starts = np.flatnonzero(np.diff(s.terms[order], prepend=-1))
                total[s.terms[order][starts]] += np.add.reduceat(found[s.step[order]], starts)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), *(pa.array(total[used, j]) for j in range(size))],
            names=["term", *(f"v{j}" for j in range(size))])

    columns = [f"v{j}" for j in range(size)]
    summed = (numbered.select("terms").mapInArrow(project, "term int, " + ", ".join(f"{c} double" for c in columns))
              .groupBy("term").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
    total = np.zeros((len(idf), size))
    total[summed["term"]] = summed[columns]
    own = np.zeros_like(total)
    for item in map(np.unique, items):
        own[item] += random[item].sum(axis=0)
    total, own = total * weight, own * weight
    basis, _ = np.linalg.qr(total / (np.linalg.norm(total) + 1e-9) + own / (np.linalg.norm(own) + 1e-9))
    return basis.astype(np.float32) * weight


class _RareWords:
    """Finds every passage whose surroundings can hold ``least`` of an item's words in order.

    Such a text lacks at most the rest of the item's words.  So of as many of its rarest
    words, and ``SURE`` more, it has ``SURE`` at least; few other texts have.
    """

    def __init__(self, items: list[np.ndarray], idf: np.ndarray, least: float):
        sizes = np.array([len(item) for item in items])
        needed = np.ceil(least * sizes - 1e-9).astype(int)
        self.sure = np.minimum(SURE, needed)
        rarest = [item[np.lexsort((item, -idf[item]))][:n]
                  for item, n in zip(items, sizes - needed + self.sure, strict=True)]
        words = np.concatenate(rarest)
        order = np.argsort(words, kind="stable")
        #: The items of each word, once for each time that they have it.
        self.items = np.repeat(np.arange(len(items)), [len(r) for r in rarest])[order]
        self.firsts = np.searchsorted(words[order], np.arange(len(idf) + 1))
        #: Steps around a passage that the text compared with an item reaches into.
        self.around = -(-sizes // STEP)

    def candidates(self, s: _Steps) -> np.ndarray:
        """Sorted numbers, each a passage times the number of items plus an item."""
        uses = np.diff(self.firsts)
        at = np.flatnonzero((s.words >= 0) & (uses > 0)[s.words])
        step, word = np.divmod(np.unique(s.step_of(at) * len(uses) + s.words[at]), len(uses))
        n = uses[word]
        place = np.arange(n.sum()) + np.repeat(self.firsts[word] - np.cumsum(n) + n, n)
        item, step = np.divmod(np.sort(self.items[place] * len(s.document) + np.repeat(step, n)), len(s.document))
        # Runs of as many finds as an item needs, close enough for one passage.
        last = np.arange(len(item)) + self.sure[item] - 1
        run = np.flatnonzero(last < len(item))
        last = last[run]
        run, last = (x[(item[last] == item[run]) & (s.document[step[last]] == s.document[step[run]])
                       & (step[last] - step[run] < 2 + 2 * self.around[item[run]])] for x in (run, last))
        item, own, around = item[run], s.document[step[run]], self.around[item[run]]
        start = np.maximum(step[last] - 1 - around, s.first_steps[own])
        n = np.minimum(step[run] + around + 1, s.first_steps[own + 1]) - start
        passage = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
        return np.unique(passage * len(self.sure) + np.repeat(item, n))


def _cosines(s: _Steps, place: np.ndarray, wanted: np.ndarray, passage: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Cosine of each passage, or of the nearer of its two steps, with the item beside it.

    A short item can drown in a whole passage, and one cut by a step's end in a single step.
    """
    sums = s.sums(place[s.terms])
    out = np.zeros(len(item), dtype=np.float32)
    for start in range(0, len(item), 1 << 14):
        part = slice(start, start + (1 << 14))
        first = sums[passage[part]]
        second = sums[np.minimum(passage[part] + 1, len(sums) - 1)] * s.joined[passage[part], None]
        for found in (first + second, first, second):
            near = np.einsum("ij,ij->i", found, wanted[item[part]]) / (np.linalg.norm(found, axis=1) + 1e-9)
            out[part] = np.maximum(out[part], near)
    return out


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence (bit-parallel: one bit per item word)."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    free = every
    for word in text.tolist():
        if hit := free & places.get(word, 0):
            free = (free + hit | free & ~hit) & every
    return len(item) - free.bit_count()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Returns doc_id, item_id, cosine (of its best passage) and shared: the share of the
    item's words that the document has in the same order close together.  Every copy (0.9
    shared) is found; from 0.6 on, a passage counts if its cosine is at least 0.45.  If
    the benchmark has an ``answer``, a paraphrase (less than 0.9 shared) counts only with
    all words of the answer near it.  Null and empty texts hold nothing; an empty benchmark
    gives no rows.  Rows that repeat a document are judged one by one.
    """
    items = Benchmark.collect(benchmark)
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, shared double"
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    numbered = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        _numbered(items.words), f"doc_id {kinds[0]}, terms binary"), "numbered-texts")
    idf = _idf(numbered, len(items.words))
    telling = idf > -np.log(COMMON)
    for item in items.items:
        telling[sorted(set(item.tolist()), key=lambda w: -idf[w])[:RAREST]] = True
    place = _latent(numbered, idf, telling, items.items)
    wanted = np.array([place[np.unique(item)].sum(axis=0) for item in items.items])
    wanted /= np.linalg.norm(wanted, axis=1, keepdims=True) + 1e-9
    alike, copied = (_RareWords(items.items, idf, least) for least in (SHARED, COPIED))
    item_kind = benchmark.schema["item_id"].dataType

    def search(batches):
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for start, s in _steps(batch.column("terms"), telling):
                pairs = alike.candidates(s)
                cosines = _cosines(s, place, wanted, *np.divmod(pairs, len(wanted)))
                some = (cosines >= COSINE) | np.isin(pairs, copied.candidates(s))
                for pair, cosine in zip(pairs[some].tolist(), cosines[some].tolist(), strict=True):
                    step, i = divmod(pair, len(wanted))
                    item = items.items[i]
                    own = s.document[step]
                    middle = s.firsts[own] + (step - s.first_steps[own] + 1) * STEP
                    reach = STEP + len(item)
                    text = s.words[max(s.firsts[own], middle - reach):min(s.firsts[own + 1], middle + reach)]
                    shared = common_words(item, text) / len(item)
                    if shared >= COPIED or (shared >= SHARED and cosine >= COSINE
                                            and np.isin(items.answers[i], text).all()):
                        key = start + own, i
                        best[key] = max(best.get(key, (0.0, 0.0)), (shared, cosine))
            rows = np.array([d for d, _ in best], dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(rows)),
                "item_id": pa.array([items.ids[i] for _, i in best], _arrow(item_kind)),
                "cosine": pa.array([c for _, c in best.values()], pa.float64()),
                "shared": pa.array([x for x, _ in best.values()], pa.float64())})

    return numbered.mapInArrow(search, schema)


def _arrow(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay."""
    leaks = find_leaks(docs, benchmark).where("doc_id is not null").select("doc_id").distinct()
    return bloom.split_by_keys(docs, "doc_id", cut_lineage(leaks, "leaks"))[1]


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
