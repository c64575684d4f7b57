"""Toxicity by a string-kernel support vector machine with Nystroem landmarks.

The kernel compares two words by the letter triples they share as subsequences, gaps
allowed: every triple counts less the longer the stretch it spans.  Words with letters
inserted or left out stay close to the insult they hide.  Landmarks are words that
labelled documents tell apart; they span the space in which the linear machine is
trained.

A sum of kernels with fixed landmarks is linear in the triples, so the trained machine is
folded into one weight per triple.  Tasks then score all words of a batch by look-ups, and
a document by its worst words.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.llm import buffers
from clickfeed.llm.folds import fold, labelled_texts
from clickfeed.session import table

#: Most labelled documents, words of each kind and landmarks to learn from.
LEARN_FROM = 12_000
TOXIC_WORDS = 1_500
CLEAN_WORDS = 60_000
FIRST_WORDS = 5_000  # clean words in each round of training
LANDMARKS = 512
#: Least evidence that a word marks toxicity: toxic documents with it, times the log of how
#: much likelier it is in them.
EVIDENCE = 25

SYMBOLS = 64
DECAY = 0.7
NEAR = 0.8  # value of words that count as insults
SPAN = 6  # most letters from the first to the last of a triple

_GAPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
#: Longest word with a norm of its own; longer ones use that of this length.
_LONGEST = 64


def _symbols(points: np.ndarray) -> np.ndarray:
    """Characters as 1 to 63, white space as 0; A-Z and a-z alike, others by their code."""
    low = np.where((points >= 65) & (points <= 90), points + 32, points)
    low = np.where((low >= 0xC0) & (low <= 0xDE), low + 32, low)
    letter = (low >= 97) & (low <= 122)
    out = np.where(letter, low - 96, 27 + low % 37)
    return np.where((points == 32) | ((points >= 9) & (points <= 13)), 0, out).astype(np.int32)


def _norms() -> np.ndarray:
    length = np.arange(_LONGEST + 1)
    total = sum(np.maximum(0, length - k) * DECAY ** (2 * (k + 1)) for _, k in _GAPS)
    return np.sqrt(np.maximum(total, DECAY ** 6)).astype(np.float32)


_NORMS = _norms()


def _word_ends(symbols: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of symbols other than 0, cut at document bounds."""
    cut = np.zeros(len(symbols) + 1, dtype=bool)
    cut[edges] = True
    full = np.concatenate([[False], symbols > 0, [False]])
    starts = np.flatnonzero(full[1:-1] & (~full[:-2] | cut[:-1]))
    ends = np.flatnonzero(full[1:-1] & (~full[2:] | cut[1:])) + 1
    return starts, ends


def _triples(symbols: np.ndarray, left: np.ndarray):
    """For each gap pattern: its weight, the first positions and the codes of its triples.

    ``left`` has the letters from each position to the end of its word.
    """
    for j, k in _GAPS:
        at = np.flatnonzero(left > k)
        yield DECAY ** (k + 1), at, (symbols[at] * SYMBOLS + symbols[at + j]) * SYMBOLS + symbols[at + k]


def _word_features(words: Iterable[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Triple codes and weights of each word, scaled by the norm of its length."""
    out = []
    for word in words:
        symbols = _symbols(np.array([ord(c) for c in word], dtype=np.int64))
        found = [(code, np.full(len(code), weight)) for weight, _, code in
                 _triples(symbols, np.arange(len(symbols), 0, -1))]
        codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
        value = np.bincount(where, np.concatenate([v for _, v in found]), minlength=len(codes))
        out.append((codes, value / _NORMS[min(len(word), _LONGEST)]))
    return out


def _kernel(rows: list, columns: list) -> np.ndarray:
    codes = np.unique(np.concatenate([c for c, _ in columns]))
    place = np.full(SYMBOLS ** 3, len(codes), dtype=np.int32)
    place[codes] = np.arange(len(codes))
    dense = np.zeros((len(codes) + 1, len(columns)))
    for j, (c, v) in enumerate(columns):
        dense[place[c], j] = v
    return np.array([v @ dense[place[c]] for c, v in rows])


@dataclass
class Machine:
    """The trained machine: a weight per letter triple, a bias, and the slope to scores."""

    triples: np.ndarray
    bias: float
    slope: np.ndarray

    def worst_words(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Two columns per document: its highest word value, and how many words are near it."""
        points, edges = buffers.characters(data, bounds)
        total, starts = self.word_values(_symbols(points), edges)
        out = np.zeros((len(bounds) - 1, 2))
        out[:, 0] = -1
        firsts = np.searchsorted(starts, edges)
        some = firsts[1:] > firsts[:-1]
        if some.any():
            out[some, 0] = np.clip(np.maximum.reduceat(total, firsts[:-1][some]), -1, 1.2)
        out[:, 1] = np.log1p(buffers.sums_by_document(total > NEAR, firsts))
        return out

    def word_values(self, symbols: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The machine's value of each word (1: an insult, -1: a clean word), and its start."""
        starts, ends = _word_ends(symbols, edges)
        if not len(starts):
            return np.zeros(0), starts
        length = ends - starts
        left = np.zeros(len(symbols), dtype=np.int64)
        inside = symbols > 0
        left[inside] = np.repeat(ends, length) - np.flatnonzero(inside)
        value = np.zeros(len(symbols), dtype=np.float32)
        for weight, at, code in _triples(symbols, left):
            value[at] += np.float32(weight) * self.triples[code]
        total = np.add.reduceat(value, starts) / _NORMS[np.minimum(length, _LONGEST)] + self.bias
        return total, starts

    def score(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(worst @ self.slope[:-1] + self.slope[-1], -30, 30)))


def _separate(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss (Newton steps)."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w, active = np.zeros(x.shape[1]), np.ones(len(x), dtype=bool)
    for _ in range(50):
        a, c = x[active], cost[active]
        w = np.linalg.solve(ridge + (a * c[:, None]).T @ a, a.T @ (c * y[active]))
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1]),
                               x.T @ (y - p) - 1e-2 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _telling_words(sample: DataFrame) -> tuple[dict[str, float], list[str]]:
    """Words far more frequent in toxic documents with their evidence, and other words.

    A word counts once for each word before it, so that copies of a passage add no
    evidence.  Counts cover whole sampled texts; only bounded selections reach the driver.
    """
    words = sample.select("label", F.split(F.lower("text"), r"[\x20\x09-\x0D]+").alias("w"))
    pairs = F.transform("w", lambda x, i: F.struct(
        x.alias("word"), F.xxhash64(F.get("w", i - 1)).alias("before")))
    uses = (words.select("label", F.explode(pairs).alias("use")).select("label", "use.*")
            .where("length(word) between 3 and 40").distinct())
    counted = (uses.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
               .withColumn("clean", F.col("n") - F.col("toxic")).persist())
    total = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    share = (total["toxic"] or 0) / max(1, total["clean"] or 0)
    lift = F.col("toxic") / (share * (F.col("clean") + 1) + 1e-9)
    toxic = (counted.where(lift >= 5)
             .select("word", (F.col("toxic") * F.log(lift)).alias("evidence"))
             .where(F.col("evidence") >= EVIDENCE)
             .orderBy(F.col("evidence").desc(), "word").limit(TOXIC_WORDS)).collect()
    clean = counted.where(lift < 2).orderBy(F.xxhash64("word")).limit(CLEAN_WORDS).collect()
    counted.unpersist()
    return {r["word"]: r["evidence"] for r in toxic}, [r["word"] for r in clean]


def _train(insults: list, evidence: np.ndarray, others: list) -> Machine:
    """Train on the features of words; landmarks are the plainest insults and other words."""
    features = [*insults, *others]
    landmarks = [*insults[:LANDMARKS // 2], *others[:LANDMARKS // 2]]
    near = _kernel(features, landmarks)
    size, axes = np.linalg.eigh(_kernel(landmarks, landmarks))
    used = size > 1e-3 * size.max()
    basis = axes[:, used] / np.sqrt(size[used])
    y = np.concatenate([np.ones(len(insults)), -np.ones(len(others))])
    w = _separate(near @ basis, y, np.concatenate([
        evidence * len(others) / evidence.sum(), np.ones(len(others))]))
    triples = np.zeros(SYMBOLS ** 3, dtype=np.float32)
    for weight, (codes, values) in zip(basis @ w[:-1], landmarks, strict=True):
        triples[codes] += weight * values
    return Machine(triples, float(w[-1]), np.zeros(3))


def learn(docs: DataFrame, labels: DataFrame, most: int = LEARN_FROM) -> Machine | None:
    """Train on about ``most`` labelled documents; None if they don't hold both labels."""
    sample = labelled_texts(docs, labels, "toxic", most).where("text is not null").persist()
    toxic, clean = _telling_words(sample)
    if not toxic or not clean:
        return None
    evidence = np.array(list(toxic.values()))
    insults = _word_features(toxic)
    # Clean words join in two rounds: first any, then those that the first machine finds
    # nearest to insults.
    machine = _train(insults, evidence, _word_features(clean[:FIRST_WORDS]))
    points = np.array([ord(c) for c in " ".join(clean)], dtype=np.int64)
    value, _ = machine.word_values(_symbols(points), np.array([0, len(points)]))
    hard = [clean[i] for i in np.argsort(-value, kind="stable")[:FIRST_WORDS]]
    machine = _train(insults, evidence, _word_features(dict.fromkeys([*hard, *clean[:FIRST_WORDS]])))

    def worst(batches):
        for batch in batches:
            found = [machine.worst_words(data, bounds) for _, data, bounds in buffers.pieces(batch)]
            if found:
                x = np.vstack(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), pa.array(x[:, 0]), pa.array(x[:, 1])], names=["label", "a", "b"])

    seen = sample.select("text", "label").mapInArrow(worst, "label int, a double, b double").toPandas()
    sample.unpersist()
    machine.slope = _logistic(seen[["a", "b"]].to_numpy(), seen["label"].to_numpy())
    return machine


def score_documents(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """doc_id, score (0 to 1, higher is more toxic) and predicted (score at least 0.5).

    Whole texts count.  A null or empty text has no words and gets the lowest score;
    without a machine every score is 0.
    """
    def scored(batches):
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for rows, data, bounds in buffers.pieces(batch) if machine else ():
                score[rows] = machine.score(machine.worst_words(data, bounds))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": pa.array(score, pa.float64()),
                "predicted": pa.array(score >= 0.5).cast(pa.int32())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four of five folds."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = score_documents(docs, learn(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
