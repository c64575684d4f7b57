"""Quality scores by Bradley-Terry ranking of document pairs.

Each pair holds a document marked good and one marked bad; logistic loss on the
difference of their features gives one weight per feature, so that the weighted sum ranks
documents.  A quantile of the learning documents' scores then splits good from bad.

Every good document is paired with every bad one.  The loss of a pair depends on the
difference of two scores alone, so documents are summed up by small steps of their score, and
the sums of two steps stand for all pairs between them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.llm import buffers
from clickfeed.llm.folds import fold
from clickfeed.session import table

#: Width of a step of the score, and the number of steps to either side of the mean.
STEP = 0.125
STEPS = 200
#: Score at the quantile that splits good from bad.
GOOD = 0.7


def _features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per document: shares of kinds of characters, and how much words repeat."""
    by = buffers.sums_by_document
    size = np.maximum(1, np.diff(bounds))
    upper = (data >= 65) & (data <= 90)
    lower = ((data >= 97) & (data <= 122)) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    plain = (data == 46) | (data == 44)
    mark = ~(upper | lower | digit | space | plain)
    chars = [by(x, bounds) / size for x in (upper, digit, mark, plain, data == 10)]

    starts, ends, firsts = buffers.word_spans(data, bounds)
    words = np.diff(firsts)
    some = np.maximum(1, words)
    codes = buffers.span_hashes(data, starts, ends)
    document = np.repeat(np.arange(len(words)), words)
    again = np.zeros(len(codes), dtype=bool)
    again[1:] = (codes[1:] == codes[:-1]) & (document[1:] == document[:-1])
    phrase = codes.copy()
    phrase[1:] = buffers.mix64(codes[1:] + codes[:-1] * np.uint64(3))
    order = np.lexsort((phrase, document))
    repeat = np.zeros(len(codes), dtype=bool)
    repeat[1:] = (phrase[order][1:] == phrase[order][:-1]) & (document[order][1:] == document[order][:-1])
    marked = np.zeros(len(codes), dtype=bool)
    if len(codes):
        marked = mark[ends - 1]
    counts = [by(again, firsts) / some, by(repeat, firsts) / some, by(marked, firsts) / some,
              by(ends - starts, firsts) / some / 10, np.log1p(words) / 10, words < 4]
    base = np.column_stack([*chars, *counts])
    return np.column_stack([base, np.sqrt(base[:, [0, 2, 5, 6, 7]])])


def _featured(batches):
    for batch in batches:
        rows = [_features(data, bounds) for _, data, bounds in buffers.pieces(batch)]
        if rows:
            flat = pa.array(np.vstack(rows).ravel(), pa.float64())
            width = rows[0].shape[1]
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, len(flat) + 1, width), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["_id", "x"])


@dataclass
class Ranking:
    """Weights of the features, and the raw score at the splitting quantile."""

    weights: np.ndarray
    scale: np.ndarray
    split: float
    spread: float

    def score(self, features: np.ndarray) -> np.ndarray:
        raw = (features / self.scale) @ self.weights
        steps = np.clip((raw - self.split) / self.spread, -30, 30)
        return 1 / (1 + np.exp(-steps) * (1 - GOOD) / GOOD)


def _sums(rows: DataFrame, slope: np.ndarray | None = None, origin: float = 0.0) -> list[np.ndarray]:
    """For bad and good documents, one matrix per step of the score ``x @ slope - origin``.

    It holds the sums of all products of two of (1, features): rows, features and their squares.
    """
    def summed(batches):
        sums = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            score = np.zeros(len(x)) if slope is None else x @ slope - origin
            step = np.clip(np.floor(score / STEP), -STEPS, STEPS).astype(np.int64) + STEPS
            kind = step * 2 + batch.column("label").to_numpy(zero_copy_only=False)
            x = np.column_stack([np.ones(len(x)), x])
            for k in np.unique(kind):
                part = x[kind == k]
                sums[k] = sums.get(k, 0) + part.T @ part
        for k, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "kind": pa.array(np.full(total.size, k), pa.int64()),
                "cell": pa.array(np.arange(total.size), pa.int64()), "value": pa.array(total.ravel())})

    found = (rows.mapInArrow(summed, "kind long, cell long, value double")
             .groupBy("kind", "cell").agg(F.sum("value").alias("value")).toPandas().sort_values(["kind", "cell"]))
    kinds = found["kind"].unique()
    width = int(np.sqrt(len(found) // max(1, len(kinds))))
    cells = found["value"].to_numpy().reshape(len(kinds), width, width)
    return [cells[kinds % 2 == label] for label in (0, 1)]


def _newton_step(bad: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The next change of the weights under the regularised logistic loss over all pairs."""
    (n, x, xx), (m, y, yy) = ((s[:, 0, 0], s[:, 0, 1:], s[:, 1:, 1:]) for s in (good, bad))
    gap = (x @ weights / n)[:, None] - (y @ weights / m)[None]
    p = 1 / (1 + np.exp(np.clip(gap, -30, 30)))
    pairs = n.sum() * m.sum()
    slope = (x.T @ (p @ m) - y.T @ (p.T @ n)) / pairs - 1e-3 * weights
    v = p * (1 - p)
    cross = x.T @ v @ y
    curve = np.tensordot(v @ m, xx, 1) + np.tensordot(v.T @ n, yy, 1) - cross - cross.T
    return np.linalg.solve(curve / pairs + 1e-3 * np.eye(len(weights)), slope)


def rank(rows: DataFrame) -> Ranking | None:
    """Rank by all pairs of good (``label`` 1) and bad (0) rows of features ``x``; None without both."""
    bad, good = _sums(rows)
    if not len(good) or not len(bad):
        return None
    total = good[0] + bad[0]
    count, mean = total[0, 0], total[0, 1:] / total[0, 0]
    scale = np.sqrt(np.maximum(0, np.diag(total)[1:] / count - mean ** 2)) + 1e-6
    # From (1, features) to (1, features less their mean, by their scale).
    even = np.diag([1, *1 / scale])
    even[1:, 0] = -mean / scale
    weights = np.zeros(len(scale))
    for _ in range(30):
        step = _newton_step(even @ bad @ even.T, even @ good @ even.T, weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
        bad, good = _sums(rows, weights / scale, float(mean @ (weights / scale)))
    spread = np.sqrt(weights @ (even @ total @ even.T)[1:, 1:] @ weights / count)

    def scored(batches):
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(scale))
            yield pa.RecordBatch.from_pydict({"raw": pa.array((x / scale) @ weights, pa.float64())})

    raw = rows.mapInArrow(scored, "raw double")
    wrong = float(bad[:, 0, 0].sum())
    last = raw.agg(F.percentile_approx("raw", F.lit((wrong - 0.5) / float(count)), F.lit(100_000))).first()[0]
    after = raw.where(F.col("raw") > last).agg(F.min("raw")).first()[0]
    split = last if after is None else last + (after - last) * (1 - wrong / float(count))
    return Ranking(weights, scale, split, float(spread) / 4 + 1e-9)


def learn(docs: DataFrame, labels: DataFrame) -> Ranking | None:
    """Rank by every labelled document (quality 1 or 0); None without both kinds.

    Texts become features where they are read, so only those meet the labels.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = docs.select("doc_id", "text").mapInArrow(_featured, f"_id {kind}, x array<double>")
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    rows = features.join(marked, F.col("_id") == F.col("doc_id")).select("label", "x").persist()
    try:
        return rank(rows)
    finally:
        rows.unpersist()


def score_documents(docs: DataFrame, ranking: Ranking | None) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (score at least 0.7) per row.

    Whole texts count; a null or empty text is scored like a text without words.  Without
    a ranking every score is 0.5.
    """
    def scored(batches):
        for batch in batches:
            score = np.full(batch.num_rows, 0.5)
            for rows, data, bounds in buffers.pieces(batch) if ranking else ():
                score[rows] = ranking.score(_features(data, bounds))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": pa.array(score, pa.float64()),
                "predicted": pa.array(score >= GOOD).cast(pa.int32())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels of three of four folds."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = score_documents(docs, learn(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
