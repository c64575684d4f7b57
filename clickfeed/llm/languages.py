"""Language identification by multinomial naive Bayes over hashed character n-grams.

Counts of hashed n-grams per language are summed by Spark; the matrix of their log
probabilities has a fixed number of rows and one column per language, and goes to the
tasks with the scoring function.  Tasks look up whole batches of n-grams at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.llm import buffers
from clickfeed.llm.folds import bounded_sample, fold
from clickfeed.session import table

BUCKETS = 1 << 16
ORDERS = (2, 3)
#: Most documents to learn from.
LEARN_FROM = 20_000
#: Neighbouring n-grams overlap, so a text counts as this many observations at most.
OBSERVATIONS = 60

_TABLE = 0x3000


def _lower_letter(point: int) -> int:
    char = chr(point)
    low = char.lower()
    return 0 if not char.isalpha() else ord(low) if len(low) == 1 else point


class _Letters:
    """Lower-case code points of letters, 0 for all other characters."""

    low: np.ndarray | None = None

    @classmethod
    def of(cls, points: np.ndarray) -> np.ndarray:
        if cls.low is None:
            cls.low = np.array([_lower_letter(p) for p in range(_TABLE)], dtype=np.uint32)
        out = cls.low[np.minimum(points, _TABLE - 1)]
        if (high := points >= _TABLE).any():
            found, where = np.unique(points[high], return_inverse=True)
            out[high] = np.array([_lower_letter(int(p)) for p in found], dtype=np.uint32)[where]
        return out


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a piece, document bounds, and letters before each bound.

    Row r of the result has the n-grams of the r-th order, one for each position; -1
    stands where an n-gram has no letter or would cross into the next document.
    """
    points, edges = buffers.characters(data, bounds)
    letters = _Letters.of(points)
    count = np.zeros(len(letters) + 1, dtype=np.int64)
    np.cumsum(letters > 0, out=count[1:])
    room = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(letters))
    out = np.full((len(ORDERS), len(letters)), -1, dtype=np.int32)
    for r, order in enumerate(ORDERS):
        if len(letters) < order:
            continue
        n = len(letters) - order + 1
        code = np.full(n, order, dtype=np.uint64)
        for k in range(order):
            code = code * np.uint64(0x100000001B3) + letters[k:n + k]
        bucket = (buffers.mix64(code) >> np.uint64(48)).astype(np.int32)
        out[r, :n] = np.where((room[:n] >= order) & (count[order:] > count[:n]), bucket, -1)
    return out, edges, count[edges]


def _count(batches):
    """Per task: how often each bucket occurs in each language."""
    seen: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for rows, data, bounds in buffers.pieces(batch):
            grams, edges, _ = _ngrams(data, bounds)
            for i, lang in enumerate(langs[rows]):
                own = grams[:, edges[i]:edges[i + 1]].ravel()
                np.add.at(seen.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64)), own[own >= 0], 1)
    for lang, counts in seen.items():
        hit = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(hit), pa.string()),
                                          "bucket": pa.array(hit, pa.int32()),
                                          "n": pa.array(counts[hit], pa.int64())})


def learn(docs: DataFrame, most: int = LEARN_FROM) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each bucket (rows) in each (columns).

    Learns from ``text`` and non-null ``lang`` of about ``most`` documents.  Without any
    labelled text there are no languages.
    """
    sample = bounded_sample(buffers.in_small_batches(docs).where("lang is not null").select("doc_id", "text", "lang"),
                            "doc_id", most)
    counted = (sample.select("text", "lang").mapInArrow(_count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counted["lang"].unique())
    counts = np.zeros((BUCKETS, len(langs)))
    counts[counted["bucket"], counted["lang"].map({v: k for k, v in enumerate(langs)})] = counted["n"]
    smooth = counts + 0.1
    return langs, np.log(smooth / smooth.sum(axis=0)).astype(np.float32)


def _scorer(langs: list[str], logs: np.ndarray):
    names = np.array([*langs, "und"], dtype=object)
    padded = np.vstack([logs, np.zeros((1, len(langs)), dtype=np.float32)])  # row -1: no n-gram
    columns = [np.ascontiguousarray(padded[:, j]) for j in range(len(langs))]

    def score(batches):
        for batch in batches:
            best = np.full(batch.num_rows, len(langs))
            share = np.zeros(batch.num_rows)
            fit = np.full(batch.num_rows, -np.inf)
            for rows, data, bounds in buffers.pieces(batch):
                grams, edges, letters = _ngrams(data, bounds)
                known = (np.diff(letters) > 0) & (len(langs) > 0)
                if not known.any():
                    continue
                n = np.maximum(1, sum(buffers.sums_by_document(g >= 0, edges) for g in grams))
                mean = np.column_stack([
                    sum(buffers.sums_by_document(c[g], edges) for g in grams) / n for c in columns])
                odds = np.exp((mean - mean.max(axis=1, keepdims=True))
                              * np.minimum(n, OBSERVATIONS)[:, None])
                best[rows] = np.where(known, mean.argmax(axis=1), len(langs))
                share[rows] = np.where(known, 1 / odds.sum(axis=1), 0)
                fit[rows] = np.where(known, mean.max(axis=1) + np.log(BUCKETS), -np.inf)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()),
                "score": pa.array(share, pa.float64()), "fit": pa.array(fit, pa.float64())})

    return score


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and fit for every row.

    ``fit`` says how much likelier the average n-gram is in the predicted language than by
    chance, as a logarithm; text in none of the languages has a fit below 0.
    A null, empty or letterless text gets ``und`` with score 0, and so does every text if
    the model knows no language.  Whole texts count, however long.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, fit double"
    return docs.select("doc_id", "text").mapInArrow(_scorer(*model), schema)


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents in one of the languages that ``docs`` are labelled with.

    A text goes if it has no letter, or if its n-grams are no likelier in its best language than
    by chance, as in code, encoded data or an unknown language; all columns stay.  If no
    document is labelled, nothing can be judged and all stay.
    """
    langs, logs = learn(docs)
    if not langs:
        return docs
    decide = _scorer(langs, logs)

    def keep(batches):
        for batch in batches:
            ids = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text")],
                                             names=["doc_id", "text"])
            for found in decide([ids]):
                yield batch.filter(pa.array(found.column("fit").to_numpy() > 0))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three of four folds."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
