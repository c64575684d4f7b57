"""Ranked lexical search by pipelined term partitioning.

The terms of the queries are dealt to owners, rarest terms first, and the documents to blocks.
A bundle for each query and block carries scores of documents from owner to owner; each owner
adds the contributions of its own terms.  Between owners a bundle drops documents that even the
largest contributions of all later terms could not lift among the best of their block, which
never changes the result.  The last owner selects the best documents of each block.

All scores are integers, so they do not depend on the order in which they are added up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfeed.llm import buffers
from clickfeed.session import cut_lineage, table

#: Documents returned for each query.
BEST = 10
#: Owners that the terms are dealt to; a bundle visits all of them.
OWNERS = 4
#: Most queries answered in one pass over the documents.
MOST_ITEMS = 1024
#: Most scores that the bundles of one block can hold (12 bytes each).
MOST_SCORES = 1 << 22
#: Documents longer than average count for less, by this share in percent.
LENGTH_SHARE = 75
#: No occurrence count contributes more than this times the weight of its term.
MOST_IMPACT = 1_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; everything else
# becomes a blank, and A to Z become lower case.
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)
_PLAIN[65:91] += 32


def _terms(batch: pa.RecordBatch, text: str):
    """(rows, hashes of all terms in order, first term of each document) of each piece."""
    for rows, data, bounds in buffers.pieces(batch, text):
        plain = _PLAIN[data]
        starts, ends, firsts = buffers.word_spans(plain, bounds)
        yield rows, buffers.span_hashes(plain, starts, ends), firsts


def _known(hashes: np.ndarray, firsts: np.ndarray, vocabulary: np.ndarray):
    """Distinct (document, term number) pairs of a piece that are in the vocabulary, with counts."""
    number = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    found = np.flatnonzero(vocabulary[number] == hashes)
    docs = np.searchsorted(firsts, found, side="right") - 1
    pairs, counts = np.unique(docs * len(vocabulary) + number[found], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts


@dataclass
class Queries:
    """Queries of one pass: ``uses[i]`` maps term numbers of query i to how often it holds them."""

    keys: list
    vocabulary: np.ndarray
    uses: list[dict[int, int]]


def _read_queries(items: DataFrame, key: str, text: str) -> Queries:
    """The terms of at most MOST_ITEMS queries."""
    def hashes(batches):
        for batch in batches:
            for rows, found, firsts in _terms(batch, "text"):
                lists = pa.LargeListArray.from_arrays(firsts.astype(np.int64), pa.array(found.view(np.int64)))
                yield pa.record_batch({"key": batch.column("key").slice(rows.start, rows.stop - rows.start),
                                       "terms": lists.cast(pa.list_(pa.int64()))})

    plain = items.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = plain.schema["key"].dataType.simpleString()
    rows = plain.mapInArrow(hashes, f"key {kind}, terms array<long>").collect()
    held = [np.array(r["terms"], dtype=np.int64).view(np.uint64) for r in rows]
    vocabulary = np.unique(np.concatenate([*held, np.zeros(0, dtype=np.uint64)]))
    uses = [dict(zip(*(x.tolist() for x in np.unique(np.searchsorted(vocabulary, h), return_counts=True))))
            for h in held]
    return Queries([r["key"] for r in rows], vocabulary, uses)


def _count(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and documents holding each term of the vocabulary."""
    def count(batches):
        total, holding = np.zeros(2, dtype=np.int64), np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for _, hashes, firsts in _terms(batch, "text"):
                total += (np.count_nonzero(np.diff(firsts)), len(hashes))
                holding += np.bincount(_known(hashes, firsts, vocabulary)[1], minlength=len(vocabulary))
        counts = np.concatenate([total, holding])
        yield pa.record_batch({"slot": pa.array(np.flatnonzero(counts)), "n": pa.array(counts[counts > 0])})

    sums = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for slot, n in docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        sums[slot] = n
    return int(sums[0]), int(sums[1]), sums[2:]


def _owners(holding: np.ndarray) -> np.ndarray:
    """The owner of each term: about equal numbers of postings, rare terms first."""
    order = np.argsort(holding, kind="stable")
    upto = np.cumsum(holding[order])
    owner = np.zeros(len(holding), dtype=np.int64)
    owner[order] = (upto - holding[order]) * OWNERS // max(1, upto[-1])
    return owner


def _lists(values: np.ndarray, docs: np.ndarray, n: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.searchsorted(docs, np.arange(n + 1)).astype(np.int32),
                                    pa.array(values.astype(np.int32)))


def _postings(docs: DataFrame, vocabulary: np.ndarray, owner: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """One row per document; for each owner o, columns ``terms<o>`` and ``impacts<o>``."""
    def post(batches):
        for batch in batches:
            for rows, hashes, firsts in _terms(batch, "text"):
                doc, term, count = _known(hashes, firsts, vocabulary)
                length = np.diff(firsts)
                norm = 100 - LENGTH_SHARE + LENGTH_SHARE * length * n_docs // max(1, n_terms)
                impact = 1_000_000_000 * count // (1000 * count + 8 * norm[doc])
                columns = {"doc": batch.column("doc").slice(rows.start, rows.stop - rows.start)}
                for o in range(OWNERS):
                    own = owner[term] == o
                    columns[f"terms{o}"] = _lists(term[own], doc[own], len(length))
                    columns[f"impacts{o}"] = _lists(impact[own], doc[own], len(length))
                yield pa.record_batch(columns)

    schema = "doc long" + "".join(f", terms{o} array<int>, impacts{o} array<int>" for o in range(OWNERS))
    rows = docs.select(F.col("doc").cast("long"), "text").mapInArrow(post, schema)
    return cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()), "query-postings")


def _visit(uses: list[dict[int, int]], weights: np.ndarray, owner: np.ndarray, o: int, best: int):
    """The work of owner ``o`` on one block: postings and arriving bundles to leaving bundles."""
    own = [[(t, n * int(weights[t])) for t, n in held.items() if owner[t] == o] for held in uses]
    later = [sum(n * int(weights[t]) for t, n in held.items() if owner[t] > o) * MOST_IMPACT for held in uses]

    def add(postings: pa.Table, bundles: pa.Table) -> pa.Table:
        block = postings.column("block")[0].as_py()
        doc, row = (postings.column(c).to_numpy() for c in ("doc", "row"))
        order = np.lexsort((row, doc))  # a document's place in the block, the same for every owner
        place = np.empty(len(doc), dtype=np.int64)
        place[order] = np.arange(len(doc))
        terms, impacts = (postings.column(c).combine_chunks() for c in ("terms", "impacts"))
        places = np.repeat(place, terms.value_lengths().to_numpy())
        terms, impacts = terms.flatten().to_numpy(), impacts.flatten().to_numpy().astype(np.int64)
        by_term = np.argsort(terms, kind="stable")
        terms, places, impacts = terms[by_term], places[by_term], impacts[by_term]
        arrived = {item: i for i, item in enumerate(bundles.column("item").to_pylist())}
        carried = {c: bundles.column(c).combine_chunks() for c in ("places", "scores")} if arrived else {}

        out = {"item": [], "places": [], "scores": []}
        for item, held in enumerate(own):
            scores = np.zeros(len(doc), dtype=np.int64)
            if item in arrived:
                scores[carried["places"][arrived[item]].values.to_numpy()] = \
                    carried["scores"][arrived[item]].values.to_numpy()
            for term, weight in held:
                first, last = np.searchsorted(terms, (term, term + 1))
                scores[places[first:last]] += weight * impacts[first:last]
            kept = np.flatnonzero(scores)
            if len(kept) > best:
                least = np.partition(scores[kept], -best)[-best]
                kept = kept[scores[kept] + later[item] >= least]
            if o == OWNERS - 1:
                kept = kept[np.argsort(-scores[kept], kind="stable")[:best]]
            if len(kept):
                out["item"].append(item)
                out["places"].append(doc[order][kept] if o == OWNERS - 1 else kept)
                out["scores"].append(scores[kept])
        return pa.table({"block": pa.array([block] * len(out["item"]), pa.int64()),
                         "item": pa.array(out["item"], pa.int32()),
                         "places": pa.array(out["places"], pa.list_(pa.int64())),
                         "scores": pa.array(out["scores"], pa.list_(pa.int64()))})

    return add


def _search(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    """``item`` (number of the query), ``doc`` and ``score`` of the best documents of each block."""
    n_docs, n_terms, holding = _count(docs, queries.vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding],
                       dtype=np.int64)
    owner = _owners(holding)
    postings = _postings(docs, queries.vocabulary, owner, n_docs, n_terms)
    cluster = docs.sparkSession.sparkContext.defaultParallelism
    blocks = max(cluster, math.ceil(postings.count() * len(queries.keys) / MOST_SCORES))
    postings = postings.withColumn("block", F.col("row") % blocks).where("doc is not null")
    schema = "block long, item int, places array<long>, scores array<long>"
    bundles = docs.sparkSession.createDataFrame([], schema)
    for o in range(OWNERS):
        own = postings.select("block", "doc", "row", F.col(f"terms{o}").alias("terms"),
                              F.col(f"impacts{o}").alias("impacts"))
        bundles = (own.groupBy("block").cogroup(bundles.groupBy("block"))
                   .applyInArrow(_visit(queries.uses, weights, owner, o, best), schema))
    return bundles.select("item", F.explode(F.arrays_zip("places", "scores")).alias("hit")).select(
        "item", F.col("hit.places").alias("doc"), F.col("hit.scores").alias("score"))


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_key``, ``rank`` from 1, ``key`` and ``score``.

    Terms are runs of letters and digits, all characters beyond ASCII included, with A to Z in
    lower case.  A rare term weighs more, further occurrences in a document add less and less,
    and long documents count for less.  Only scores above 0 are returned; of equal scores the
    smaller key comes first.  Null and empty texts have no terms.  Keys of documents are
    integers; documents without one count in the statistics but are never returned, and rows
    that repeat a key are ranked one by one.  Every row of ``items`` is a query of its own.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    passes = max(1, math.ceil(items.count() / (MOST_ITEMS // 2)))
    kind = items.schema[item_key].dataType
    found = spark.createDataFrame([], f"item_key {kind.simpleString()}, rank int, doc long, score long")
    for number in range(passes):
        mine = items.where(F.pmod(F.xxhash64(item_key, item_text), F.lit(passes)) == number)
        queries = _read_queries(mine, item_key, item_text)
        if not len(queries.vocabulary):
            continue
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        ranked = (_search(plain, queries, best).withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= best))
        names = spark.createDataFrame(list(enumerate(queries.keys)), f"item int, item_key {kind.simpleString()}")
        found = found.unionByName(ranked.join(F.broadcast(names), "item").drop("item"))
    return found.select(F.col("item_key").alias(item_key), "rank", F.col("doc").alias(key), "score")


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
