"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from clickfeed.llm import ranking


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def brute(docs, items, best):
    held = [(d, terms(t)) for d, t in docs]
    n = sum(1 for _, c in held if c)
    total = sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            norm = 25 + 75 * sum(counts.values()) * n // max(1, total)
            score = sum(uses * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * norm))
                        for t, uses in terms(text).items() if t in counts)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    pick = random.Random(5)
    words = ["Ab", "ab", "c-d", "é", "Éa", "x1", "日本", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(pick.choices(words, weights, k=n))
    docs = [(i, text(pick.randint(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(40)]  # ties
    docs += [(400, None), (401, ""), (402, " .,;\n"), (403, text(20_000)), (None, docs[7][1]), (5, docs[7][1])]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, "unseen"), (22, docs[7][1]), (None, "w1 w1 w2"), (3, "w3")]
    return docs, items


@pytest.mark.parametrize("best", [1, 10])
def test_ranking_matches_brute_force(spark, tables, best, monkeypatch):
    docs, items = tables
    frames = (spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, item int, block string"),
              spark.createDataFrame(items, "item_id int, text string"))
    want = brute(docs, items, best)
    assert sorted((tuple(r) for r in ranking.rank_documents(*frames, best=best).collect()), key=str) == want
    monkeypatch.setattr(ranking, "MOST_ITEMS", 16)  # several passes over the documents
    assert sorted((tuple(r) for r in ranking.rank_documents(*frames, best=best).collect()), key=str) == want


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id int, text string")
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0
