"""Visits, components, item sets, sketches and keyed tables against brute force."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickfeed.operators import shaping
from clickfeed.operators.components import connected_components
from clickfeed.operators.itemsets import frequent_itemsets
from clickfeed.operators.sessions import assign_visits, summarize_visits
from clickfeed.operators.sketches import misra_gries
from clickfeed.operators.upsert import insert_new_keys, merge_latest, read_versioned


def brute_visits(rows, gap=1800):
    out, by_visitor = {}, {}
    for hit_id, ip, ua, t in rows:
        by_visitor.setdefault((ip, ua), []).append((t, hit_id))
    for hits in by_visitor.values():
        visit, prev = 0, None
        for t, hit_id in sorted(hits):
            if prev is None or t - prev > gap:
                visit += 1
            out[hit_id] = visit
            prev = t
    return out


def test_visits_match_single_pass(spark):
    rng = random.Random(5)
    rows, t = [], 1_000_000
    for i in range(800):
        t += rng.choice([0, 5, 600, 1800, 1801, 4000])
        ip = rng.choice(["a", "b", None])
        ua = rng.choice(["x", None])
        rows.append((i, ip, ua, t + rng.choice([0, 0, -3000])))
    df = spark.createDataFrame(rows, "hit_id long, ip string, user_agent string, t long")
    expected = brute_visits(rows)
    for bucket in (600, 3600, 86400):
        got = {r.hit_id: r.visit_no for r in assign_visits(df, bucket_seconds=bucket).collect()}
        assert got == expected


def test_visit_summaries_match_single_pass(spark):
    rng = random.Random(8)
    rows, t = [], 2_000_000
    for i in range(600):
        t += rng.choice([0, 30, 1799, 1800, 1801, 7000])
        rows.append((i, rng.choice(["a", None]), rng.choice(["x", "y"]), t + rng.choice([0, -900])))
    df = spark.createDataFrame(rows, "hit_id long, ip string, user_agent string, t long")
    labels = brute_visits(rows)
    expected = Counter()
    for hit_id, ip, ua, _ in rows:
        expected[(ip, ua, labels[hit_id])] += 1
    for bucket in (300, 1800):
        got = summarize_visits(df, [F.count(F.lit(1)).alias("n")], [F.sum("n").alias("n")],
                               bucket_seconds=bucket).collect()
        assert {(r._visitor.ip, r._visitor.user_agent, r.visit_no): r.n for r in got} == dict(expected)
    with pytest.raises(ValueError, match="gap"):
        summarize_visits(df, [], [], bucket_seconds=3600)


def test_components_match_union_find(spark):
    rng = random.Random(9)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(n, f"a{rng.randint(0, 90)}") for n in nodes for _ in range(rng.randint(0, 2))]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_attr = {}
    for n, a in edges:
        by_attr.setdefault(a, []).append(n)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "node string, attr string"))
    assert {r.node: r.component for r in got.collect()} == expected


def test_itemsets_match_enumeration(spark):
    rng = random.Random(2)
    baskets = [(i, rng.sample("abcdefghij", rng.randint(0, 5))) for i in range(300)]
    df = spark.createDataFrame(baskets, "b long, items array<string>")
    support = 0.05
    threshold = math.ceil(support * len(baskets))
    counts = Counter()
    for _, items in baskets:
        s = sorted(set(items))
        for k in (1, 2, 3):
            counts.update(itertools.combinations(s, k))
    expected = {c: n for c, n in counts.items() if n >= threshold}
    got = {tuple(r["items"]): r.baskets for r in frequent_itemsets(df, "b", "items", support).collect()}
    assert got == expected


def test_misra_gries_bounds(spark):
    rng = random.Random(4)
    values = [f"hot{rng.randint(0, 3)}" if rng.random() < 0.4 else f"v{rng.randint(0, 5000)}"
              for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "s string").repartition(4)
    k = 50
    rows = misra_gries(df, "s", k).collect()
    est = {r.value: r.estimate for r in rows if r.value is not None}
    truth = Counter(values)
    n = len(values)
    assert [r.estimate for r in rows if r.value is None] == [n]
    for v, c in truth.items():
        e = est.get(v, 0.0)
        assert c - n / (k + 1) - 1e-9 <= e <= c
        if c > n / (k + 1):
            assert v in est


def test_merge_latest_portions_and_rerun(spark, scratch_dir):
    rows = [(f"id{i % 13}", i, f"v{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "id string, src_line long, v string")
    one = f"{scratch_dir}/one"
    merge_latest(spark, one, df, "id", ["src_line"])
    parts = f"{scratch_dir}/parts"
    for lo in range(0, 60, 17):
        merge_latest(spark, parts, df.where((F.col("src_line") >= lo) & (F.col("src_line") < lo + 17)),
                     "id", ["src_line"])
    merge_latest(spark, parts, df.where(F.col("src_line") < 30), "id", ["src_line"])
    a = sorted(read_versioned(spark, one).collect())
    b = sorted(read_versioned(spark, parts).collect())
    assert a == b
    assert {r.id: r.src_line for r in a} == {f"id{k}": max(i for i in range(60) if i % 13 == k)
                                             for k in range(13)}


def test_insert_new_keys_is_idempotent(spark, scratch_dir):
    df = spark.createDataFrame([(i % 10, f"x{i % 10}") for i in range(40)], "order_id long, v string")
    path = f"{scratch_dir}/orders"
    assert insert_new_keys(spark, path, df.where("order_id < 5"), "order_id") == 5
    assert insert_new_keys(spark, path, df, "order_id") == 5
    assert insert_new_keys(spark, path, df, "order_id") == 0
    assert sorted(r.order_id for r in spark.read.parquet(path).collect()) == list(range(10))


@pytest.mark.parametrize("cells", [shaping.REPEAT_CELLS, 64, 1])
def test_repeats_leave_one_row_of_each_key(spark, monkeypatch, cells):
    """Also with so few cells that keys share them."""
    monkeypatch.setattr(shaping, "REPEAT_CELLS", cells)
    rows = [(k, None if k % 7 == 0 else f" {k} ", "") for k in range(-50, 150)] + [(None, None, "x")]
    df = spark.createDataFrame(rows + rows[::5] + rows[:3] * 40 + rows[-1:], "id long, `a.b` string, c string")
    kept = shaping.drop_repeats(df, "id")
    assert kept.schema == df.schema
    assert Counter(map(tuple, kept.collect())) == Counter(rows)
    assert shaping.drop_repeats(df.limit(0), "id").collect() == []
