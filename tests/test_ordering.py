"""Distributed order operators against plain single-machine computations."""

import random


from clickfeed.operators.ordering import prior_max, rank_within_groups, row_ordinal


def test_row_ordinal_gap_free_and_partition_independent(spark):
    rows = [(random.Random(i).randint(0, 50), f"r{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v string")
    for parts in (1, 7):
        out = row_ordinal(df.repartition(parts), ["k", "v"], n_chunks=5).collect()
        positions = sorted(r.position for r in out)
        assert positions == list(range(len(rows)))
        ordered = sorted(out, key=lambda r: r.position)
        assert [(r.k, r.v) for r in ordered] == sorted(rows)


def test_prior_max_matches_running_max(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 1000)) for i in rng.sample(range(10_000), 400)]
    df = spark.createDataFrame(rows, "id long, t long")
    got = {r.id: r.prior_max for r in prior_max(df, "id", "t", n_chunks=6).collect()}
    best = None
    for i, t in sorted(rows):
        assert got[i] == best
        best = t if best is None else max(best, t)


def test_rank_within_groups_is_one_to_one(spark):
    # One group holds most rows, as a hot key would.
    rows = [("hot" if i % 4 else f"g{i % 7}", None if i % 9 == 0 else "k", i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k string, pos long")
    out = rank_within_groups(df, ["g", "k"], ["pos"], salts=8).collect()
    groups = {}
    for r in out:
        groups.setdefault((r.g, r.k), []).append(r["rank"])
    for ranks in groups.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    assert len(out) == len(rows)


def test_row_ordinal_splits_a_hot_key(spark):
    # A third of the rows share one order key, as a large group of copies would.
    rows = [(7, "copy")] * 300 + [(i, f"r{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "k long, v string")
    out = row_ordinal(df, ["k"], n_chunks=12)
    assert sorted(r.position for r in out.collect()) == list(range(900))
    ordered = sorted(out.collect(), key=lambda r: r.position)
    assert [r.k for r in ordered] == sorted(k for k, _ in rows)
    from clickfeed.operators.ordering import range_chunks
    chunks = range_chunks(df, ["k"], 12).where("k = 7").select("_chunk").distinct().count()
    assert chunks > 1


def test_row_ordinal_on_empty_and_single_chunk(spark):
    empty = spark.createDataFrame([], "k long")
    assert row_ordinal(empty, ["k"]).count() == 0
    df = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    got = sorted((r.k, r.position) for r in row_ordinal(df, ["k"], n_chunks=1).collect())
    assert got == [(1, 0), (2, 1), (3, 2)]


def test_positions_with_null_large_and_tied_keys(spark):
    """No row is lost or misplaced: null keys first, ids above 2**53, one key on many rows."""
    keys = [None, None, *range(2**60, 2**60 + 500), *[2**60 + 600] * 700]
    rows = [(k, i) for i, k in enumerate(keys)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "k long, i long").repartition(7)
    found = sorted((r["position"], r["k"]) for r in row_ordinal(df, ["k"], n_chunks=6).collect())
    assert [p for p, _ in found] == list(range(len(keys)))
    assert [k for _, k in found] == keys
