"""Ordered scans, histories, containment and referrer credit against plain computations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickfeed.operators.asof import carry_last
from clickfeed.operators.containment import without_superset
from clickfeed.operators.history import extend_history, read_history
from clickfeed.operators.ordering import ordinal_in_group, previous_in_group, reflected_sum
from clickfeed.operators.typos import one_edit_pairs
from clickfeed.plans import companies, journeys, ratings, searches


@pytest.fixture(scope="module")
def events(spark):
    """Made-up events: one visitor holds most of them, some visitors are null, times are tied."""
    pick = random.Random(4)
    rows = [(i, pick.choice(["hot"] * 5 + ["b", None]), pick.randint(0, 900), pick.choice([None, None, "x", "y", "z"]))
            for i in range(500)]
    return rows, spark.createDataFrame(rows, "hit_id long, ip string, t long, v string").repartition(7)


def in_order(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        groups[row[1]].append(row)
    return groups


@pytest.mark.parametrize("bucket", [10, 10_000])
def test_carry_last_value(events, bucket):
    rows, df = events
    got = {r.hit_id: r.last and tuple(r.last) for r in
           carry_last(df, ["ip"], "t", "hit_id", F.col("v"), "last", bucket_seconds=bucket).collect()}
    for group in in_order(rows).values():
        last = None
        for hit, _, t, v in group:
            last = (t, hit, v) if v else last
            assert got.pop(hit) == last
    assert not got


@pytest.mark.parametrize("chunks", [1, 9])
def test_previous_row_and_position_in_group(events, chunks):
    rows, df = events
    before = {r.hit_id: r.before and r.before.hit_id for r in previous_in_group(
        df, ["ip"], ["t", "hit_id"], F.struct("hit_id"), "before", n_chunks=chunks).collect()}
    place = {r.hit_id: r.position for r in ordinal_in_group(df, "ip", ["t", "hit_id"], n_chunks=chunks).collect()}
    for group in in_order(rows).values():
        ids = [r[0] for r in group]
        assert [before[i] for i in ids] == [None, *ids[:-1]]
        assert [place[i] for i in ids] == list(range(len(ids)))


@pytest.mark.parametrize("chunks", [1, 2, 13])
def test_reflected_sum_equals_one_ordered_pass(events, chunks):
    rows, df = events
    steps = {"up": F.col("hit_id") % 7 - 3, "down": F.lit(-1)}
    got = {r.hit_id: r for r in reflected_sum(df, ["t", "hit_id"], steps, n_chunks=chunks).collect()}
    score = zeros = 0
    for hit, *_ in sorted(rows, key=lambda r: (r[2], r[0])):
        score = max(0, score + hit % 7 - 3)
        zeros += score == 0
        assert (got[hit].up, got[hit].up_zeros, got[hit].down) == (score, zeros, 0)


def test_history_in_portions_equals_one_pass(spark, data_root, scratch_dir):
    lines = companies.companies(spark, f"{data_root}/sf0.01")
    whole = companies.company_history(spark, f"{data_root}/sf0.01").collect()
    cuts = [0, 300, 301, 900, 10**9]
    portions = [lines.where(F.col("src_line").between(a + 1, b)) for a, b in zip(cuts, cuts[1:])]
    portions[0] = lines.where("src_line <= 300")
    path = f"{scratch_dir}/history"
    with pytest.raises(FileNotFoundError):
        read_history(spark, path, "id", "src_line")
    for i in (0, 1, 1, 2, 0, 3, 2, 3):  # some portions again, also after later ones
        extend_history(spark, path, portions[i], "id", "src_line")
    got = read_history(spark, path, "id", "src_line").select(*whole[0].asDict())
    assert Counter(map(str, got.collect())) == Counter(map(str, whole))


def test_sets_without_superset(spark):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(12)]
    sets = {tuple(pick.sample(words + ["unseen"], pick.randint(1, 5))) for _ in range(150)} | {("w1", "w1", "w2")}
    offers = [pick.sample(words, pick.randint(0, 6)) for _ in range(40)] + [None, []]
    found = without_superset(spark.createDataFrame([(list(s),) for s in sets], "words array<string>"), "words",
                             spark.createDataFrame([(o,) for o in offers], "has array<string>"), "has")
    want = {s for s in sets if not any(set(s) <= set(o or ()) for o in offers)}
    assert sorted(tuple(r.words) for r in found.collect()) == sorted(want)


def test_unmet_searches(spark, tmp_path):
    # Made-up searches and listings.
    url = "https://find.example/?x=1&q={}#q=no".format
    searched = ["Red+Kettle", "kettle%20RED", "caf%C3%A9+cup", "%FFoo", "50%25+off", "%zz", "+", "blue kettle", "red"]
    hits = [(i, url(s)) for i, s in enumerate(searched)] + [(0, url(searched[0])), (90, "find.example/?q=red"), (91, None)]
    hits = [(i, *[None] * 11, r) for i, r in hits]
    names = "hit_time_gmt date_time user_agent ip event_list geo_city geo_region geo_country pagename page_url product_list referrer"
    spark.createDataFrame(hits, "hit_id long, " + ", ".join(f"{n} string" for n in names.split())).write.parquet(
        f"{tmp_path}/hit_log.parquet")
    day = "2026-03-0{} 00:00:00 +0000".format
    listed = [("a", day(1), "true", "Blue kettle"), ("a", day(2), "FALSE", "Blue kettle"), ("b", day(1), "True", "Kettle, big & red"),
              ("b", day(1), "TRUE", "Café-cup"), ("c", day(3), "true", None), ("d", day(3), None, "zz")]
    spark.createDataFrame(listed, "uniq_id string, crawl_timestamp string, available string, product_name string").write.parquet(
        f"{tmp_path}/product_listings.parquet")
    got = {r.term: r.hits for r in searches.unmet_searches(spark, str(tmp_path)).collect()}
    assert got == {"ffoo": 1, "50 off": 1, "zz": 1, "blue kettle": 1}


def test_referrer_credit(spark):
    # Made-up hits: a buys by x, y; b leaves after x; c buys by y twice in a row, then again directly; d by x.
    rows = [("a", "x", 0), ("a", None, 0), ("a", "y", 0), ("a", None, 1), ("b", "x", 0), ("c", "y", 0), ("c", "y", 1),
            ("c", None, 1), ("d", "x", 1), ("d", "www.shop.example", 0)]
    df = spark.createDataFrame([(i, str(i), ip, d and f"https://{d}/", str(b)) for i, (ip, d, b) in enumerate(rows)],
                               "hit_id long, hit_time_gmt string, ip string, referrer string, event_list string")
    moves = journeys.referrer_moves(df.withColumn("user_agent", F.lit(None).cast("string")))
    assert {(r.source, r.target): r.moves for r in moves.collect()} == {
        (None, "x"): 3, ("x", "y"): 1, (None, "y"): 1, ("y", "y"): 1, ("y", None): 2, ("x", None): 1}
    got = {r.domain_name: r for r in journeys.removal_effects(moves).collect()}
    # From y: bought 2/3, y again 1/3, so surely bought.  From x: y 1/3, bought 1/3, lost 1/3.
    chance = 3 / 4 * 2 / 3 + 1 / 4
    effects = {"x": 1 - (1 / 4) / chance, "y": 1 - (3 / 4 * 1 / 3) / chance}
    for name, effect in effects.items():
        assert abs(got[name].effect - effect) < 1e-12
        assert abs(got[name].credit - 3 * effect / sum(effects.values())) < 1e-12
    unsold = journeys.removal_effects(moves.where("target is not null")).collect()
    assert len(unsold) == 2 and all(r.effect is None and r.credit is None for r in unsold)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_one_edit_pairs_match_brute_force(spark):
    pick = random.Random(2)
    texts = ["", "a", "aa", "aaa", "é", "日本", "日木", "日", "🙂a", "🙂b", "🙂", "x" * 300, "x" * 301]
    texts += ["".join(pick.choices("abc", k=pick.randint(1, 5))) for _ in range(120)]
    left, right = [*texts[::2], None], [*texts[1::3], *texts[:9], None]
    frames = [spark.createDataFrame([(t,) for t in side], "text string") for side in (left, right)]
    got = Counter((r.left, r.right) for r in one_edit_pairs(*frames).collect())
    assert got == Counter({(a, b) for a in left for b in right if a is not None and b is not None and one_edit(a, b)})


def test_one_edit_pairs_are_never_broadcast(spark):
    # A text becomes as many rows as it has characters, which no estimate of its table's size shows.
    texts = spark.createDataFrame([("acme",), ("acne",)], "text string")
    pairs = one_edit_pairs(texts, texts)
    assert pairs.count() == 2
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_typo_matches_count_ratings_and_candidates(spark):
    # Made-up ids: one with two candidates, one with one, a known id, one far from all.
    typed = spark.createDataFrame([("acne",), ("acne",), ("blue",), ("acme",), ("zzzz",)], "typed_id string")
    lines = spark.createDataFrame([("acme",), ("acme",), ("acne1",), ("blues",)], "id string")
    assert {tuple(r) for r in ratings.typo_matches(typed, lines).collect()} == {
        ("acne", "acme", 2, 2), ("acne", "acne1", 2, 2), ("blue", "blues", 1, 1)}
