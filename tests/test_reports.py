"""Reports without an exact SQL statement, checked against brute force, exact
counts, round trips or held-out accuracy on the sf0.01 tables."""

import json
import math
import os
import re
from collections import Counter
from urllib.parse import unquote_plus

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickfeed.plans import clickstream, companies, journeys, models, orders, visits
from compare import data_root


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


def table(sf, name):
    return pd.read_parquet(os.path.join(sf, f"{name}.parquet"))


def test_distinct_visitors_within_five_percent(spark, sf):
    hits = table(sf, "hit_log")
    day = pd.to_datetime(hits.date_time, format="%Y-%m-%d %H:%M:%S", errors="coerce").dt.date
    exact = hits.assign(day=day).dropna(subset=["day"]).groupby("day").ip.nunique()
    got = {r.day: r.approx_visitors for r in clickstream.distinct_visitors_approx(spark, sf).collect()}
    assert set(got) == set(exact.index)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def _keyword(referrer):
    if referrer is None:
        return None
    parts = re.split("[pqk]=", referrer)
    return parts[1].split("&")[0] if len(parts) > 1 else None


def test_heavy_keywords_bounds(spark, sf):
    words = [w for w in map(_keyword, table(sf, "hit_log").referrer) if w]
    truth, n = Counter(words), len(words)
    got = {r.search1: r.approx_hits for r in clickstream.heavy_keywords_approx(spark, sf).collect()}
    for w, c in truth.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - truth[w]) <= 0.005 * n


def test_order_value_quantiles_rank_bounds(spark, sf):
    o = table(sf, "order_exports").drop_duplicates("order_id")
    t = o.taxful_total_price.str.strip()
    vals = sorted(pd.to_numeric(t[t.str.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", na=False)]))
    n = len(vals)
    for r in orders.order_value_quantiles_approx(spark, sf).collect():
        lo = sum(v < r.value for v in vals)
        hi = sum(v <= r.value for v in vals)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_spend_clusters_are_a_kmeans_fixed_point(spark, sf):
    rows = orders.customer_spend_clusters(spark, sf).collect()
    o = table(sf, "order_exports").drop_duplicates("order_id").dropna(subset=["customer_id"])
    t = o.taxful_total_price.str.strip()
    price = pd.to_numeric(t.where(t.str.fullmatch(r"[0-9]+(\.[0-9]+)?", na=False)), errors="coerce")
    per = o.assign(p=price.fillna(0)).groupby("customer_id").agg(n=("order_id", "size"), s=("p", "sum"))
    x = {cid: (math.log1p(r.n), math.log1p(r.s)) for cid, r in per.iterrows()}
    assert {r.customer_id for r in rows} == set(x)
    centres = {r.cluster: (r.cx1, r.cx2) for r in rows}
    assert len(centres) == 4
    for c, (cx1, cx2) in centres.items():
        members = [x[r.customer_id] for r in rows if r.cluster == c]
        assert abs(sum(m[0] for m in members) / len(members) - cx1) < 1e-6
        assert abs(sum(m[1] for m in members) / len(members) - cx2) < 1e-6
    for r in rows:
        p = x[r.customer_id]
        d = {c: (p[0] - v[0]) ** 2 + (p[1] - v[1]) ** 2 for c, v in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_frequent_product_sets_complete(spark, sf):
    o = table(sf, "order_exports").drop_duplicates("order_id")
    baskets = [sorted({i.strip() for i in s.split(", ") if i.strip()}) if s is not None else []
               for s in o.products_product_id]
    threshold = math.ceil(0.002 * len(baskets))
    counts = Counter()
    for b in baskets:
        for k in (1, 2, 3):
            from itertools import combinations
            counts.update(combinations(b, k))
    expected = {c: n for c, n in counts.items() if n >= threshold}
    got = {tuple(r["items"]): r.baskets for r in orders.frequent_product_sets(spark, sf).collect()}
    assert got == expected


def test_duplicate_groups_match_union_find(spark, sf):
    c = table(sf, "company_records")
    ids = sorted(set(c.id))
    parent = {i: i for i in ids}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a
    keys = {}
    for r in c.itertuples():
        site = (r.website or "").strip(" \t\n\r\f\v").lower()
        name = "".join(ch for ch in (r.name or "").lower() if ch.isalpha() or ch.isdecimal())
        for k in ([f"w:{site}"] if site else []) + ([f"n:{name}"] if name else []):
            keys.setdefault(k, []).append(r.id)
    for members in keys.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.id: (r.group_id, r.group_size)
           for r in companies.company_duplicate_groups(spark, sf).collect()}
    assert got == expected


def test_encoded_json_and_frames_parse_back(spark, sf):
    c = table(sf, "company_records").set_index("src_line")
    fields = ["country", "id", "industry", "name", "locality", "region"]
    for r in companies.encode_json_lines(spark, sf).collect():
        obj = json.loads(r.json)
        assert list(obj) == fields
        row = c.loc[r.src_line]
        row = row.iloc[0] if isinstance(row, pd.DataFrame) else row
        assert [obj[f] for f in fields] == [None if pd.isna(row[f]) else row[f] for f in fields]
    for r in companies.frame_messages(spark, sf).collect():
        assert r.header_hex == "00000186A1"
        assert r.total_bytes == 5 + len(r.payload_json.encode("utf-8"))
        assert list(json.loads(r.payload_json)) == fields


def test_sales_feed_messages(spark, sf):
    o = table(sf, "order_exports")
    feed = orders.sales_feed(spark, sf)
    assert len(feed.columns) == 56 and feed.columns[:2] == ["topic", "key"]
    rows = feed.collect()
    assert len(rows) == len(o)
    keys = [r.key for r in rows]
    assert len(set(keys)) == len(keys)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", k)
               for k in keys)
    assert all(r.geoip_location is None and r.topic == "elasticssearch_new" for r in rows)
    got = Counter((r.order_id, r.products_product_name, r.taxful_total_price) for r in rows)
    want = Counter(zip(o.order_id, o.products_product_name.where(o.products_product_name.notna(), None),
                       o.taxful_total_price.where(o.taxful_total_price.notna(), None)))
    assert got == want


def test_uuid_key_counts(spark, sf):
    n = len(table(sf, "order_exports"))
    assert tuple(orders.uuid_key(spark, sf).first()) == (n, n, n)


def test_flatten_names_keeps_values(spark, sf):
    df = orders.flat_exports(spark, sf)
    assert df.columns == list(table(sf, "order_exports").columns)
    assert df.count() == len(table(sf, "order_exports"))


def _strict(referrer):
    m = re.match(r"(?i)^https?://([^/?#]*)", referrer or "")
    if not m:
        return None
    host = re.sub(r"^.*@", "", m.group(1))
    host = re.sub(r":[0-9]*$", "", host).lower()
    host = re.sub(r"^www\.", "", host)
    q = re.match(r"^[^?#]*\?([^#]*)", referrer)
    if not q:
        return None
    for param in q.group(1).split("&"):
        name, _, value = param.partition("=")
        if name in ("q", "p", "k"):
            term = " ".join(unquote_plus(value, errors="replace").split()).lower()
            return (host, term) if term else None
    return None


def test_strict_search_terms_match_python_parser(spark, sf):
    hits = table(sf, "hit_log").drop_duplicates("hit_id")
    expected = Counter(filter(None, map(_strict, hits.referrer)))
    got = {(r.host, r.term): r.hits for r in visits.referrer_search_terms_strict(spark, sf).collect()}
    assert got == dict(expected)


def test_models_beat_constant_predictions(spark, sf):
    q = models.rating_model_quality(spark, sf)
    assert q["rmse"] < 0.8 * q["baseline_rmse"]
    assert models.propensity_quality(spark, sf)["auc"] > 0.8


def test_purchase_hit_never_adds_to_features(spark):
    # Made-up hits: a visit that looks before it buys, and one that begins with its purchase.
    def features(purchase_events, referrer):
        rows = [(1, "1000", "a", "2", "http://www.google.com/?q=x"),
                (2, "1100", "a", purchase_events, referrer), (3, "1000", "b", purchase_events, referrer)]
        df = spark.createDataFrame(rows, "hit_id long, hit_time_gmt string, ip string, "
                                         "event_list string, referrer string")
        found = models.visit_features(df.withColumn("user_agent", F.lit("Mobile"))).collect()
        assert all(r.label == 1 for r in found)
        return {r._visitor.ip: (r.open, *(r[c] for c in models.PROPENSITY_FEATURES)) for r in found}
    plain = features("1", None)
    assert plain == features("1,2,11,12", "http://www.bing.com/?q=y")
    assert plain["a"][:2] == (True, 1.0) and plain["b"] == (False, 0, 0, 0, 0, 0, 0, 0, 1.0)


def test_all_hits_before_the_purchase_add_to_features(spark):
    # Made-up hits of one visit over several buckets: view, cart, view with checkout, purchase, more views.
    rows = [(1, "1000", "0"), (2, "1010", "2"), (3, "1400", "12"), (4, "1700", "2,11"), (5, "1710", "1,12"),
            (6, "1720", "2"), (7, "2100", "2,12")]
    df = spark.createDataFrame(rows, "hit_id long, hit_time_gmt string, event_list string")
    df = df.select("*", *[F.lit(None).cast("string").alias(c) for c in ("ip", "user_agent", "referrer")])
    for hits, label in ((df, 1), (df.where("hit_id < 5"), 0)):
        visit, = models.visit_features(hits).collect()
        assert (visit.views, visit.carts, visit.checkouts, visit.hits, visit.label) == (2, 1, 1, 4, label)


def test_large_prices_are_added_up_or_refused(spark, monkeypatch):
    rows = [(1, "12345678901.25", "12345678900.25, 1.00"), (2, "5.00", "1.00")]
    df = spark.createDataFrame(rows, "order_id int, taxful_total_price string, products_taxful_price string")
    monkeypatch.setattr(orders, "exports", lambda *_: df)
    wrong, = orders.order_total_check(spark, "").collect()
    assert (wrong.order_id, str(wrong.stated_total), wrong.issue) == (2, "5.00", "mismatch")
    assert dict(orders.order_total_check(spark, "").dtypes)["stated_total"] == "decimal(12,2)"
    monkeypatch.setattr(orders, "exports", lambda *_: df.withColumn("products_taxful_price", F.lit("1")))
    with pytest.raises(Exception, match="amount out of range: 12345678901.25"):
        orders.order_total_check(spark, "").collect()


def test_propensity_scores_every_visit(spark, sf):
    rows = models.purchase_propensity(spark, sf).collect()
    assert len(rows) == models.visit_features(journeys.browse_table(spark, sf)).count() > 0
    assert all(0 <= r.purchase_probability <= 1 for r in rows)


def test_listing_merges_in_any_order(spark, sf, scratch_dir):
    from clickfeed.operators.upsert import read_versioned
    from clickfeed.plans import listings
    crawls = listings.listings(spark, sf)
    one = f"{scratch_dir}/one"
    listings.upsert_listings(spark, one, crawls)
    parts = crawls.randomSplit([0.3, 0.3, 0.4], seed=5)
    many = f"{scratch_dir}/many"
    for part in (parts[2], parts[0], parts[1], parts[0]):
        listings.upsert_listings(spark, many, part)
    a = Counter(map(tuple, read_versioned(spark, one).collect()))
    b = Counter(map(tuple, read_versioned(spark, many).collect()))
    assert a == b
    assert sum(a.values()) == crawls.select("uniq_id").distinct().count()


def test_order_table_merges_are_idempotent(spark, sf, scratch_dir):
    export = orders.exports(spark, sf)
    path = f"{scratch_dir}/orders"
    halves = export.randomSplit([0.5, 0.5], seed=9)
    orders.upsert_orders(spark, path, halves[1])
    orders.upsert_orders(spark, path, halves[0])
    assert orders.upsert_orders(spark, path, export) == 0
    got = spark.read.parquet(path)
    assert got.count() == export.select("order_id").distinct().count()
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, export.distinct().collect()))


def test_sales_feed_publishes_every_message(spark, sf, scratch_dir):
    out = f"{scratch_dir}/sales"
    sent = orders.run_sales_feed(spark, orders.exports(spark, sf), out)
    audit = orders.audit_sales_feed(spark, out).collect()
    assert len(audit) == sent.count() == len(table(sf, "order_exports"))
    assert all(r.delivered for r in audit)
    framed = spark.read.parquet(f"{out}/topic").select(F.hex(F.substring("value", 1, 5))).distinct()
    assert [r[0] for r in framed.collect()] == ["00000186A1"]
