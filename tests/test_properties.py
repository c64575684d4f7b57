"""Property tests: random rows (odd ones included) against plain-Python statements of
the rules, many rows per Spark job."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickfeed.plans.clickstream import purchase_rows, quarantine_reasons
from clickfeed.plans.ratings import checked_ratings

TOKENS = st.sampled_from(["1", " 1", "1 ", "01", "+1", "1.0", "10", "x", "", "2", "12", "-1", "\t1",
                         "99999999999"])
ITEMS = st.sampled_from(["A;a;1;5;", "A;a", "B;b;2;", "C;c;3;7.5;x", "", ";;;", "D;Nuts; bolts"])
REFERRERS = st.sampled_from([None, "http://a.example/x?q=k&p=z", "a.example?k=", "https://b.example",
                             "//c.example/p=1", "x?Q=up&q=down", "http://d.example:81?k=v#f"])


def rows_strategy():
    events = st.one_of(st.none(), st.lists(TOKENS, max_size=4).map(",".join))
    products = st.one_of(st.none(), st.lists(ITEMS, min_size=1, max_size=3).map(",".join))
    return st.lists(st.tuples(events, products, REFERRERS), min_size=1, max_size=60)


def is_one(token):
    return re.fullmatch(r"\s*\+?0*1\s*", token) is not None


def expected_rows(events, products, referrer):
    if events is None or products is None:
        return []
    buys = sum(is_one(t) for t in events.split(","))
    kw = dom = None
    if referrer is not None:
        parts = re.split("[pqk]=", referrer)
        kw = parts[1].split("&")[0] if len(parts) > 1 else None
        parts = referrer.split("//")
        dom = parts[1].split("/")[0] if len(parts) > 1 else None
    out = []
    for item in products.split(","):
        fields = item.split(";")
        rev = fields[3] if len(fields) > 3 else None
        out += [(1, item, rev, kw, dom)] * buys
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy())
def test_purchase_rows_property(spark, rows):
    df = spark.createDataFrame(rows, "event_list string, product_list string, referrer string")
    got = Counter(map(tuple, purchase_rows(df).collect()))
    want = Counter(r for row in rows for r in expected_rows(*row))
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(st.one_of(st.none(), st.sampled_from(
    ["4", " 4 ", "4.5", "-1", "1e1", "1E+2", "five", "n/a", "NaN", "", "  ", "3.", ".5", "+2"])),
    min_size=1, max_size=40))
def test_valid_plus_rejected_is_input(spark, cells):
    df = spark.createDataFrame([("c", v) for v in cells], "CustomerId string, Rating string")
    checked = checked_ratings(df).collect()
    assert len(checked) == len(cells)
    for r in checked:
        t = (r.Rating or "").strip()
        literal = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t) is not None
        assert (r.violations == ["Rating"]) == (t != "" and not literal)
        assert (r.rating_value is None) == (t == "" or not literal)
        if literal:
            assert r.rating_value == float(t)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(["1772323248", " 17 ", "", "x1", "1.5"])),
    st.one_of(st.none(), st.sampled_from(["2026-03-01 10:00:00", "2026-02-30 10:00:00", "bad", ""])),
    st.one_of(st.none(), st.lists(TOKENS, max_size=3).map(",".join)),
    st.one_of(st.none(), st.just("https://www.shop.example/"))), min_size=1, max_size=40))
def test_quarantine_reasons_property(spark, rows):
    import datetime as dt
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "hit_id long, hit_time_gmt string, date_time string, "
                               "event_list string, page_url string")
    got = {r.hit_id: r.reasons for r in quarantine_reasons(df).collect()}

    def valid_time(s):
        try:
            return s is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s) \
                and dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S") is not None
        except ValueError:
            return False
    for i, (t, d, e, url) in enumerate(rows):
        want = []
        if not valid_time(d):
            want.append("bad_date_time")
        if e not in (None, "") and any(re.fullmatch(r"\s*[+-]?[0-9]+\s*", tok) is None
                                       for tok in e.split(",")):
            want.append("bad_event")
        if t is None or re.fullmatch(r"[0-9]+", t.strip()) is None:
            want.append("bad_time")
        if url is None:
            want.append("no_url")
        assert got[i] == want
