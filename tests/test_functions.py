"""Hand-worked cases for the parsing rules and the purchase extraction."""

import pytest
from pyspark.sql import functions as F

from clickfeed.functions.clickstream import (
    event_code, holds_code, referrer_domain, search_keyword,
)
from clickfeed.operators.messages import (
    contract_violations, frame, unframe, with_contract_violations,
)
from clickfeed.plans.clickstream import purchase_rows
from clickfeed.plans.companies import tier
from clickfeed.schemas import RATING_CONTRACT

# Made-up hits: (event_list, product_list, referrer) -> rows of
# (product_attributes, Total_Revenue, search1, domain_name); events_types is always 1.
PURCHASE_CASES = [
    ("1", "Toys;Kite;1;290;", "http://www.find.example/s?hl=en&q=Red+Kite&x=1",
     [("Toys;Kite;1;290;", "290", "Red+Kite", "www.find.example")]),
    ("1,200", "A;a;1;10;,B;b;2;20;", "https://s.example/r?p=cd%20box",
     [("A;a;1;10;", "10", "cd%20box", "s.example"), ("B;b;2;20;", "20", "cd%20box", "s.example")]),
    ("1,1", "A;a;1;5;", None, [("A;a;1;5;", "5", None, None)] * 2),
    ("10,11", "A;a;1;5;", None, []),
    (None, "A;a;1;5;", None, []),
    ("1", None, "http://s.example/?q=a", []),
    ("1", "A;a;1;;", "http://s.example/?q=", [("A;a;1;;", "", "", "s.example")]),
    ("1", "A;a", "https://shop.example/cart?Q=a", [("A;a", None, None, "shop.example")]),
    ("x, 1", "A;a;1;5;", "http://s.example/?group=7&q=kite", [("A;a;1;5;", "5", "7", "s.example")]),
    ("1", "A;a;1;5;", "http://S.example:8080?k=kite#top",
     [("A;a;1;5;", "5", "kite#top", "S.example:8080?k=kite#top")]),
    ("1", "A;a;1;5;", "s.example/?q=top=10", [("A;a;1;5;", "5", "to", None)]),
    ("1", "A;Nuts, bolts;1;5;", None, [("A;Nuts", None, None, None), (" bolts;1;5;", "", None, None)]),
    ("1.0", "A;a;1;5;", None, []),
    ("+1,01", "A;a;1;5;", None, [("A;a;1;5;", "5", None, None)] * 2),
    ("1,", "A;a;1;5;", None, [("A;a;1;5;", "5", None, None)]),
]


@pytest.mark.parametrize("events, products, referrer, expected", PURCHASE_CASES)
def test_purchase_rows(spark, events, products, referrer, expected):
    hits = spark.createDataFrame([(events, products, referrer)],
                                 "event_list string, product_list string, referrer string")
    rows = purchase_rows(hits).collect()
    assert sorted((r.product_attributes, r.Total_Revenue or "\0", r.search1 or "\0",
                   r.domain_name or "\0") for r in rows) == sorted(
        (a, b or "\0", c or "\0", d or "\0") for a, b, c, d in expected)
    assert all(r.events_types == 1 for r in rows)


def test_purchase_plan_is_one_stage_without_python(spark):
    hits = spark.createDataFrame([("1", "A;a;1;5;", None)],
                                 "event_list string, product_list string, referrer string")
    plan = purchase_rows(hits)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("referrer, domain", [
    ("http://S.example:8080?k=a#top", "S.example:8080?k=a#top"),
    ("android-app://x.y", "x.y"),
    ("www.a.example/s", None),
    ("http://", ""),
])
def test_referrer_domain(spark, referrer, domain):
    df = spark.createDataFrame([(referrer,)], "r string")
    assert df.select(referrer_domain("r")).first()[0] == domain


@pytest.mark.parametrize("referrer, keyword", [
    ("...?group=7&q=kite", "7"), ("s.example/?q=top=10", "to"), ("x?Q=a", None),
    ("x?q=", ""), ("x?q=&y", ""), ("x?k=a%20b#f", "a%20b#f"), (None, None),
])
def test_search_keyword(spark, referrer, keyword):
    df = spark.createDataFrame([(referrer,)], "r string")
    assert df.select(search_keyword("r")).first()[0] == keyword


@pytest.mark.parametrize("token, code", [
    (" 1", 1), ("1.0", None), ("x", None), ("", None), ("+7", 7), ("-3", -3),
    ("2147483648", None), ("\t12 ", 12),
])
def test_event_code(spark, token, code):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(event_code("t")).first()[0] == code


@pytest.mark.parametrize("events, code, held", [
    ("2,12", 12, True), ("112", 12, False), ("1,12 ", 12, True), ("012", 12, True),
    ("1.0", 1, False), (None, 1, False), ("", 1, False), ("11", 1, False), ("x, 1", 1, True),
])
def test_holds_code(spark, events, code, held):
    df = spark.createDataFrame([(events,)], "e string")
    assert df.select(holds_code("e", code)).first()[0] is held


def test_reward_tiers(spark):
    df = spark.range(16).select(F.col("id").alias("p"))
    got = [r[0] for r in df.select(tier("p")).orderBy("p").collect()]
    gold, platinum = {0, 3, 6, 9, 12, 15}, {5, 10}
    assert got == ["Gold" if i in gold else "Platinum" if i in platinum else "Silver"
                   for i in range(16)]


@pytest.mark.parametrize("payload, violations", [
    ('{"CustomerId":"acme","Rating":3}', []),
    ('{"CustomerId":null,"Rating":4.5}', []),
    ('{"CustomerId":"acme","extra":true}', []),
    ('{"Rating":3}', ["CustomerId"]),
    ('{"CustomerId":7,"Rating":3}', ["CustomerId"]),
    ('{"CustomerId":"acme","Rating":"3"}', ["Rating"]),
    ('[1]', ["$"]),
    ('not json', ["$"]),
])
def test_rating_contract(spark, payload, violations):
    df = spark.createDataFrame([(payload,)], "p string")
    assert df.select(contract_violations(F.col("p"), RATING_CONTRACT)).first()[0] == violations


def test_rating_contract_over_a_frame(spark):
    cases = [('{"CustomerId":"acme","Rating":3}', []), ('{"Rating":3}', ["CustomerId"]),
             ('{"CustomerId":7,"Rating":"3"}', ["CustomerId", "Rating"]), ('[1]', ["$"])]
    df = spark.createDataFrame(cases, "p string, want array<string>")
    out = with_contract_violations(df, "p", RATING_CONTRACT).collect()
    assert all(r.violations == r.want for r in out)
    assert out[0].asDict().keys() == {"p", "want", "violations"}


def test_frame(spark):
    df = spark.createDataFrame([("{}",)], "j string")
    framed = df.select(frame(F.col("j"), 100001).alias("f"))
    assert framed.select(F.hex("f")).first()[0] == "00000186A17B7D"
    header, payload, total = unframe(F.col("f"))
    row = framed.select(header, payload, total).first()
    assert tuple(row) == ("00000186A1", "{}", 7)


def test_event_time_rejects_out_of_range_digits(spark):
    from clickfeed.functions.clickstream import event_seconds, event_time
    df = spark.createDataFrame([("99999999999999999",), (" 12 ",), ("x",), (None,)], "h string")
    got = [(r.s, r.t is None) for r in df.select(event_seconds("h").alias("s"),
                                                  event_time("h").alias("t")).collect()]
    assert got == [(None, True), (12, False), (None, True), (None, True)]
