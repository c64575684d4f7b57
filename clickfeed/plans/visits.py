"""Visit-level reports: visits, first-touch attribution, funnel, abandonment,
product conversion, co-purchases and strict search-term counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfeed.functions.clickstream import (
    CART_ADD, CHECKOUT, PRODUCT_VIEW, PURCHASE, event_seconds, holds_code,
    product_name, referrer_domain, search_keyword, split_list,
)
from clickfeed.operators.sessions import assign_visits, summarize_visits
from clickfeed.plans.clickstream import hit_table, unique_hits
from clickfeed.session import ship_with_tasks, tasks_for

ship_with_tasks(__name__)

# Our own site's domain: referrers from it are not outside referrers.
OWN_DOMAIN = "www.shop.example"


def timed_hits(hits: DataFrame, cols: list[str], tasks: int | None = None) -> DataFrame:
    """Distinct hits with a valid epoch-seconds time ``t``, narrowed to ``cols``."""
    narrow = unique_hits(hits, ["hit_time_gmt", "ip", "user_agent", *cols], tasks=tasks)
    return (narrow.withColumn("t", event_seconds("hit_time_gmt")).drop("hit_time_gmt")
            .where(F.col("t").isNotNull()))


def visit_hits(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Distinct timed hits with their visit number (hit-level detail)."""
    return assign_visits(timed_hits(hit_table(spark, data_dir), cols))


def visit_summary(spark: SparkSession, data_dir: str, cols: list[str], aggs: list, merges: list) -> DataFrame:
    """One row per visit of the hit log (``summarize_visits``), from hits narrowed to ``cols``."""
    hits = hit_table(spark, data_dir)
    tasks = tasks_for(hits)
    return summarize_visits(timed_hits(hits, cols, tasks), aggs, merges, tasks=tasks)


def _visitor_out():
    return [F.col("_visitor.ip").alias("ip"), F.col("_visitor.user_agent").alias("user_agent")]


def _purchase_count():
    return F.count(F.when(holds_code("event_list", PURCHASE), 1)).alias("purchase_hits")


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit: bounds, hit count and purchase hits."""
    visits = visit_summary(
        spark, data_dir, ["event_list"], [F.count(F.lit(1)).alias("hits"), _purchase_count()],
        [F.sum("hits").alias("hits"), F.sum("purchase_hits").alias("purchase_hits")])
    return visits.select(*_visitor_out(), "visit_no",
                         F.timestamp_seconds("start_t").alias("visit_start"),
                         F.timestamp_seconds("end_t").alias("visit_end"),
                         F.col("hits").cast("bigint"), F.col("purchase_hits").cast("bigint"))


def first_touch_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each buying visit to the first outside referrer of the visit."""
    domain = referrer_domain("referrer")
    outside = F.col("referrer").isNotNull() & domain.isNotNull() & (domain != OWN_DOMAIN)
    first = F.min(F.when(outside, F.struct(
        F.col("t"), F.col("hit_id"), domain.alias("d"),
        search_keyword("referrer").alias("s")))).alias("touch")
    visits = visit_summary(
        spark, data_dir, ["event_list", "referrer"], [_purchase_count(), first],
        [F.sum("purchase_hits").alias("purchase_hits"), F.min("touch").alias("touch")])
    return visits.where(F.col("purchase_hits") > 0).select(
        *_visitor_out(), "visit_no", F.col("touch.d").alias("first_domain"),
        F.col("touch.s").alias("first_search1"), F.col("purchase_hits").cast("bigint"))


def _visit_flags(spark: SparkSession, data_dir: str, codes: dict[str, int]) -> DataFrame:
    return visit_summary(
        spark, data_dir, ["event_list"], [F.max(holds_code("event_list", c)).alias(n) for n, c in codes.items()],
        [F.max(n).alias(n) for n in codes]).withColumnRenamed("start_t", "_start")


# Shopping steps in funnel order, with the event code that marks each step.
FUNNEL_STEPS = [("view", PRODUCT_VIEW), ("cart", CART_ADD), ("checkout", CHECKOUT),
                ("purchase", PURCHASE)]


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits reaching each shopping step (in any order); all four steps always listed."""
    visits = _visit_flags(spark, data_dir, dict(FUNNEL_STEPS))
    totals = visits.agg(*[F.count(F.when(F.col(n), 1)).alias(n) for n, _ in FUNNEL_STEPS])
    stack = ", ".join(f"'{n}', {i}, `{n}`" for i, (n, _) in enumerate(FUNNEL_STEPS, 1))
    return totals.selectExpr(f"stack({len(FUNNEL_STEPS)}, {stack}) AS (step, step_order, visits)") \
        .select("step", F.col("step_order").cast("int"), F.col("visits").cast("bigint"))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of visit start: visits with a cart add, and those never purchasing."""
    visits = _visit_flags(spark, data_dir, {"cart": CART_ADD, "purchase": PURCHASE})
    carts = visits.where("cart").withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("_start") / 86400).cast("int")))
    return (carts.groupBy("day")
            .agg(F.count(F.lit(1)).alias("cart_visits"),
                 F.count(F.when(~F.col("purchase"), 1)).alias("abandoned"))
            .withColumn("rate", (F.col("abandoned") / F.col("cart_visits")).cast("double")))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who bought in more than one visit: visits, buying visits, purchase hits."""
    visits = visit_summary(spark, data_dir, ["event_list"], [_purchase_count()],
                           [F.sum("purchase_hits").alias("purchase_hits")])
    per_visitor = (visits.groupBy("_visitor")
                   .agg(F.count(F.lit(1)).alias("visits"),
                        F.count(F.when(F.col("purchase_hits") > 0, 1)).alias("buying_visits"),
                        F.sum("purchase_hits").cast("bigint").alias("purchase_hits")))
    return per_visitor.where(F.col("buying_visits") > 1).select(
        *_visitor_out(), "visits", "buying_visits", "purchase_hits")


def _hit_products(spark: SparkSession, data_dir: str, where) -> DataFrame:
    """(hit_id, event_list, product name) once per distinct name listed by a hit."""
    hits = unique_hits(hit_table(spark, data_dir), ["event_list", "product_list"], where=where)
    names = F.array_distinct(F.filter(F.transform(split_list("product_list"), product_name),
                                      lambda n: n.isNotNull() & (n != "")))
    return hits.select("hit_id", "event_list", names.alias("names"))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product name: hits viewing it, hits buying it, and the ratio."""
    viewed = holds_code("event_list", PRODUCT_VIEW)
    bought = holds_code("event_list", PURCHASE)
    hits = _hit_products(spark, data_dir, viewed | bought)
    rows = hits.select(viewed.alias("v"), bought.alias("b"), F.explode("names").alias("product"))
    return (rows.groupBy("product")
            .agg(F.count(F.when(F.col("v"), 1)).alias("views"),
                 F.count(F.when(F.col("b"), 1)).alias("purchases"))
            .withColumn("conversion", F.when(F.col("views") > 0,
                                             (F.col("purchases") / F.col("views")).cast("double"))))


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many purchase hits list each unordered pair of different products.

    Pairs are formed inside one hit's own product list (array functions on a single
    row), never by joining hits to each other.
    """
    hits = _hit_products(spark, data_dir, holds_code("event_list", PURCHASE))
    sorted_names = F.array_sort("names")
    pairs = F.flatten(F.transform(
        sorted_names, lambda a, i: F.transform(
            F.slice(sorted_names, i + 2, F.greatest(F.size(sorted_names) - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    return (hits.where(F.size("names") > 1).select(F.explode(pairs).alias("p"))
            .groupBy("p.product_a", "p.product_b").agg(F.count(F.lit(1)).alias("hits")))


@F.pandas_udf(T.StringType())
def normalize_term(raw: pd.Series) -> pd.Series:
    """Decode a query value: '+' to space, %XX as UTF-8 (invalid escapes kept),
    then trim, lower-case and collapse inner white space."""
    from urllib.parse import unquote_plus

    def one(v):
        if v is None:
            return None
        return " ".join(unquote_plus(v, errors="replace").split()).lower()

    return raw.map(one)


def from_web() -> Column:
    """Whether the referrer is a web address with its scheme."""
    return F.col("referrer").rlike("^(?i)https?://")


def search_value() -> Column:
    """Undecoded value of the referrer's first query parameter named q, p or k; null without one."""
    params = F.split(F.regexp_extract("referrer", r"^[^?#]*\?([^#]*)", 1), "&")
    first = F.get(F.filter(params, lambda p: F.split(p, "=", 2)[0].isin("q", "p", "k")), 0)
    return F.coalesce(F.get(F.split(first, "=", 2), 1), F.when(first.isNotNull(), F.lit("")))


def referrer_search_terms_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per (search host, normalized term), parsing referrers as URLs.

    Parsing is JVM-side; only the distinct (host, raw term) pairs, already counted,
    pass through the Python decoder.
    """
    hits = unique_hits(hit_table(spark, data_dir), ["referrer"], where=from_web())
    authority = F.regexp_extract("referrer", r"^[A-Za-z]+://([^/?#]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_replace(
        F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")), r"^www\.", "")
    counted = (hits.select(host.alias("host"), search_value().alias("raw")).where(F.col("raw").isNotNull())
               .groupBy("host", "raw").agg(F.count(F.lit(1)).alias("hits")))
    return (counted.select("host", normalize_term("raw").alias("term"), "hits")
            .where(F.col("term") != "")
            .groupBy("host", "term").agg(F.sum("hits").cast("bigint").alias("hits")))
