"""How visitors come, move about and buy: reports over hits that are followed page by page."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfeed.functions.clickstream import (
    PURCHASE, holds_code, product_revenue, referrer_domain, revenue_amount, search_keyword, split_list,
)
from clickfeed.operators.asof import carry_last
from clickfeed.operators.ordering import previous_in_group, reflected_sum
from clickfeed.operators.sessions import number_visits
from clickfeed.plans.clickstream import hit_table
from clickfeed.plans.visits import OWN_DOMAIN, timed_hits
from clickfeed.session import cut_lineage
from clickfeed.sources.files import read_hits

#: A purchase is credited to an outside referrer for this many seconds (seven days).
CREDIT_SECONDS = 7 * 86400
_VISITOR = ["ip", "user_agent"]


def browse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-by-page hit log of ``data_dir`` bound to the fixed hit schema."""
    return read_hits(spark, os.path.join(data_dir, "browse_hits.parquet"))


def outside_domain(referrer: str = "referrer") -> Column:
    """The referring domain if it is not our own; else null."""
    domain = referrer_domain(referrer)
    return F.when(domain != OWN_DOMAIN, domain)


def basket_revenue(product_list: str = "product_list") -> Column:
    """Revenue of all products of a hit; null when none has a readable amount."""
    amounts = F.filter(F.transform(split_list(product_list), lambda p: revenue_amount(product_revenue(p))),
                       lambda r: r.isNotNull())
    total = F.aggregate(amounts, F.lit(0).cast("decimal(38,2)"), lambda a, r: (a + r).cast("decimal(38,2)"))
    return F.when(F.size(amounts) > 0, total)


def credit_purchases(hits: DataFrame) -> DataFrame:
    """Purchase hits with the domain and keyword of the visitor's last outside referrer.

    Both are null when the visitor came from outside more than seven days before, or never.
    """
    touch = F.when(outside_domain().isNotNull(), F.struct(
        referrer_domain("referrer").alias("domain_name"), search_keyword("referrer").alias("search1")))
    buys = holds_code("event_list", PURCHASE)
    # Revenue is read from purchases only, so other rows travel without their products.
    narrow = timed_hits(hits, ["event_list", "product_list", "referrer"]).select(
        "hit_id", "t", *_VISITOR, buys.alias("buys"), touch.alias("touch"),
        F.when(buys, basket_revenue()).alias("revenue")).where(F.col("buys") | F.col("touch").isNotNull())
    credited = carry_last(narrow, _VISITOR, "t", "hit_id", F.col("touch"), "last").where("buys")
    recent = F.when(F.col("t") - F.col("last.t") <= CREDIT_SECONDS, F.col("last.value"))
    return credited.select("hit_id", "t", *_VISITOR, recent["domain_name"].alias("domain_name"),
                           recent["search1"].alias("search1"), "revenue")


def attributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per outside domain and keyword that brought the buyer last."""
    return (credit_purchases(browse_table(spark, data_dir)).groupBy("domain_name", "search1")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def page_moves(hits: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Moves from page to page within visits: ``from_page``, ``to_page`` and ``moves``.

    Entering a visit is a move from null, leaving it one to null.  Neighbours are found inside
    time buckets of each visitor; the pages at a bucket's ends are joined to the next bucket of
    the same visit, so no visitor's history lies in one task.
    """
    timed = (timed_hits(hits, ["pagename"]).withColumn("_visitor", F.struct(*_VISITOR))
             .withColumn("_bucket", F.floor(F.col("t") / bucket_seconds)))
    shown = F.when(F.col("pagename").isNotNull(), F.struct("t", "hit_id", "pagename"))
    before = (Window.partitionBy("_visitor", "_bucket").orderBy("t", "hit_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = cut_lineage(timed.select("_visitor", "_bucket", "t", shown.alias("page"),
                                     F.last(shown, ignorenulls=True).over(before).alias("before")), "page_neighbours")
    inner = (local.where("page is not null and before is not null")
             .groupBy(F.col("before.pagename").alias("from_page"), F.col("page.pagename").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("moves")))
    ends = number_visits(local.groupBy("_visitor", "_bucket").agg(
        F.min("t").alias("_first"), F.max("t").alias("_last"), F.min("page").alias("enter"), F.max("page").alias("leave")))
    visit = Window.partitionBy("_visitor", "visit_no").orderBy("_bucket")
    ends = ends.where("enter is not null").select(
        F.lag("leave").over(visit).alias("from"), F.col("enter").alias("to"),
        F.when(F.lead("enter").over(visit).isNull(), F.col("leave")).alias("last"))
    borders = ends.select(F.explode(F.array(
        F.struct(F.col("from.pagename").alias("from_page"), F.col("to.pagename").alias("to_page")),
        F.struct(F.col("last.pagename").alias("from_page"), F.lit(None).cast("string").alias("to_page")))).alias("m"))
    borders = (borders.select("m.*").where("from_page is not null or to_page is not null")
               .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves")))
    return inner.unionByName(borders).groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"))


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors went from page to page, and the share among all moves from that page."""
    moves = cut_lineage(page_moves(browse_table(spark, data_dir)), "page_moves")
    totals = moves.groupBy(F.struct("from_page").alias("_from")).agg(F.sum("moves").alias("_all"))
    return (moves.withColumn("_own", F.struct("from_page")).join(totals, F.col("_own") == F.col("_from"))
            .select("from_page", "to_page", "moves", (F.col("moves") / F.col("_all")).alias("share")))


def purchase_shifts(hits: DataFrame, drift: int = 4, least: int = 8) -> DataFrame:
    """Periods in which the share of purchases stayed above or below that of the whole table.

    In each direction a score grows by what hits differ from the overall share beyond one part
    in ``drift`` of it, and never falls below zero.  A period is a series of hits with a score
    above zero, reported when it reaches ``least``.  Scores are sums of whole numbers, scaled
    by ``drift`` times the number of hits, so they are exact.
    """
    timed = cut_lineage(timed_hits(hits, ["event_list"]).select(
        "hit_id", "t", holds_code("event_list", PURCHASE).cast("long").alias("buys")), "timed_purchases")
    n, bought = timed.agg(F.count(F.lit(1)), F.coalesce(F.sum("buys"), F.lit(0))).first()
    scale = F.lit(drift * n).cast("decimal(20,0)")
    steps = {"up": scale * F.col("buys") - F.lit((drift + 1) * bought).cast("decimal(20,0)"),
             "down": F.lit((drift - 1) * bought).cast("decimal(20,0)") - scale * F.col("buys")}
    scored = reflected_sum(timed, ["t", "hit_id"], steps)
    found = []
    for direction in steps:
        runs = scored.where(F.col(direction) > 0).groupBy(f"{direction}_zeros").agg(
            F.min(F.struct("t", "hit_id")).alias("start"),
            F.max(F.struct(F.col(direction).alias("score"), (-F.col("t")).alias("back"))).alias("peak"))
        found.append(runs.where(F.col("peak.score") >= least * drift * n).select(
            F.lit(direction).alias("direction"), F.col("start.hit_id").alias("start_hit"),
            F.timestamp_seconds("start.t").alias("start_time"),
            F.timestamp_seconds(-F.col("peak.back")).alias("peak_time"),
            (F.col("peak.score").cast("double") / (drift * max(1, n))).alias("peak")))
    return found[0].unionByName(found[1])


def purchase_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the share of purchases among hits rose or fell lastingly."""
    return purchase_shifts(hit_table(spark, data_dir))


#: Most referring domains whose moves are solved at once (a matrix of 200 MB on the driver).
MOST_DOMAINS = 5000


def referrer_moves(hits: DataFrame) -> DataFrame:
    """Moves between outside domains on visitors' ways to a purchase: ``source``, ``target``, ``moves``.

    A way ends with a purchase or the visitor's last hit.  ``source`` is null where a way starts
    and ``target`` where it ends in a purchase.  Ways that end without one are left out: they are
    what is missing between the moves into a domain and out of it.
    """
    events = timed_hits(hits, ["event_list", "referrer"]).select(
        "hit_id", "t", *_VISITOR, outside_domain().alias("domain"), holds_code("event_list", PURCHASE).alias("buys"))
    events = previous_in_group(events.where("buys or domain is not null"), _VISITOR, ["t", "hit_id"],
                               F.struct("domain", "buys"))
    source = F.when(~F.col("previous.buys"), F.col("previous.domain"))
    last = F.coalesce("domain", source)
    moves = F.array(F.when(F.col("domain").isNotNull(), F.struct(source.alias("source"), F.col("domain").alias("target"))),
                    F.when(F.col("buys") & last.isNotNull(), F.struct(last.alias("source"), F.lit(None).cast("string").alias("target"))))
    return (events.select(F.explode(F.array_compact(moves)).alias("move")).groupBy("move.source", "move.target")
            .agg(F.count(F.lit(1)).alias("moves")))


def removal_effects(moves: DataFrame) -> DataFrame:
    """Per domain, the share of purchases lost if it sent nobody, and its credit in purchases.

    Moves are taken as a random walk.  Its chance of a purchase without a domain is that of all
    walks less that of those which ever reach the domain and buy from there.  The driver holds
    one number for each pair of domains, at most MOST_DOMAINS squared.
    """
    spark = moves.sparkSession
    moves = cut_lineage(moves, "referrer_moves")
    names = [r[0] for r in moves.where("target is not null").select("target").distinct().limit(MOST_DOMAINS + 1).collect()]
    if len(names) > MOST_DOMAINS:
        raise ValueError(f"more than {MOST_DOMAINS} referring domains; group rare ones first")
    at = {name: i for i, name in enumerate(names)}
    start, bought, between = (np.zeros(len(at)), np.zeros(len(at)), np.zeros((len(at), len(at))))
    for source, target, count in moves.toLocalIterator():
        if source is None:
            start[at[target]] = count
        elif target is None:
            bought[at[source]] = count
        else:
            between[at[source], at[target]] = count
    arrivals = start + between.sum(axis=0)
    schema = "domain_name string, effect double, credit double"
    if not names:
        return spark.createDataFrame([], schema)
    visits = np.linalg.inv(np.eye(len(at)) - between / arrivals[:, None])  # expected, by first domain
    entry = start / start.sum()
    buying = visits @ (bought / arrivals)
    chance = entry @ buying
    if not bought.any():
        return spark.createDataFrame([(n, None, None) for n in names], schema)
    effect = (entry @ visits) / np.diag(visits) * buying / chance
    credit = effect / effect.sum() * bought.sum()
    return spark.createDataFrame([(n, float(e), float(c)) for n, e, c in zip(names, effect, credit)], schema)


def referrer_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit of each referring domain by the purchases that would be lost without it."""
    return removal_effects(referrer_moves(browse_table(spark, data_dir)))
