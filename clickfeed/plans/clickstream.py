"""Clickstream jobs: purchase extraction and per-hit reports over the hit log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfeed.functions.clickstream import (
    PURCHASE, event_code, event_seconds, holds_code, local_day, local_time, product_revenue,
    purchase_tokens, referrer_domain, revenue_amount, search_keyword, split_list, trim_ws,
)
from clickfeed.operators.ordering import prior_max
from clickfeed.operators.shaping import drop_repeats
from clickfeed.operators.sketches import misra_gries
from clickfeed.session import cut_lineage, run_dir, spread
from clickfeed.sources.files import read_hits

PURCHASE_COLUMNS = ["events_types", "product_attributes", "Total_Revenue", "search1", "domain_name"]


def hit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hit log of ``data_dir`` bound to the fixed hit schema."""
    return read_hits(spark, os.path.join(data_dir, "hit_log.parquet"))


def purchase_rows(hits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (product item, event token equal to 1) of each hit.

    Hits without a purchase token are dropped before any product is unnested, and
    the keyword and domain are parsed once per hit rather than once per product.
    A null product list yields no rows; '1,1' yields each product twice.  Columns in
    ``keep`` are carried through.  The plan is a single stage with no shuffle.
    """
    per_hit = (hits.select(*keep, split_list("product_list").alias("_items"),
                           purchase_tokens("event_list").alias("_buys"),
                           search_keyword("referrer").alias("search1"),
                           referrer_domain("referrer").alias("domain_name"))
               .where(F.size("_buys") > 0))
    return (per_hit
            .select(*keep, F.explode("_items").alias("product_attributes"), "_buys",
                    "search1", "domain_name")
            .select(*keep, F.explode("_buys").alias("events_types"), "product_attributes",
                    "search1", "domain_name")
            .select(*keep, F.col("events_types").cast("int").alias("events_types"),
                    "product_attributes",
                    product_revenue("product_attributes").alias("Total_Revenue"),
                    "search1", "domain_name"))


def purchase_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products were bought, for how much, from which keyword and domain.

    Every hit row counts, repeats included; all result rows are returned.
    """
    return purchase_rows(hit_table(spark, data_dir))


def extract_purchases(spark: SparkSession, hit_path: str) -> DataFrame:
    """The purchase extraction over one hit file (TSV) or hit table (parquet)."""
    return purchase_rows(read_hits(spark, hit_path))


def unique_hits(hits: DataFrame, cols: list[str], where=None, tasks: int | None = None) -> DataFrame:
    """Hits with a redelivered copy removed, narrowed to ``cols`` (plus hit_id).

    Copies of a hit are identical, so filtering and narrowing before the dedup
    shuffle gives the same rows and moves far less data.  ``tasks`` is the number of
    tasks to share the hits; without it Spark's settings decide.
    """
    narrow = hits.select("hit_id", *[c for c in cols if c != "hit_id"])
    if where is not None:
        narrow = narrow.where(where)
    return spread(narrow, tasks, "hit_id").dropDuplicates(["hit_id"])


def unique_purchase_rows(hits: DataFrame) -> DataFrame:
    """Purchase rows with each hit counted once."""
    buying = unique_hits(hits, ["event_list", "product_list", "referrer"],
                         where=holds_code("event_list", PURCHASE))
    return purchase_rows(buying)


def _revenue_by(hits: DataFrame, key: str) -> DataFrame:
    rows = unique_purchase_rows(hits)
    return (rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias("purchase_rows"),
                 F.sum(revenue_amount("Total_Revenue")).try_cast("decimal(20,2)").alias("revenue")))


def revenue_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows and revenue per referring domain (null domain included)."""
    return _revenue_by(hit_table(spark, data_dir), "domain_name")


def revenue_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows and revenue per search keyword (null and '' included)."""
    return _revenue_by(hit_table(spark, data_dir), "search1")


def revenue_by_domain_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows and revenue per site-local day and referring domain.

    Each hit counts once; the day is the date of date_time (null when the time is
    missing or invalid, kept as its own group).
    """
    buying = unique_hits(hit_table(spark, data_dir),
                         ["date_time", "event_list", "product_list", "referrer"],
                         where=holds_code("event_list", PURCHASE))
    rows = purchase_rows(buying, keep=("date_time",))
    return (rows.groupBy(local_day("date_time").alias("day"), "domain_name")
            .agg(F.count(F.lit(1)).alias("purchase_rows"),
                 F.sum(revenue_amount("Total_Revenue")).try_cast("decimal(20,2)").alias("revenue")))


def top_search_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` keywords behind the most purchase rows, ranked 1..n.

    Ties go to the keyword that sorts first by code point.  Only the top ``n`` rows
    reach the final window, which is therefore bounded.
    """
    rows = unique_purchase_rows(hit_table(spark, data_dir))
    top = (rows.where(F.col("search1").isNotNull() & (F.col("search1") != ""))
           .groupBy("search1").agg(F.count(F.lit(1)).alias("purchase_rows"))
           .orderBy(F.desc("purchase_rows"), F.asc("search1")).limit(n))
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("purchase_rows"), F.asc("search1")))
        .cast("int").alias("rank"), "search1", "purchase_rows")


def keyword_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search keyword of the referrer: hits, purchase hits and their ratio.

    Each hit counts once; hits without a keyword (null or '') are left out.
    """
    hits = unique_hits(hit_table(spark, data_dir), ["event_list", "referrer"])
    keyed = (hits.select(search_keyword("referrer").alias("search1"),
                         holds_code("event_list", PURCHASE).alias("bought"))
             .where(F.col("search1").isNotNull() & (F.col("search1") != "")))
    return (keyed.groupBy("search1")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count(F.when(F.col("bought"), 1)).alias("purchase_hits"))
            .withColumn("conversion", (F.col("purchase_hits") / F.col("hits")).cast("double")))


def purchases_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase hits and distinct buying addresses per country."""
    buying = unique_hits(hit_table(spark, data_dir), ["geo_country", "ip"],
                         where=holds_code("event_list", PURCHASE))
    return (buying.groupBy("geo_country")
            .agg(F.count(F.lit(1)).alias("purchase_hits"),
                 F.countDistinct("ip").alias("buyers")))


def daily_purchase_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, purchase hits and distinct visitors per site-local day."""
    hits = unique_hits(hit_table(spark, data_dir), ["date_time", "event_list", "ip"],
                       where=local_time("date_time").isNotNull())
    return (hits.groupBy(local_day("date_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count(F.when(holds_code("event_list", PURCHASE), 1)).alias("purchase_hits"),
                 F.countDistinct("ip").alias("visitors")))


def bot_traffic_share(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Addresses whose hits exceed ``min_share`` of all distinct hits.

    The total comes from the per-address counts (null address included) through a
    scalar subquery, so no single task ever sees all addresses.
    """
    hits = unique_hits(hit_table(spark, data_dir), ["ip", "user_agent", "event_list"])
    per_ip = (hits.groupBy("ip")
              .agg(F.count(F.lit(1)).alias("hits"),
                   F.count(F.when(holds_code("event_list", PURCHASE), 1)).alias("purchase_hits"),
                   F.countDistinct("user_agent").alias("agents")))
    # Materialized once (one row per address), so the total and the report share it.
    per_ip = cut_lineage(per_ip)
    total = per_ip.agg(F.sum("hits")).scalar()
    return (per_ip.where(F.col("ip").isNotNull() & (F.col("hits") > total * min_share))
            .select("ip", "hits", (F.col("hits") / total).cast("double").alias("share"),
                    "purchase_hits", "agents"))


def _distinct_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (hit_table(spark, data_dir).select("referrer")
            .where(F.col("referrer").isNotNull()).distinct())


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword rule applied to each distinct referrer."""
    return _distinct_referrers(spark, data_dir).select(
        "referrer", search_keyword("referrer").alias("search1"))


def referrer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain rule applied to each distinct referrer."""
    return _distinct_referrers(spark, data_dir).select(
        "referrer", referrer_domain("referrer").alias("domain_name"))


def event_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event token of the hit log with its integer code (or null)."""
    tokens = (hit_table(spark, data_dir).where(F.col("event_list").isNotNull())
              .select(F.explode(split_list("event_list")).alias("token")).distinct())
    return tokens.select("token", event_code("token").alias("code"))


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` purchase rows in a defined order (a top-n, not a full sort)."""
    rows = purchase_rows(hit_table(spark, data_dir))
    order = [F.col(c).asc_nulls_first() for c in PURCHASE_COLUMNS[1:]]
    return rows.orderBy(*order).limit(n)


def hit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit once: redelivered copies (same hit_id, same content) removed."""
    return drop_repeats(hit_table(spark, data_dir), "hit_id")


# Quarantine reasons, listed in ascending order so the reason arrays come out sorted.
QUARANTINE_REASONS = ["bad_date_time", "bad_event", "bad_time", "no_url"]


def quarantine_reasons(hits: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed checks of each hit, sorted, empty when clean."""
    t = trim_ws("hit_time_gmt")
    bad_time = F.col("hit_time_gmt").isNull() | ~t.rlike(r"^[0-9]+$")
    bad_date_time = local_time("date_time").isNull()
    bad_event = ((F.col("event_list") != "")
                 & F.exists(split_list("event_list"),
                            lambda tok: ~tok.rlike(r"^\s*[+-]?[0-9]+\s*$")))
    no_url = F.col("page_url").isNull()
    checks = [bad_date_time, bad_event, bad_time, no_url]
    flags = [F.when(F.coalesce(c, F.lit(False)), F.lit(r))
             for c, r in zip(checks, QUARANTINE_REASONS)]
    return hits.withColumn("reasons", F.filter(F.array(*flags), lambda r: r.isNotNull()))


def tag_quarantine(hits: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``table``: 'quarantine' for failing hits, else 'clean'."""
    return quarantine_reasons(hits).withColumn(
        "table", F.when(F.size("reasons") > 0, "quarantine").otherwise("clean"))


def write_quarantine(hits: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write clean hits and failing hits with their reasons in one pass.

    Returns the folders of the clean table and of the quarantine table (a folder is
    absent when no hit belongs to it).
    """
    # A task that may open more files than the two tables need does not sort its hits by table.
    conf, setting = hits.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, 3)
    try:
        tag_quarantine(hits).write.partitionBy("table").parquet(out_dir)
    finally:
        conf.set(setting, before)
    return f"{out_dir}/table=clean", f"{out_dir}/table=quarantine"


def read_quarantine(spark: SparkSession, out_dir: str, hits_schema) -> DataFrame:
    """The quarantined hits written by ``write_quarantine`` (empty when there are none)."""
    return (spark.read.schema(hits_schema).parquet(out_dir)
            .where(F.col("table") == "quarantine").drop("table"))


def hit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing hits (each distinct hit once) and return them with reasons."""
    hits = drop_repeats(hit_table(spark, data_dir), "hit_id")
    out = run_dir(spark, "hit_quarantine")
    write_quarantine(hits, out)
    return read_quarantine(spark, out, tag_quarantine(hits).schema).select("hit_id", "reasons")


def late_hit_report(spark: SparkSession, data_dir: str, max_lag_s: int = 3600) -> DataFrame:
    """Hits that arrived more than ``max_lag_s`` behind the newest earlier event time.

    Arrival order is hit_id order; the running maximum is computed per range of
    hit ids and stitched across ranges, so no task holds the whole log.
    """
    hits = unique_hits(hit_table(spark, data_dir), ["hit_time_gmt"])
    # The narrow deduplicated (hit_id, t) table is materialized once: the range
    # bounds and both halves of the running maximum read it instead of
    # deduplicating the log again.
    timed = cut_lineage(hits.select("hit_id", event_seconds("hit_time_gmt").alias("t"))
                        .where(F.col("t").isNotNull()))
    with_prior = prior_max(timed, "hit_id", "t")
    late = with_prior.where(F.col("prior_max") - F.col("t") > max_lag_s)
    return late.select("hit_id", F.timestamp_seconds("t").alias("event_time"),
                       F.timestamp_seconds("prior_max").alias("prior_max"),
                       (F.col("prior_max") - F.col("t")).cast("bigint").alias("lateness_s"))


def distinct_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct addresses per site-local day (HyperLogLog++, ~1% error)."""
    hits = hit_table(spark, data_dir).select("date_time", "ip")
    return (hits.select(local_day("date_time").alias("day"), "ip").where(F.col("day").isNotNull())
            .groupBy("day").agg(F.approx_count_distinct("ip", rsd).cast("double")
                                .alias("approx_visitors")))


def heavy_keywords_approx(spark: SparkSession, data_dir: str, support: float = 0.01,
                          k: int = 999) -> DataFrame:
    """Keywords of at least ``support`` of all keyword hits, in one pass, with a sketch.

    A Misra-Gries summary with ``k`` counters underestimates each count by at most
    N / (k + 1) (0.1% of N for k = 999).  Keywords are reported when the estimate
    reaches 75% of the support: every keyword at or above the support is reported
    and none below half of it.
    """
    hits = hit_table(spark, data_dir).select(search_keyword("referrer").alias("search1"))
    hits = hits.where(F.col("search1").isNotNull() & (F.col("search1") != ""))
    # The sketch (at most k rows per task, plus the exact total) is written once;
    # the total and the report both read it, so the hit log is scanned once.
    sketch = cut_lineage(misra_gries(hits, "search1", k), "keyword_sketch")
    total = sketch.where(F.col("value").isNull()).agg(F.sum("estimate")).scalar()
    return (sketch.where(F.col("value").isNotNull()
                         & (F.col("estimate") >= total * (0.75 * support)))
            .select(F.col("value").alias("search1"), F.col("estimate").alias("approx_hits")))
