"""What visitors searched for, held against the product listings."""

from __future__ import annotations

import codecs
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfeed.operators.containment import without_superset
from clickfeed.plans.clickstream import hit_table, unique_hits
from clickfeed.plans.listings import crawl_time, listings
from clickfeed.plans.visits import from_web, search_value
from clickfeed.session import ship_with_tasks

ship_with_tasks(__name__)


def _keep_escapes(error: UnicodeError) -> tuple[str, int]:
    return "".join(f"%{b:02X}" for b in error.object[error.start:error.end]), error.end


@F.pandas_udf(T.StringType())
def decode_value(raw: pd.Series) -> pd.Series:
    """Decode a query value: '+' to space, %XX as UTF-8; escapes that are not valid stay as text."""
    codecs.register_error("keep-escapes", _keep_escapes)
    return raw.map(lambda v: None if v is None else unquote_plus(v, errors="keep-escapes"))


def text_words(text: str) -> Column:
    """Runs of letters and digits in order, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1), F.lower)


def search_counts(hits: DataFrame) -> DataFrame:
    """``term`` (words of the search joined by spaces), ``words`` and the ``hits`` that searched it."""
    found = unique_hits(hits, ["referrer"], where=from_web()).select(search_value().alias("raw"))
    # Only distinct values, already counted, go through the decoder.
    counted = found.where("raw is not null").groupBy("raw").agg(F.count(F.lit(1)).alias("hits"))
    words = counted.select(decode_value("raw").alias("text"), "hits").select(text_words("text").alias("words"), "hits")
    return (words.where(F.size("words") > 0).groupBy("words").agg(F.sum("hits").alias("hits"))
            .select(F.concat_ws(" ", "words").alias("term"), "words", "hits"))


def offered_names(listed: DataFrame) -> DataFrame:
    """Product names on offer: those of each listing's latest crawl that are available."""
    newest = Window.partitionBy("uniq_id").orderBy(F.desc(crawl_time("crawl_timestamp")))
    latest = (listed.select("uniq_id", "crawl_timestamp", "available", "product_name")
              .withColumn("_age", F.rank().over(newest)).where("_age = 1"))
    return latest.where((F.lower("available") == "true") & F.col("product_name").isNotNull()).select("product_name")


def unmet_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched terms that no product on offer has all words of, with the hits that searched them."""
    names = offered_names(listings(spark, data_dir)).select(text_words("product_name").alias("words"))
    return without_superset(search_counts(hit_table(spark, data_dir)), "words", names, "words").select("term", "hits")
