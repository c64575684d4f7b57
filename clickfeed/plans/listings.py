"""Product listing jobs: the product catalogue, the keyed listing table and price
reports over the latest crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfeed.functions.clickstream import trim_ws
from clickfeed.operators.shaping import distinct_rows, latest_by_key
from clickfeed.operators.upsert import merge_latest, read_versioned
from clickfeed.session import run_dir, table
from clickfeed.sources.files import read_json_records, replace_json_records

# Catalogue column names for the listing columns.
CATALOG_NAMES = {"uniq_id": "ProdID", "product_name": "ProdName", "list_price": "Price",
                 "brand": "Brand", "category": "Category"}

CATALOG_SCHEMA = T.StructType([
    T.StructField("ProdID", T.StringType()), T.StructField("ProdName", T.StringType()),
    T.StructField("Price", T.DoubleType()), T.StructField("Brand", T.StringType()),
    T.StructField("Category", T.StringType()),
])


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product listing table of ``data_dir``."""
    return table(spark, data_dir, "product_listings")


def catalog_rows(df: DataFrame) -> DataFrame:
    """Distinct renamed catalogue rows; rows with a null in any of the five are dropped."""
    renamed = df.select(*CATALOG_NAMES).withColumnsRenamed(CATALOG_NAMES)
    return distinct_rows(renamed, list(CATALOG_NAMES.values()))


def write_catalog(df: DataFrame, path: str) -> str:
    """Write catalogue rows as JSON records, replacing earlier output (a new version)."""
    return replace_json_records(df, path)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product catalogue as JSON records and read it back."""
    out = run_dir(spark, "product_catalog")
    write_catalog(catalog_rows(listings(spark, data_dir)), out)
    return read_json_records(spark, out, schema=CATALOG_SCHEMA)


def crawl_time(text) -> Column:
    """Crawl time from 'yyyy-MM-dd HH:mm:ss +0000' text as an instant; null if invalid."""
    return F.try_to_timestamp(F.col(text), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def latest_order() -> list[Column]:
    """Latest crawl first: greatest crawl time, then greatest sale price (null loses)."""
    return [crawl_time("crawl_timestamp"), F.col("sale_price")]


def latest_listings(df: DataFrame) -> DataFrame:
    """The latest crawl of each listing (all columns)."""
    return latest_by_key(df, "uniq_id", latest_order())


def upsert_listings(spark: SparkSession, table_path: str, crawls: DataFrame) -> str:
    """Merge crawls into the keyed listing table; the later crawl wins."""
    return merge_latest(spark, table_path, crawls, "uniq_id", latest_order())


def listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed listing table after merging all crawls."""
    path = run_dir(spark, "listing_table")
    upsert_listings(spark, path, listings(spark, data_dir))
    return read_versioned(spark, path)


def listing_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, average list price and sale price range per brand, latest crawls only."""
    latest = latest_listings(listings(spark, data_dir).select(
        "uniq_id", "crawl_timestamp", "sale_price", "list_price", "brand"))
    return (latest.groupBy(F.lower(trim_ws("brand")).alias("brand"))
            .agg(F.count(F.lit(1)).alias("listings"), F.avg("list_price").alias("avg_list_price"),
                 F.min("sale_price").alias("min_sale"), F.max("sale_price").alias("max_sale")))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings seen with more than one distinct sale price across crawls."""
    rows = listings(spark, data_dir).select("uniq_id", "sale_price")
    return (rows.groupBy("uniq_id")
            .agg(F.count(F.lit(1)).alias("crawls"), F.countDistinct("sale_price").alias("prices"),
                 F.min("sale_price").alias("min_sale"), F.max("sale_price").alias("max_sale"))
            .where(F.col("prices") > 1))
