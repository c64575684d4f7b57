"""Streaming feeds: customer, rating and sales messages published as files arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfeed.operators.messages import frame
from clickfeed.plans.companies import MESSAGE_COLUMNS, customer_messages
from clickfeed.plans.orders import SALES_COLUMNS, sales_messages
from clickfeed.plans.ratings import RATING_FEED_COLUMNS, framed_ratings
from clickfeed.schemas import (
    COMPANY_SCHEMA, CUSTOMER_TOPIC, DEFAULT_SCHEMA_ID, RATING_SCHEMA, RATING_TOPIC, SALES_TOPIC,
)
from clickfeed.session import path_exists
from clickfeed.streaming.common import (
    drain, for_each_batch, publish_batch, read_files, scratch, write_batch_once,
)


def _files(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}*.parquet")


def start_customer_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          fmt: str = "parquet", schema_id: int = DEFAULT_SCHEMA_ID,
                          available_now: bool = True, max_files: int | None = None,
                          sink_format: str = "parquet",
                          sink_options: dict | None = None) -> StreamingQuery:
    """Publish customer messages as new extract lines arrive, in src_line order.

    Positions continue across micro-batches: each batch adds the line count of all
    earlier batches, read from a small per-batch count table kept next to the
    output.  See ``publish_batch`` for how often a message is published.
    """
    lines = read_files(spark, source, COMPANY_SCHEMA, fmt, max_files)
    counts_dir = f"{out_dir}/batch_counts"

    def work(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = 0
        if path_exists(session, counts_dir):
            earlier = (session.read.parquet(counts_dir).where(F.col("batch_id") < batch_id)
                       .agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0])
        publish_batch(customer_messages(batch, schema_id, offset=earlier), CUSTOMER_TOPIC,
                      out_dir, batch_id, sink_format, sink_options)
        written = session.read.parquet(f"{out_dir}/messages/batch_id={batch_id}").count()
        write_batch_once(session.createDataFrame([(written,)], "lines long"),
                         f"{counts_dir}/batch_id={batch_id}")

    return for_each_batch(lines, work, checkpoint, available_now)


def customer_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer messages published by the streaming customer feed."""
    out, cp = scratch(spark, "customer_stream")
    drain(start_customer_stream(spark, _files(data_dir, "company_records"), out, cp))
    return read_customer_stream(spark, out)


def read_customer_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages a customer stream has published so far (none before its first batch)."""
    if not path_exists(spark, f"{out_dir}/messages"):
        empty = spark.createDataFrame([], COMPANY_SCHEMA)
        return customer_messages(empty).select(*MESSAGE_COLUMNS)
    return spark.read.parquet(f"{out_dir}/messages").select(*MESSAGE_COLUMNS)


def start_rating_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        fmt: str = "parquet", available_now: bool = True,
                        max_files: int | None = None, schema_id: int = DEFAULT_SCHEMA_ID,
                        sink_format: str = "parquet",
                        sink_options: dict | None = None) -> StreamingQuery:
    """Publish rating messages as new rating files arrive.

    Each micro-batch gets its own time stamp.  Rejected rows are stored with their
    violations beside the accepted ones; only accepted ones are published.
    """
    opts = {"header": "true", "quote": '"', "escape": '"'} if fmt == "csv" else {}
    ratings = read_files(spark, source, RATING_SCHEMA, fmt, max_files, opts)

    def work(batch: DataFrame, batch_id: int) -> None:
        publish_batch(framed_ratings(batch, schema_id), RATING_TOPIC, out, batch_id,
                      sink_format, sink_options)

    return for_each_batch(ratings, work, checkpoint, available_now)


def rating_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating messages (accepted and rejected) written by the streaming rating feed."""
    out, cp = scratch(spark, "rating_stream")
    drain(start_rating_stream(spark, _files(data_dir, "rating_rows"), out, cp))
    return read_rating_stream(spark, out).select(*RATING_FEED_COLUMNS)


def read_rating_stream(spark: SparkSession, out: str) -> DataFrame:
    """Everything a rating stream has written, accepted or not (none before its first batch)."""
    if not path_exists(spark, f"{out}/messages"):
        return framed_ratings(spark.createDataFrame([], RATING_SCHEMA))
    return spark.read.parquet(f"{out}/messages").drop("batch_id")


def start_sales_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       schema=None, available_now: bool = True,
                       max_files: int | None = None, schema_id: int = DEFAULT_SCHEMA_ID,
                       sink_format: str = "parquet",
                       sink_options: dict | None = None) -> StreamingQuery:
    """Publish sales messages under random keys, each chosen once, as export files arrive."""
    if schema is None:
        schema = spark.read.parquet(source).schema
    exports = read_files(spark, source, schema, "parquet", max_files)

    def work(batch: DataFrame, batch_id: int) -> None:
        messages = sales_messages(batch).withColumn("framed", frame(F.col("value"), schema_id))
        publish_batch(messages, SALES_TOPIC, out, batch_id, sink_format, sink_options)

    return for_each_batch(exports, work, checkpoint, available_now)


def sales_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales messages published by the streaming sales feed."""
    out, cp = scratch(spark, "sales_stream")
    drain(start_sales_stream(spark, _files(data_dir, "order_exports"), out, cp))
    return spark.read.parquet(f"{out}/messages").select(*SALES_COLUMNS)
