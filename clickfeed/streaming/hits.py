"""Streaming jobs over hit files: purchase extraction, deduplication, hourly
counts and visits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfeed.functions.clickstream import PURCHASE, VISIT_GAP_SECONDS, event_time, holds_code
from clickfeed.operators.sessions import stitch_visits
from clickfeed.operators.shaping import latest_by_key
from clickfeed.plans.clickstream import PURCHASE_COLUMNS, purchase_rows
from clickfeed.schemas import HIT_SCHEMA, HIT_TABLE_SCHEMA
from clickfeed.session import path_exists, spread, tasks_for
from clickfeed.sources.files import conform_hits
from clickfeed.streaming.common import (
    append_files, drain, read_files, scratch, write_batch_once,
)


def hit_stream(spark: SparkSession, source: str, fmt: str = "parquet",
               max_files: int | None = None) -> DataFrame:
    """New hit files as a stream: parquet hit tables (with hit_id) or headered TSV."""
    if fmt == "parquet":
        return conform_hits(read_files(spark, source, HIT_TABLE_SCHEMA, "parquet", max_files))
    opts = {"sep": "\t", "header": "true", "quote": '"', "escape": '"'}
    return read_files(spark, source, HIT_SCHEMA, "csv", max_files, opts)


def hit_files(data_dir: str) -> str:
    """The hit files of a data folder: every ``hit_log*.parquet`` there, present or future."""
    return os.path.join(data_dir, "hit_log*.parquet")


def start_purchase_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          fmt: str = "parquet", available_now: bool = True,
                          max_files: int | None = None) -> StreamingQuery:
    """Extract purchase rows from hit files as they arrive (stateless, append-only)."""
    rows = purchase_rows(hit_stream(spark, source, fmt, max_files))
    return append_files(rows, out, checkpoint, available_now)


def purchase_referrals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase extraction run as a stream over the hit files; all rows written."""
    out, cp = scratch(spark, "purchase_stream")
    drain(start_purchase_stream(spark, hit_files(data_dir), out, cp))
    return spark.read.parquet(out).select(*PURCHASE_COLUMNS)


def start_dedup_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       available_now: bool = True,
                       max_files: int | None = None) -> StreamingQuery:
    """Append each hit the first time its hit_id is seen, across batches and restarts.

    The seen ids live in the state store of the checkpoint (use the RocksDB state
    store provider for large id sets).
    """
    hits = hit_stream(spark, source, "parquet", max_files).dropDuplicates(["hit_id"])
    return append_files(hits, out, checkpoint, available_now)


def hit_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated hits written by the streaming job."""
    out, cp = scratch(spark, "dedup_stream")
    drain(start_dedup_stream(spark, hit_files(data_dir), out, cp))
    return spark.read.parquet(out).select("hit_id", *HIT_SCHEMA.names)


def start_hourly_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                        lateness: str = "2 hours", available_now: bool = True,
                        max_files: int | None = None) -> StreamingQuery:
    """Hourly hit and purchase counts on event time, kept current as hits arrive.

    Copies of a hit are dropped within the watermark; hits more than ``lateness``
    behind the newest event time may be dropped, and a window's state is released
    once the watermark passes it.  Each micro-batch writes the windows it changed
    to its own folder (replacing it on replay), so nothing is lost or repeated
    across restarts, and windows still open when the input ends are present too.
    Read the result with ``hourly_counts_table``.
    """
    hits = (hit_stream(spark, source, "parquet", max_files)
            .withColumn("event_time", event_time("hit_time_gmt"))
            .where(F.col("event_time").isNotNull())
            .withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["hit_id"]))
    counts = (hits.groupBy(F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("hits"),
                   F.count(F.when(holds_code("event_list", PURCHASE), 1)).alias("purchase_hits"))
              .select(F.col("window.start").alias("window_start"), "hits", "purchase_hits"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{out}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """The current count of every window: its row from the latest batch that changed it."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], "window_start timestamp, hits bigint, purchase_hits bigint")
    updates = spark.read.parquet(out)
    return latest_by_key(updates, "window_start", ["batch_id"]).drop("batch_id")


def hit_counts_windowed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts maintained by the windowed streaming job."""
    out, cp = scratch(spark, "hourly_stream")
    drain(start_hourly_counts(spark, hit_files(data_dir), out, cp))
    return hourly_counts_table(spark, out)


def start_visit_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       lateness: str = "2 hours", available_now: bool = True,
                       max_files: int | None = None) -> StreamingQuery:
    """Totals per visitor and five-minute bucket, kept current as hits arrive.

    Each micro-batch writes the buckets it changed, so visits still open are present too;
    hits later than ``lateness`` may be dropped.  Read the visits with ``visit_table``.
    """
    hits = (hit_stream(spark, source, "parquet", max_files)
            .withColumn("event_time", event_time("hit_time_gmt"))
            .where(F.col("event_time").isNotNull())
            .withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["hit_id"]))
    seconds = F.unix_seconds("event_time")
    buckets = (hits.groupBy(F.window("event_time", "5 minutes"), "ip", "user_agent")
               .agg(F.min(seconds).alias("_first"), F.max(seconds).alias("_last"),
                    F.count(F.lit(1)).alias("hits"),
                    F.count(F.when(holds_code("event_list", PURCHASE), 1)).alias("purchase_hits"))
               .select(F.struct(F.struct("ip", "user_agent").alias("_visitor"),
                                F.unix_seconds("window.start").alias("_bucket")).alias("_key"),
                       "_first", "_last", "hits", "purchase_hits"))

    def work(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{out}/batch_id={batch_id}")

    writer = (buckets.writeStream.outputMode("update").foreachBatch(work)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def visit_table(spark: SparkSession, out: str, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """The visits so far, from the newest totals of every bucket."""
    if not path_exists(spark, out):
        return spark.createDataFrame(
            [], "ip string, user_agent string, visit_no int, visit_start timestamp, "
                "visit_end timestamp, hits bigint, purchase_hits bigint")
    updates = spark.read.parquet(out)
    tasks = tasks_for(updates)
    newest = latest_by_key(spread(updates, tasks, "_key"), "_key", ["batch_id"])
    visits = stitch_visits(newest.select("_key.*", "_first", "_last", "hits", "purchase_hits"),
                           [F.sum("hits").alias("hits"), F.sum("purchase_hits").alias("purchase_hits")], gap, tasks)
    return visits.select("_visitor.*", "visit_no", F.timestamp_seconds("start_t").alias("visit_start"),
                         F.timestamp_seconds("end_t").alias("visit_end"), "hits", "purchase_hits")


def visit_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit of the hit files, open ones included, kept by the streaming job."""
    out, cp = scratch(spark, "visit_stream")
    drain(start_visit_stream(spark, hit_files(data_dir), out, cp))
    return visit_table(spark, out)
