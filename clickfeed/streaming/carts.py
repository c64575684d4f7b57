"""Reminders for carts that were left behind, as hits arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfeed.functions.clickstream import CART_ADD, PURCHASE, event_time, holds_code
from clickfeed.session import path_exists
from clickfeed.streaming.common import append_files, drain, scratch
from clickfeed.streaming.hits import hit_stream

#: A cart is left behind when nothing follows for this many seconds.
PATIENCE_SECONDS = 1800
#: Late hits are waited for this many seconds.
LATENESS_SECONDS = 21600

REMINDER_SCHEMA = "hit_id bigint, ip string, user_agent string, cart_time timestamp, product_list string"


def start_cart_reminders(spark: SparkSession, source: str, out: str, checkpoint: str,
                         patience: int = PATIENCE_SECONDS, lateness: int = LATENESS_SECONDS,
                         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append a reminder for each cart hit that no cart or purchase hit of its visitor follows in time.

    Such hits of a visitor form a session while the next one comes within ``patience``, so only
    the last hit of a session can be a cart left behind.  A session is appended once, when no hit
    can join it any more: hits later than ``lateness`` are ignored.  Copies of a hit count once.
    State holds only hits of the last ``patience`` plus ``lateness``.
    """
    hits = (hit_stream(spark, source, "parquet", max_files)
            .select("hit_id", "ip", "user_agent", "product_list", event_time("hit_time_gmt").alias("at"),
                    holds_code("event_list", PURCHASE).alias("buys"), holds_code("event_list", CART_ADD).alias("carts"))
            .where("at is not null").withWatermark("at", f"{lateness} seconds")
            # Every hit moves the clock on.  A filter without the time would run before the watermark.
            .where(F.when(F.col("buys") | F.col("carts"), F.col("at")).isNotNull())
            .dropDuplicatesWithinWatermark(["hit_id"]))
    # Times are whole seconds: with half a second more, a hit just at the end of the patience still follows.
    session = F.session_window("at", f"{patience} seconds 500 milliseconds")
    last = F.max(F.struct(F.col("at").alias("cart_time"), "hit_id", "buys", "product_list")).alias("last")
    left = hits.groupBy("ip", "user_agent", session).agg(last).where("not last.buys")
    return append_files(left.select("last.hit_id", "ip", "user_agent", "last.cart_time", "last.product_list"),
                        out, checkpoint, available_now)


def reminders(spark: SparkSession, out: str) -> DataFrame:
    """All reminders so far (none before the first batch)."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], REMINDER_SCHEMA)
    return spark.read.schema(REMINDER_SCHEMA).parquet(out)


def cart_reminder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart hits that were left behind, as the stream has reminded of them."""
    out, checkpoint = scratch(spark, "cart_reminders")
    drain(start_cart_reminders(spark, os.path.join(data_dir, "browse_hits*.parquet"), out, checkpoint))
    return reminders(spark, out)
