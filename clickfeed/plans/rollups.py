"""Visitor counts from stored daily summaries, so that old hits are never read again.

A summary is a theta sketch: it has a fixed greatest size, takes the same visitor any number of
times, and sketches of several days can be united and intersected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfeed.functions.clickstream import event_time
from clickfeed.plans.journeys import browse_table
from clickfeed.session import run_dir
from clickfeed.sources import versions

#: A sketch keeps up to 2**16 entries (512 KB); with fewer visitors its counts are exact.
SKETCH_SIZE = 16


def daily_visitors(hits: DataFrame) -> DataFrame:
    """``day`` (UTC) and the sketch of its visitors, combined in every task before the shuffle."""
    visitor = F.to_json(F.struct("ip", "user_agent"))  # leaves nulls out, so null is a value of its own
    return (hits.select(F.to_date(event_time("hit_time_gmt")).alias("day"), visitor.alias("visitor"))
            .where("day is not null")
            .groupBy("day").agg(F.theta_sketch_agg("visitor", SKETCH_SIZE).alias("visitors")))


def add_visitors(spark: SparkSession, path: str, hits: DataFrame) -> str:
    """Add a portion of hits to the daily summaries at ``path``; returns the new version's folder.

    Portions may come in any order and more than once.  Only summaries are read and rewritten,
    one row for each day.
    """
    days = daily_visitors(hits)
    current = versions.current(spark, path)
    if current is not None:
        days = (spark.read.parquet(current).unionByName(days).groupBy("day")
                .agg(F.theta_union_agg("visitors", SKETCH_SIZE).alias("visitors")))
    target = versions.next_path(spark, path)
    days.write.parquet(target)
    return target


def weekly_visitors(days: DataFrame) -> DataFrame:
    """Per week from Monday, its distinct visitors and those who came in any earlier week too."""
    weeks = (days.groupBy(F.trunc("day", "week").alias("week_start"))
             .agg(F.theta_union_agg("visitors", SKETCH_SIZE).alias("visitors")))
    # One row per week, so the window is small however many visitors came.
    earlier = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    both = weeks.withColumn("earlier", F.theta_union_agg("visitors", SKETCH_SIZE).over(earlier))
    again = F.theta_sketch_estimate(F.theta_intersection("visitors", "earlier"))
    return both.select("week_start", F.theta_sketch_estimate("visitors").cast("double").alias("visitors"),
                       F.coalesce(again.cast("double"), F.lit(0.0)).alias("returning"))


def visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and returning visitors from the daily summaries."""
    path = run_dir(spark, "daily_visitors")
    return weekly_visitors(spark.read.parquet(add_visitors(spark, path, browse_table(spark, data_dir))))
