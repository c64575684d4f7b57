"""Visits: consecutive hits of one visitor with no gap longer than a threshold.

A plain window over each visitor would put a crawler's whole history into one task.
Here each visitor's hits are cut into time buckets (five minutes by default, so
even a visitor sending a large share of all hits spreads over many tasks); gaps
are found inside a bucket
with a window, and buckets are stitched together through small per-bucket rows.
The visit numbers are exactly those of a single ordered pass over each visitor's
hits.

``summarize_visits`` is the cheaper form for visit-level results: hits are reduced
to one row per visitor and bucket, partly before the shuffle, and only those rows are
stitched.  ``assign_visits`` labels every hit, for jobs that need hit-level detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfeed.functions.clickstream import VISIT_GAP_SECONDS
from clickfeed.session import cut_lineage, spread


def assign_visits(hits: DataFrame, visitor_cols=("ip", "user_agent"), t: str = "t",
                  tiebreak: str = "hit_id", gap: int = VISIT_GAP_SECONDS,
                  bucket_seconds: int = 300, name: str = "visit_no") -> DataFrame:
    """Add ``visit_no`` (1-based per visitor, in time order) to each hit.

    ``t`` is epoch seconds (non-null); hits are ordered by (t, tiebreak).  A visit
    starts at a visitor's first hit and at every hit more than ``gap`` seconds after
    the previous one.  Visitor columns may be null; null is a value of its own.
    The visitor key is kept as the struct column ``_visitor``.
    """
    v = (hits.withColumn("_visitor", F.struct(*visitor_cols))
         .withColumn("_bucket", F.floor(F.col(t) / bucket_seconds)))
    w = Window.partitionBy("_visitor", "_bucket").orderBy(t, tiebreak)
    v = v.withColumn("_break", F.coalesce(
        (F.col(t) - F.lag(t).over(w) > gap).cast("int"), F.lit(0)))
    v = v.withColumn("_breaks_upto", F.sum("_break").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Both the bucket summary and the final join read the windowed hits; writing
    # them once keeps the input from being scanned and shuffled twice.
    v = cut_lineage(v, "visit_hits")

    per_bucket = Window.partitionBy("_visitor").orderBy("_bucket")
    buckets = (v.groupBy("_visitor", "_bucket")
               .agg(F.min(t).alias("_first"), F.max(t).alias("_last"),
                    F.sum("_break").alias("_nbreaks"))
               .withColumn("_prev_last", F.lag("_last").over(per_bucket))
               .withColumn("_opens", (F.col("_prev_last").isNull()
                                      | (F.col("_first") - F.col("_prev_last") > gap)).cast("int"))
               .withColumn("_visits_before", F.coalesce(F.sum(F.col("_opens") + F.col("_nbreaks")).over(
                   per_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_visitor", "_bucket", "_opens", "_visits_before"))
    return (v.join(buckets, ["_visitor", "_bucket"])
            .withColumn(name, (F.col("_visits_before") + F.col("_opens")
                               + F.col("_breaks_upto")).cast("int"))
            .drop("_bucket", "_break", "_breaks_upto", "_opens", "_visits_before"))


def summarize_visits(hits: DataFrame, aggs: list, merges: list, visitor_cols=("ip", "user_agent"),
                     t: str = "t", gap: int = VISIT_GAP_SECONDS,
                     bucket_seconds: int = 300, tasks: int | None = None) -> DataFrame:
    """One row per visit: ``_visitor``, ``visit_no``, ``start_t``, ``end_t`` and merged aggregates.

    ``aggs`` are aggregate Columns over hits, computed per bucket; ``merges`` are
    aggregate Columns over those bucket columns (for example ``F.sum("hits")`` for
    a count, ``F.min`` for a first value), computed per visit.  Both must be
    decomposable (sum, min, max, count).  A bucket may be no longer than the gap, so
    that no visit ends inside one.  ``tasks`` is the number of tasks to share the hits
    (``tasks_for``); without it Spark's settings decide.
    """
    if bucket_seconds > gap + 1:
        raise ValueError("a bucket may be no longer than the gap between visits")
    placed = (hits.withColumn("_visitor", F.struct(*visitor_cols))
              .withColumn("_bucket", F.floor(F.col(t) / bucket_seconds)))
    fragments = (spread(placed, tasks, "_visitor", "_bucket").groupBy("_visitor", "_bucket")
                 .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), *aggs))
    return stitch_visits(fragments, merges, gap, tasks)


def stitch_visits(fragments: DataFrame, merges: list, gap: int = VISIT_GAP_SECONDS,
                  tasks: int | None = None) -> DataFrame:
    """Join each visitor's buckets (``_visitor``, ``_bucket``, ``_first``, ``_last``) into visits."""
    fragments = spread(fragments, tasks, "_visitor")
    return number_visits(fragments, gap).groupBy("_visitor", "visit_no").agg(
        F.min("_first").alias("start_t"), F.max("_last").alias("end_t"), *merges)


def number_visits(fragments: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Add ``visit_no`` to each visitor's buckets, for merges that depend on their order."""
    w = Window.partitionBy("_visitor").orderBy("_bucket")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(w) > gap, F.lit(True))
    return (fragments.withColumn("_opens", opens.cast("int"))
            .withColumn("visit_no", F.sum("_opens").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")))
