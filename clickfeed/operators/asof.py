"""As-of joins: the newest earlier value of the same key, for histories of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeed.session import cut_lineage


def carry_last(rows: DataFrame, key_cols: list[str], t: str, tiebreak: str, value: Column, name: str,
               bucket_seconds: int = 3600) -> DataFrame:
    """Add ``name``: the newest non-null ``value`` of the key up to each row, itself included.

    Rows are ordered by (``t``, ``tiebreak``), ``t`` being seconds.  The result is a struct of
    ``t``, ``tiebreak`` and ``value``, null where there is none.  Each key's rows are cut into
    time buckets and only the last value of a bucket goes on to later ones, so a key holding a
    large share of all rows spreads over many tasks.  Key columns may be null; null is a value
    of its own.
    """
    entry = F.struct(F.col(t).alias("t"), F.col(tiebreak).alias("tiebreak"), value.alias("value"))
    tagged = (rows.withColumn("_entry", F.when(value.isNotNull(), entry))
              .withColumn("_key", F.struct(*key_cols))
              .withColumn("_bucket", F.floor(F.col(t) / bucket_seconds)))
    inside = (Window.partitionBy("_key", "_bucket").orderBy(t, tiebreak)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = cut_lineage(tagged.withColumn("_own", F.last("_entry", ignorenulls=True).over(inside)), "carried_values")
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (local.groupBy("_key", "_bucket").agg(F.max("_entry").alias("_last"))
               .select(F.struct("_key", "_bucket").alias("_at"),
                       F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
               .where("_before is not null"))
    return (local.withColumn("_place", F.struct("_key", "_bucket"))
            .join(buckets, F.col("_place") == F.col("_at"), "left")
            .withColumn(name, F.coalesce("_own", "_before"))
            .drop("_entry", "_key", "_bucket", "_own", "_at", "_before", "_place"))
