"""Keyed tables kept as folders of parquet, merged with Spark jobs.

A replace-by-key table is stored as numbered versions (``version=00000001``, ...);
a merge reads the newest complete version, combines it with the update, keeps the
winning row per key and writes the next version, so readers never see a half-written
table.  An insert-only table is a single folder to which rows with new keys are
appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfeed.operators.shaping import latest_by_key
from clickfeed.sources import versions

def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest complete version of a versioned table, or None."""
    return versions.current(spark, table_path)


def read_versioned(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the newest complete version of a versioned table."""
    path = versions.current(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_path}")
    return spark.read.parquet(path)


def merge_latest(spark: SparkSession, table_path: str, updates: DataFrame, key: str,
                 order: list) -> str:
    """Upsert ``updates`` into the versioned table: per key, the greatest ``order`` wins.

    Re-merging rows already merged changes nothing, and merging portions in order
    gives the same table as one pass.  Returns the folder of the new version.
    """
    current = versions.current(spark, table_path)
    combined = updates
    if current is not None:
        combined = spark.read.parquet(current).select(*updates.columns).unionByName(updates)
    target = versions.next_path(spark, table_path)
    latest_by_key(combined, key, order).write.parquet(target)
    return target


def insert_new_keys(spark: SparkSession, table_path: str, updates: DataFrame, key: str) -> int:
    """Append rows whose key is not yet in the insert-only table; returns rows added.

    Rows sharing a key are taken as identical, so any copy is kept.  Re-running with
    rows already merged inserts nothing.
    """
    fresh = updates.dropDuplicates([key])
    present = versions.exists(spark, table_path)
    if present:
        existing = spark.read.parquet(table_path).select(key)
        fresh = fresh.join(existing, key, "left_anti")
    fresh = fresh.select(*updates.columns).cache()
    try:
        added = fresh.count()
        if added or not present:
            fresh.write.mode("append").parquet(table_path)
    finally:
        fresh.unpersist()
    return added
