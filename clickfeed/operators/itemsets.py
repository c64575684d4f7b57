"""Frequent item sets (sizes 1 to 3) over baskets, level by level (Apriori).

Level 1 counts single items.  Items below the support can be in no frequent set, so
each basket is cut down to its frequent items before pairs and triples are formed
inside the basket (array functions on one row; baskets are never joined to each
other).  Every set is counted exactly, so the output is complete.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeed.session import cut_lineage

# Broadcast the frequent-item list only below this many items; beyond it, use a
# shuffle join.
BROADCAST_ITEMS = 200_000


def _combinations(items: Column, size: int) -> Column:
    """All sorted sub-arrays of ``size`` (2 or 3) of a sorted, distinct array."""
    def after(arr, i):
        return F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0)))
    if size == 2:
        return F.flatten(F.transform(items, lambda a, i: F.transform(
            after(items, i), lambda b: F.array(a, b))))
    if size == 3:
        return F.flatten(F.flatten(F.transform(items, lambda a, i: F.transform(
            after(items, i), lambda b, j: F.transform(
                F.slice(after(items, i), j + 2,
                        F.greatest(F.size(after(items, i)) - j - 1, F.lit(0))),
                lambda c: F.array(a, b, c))))))
    raise ValueError("size must be 2 or 3")


def _keep_items(pairs: DataFrame, basket: str, allowed: DataFrame, count: int) -> DataFrame:
    """Each basket's items restricted to ``allowed`` items, as a sorted array."""
    keep = F.broadcast(allowed) if count <= BROADCAST_ITEMS else allowed
    return (pairs.join(keep, "item", "left_semi")
            .groupBy(basket).agg(F.array_sort(F.collect_list("item")).alias("_items")))


def _count_sets(trimmed: DataFrame, size: int, threshold: int) -> DataFrame:
    return (trimmed.where(F.size("_items") >= size)
            .select(F.explode(_combinations(F.col("_items"), size)).alias("items"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))
            .where(F.col("baskets") >= threshold)
            .select("items", F.lit(size).alias("size"), "baskets"))


def frequent_itemsets(baskets: DataFrame, basket: str, items: str,
                      min_support: float, max_size: int = 3) -> DataFrame:
    """Sets of 1..``max_size`` (at most 3) items in at least ceil(min_support * B) baskets.

    ``baskets`` has one row per basket with an array column of items.  Returns
    ``items`` (sorted array), ``size`` and ``baskets``.  Pairs are formed from a
    basket's frequent items only, and triples from its items that occur in some
    frequent pair, since every subset of a frequent set is frequent.
    """
    if not 1 <= max_size <= 3:
        raise ValueError("max_size must be 1, 2 or 3")
    # The baskets are read several times; materialize them once so the work that
    # built them (a dedup shuffle, say) is not repeated.
    baskets = cut_lineage(baskets.select(basket, items))
    n_baskets = baskets.count()
    threshold = max(1, math.ceil(min_support * n_baskets))
    pairs = baskets.select(basket, F.explode(F.array_distinct(items)).alias("item"))
    singles = cut_lineage(pairs.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
                          .where(F.col("baskets") >= threshold))
    out = singles.select(F.array("item").alias("items"), F.lit(1).alias("size"), "baskets")
    if max_size >= 2:
        trimmed = _keep_items(pairs, basket, singles.select("item"), singles.count())
        doubles = cut_lineage(_count_sets(trimmed, 2, threshold))
        out = out.unionByName(doubles)
        if max_size == 3:
            in_pairs = doubles.select(F.explode("items").alias("item")).distinct()
            trimmed3 = _keep_items(pairs, basket, in_pairs, in_pairs.count())
            out = out.unionByName(_count_sets(trimmed3, 3, threshold))
    return out.select("items", F.col("size").cast("int"), F.col("baskets").cast("bigint"))
