"""Shards of near-equal size by fixed virtual slots.

Records are hashed into thousands of slots, and a small versioned map says which shard
holds each slot.  Rebalancing edits the map: only the records of moved slots change
shard.  Slots come from the text, so equal texts share a shard.

A slot that many records crowd into is divided into parts by document id.  The parts stay
together unless the slot alone exceeds a shard's fair share; then they are placed one by
one.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfeed.session import cut_lineage, run_dir, table

SLOTS = 8192
#: A slot with more than this many times the mean number of records is divided.
CROWDED = 4


def place_units(sizes: dict, shards: int, held: dict | None = None) -> dict:
    """Shard of each unit so that the sums of sizes are near equal.

    Without ``held``, units are placed from the largest to the smallest into the lightest
    shard.  With it (an earlier placement), every unit stays, new ones are placed in that
    way, and then units move from the heaviest to the lightest shard while that narrows
    the gap between them.
    """
    shard_of = {u: s for u, s in (held or {}).items() if u in sizes and s < shards}
    load = [0] * shards
    for unit, shard in shard_of.items():
        load[shard] += sizes[unit]
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for unit in sorted(sizes.keys() - shard_of.keys(), key=lambda u: (-sizes[u], u)):
        size, shard = heapq.heappop(heap)
        shard_of[unit] = shard
        heapq.heappush(heap, (size + sizes[unit], shard))
    for size, shard in heap:
        load[shard] = size
    while held:
        top, low = load.index(max(load)), load.index(min(load))
        gap = load[top] - load[low]
        fit = [u for u, s in shard_of.items() if s == top and 0 < sizes[u] < gap]
        if not fit:
            break
        unit = min(fit, key=lambda u: (abs(2 * sizes[u] - gap), u))
        shard_of[unit] = low
        load[top] -= sizes[unit]
        load[low] += sizes[unit]
    return shard_of


def read_map(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of a slot map: slot, part, shard, version."""
    versions = spark.read.parquet(folder)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest)


def assign_shards(docs: DataFrame, shards: int = 16, slots: int = SLOTS,
                  map_folder: str | None = None, rebalance: bool = False) -> DataFrame:
    """Shard and place in it for every row of ``docs``.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot (the
    row's place in its shard, without gaps from 0) and virtual_slot.  A null text counts as
    empty; repeated rows and ids get places of their own.  The slot map is written to
    ``map_folder``; with ``rebalance`` its newest version there is edited, not replaced.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
        .withColumn("virtual_slot", F.pmod("text_hash", F.lit(slots)).cast("int")), "sized-documents")
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    fair = sum(r["bytes"] for r in totals) / shards
    apart = {r["virtual_slot"] for r in totals if r["bytes"] > fair}
    # Only texts whose copies fill more than a shard are divided by document; there are fewer of
    # them than shards.  In a slot that is too large, all other copies of a text stay together.
    large = [r["text_hash"] for r in rows.where(F.col("virtual_slot").isin(apart)).groupBy("text_hash")
             .agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fair).collect()] if apart else []
    together = F.col("virtual_slot").isin(apart) & ~F.col("text_hash").isin(large)
    member = F.when(together, F.xxhash64("text_hash", F.lit("part"))).otherwise(F.xxhash64("doc_id"))
    crowd = max(1, CROWDED * sum(r["n"] for r in totals) // slots)
    divided = [(r["virtual_slot"], -(-r["n"] // crowd)) for r in totals]
    # One row per slot: the number of slots bounds what is broadcast.
    parts = spark.createDataFrame(divided, "virtual_slot int, parts int")
    rows = (rows.join(F.broadcast(parts), "virtual_slot")
            .withColumn("part", F.pmod(member, F.col("parts")).cast("int")).drop("parts", "text_hash"))
    cells = rows.groupBy("virtual_slot", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()

    sizes: dict[tuple[int, int], int] = {}
    for r in cells:
        unit = (r["virtual_slot"], r["part"] if r["virtual_slot"] in apart else -1)
        sizes[unit] = sizes.get(unit, 0) + r["bytes"]
    held, version = {}, 0
    if rebalance:
        for r in read_map(spark, map_folder).collect():
            held[r["virtual_slot"], r["part"] if r["virtual_slot"] in apart else -1] = r["shard"]
            version = r["version"]
    shard_of = place_units(sizes, shards, held)

    placed, filled = [], [0] * shards
    for r in sorted(cells, key=lambda r: (r["virtual_slot"], r["part"])):
        slot, part = r["virtual_slot"], r["part"]
        shard = shard_of[slot, part if slot in apart else -1]
        placed.append((slot, part, shard, filled[shard], version + 1))
        filled[shard] += r["n"]
    slot_map = spark.createDataFrame(placed, "virtual_slot int, part int, shard int, before long, version int")
    slot_map.coalesce(1).write.mode("append").parquet(map_folder or run_dir(spark, "slot-map"))

    order = Window.partitionBy("virtual_slot", "part").orderBy(F.col("doc_id").asc_nulls_last(), "text_crc32")
    return (rows.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(slot_map), ["virtual_slot", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("place")).alias("slot"), "virtual_slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = assign_shards(table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
