"""URL rules looked up in a Bloom filter cascade, which answers exactly and without joins.

The first level of a cascade encodes the listed keys.  The second encodes the keys that the
first lets through by mistake, the third the listed keys that the second lets through, and so
on until no mistake is left.  Mistakes are looked for among all keys that occur in the table,
so for these the answer is never wrong.  A cascade takes about two bytes for each listed key,
whatever the size of the table, and is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.llm import bloom
from clickfeed.llm.buffers import mix64
from clickfeed.session import cut_lineage, table

#: Rules as (host and path, verdict), longest match first at look-up.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: The verdict on a url that no rule fits: a key that is not listed passes.
UNLISTED = "allow"

#: Most bits of one level (256 MB, over 70 million listed keys); it is broadcast.
MOST_BITS = 1 << 31
_MOST_LEVELS = 64  # each level halves the mistakes
_BITMAP_BITS = 8 * 4096  # of one row of bloom.bitmaps


@dataclass
class Level:
    """One Bloom filter; ``number`` sets its hash functions apart from other levels'."""

    number: int
    size: int
    hashes: int
    bits: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint8))

    def positions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The bits of each key, a row for each hash function."""
        salt = np.uint64((self.number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        start, step = mix64(first ^ salt), mix64(second ^ salt) | np.uint64(1)
        turns = np.arange(self.hashes, dtype=np.uint64)[:, None]
        return (start + turns * step) % np.uint64(self.size)

    def passes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether all bits of each key are set."""
        at = self.positions(first, second)
        return ((self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


@dataclass
class Cascade:
    """Levels that list and unlist keys in turn."""

    levels: list[Level]

    def lists(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for the keys that the cascade was built over."""
        found = np.full(len(first), len(self.levels) % 2 == 1)
        rest = np.arange(len(first))
        for level in self.levels:
            passed = level.passes(first[rest], second[rest])
            found[rest[~passed]] = level.number % 2 == 1
            rest = rest[passed]
        return found


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(F.lit(1), key), F.xxhash64(F.lit(2), key)


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _fill(level: Level, members: DataFrame) -> Level:
    """``level`` with the bits of all members set; bits are gathered as bitmaps of 4 KB."""
    def cells(batches):
        for batch in batches:
            at = level.positions(_unsigned(batch.column(0)), _unsigned(batch.column(1)))
            yield pa.record_batch({"cell": np.unique(at).astype(np.int64) + 1})

    level.bits = np.zeros(-(-level.size // _BITMAP_BITS) * (_BITMAP_BITS // 8), dtype=np.uint8)
    rows = bloom.bitmaps(members.select("first", "second").mapInArrow(cells, "cell long"))
    for number, bits in rows.toLocalIterator():  # level.size bits in all
        start = (number - 1) * len(bits)
        level.bits[start:start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return level


def _passing(level: Level, keys: DataFrame) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(level)

    def check(batches):
        for batch in batches:
            passed = shared.value.passes(_unsigned(batch.column("first")), _unsigned(batch.column("second")))
            yield batch.filter(pa.array(passed))

    return cut_lineage(keys.mapInArrow(check, keys.schema), "cascade-mistakes")


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """A cascade over all keys of ``universe`` (repeats allowed) that lists those of ``listed``.

    Each table has one text column.  Null keys are left out.  No listed keys give a cascade
    that lists nothing.
    """
    tagged = (universe.toDF("key").withColumn("listed", F.lit(False))
              .unionByName(listed.toDF("key").withColumn("listed", F.lit(True))).where("key is not null"))
    first, second = _hashes(F.col("key"))
    keys = cut_lineage(tagged.groupBy("key").agg(F.max("listed").alias("listed"))
                       .select(first.alias("first"), second.alias("second"), "listed"), "cascade-keys")
    members = cut_lineage(keys.where("listed").drop("listed"), "cascade-listed")
    others = keys.where("not listed").drop("listed")
    size, levels = members.count(), []
    # Mistakes of the first level are about as many as listed keys; later levels halve them.
    rate = min(0.5, size * math.sqrt(0.5) / max(1, others.count()))
    while size:
        if len(levels) == _MOST_LEVELS:
            raise ValueError("a listed and an unlisted key have the same hashes")
        bits = max(64, math.ceil(-size * math.log(rate) / math.log(2) ** 2))
        if bits > MOST_BITS:
            raise ValueError(f"{size} listed keys are too many to broadcast")
        level = _fill(Level(len(levels), bits, math.ceil(-math.log2(rate))), members)
        levels.append(level)
        members, others = _passing(level, others), members
        size, rate = members.count(), 0.5
    return Cascade(levels)


def _lists(spark: SparkSession, cascade: Cascade, keys: Column) -> Column:
    """For each key of an array, whether the cascade lists it."""
    shared = spark.sparkContext.broadcast(cascade)

    @F.arrow_udf("array<boolean>")
    def look_up(first: pa.Array, second: pa.Array) -> pa.Array:
        found = shared.value.lists(_unsigned(first.flatten()), _unsigned(second.flatten()))
        sizes = first.value_lengths().to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(found))

    return look_up(F.transform(keys, lambda k: _hashes(k)[0]), F.transform(keys, lambda k: _hashes(k)[1]))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url.

    The host is the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to
    Z in lower case; the path follows it up to ``?``, ``#`` or the end.  Both are empty for null
    and for text without ``://``.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def _labels(host: Column) -> Column:
    return F.when(host == "", 0).otherwise(F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1)


def _fitting(shapes: list, host: Column, path: Column) -> Column:
    """Every key of the given shapes that fits a url: a host or parent domain and a start of the path."""
    keys = [F.when((_labels(host) >= labels) & (F.length(path) >= size), F.struct(
        (F.length(F.substring_index(host, ".", -labels)) + size).alias("size"), F.lit(labels).alias("labels"),
        F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, size)).alias("key")))
        for labels, size in shapes]
    return F.array_compact(F.array(*keys)) if keys else F.lit(None).cast(
        "array<struct<size:int,labels:int,key:string>>")


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has text columns ``rule`` (host, then path from its first slash) and ``verdict``
    (``allow`` or ``block``).  A rule fits its host and all subdomains if the path of the url
    starts with that of the rule; the longest fitting rule wins, of equally long ones that with
    the longer domain.  Without one, rule is null and the url passes.  Hosts of rules are taken
    in lower case; a rule listed both ways blocks; rules with a null are left out.  A url is
    tried against every combination of label count and path length that rules have.
    """
    spark = pages.sparkSession
    parts = "(?s)^([^/]*)(.*)"
    known = (rules.where("rule is not null and verdict is not null")
             .select(_lower(F.regexp_extract("rule", parts, 1)).alias("host"),
                     F.regexp_extract("rule", parts, 2).alias("path"), "verdict"))
    listed = known.select(F.concat("host", "path").alias("key"), "verdict")
    shapes = [tuple(r) for r in known.select(_labels(F.col("host")), F.length("path")).distinct().collect()]

    host, path = url_parts(F.col(url))
    urls = (pages.select(F.col(key).alias("page"), host.alias("host"), path.alias("path"))
            .withColumn("keys", _fitting(sorted(shapes), F.col("host"), F.col("path"))))
    every = build_cascade(urls.select(F.explode("keys.key")), listed.select("key"))
    blocked = build_cascade(listed.select("key"), listed.where("verdict = 'block'").select("key"))

    urls = urls.withColumn("keys", F.coalesce("keys", F.array()))
    tried = urls.withColumn("listed", _lists(spark, every, F.col("keys.key")))
    best = F.array_max(F.filter("keys", lambda _, i: F.get("listed", i)))
    chosen = tried.select("page", "host", "path", best["key"].alias("rule"))
    chosen = chosen.withColumn("blocks", _lists(spark, blocked, F.array(F.coalesce("rule", F.lit("")))))
    verdict = (F.when(F.col("rule").isNull(), UNLISTED).when(F.get("blocks", F.lit(0)), "block")
               .otherwise("allow"))
    return chosen.select(F.col("page").alias(key), "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the rule that fits its url and the verdict."""
    return judge_urls(table(spark, data_dir, "pages"), spark.createDataFrame(RULES, "rule string, verdict string"))
