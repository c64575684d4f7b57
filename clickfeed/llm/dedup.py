"""Exact duplicates of texts, found with a two-pass Bloom filter.

The first pass counts how often each cell of the filter is hit and keeps the cells hit
more than once as bitmaps.  The second pass tests every row against them: a row whose
cell was hit once has no copy and passes straight through, and only the others are
shuffled and grouped by their full SHA-256.  The filter never decides that two texts are
equal, so its false positives cost a little shuffle and no correctness.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.llm import bloom
from clickfeed.session import cut_lineage, table

def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with each run of ASCII white space as one space."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(plain, 256)


def _marked(rows: DataFrame, digest: str, mark: str) -> DataFrame:
    """``rows`` with boolean ``mark``: false only where no other row has the same digest."""
    cells = bloom.size(rows.count())
    hits = rows.select(bloom.cell(F.col(digest), cells)).groupBy("cell").count().where("count > 1")
    return bloom.mark(rows, F.col(digest), bloom.bitmaps(hits), cells, mark)


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the copy that stays in its stead.

    Texts are equal when they are identical after each run of ASCII white space became one
    space; null counts as empty.  Of equal texts the row with the smallest key stays; a
    null key comes last, and of rows that repeat a key one stays.  Returns ``key``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    keys = cut_lineage(docs.select(F.col(key).alias("doc_id"), text_digest(F.col(text)).alias("sha"),
                                   F.monotonically_increasing_id().alias("row")), "text-digests")
    marked = _marked(keys, "sha", "repeated")
    single = marked.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("sha").alias("text_sha256"))
    repeated = marked.where("repeated").drop("repeated")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))
    groups = repeated.groupBy("sha").agg(first.alias("first"), F.count("*").alias("size"))
    grouped = repeated.join(groups, "sha").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("sha").alias("text_sha256"))
    return single.unionByName(grouped).withColumnRenamed("doc_id", key)


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`copy_groups`.

    Rows without a copy are never shuffled.  All columns stay as they are, whatever their
    names; an empty table gives an empty table.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                         text_digest(F.col(text)).alias("sha"))
    marked = _marked(packed, "sha", "repeated")
    order = F.struct(F.col("doc")[key].isNull().alias("last"), F.col("doc")[key].alias("key"),
                     F.col("doc")[text].alias("text"))
    firsts = marked.where("repeated").groupBy("sha").agg(F.min_by("doc", order).alias("doc"))
    return marked.where(~F.col("repeated")).select("doc.*").unionByName(firsts.select("doc.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the equal text that stays."""
    return copy_groups(table(spark, data_dir, "documents"))
