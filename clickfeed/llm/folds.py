"""Splitting documents into learning and held-out rows, and bounded labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from 0: the CRC-32 of the key as text, modulo ``folds``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or about ``most`` of them picked by a hash of their key.

    For fitting classifiers only; scores are always computed for every row.
    """
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of about ``most`` labelled documents.

    The sample of labels is broadcast: its size is bounded by ``most``.  Labels of
    unknown documents and null labels are left out.
    """
    picked = bounded_sample(labels.where(F.col(label).isNotNull()), "doc_id", most)
    picked = picked.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    return (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "label"))
