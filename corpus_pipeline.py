"""Training corpus from raw documents, stage by stage.

Each stage is a function of (spark, docs, data_dir) that gets all documents its
predecessor kept.  All but the last return documents with their columns unchanged; the
last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.llm import contamination, dedup, languages, merges, similar
from clickfeed.session import cut_lineage, table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in no language."""
    return languages.keep_identified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return dedup.drop_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similar.keep_one_of_each(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return contamination.drop_leaks(docs, table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of every text."""
    encoded = merges.encode_texts(docs, merges.Codec.from_file(merges.ranks_path()))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("similar documents", dissimilar_texts),
    ("benchmark passages", unseen_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is written and reread."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
