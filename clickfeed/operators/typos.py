"""Edit-distance joins: pairs of texts that differ by one character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keyed(texts: DataFrame) -> DataFrame:
    """Each text under a hash of itself and of every text that leaves out one of its characters."""
    text = F.col(texts.columns[0])
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(
        F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text)))))
    return texts.select(text, F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))).alias("_key"))


def one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs (``left``, ``right``) of texts one inserted, left out or replaced character apart.

    Each table has one column of text; characters are Unicode code points.  Texts meet only
    where they are equal once each has lost one character or none, so no text is compared with
    all others.  Equal texts are no pair; each pair appears once.
    """
    a = left.toDF("left").where("left is not null").distinct()
    b = right.toDF("right").where("right is not null").distinct()
    # A text has as many keys as characters.  Spark judges the table by its size before that and
    # would broadcast it, so the merge join is asked for: it holds neither side in memory.
    met = _keyed(a).join(_keyed(b).hint("merge"), "_key")
    return met.where(F.levenshtein("left", "right", 1) == 1).select("left", "right").distinct()
