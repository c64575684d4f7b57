"""Set containment: which sets of words lie wholly within some other set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeed.session import cut_lineage


def without_superset(sets: DataFrame, words: str, offers: DataFrame, offered: str) -> DataFrame:
    """Rows of ``sets`` whose ``words`` are not all among the words of any single offer.

    Both columns hold arrays of text; sets should be distinct and not empty.  A set with a word
    that no offer has is returned at once, and one of a single offered word is not.  Every other
    set is compared only with offers that hold its rarest word, never with all of them.
    """
    offers = cut_lineage(offers.select(F.array_sort(F.array_distinct(offered)).alias("_offer")).distinct(), "offers")
    word = F.explode("_offer").alias("_word")
    counts = offers.select(word).groupBy("_word").agg(F.count(F.lit(1)).alias("_offers"))
    keyed = sets.withColumn("_words", F.array_sort(F.array_distinct(words)))
    rarest = (keyed.select("_words").distinct().select("_words", F.explode("_words").alias("_word"))
              .join(counts, "_word", "left").groupBy("_words")
              .agg(F.min(F.struct(F.coalesce("_offers", F.lit(0)).alias("offers"), "_word")).alias("_rarest")))
    rarest = cut_lineage(rarest.select("_words", "_rarest.*"), "rarest_words")
    unsure = rarest.where((F.col("offers") > 0) & (F.size("_words") > 1))
    asked = unsure.select("_word").distinct()
    holders = offers.select(word, "_offer").join(asked, "_word", "left_semi").withColumnRenamed("_word", "_held")
    open_sets = unsure.join(holders, (F.col("_word") == F.col("_held"))
                            & (F.size(F.array_except("_words", "_offer")) == 0), "left_anti")
    unmet = rarest.where("offers = 0").unionByName(open_sets).select("_words")
    return keyed.join(unmet, "_words", "left_semi").drop("_words")
