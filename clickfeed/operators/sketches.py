"""Frequent-item sketch: mergeable Misra-Gries summaries built inside Spark tasks.

Each task keeps at most ``k`` counters for its partition, folding in one Arrow batch
at a time (vectorized ``value_counts``), so task memory does not grow with the
number of distinct values.  The per-task summaries (at most ``k`` rows each) are
added up by an ordinary aggregation.  Every estimate is at most the true count and
at least the true count minus N / (k + 1), where N is the number of counted values.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeed.session import ship_with_tasks

ship_with_tasks(__name__)


def _reduce(summary: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters by subtracting the (k+1)-th largest count."""
    if len(summary) <= k:
        return summary
    cut = summary.nlargest(k + 1).iloc[-1]
    summary = summary - cut
    return summary[summary > 0]


def misra_gries(df: DataFrame, col: str, k: int = 1000) -> DataFrame:
    """Estimated counts of frequent values of ``col`` (nulls skipped).

    Returns ``value`` and ``estimate`` (double) for every value that keeps a counter,
    plus one row with a null ``value`` whose ``estimate`` is N, the exact number of
    counted values, so callers need no second pass for the total.  Any value whose
    true count exceeds N / (k + 1) is guaranteed to be present.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        seen = 0
        for batch in batches:
            values = batch[col].dropna()
            seen += len(values)
            counts = values.value_counts().astype("float64")
            summary = _reduce(summary.add(counts, fill_value=0.0), k)
        out = pd.DataFrame({"value": summary.index.astype(str), "estimate": summary.values})
        yield pd.concat([out, pd.DataFrame({"value": [None], "estimate": [float(seen)]})],
                        ignore_index=True)

    partial = df.select(F.col(col).cast("string").alias(col)).where(F.col(col).isNotNull())
    return (partial.mapInPandas(summarize, "value string, estimate double")
            .groupBy("value").agg(F.sum("estimate").alias("estimate")))
