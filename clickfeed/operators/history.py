"""History tables: every version of a keyed record and the range of lines in which it held.

A history is a folder of numbered parts.  Each load appends one part with the versions that
begin in its lines and never rewrites earlier parts; where a version ends follows from the next
one when the history is read.  A part that was not finished is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfeed.operators.ordering import previous_in_group
from clickfeed.operators.shaping import latest_by_key
from clickfeed.sources import versions


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    parts = [versions.version_path(path, n) for n in versions.versions(spark, path)]
    return spark.read.parquet(*parts) if parts else None


def extend_history(spark: SparkSession, path: str, lines: DataFrame, key: str, line: str) -> str:
    """Append the versions that begin in ``lines`` to the history at ``path``.

    ``line`` orders the lines of a key.  A version begins at a key's first line and wherever any
    other column differs from the line before; nulls are equal to each other.  Portions must
    come in order of ``line``.  Loading one again changes nothing: lines up to the newest
    version of their key are passed over, and later ones repeat its content.  Returns the folder
    of the new part.
    """
    content = [c for c in lines.columns if c not in (key, line)]
    stored = _stored(spark, path)
    fresh = lines.withColumn("_known", F.lit(False))
    if stored is not None:
        named = lines.select(key).distinct()
        newest = latest_by_key(stored.select(*lines.columns).join(named, key, "left_semi"), key, [line])
        upto = newest.select(F.col(key).alias("_key"), F.col(line).alias("_upto"))
        fresh = (fresh.join(upto, F.col(key) == F.col("_key"), "left")
                 .where(F.col("_upto").isNull() | (F.col(line) > F.col("_upto"))).drop("_key", "_upto")
                 .unionByName(newest.withColumn("_known", F.lit(True))))
    compared = previous_in_group(fresh, [key], [line], F.struct(*content), "_before")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c))
                                        for c in sorted(content)]))
    begun = (compared.withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>"))
                                 .otherwise(changed))
             .where(~F.col("_known") & (F.col("_before").isNull() | (F.size("changed") > 0))))
    target = versions.next_path(spark, path)
    begun.select(*lines.columns, "changed").write.parquet(target)
    return target


def read_history(spark: SparkSession, path: str, key: str, line: str) -> DataFrame:
    """All versions: ``key``, ``version`` from 1, ``from_line``, ``to_line``, ``changed`` and the content.

    ``to_line`` is the first line of the next version, null for the current one.
    """
    stored = _stored(spark, path)
    if stored is None:
        raise FileNotFoundError(f"no history under {path}")
    order = Window.partitionBy(key).orderBy(line)
    content = [c for c in stored.columns if c not in (key, line, "changed")]
    return stored.select(key, F.row_number().over(order).alias("version"), F.col(line).alias("from_line"),
                         F.lead(line).over(order).alias("to_line"), "changed", *content)
