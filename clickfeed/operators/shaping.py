"""Column and row shaping: selections, renames, grouping and latest-row picks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeed.session import cut_lineage

#: Cells that ``drop_repeats`` hashes repeated keys to, 64 to a word: at most 262,144 words are broadcast.
REPEAT_CELLS = 1 << 24


def select_existing(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order; absent names are ignored."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{n}`") for n in names if n in present])


def flat_name(name: str) -> str:
    """Replace every '.' together with one '_' right after it by a single '_'."""
    return re.sub(r"\._?", "_", name)


def flatten_names(df: DataFrame) -> DataFrame:
    """Give every column a flat underscore name; values and types are untouched.

    Renaming is positional (``toDF``), so dotted headers are never taken as struct
    paths.  Names that would collide are an error.
    """
    names = [flat_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"flattened column names collide: {dup}")
    return df.toDF(*names)


def null_column(df: DataFrame, name: str, after: str | None = None,
                dtype: str = "map<string,string>") -> DataFrame:
    """Add (or replace) column ``name`` as null of ``dtype``, placed after ``after``."""
    cols = [c for c in df.columns if c != name]
    nul = F.lit(None).cast(dtype).alias(name)
    if after is None:
        return df.select(*[F.col(f"`{c}`") for c in cols], nul)
    out = []
    for c in cols:
        out.append(F.col(f"`{c}`"))
        if c == after:
            out.append(nul)
    return df.select(*out)


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key combination; rows with a null key are dropped."""
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key combinations without nulls (a grouping whose count is discarded)."""
    return df.select(*keys).dropna().distinct()


def latest_by_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """The row with the greatest ``order`` tuple for each ``key``, all columns kept.

    Written as ``max(struct(order..., row))`` per key: a map-side partial aggregate,
    so a key holding a large share of the rows does not overload one task.  Nulls in
    an order column sort first, so they lose against any value.
    """
    others = [c for c in df.columns if c != key]
    order_cols = [(o if not isinstance(o, str) else F.col(o)) for o in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"))
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col("_best._row").getField(c).alias(c) if c != key else F.col(key)
                         for c in df.columns])


def drop_repeats(df: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``, null being a value, where few rows come again.

    A first pass shuffles the keys alone and marks the cells of those that come again.  Rows in
    no marked cell are the only ones of their key and stay where they are; just the others are
    shuffled.  The broadcast marks are bounded: the more keys come again, the more rows share a
    marked cell by chance and are shuffled too, with the same result.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(REPEAT_CELLS))
    again = df.groupBy(key).count().where("count > 1").select(cell.alias("_cell"))
    words = cut_lineage(again.groupBy(F.expr("_cell div 64").alias("_word"))
                        .agg(F.expr("bit_or(shiftleft(1L, int(_cell % 64)))").alias("_bits")), "repeated-keys")
    marked = (df.withColumn("_cell", cell).join(F.broadcast(words), F.expr("_cell div 64 = _word"), "left")
              .withColumn("_again", F.expr("coalesce(getbit(_bits, int(_cell % 64)) = 1, false)")))
    single, repeated = (marked.where(c).select(*[F.col(f"`{n}`") for n in df.columns]) for c in ("not _again", "_again"))
    return single.unionByName(repeated.dropDuplicates([key]))


def head_rows(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n; only n rows per task are kept)."""
    return df.orderBy(*order).limit(n)
