"""Order-dependent operators that stay distributed.

A window without PARTITION BY runs in a single task.  These operators instead cut
the data into contiguous ranges of the order key ("chunks", by range partitioning), work inside each chunk in parallel, and combine the per-chunk totals,
which are small (one row per chunk) and therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeed.session import cut_lineage

_CHUNK = "_chunk"


def range_chunks(df: DataFrame, order_cols: list[str], n_chunks: int | None = None) -> DataFrame:
    """Add ``_chunk``: the index of the contiguous range of the order keys a row falls in.

    Spark's range partitioning on the keys themselves cuts the ranges, so keys of any
    sortable type and size keep their order, and null keys come first.  A per-row
    tie-breaker lets it spread a key that many rows share over several ranges.  The
    tagged rows are materialized, so every later read sees the same split.
    """
    tied = df.withColumn("_tie", F.xxhash64(F.monotonically_increasing_id()))
    keys = [*order_cols, "_tie"]
    ranged = tied.repartitionByRange(n_chunks, *keys) if n_chunks else tied.repartitionByRange(*keys)
    return cut_lineage(ranged.withColumn(_CHUNK, F.spark_partition_id()).drop("_tie"), "ordered_chunks")


def _chunk_window(*order: str | Column):
    return Window.partitionBy(_CHUNK).orderBy(*order)


def row_ordinal(df: DataFrame, order_cols: list[str], name: str = "position",
                n_chunks: int | None = None) -> DataFrame:
    """Add a gap-free, 0-based position in ``order_cols`` order across the whole table.

    Rows are numbered inside each chunk, and each chunk is offset by the row count of
    all earlier chunks.  The result does not depend on how the input is partitioned.
    Rows tied on all order columns get consecutive positions in an unspecified order.
    """
    chunked = range_chunks(df, order_cols, n_chunks)
    local = chunked.withColumn("_rn", F.row_number().over(_chunk_window(*order_cols)))
    offsets = (chunked.groupBy(_CHUNK).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_n"))
    # One row per chunk: the broadcast side is bounded by the chunk count.
    return (local.join(F.broadcast(offsets), _CHUNK)
            .withColumn(name, (F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
            .drop(_CHUNK, "_rn", "_offset"))


def prior_max(df: DataFrame, order_col: str, value_col: str, name: str = "prior_max",
              n_chunks: int | None = None) -> DataFrame:
    """Add the largest ``value_col`` among rows that come before each row in ``order_col``.

    Null for the first row.  Rows are assumed unique in ``order_col``.
    """
    chunked = range_chunks(df, [order_col], n_chunks)
    before = _chunk_window(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.max(value_col).over(before))
    prefix = (chunked.groupBy(_CHUNK).agg(F.max(value_col).alias("_cmax"))
              .withColumn("_earlier", F.max("_cmax").over(
                  Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)))
              .drop("_cmax"))
    return (local.join(F.broadcast(prefix), _CHUNK)
            .withColumn(name, F.greatest("_local", "_earlier"))
            .drop(_CHUNK, "_local", "_earlier"))


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str],
                       name: str = "rank", salts: int | None = None) -> DataFrame:
    """Add a gap-free 1-based rank inside each group, safe for very large groups.

    Each group is spread over ``salts`` sub-groups (by default as many as the
    cluster's parallelism) by a hash of the order columns;
    rows are numbered inside a sub-group and offset by the sizes of the earlier
    sub-groups.  Ranks inside a group are a one-to-one numbering 1..n, stable across
    reruns, but not in ``order_cols`` order across sub-groups.  Group keys may be
    null; nulls form their own group.
    """
    salts = salts or df.sparkSession.sparkContext.defaultParallelism
    g = F.struct(*group_cols)
    salted = (df.withColumn("_g", g)
              .withColumn("_salt", F.pmod(F.xxhash64(*order_cols), F.lit(salts))))
    local = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_g", "_salt").orderBy(*order_cols)))
    offsets = (salted.groupBy("_g", "_salt").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(
                   Window.partitionBy("_g").orderBy("_salt")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_n"))
    return (local.join(offsets, ["_g", "_salt"])
            .withColumn(name, (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_g", "_salt", "_r", "_off"))


def previous_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str], value: Column,
                      name: str = "previous", n_chunks: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the row before in its group, null for a group's first row.

    Groups and their rows are cut into ranges together, so a group holding a large share
    of all rows spreads over many tasks; the last row of each range is handed to the next.
    Group columns may be null; null is a value of its own.  ``value`` should be a struct
    when it can be null, to tell a null value from a missing row.
    """
    chunked = range_chunks(df.withColumn("_value", value), [*group_cols, *order_cols], n_chunks)
    row = F.struct(F.struct(*group_cols).alias("group"), F.col("_value").alias("value"))
    local = chunked.withColumn("_row_before", F.lag(row).over(_chunk_window(*group_cols, *order_cols)))
    # One row per chunk: the broadcast side is bounded by the chunk count.
    edges = (chunked.groupBy(_CHUNK).agg(F.max_by(row, F.struct(*group_cols, *order_cols)).alias("_range_edge"))
             .withColumn("_range_edge", F.lag("_range_edge").over(Window.orderBy(_CHUNK))))
    before = F.coalesce("_row_before", "_range_edge")
    same = before["group"].eqNullSafe(F.struct(*group_cols))
    return (local.join(F.broadcast(edges), _CHUNK)
            .withColumn(name, F.when(same, before["value"]))
            .drop(_CHUNK, "_value", "_row_before", "_range_edge"))


def ordinal_in_group(df: DataFrame, group_col: str, order_cols: list[str], name: str = "position",
                     n_chunks: int | None = None) -> DataFrame:
    """Add a gap-free, 0-based position in ``order_cols`` order inside each group.

    For few groups with many rows each, such as the partitions of a topic: rows are numbered
    inside ranges of the order and offset by the group's rows in all earlier ranges.
    """
    chunked = range_chunks(df, order_cols, n_chunks)
    local = chunked.withColumn("_rn", F.row_number().over(
        Window.partitionBy(_CHUNK, group_col).orderBy(*order_cols)))
    offsets = (chunked.groupBy(_CHUNK, F.struct(group_col).alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   Window.partitionBy("_group").orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select(F.struct(_CHUNK, "_group").alias("_part"), "_offset"))
    part = F.struct(F.col(_CHUNK), F.struct(group_col).alias("_group"))
    return (local.withColumn("_own", part).join(offsets, F.col("_own") == F.col("_part"))
            .withColumn(name, (F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
            .drop(_CHUNK, "_rn", "_own", "_part", "_offset"))


def reflected_sum(df: DataFrame, order_cols: list[str], steps: dict[str, Column],
                  n_chunks: int | None = None) -> DataFrame:
    """Running sums that never fall below zero, over the whole table in order.

    For each name in ``steps`` the column of that name starts at 0 and becomes, at each row,
    the larger of 0 and itself plus the step.  That equals the plain running sum less its
    lowest value so far (0 at first), and both are combined from one row per range, so no
    task sees more than its range.  Steps are whole numbers and the sums exact
    (``decimal(38,0)``).  Also adds ``<name>_zeros``: the rows so far at which it was 0.
    """
    exact = "decimal(38,0)"
    chunked = range_chunks(df.withColumns({f"_s_{n}": s.cast(exact) for n, s in steps.items()}),
                           order_cols, n_chunks)
    upto = _chunk_window(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumns({f"_p_{n}": F.sum(f"_s_{n}").over(upto).cast(exact) for n in steps})
    local = local.withColumns({f"_m_{n}": F.min(f"_p_{n}").over(upto) for n in steps})
    earlier = Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(exact)
    chunks = local.groupBy(_CHUNK).agg(
        *[F.sum(f"_s_{n}").cast(exact).alias(f"_t_{n}") for n in steps],
        *[F.min(f"_p_{n}").alias(f"_l_{n}") for n in steps])
    chunks = chunks.withColumns({f"_o_{n}": F.coalesce(F.sum(f"_t_{n}").over(earlier).cast(exact), zero)
                                 for n in steps})
    chunks = chunks.select(_CHUNK, *[f"_o_{n}" for n in steps], *[
        F.least(zero, F.min((F.col(f"_o_{n}") + F.col(f"_l_{n}")).cast(exact)).over(earlier)).alias(f"_b_{n}")
        for n in steps])
    # One row per chunk: the broadcast sides are bounded by the chunk count.
    summed = local.join(F.broadcast(chunks), _CHUNK)
    summed = summed.withColumns({n: (F.col(f"_o_{n}") + F.col(f"_p_{n}") - F.least(
        F.col(f"_b_{n}"), (F.col(f"_o_{n}") + F.col(f"_m_{n}")).cast(exact))).cast(exact) for n in steps})
    summed = cut_lineage(summed.select(*df.columns, *steps, _CHUNK), "reflected_sums")
    zeros = summed.groupBy(_CHUNK).agg(*[F.count(F.when(F.col(n) == 0, 1)).alias(f"_z_{n}") for n in steps])
    zeros = zeros.select(_CHUNK, *[F.coalesce(F.sum(f"_z_{n}").over(earlier), F.lit(0)).alias(f"_z_{n}")
                                   for n in steps])
    return (summed.join(F.broadcast(zeros), _CHUNK)
            .withColumns({f"{n}_zeros": F.col(f"_z_{n}") + F.count(F.when(F.col(n) == 0, 1)).over(upto)
                          for n in steps})
            .drop(_CHUNK, *[f"_z_{n}" for n in steps]))
