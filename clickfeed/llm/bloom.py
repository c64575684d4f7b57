"""Bloom filters as broadcast bitmaps, built and tested with DataFrame functions.

A filter has one cell per hash; a row whose cell is not set is surely not among the keys
that built it.  Its size is bounded, so it can always be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells for each row, and the most cells in all (2**32 bits are 512 MB).  With more rows
#: than that serves, more rows pass by chance; callers check those exactly.
CELLS_PER_ROW = 32
MOST_CELLS = 1 << 32

_BITMAP_CELLS = 8 * 4096  # of one bitmap made by bitmap_construct_agg


def size(rows: int) -> int:
    """Number of cells for a filter over so many rows."""
    return min(MOST_CELLS, max(_BITMAP_CELLS, 1 << (rows * CELLS_PER_ROW).bit_length()))


def cell(key: Column, cells: int) -> Column:
    """The cell of a key, from 1, as column ``cell``."""
    return (F.pmod(F.xxhash64(key), F.lit(cells)) + 1).alias("cell")


def bitmaps(cells: DataFrame) -> DataFrame:
    """The filter whose set cells are the rows of ``cells``."""
    return (cells.groupBy(F.bitmap_bucket_number("cell").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("_bits")))


def mark(rows: DataFrame, key: Column, filter_: DataFrame, cells: int, name: str) -> DataFrame:
    """``rows`` with boolean column ``name``: whether the key's cell is set."""
    own = cell(key, cells)
    position = F.bitmap_bit_position(own)
    octet = F.conv(F.hex(F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))),
                   16, 10).cast("int")
    hit = F.getbit(octet, (position % 8).cast("int")) == 1
    # The bitmaps take cells / 8 bytes at most, whatever the input.
    return (rows.join(F.broadcast(filter_), F.bitmap_bucket_number(own) == F.col("_bucket"), "left")
            .withColumn(name, F.coalesce(hit, F.lit(False))).drop("_bucket", "_bits"))


def split_by_keys(docs: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` is among ``keys``, all other rows), each with the columns of ``docs``.

    ``keys`` has one column.  Rows that the filter rules out are never shuffled.
    """
    cells = size(keys.count())
    listed = keys.toDF("_key")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    own = F.col("_doc")[key]
    marked = mark(packed, own, bitmaps(listed.select(cell(F.col("_key"), cells)).distinct()), cells, "_hit")
    hits = marked.where("_hit").withColumn("_own", own)
    among = hits.join(listed, F.col("_own") == F.col("_key"), "left_semi")
    others = hits.join(listed, F.col("_own") == F.col("_key"), "left_anti")
    return (among.select("_doc.*"),
            marked.where("not _hit").select("_doc.*").unionByName(others.select("_doc.*")))
