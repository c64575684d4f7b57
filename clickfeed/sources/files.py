"""File sources and sinks.

Readers never infer what a fixed schema already states, and writers keep nulls,
quotes and leading spaces so that a write followed by a read is a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.schemas import HIT_COLUMNS, HIT_SCHEMA
from clickfeed.sources import versions

# Options shared by the delimited writers and readers: quote with '"', escape a
# quote by doubling it, never trim, and write an empty string as an empty cell.
_DELIMITED = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def conform_hits(df: DataFrame) -> DataFrame:
    """Bind a hit table to the fixed 12-column schema by position.

    A leading ``hit_id`` column, when present, is kept in front.  Every other column
    is renamed positionally and cast to text, so both time columns stay text.
    """
    cols = df.columns
    lead = []
    if cols and cols[0] == "hit_id":
        lead, cols = [F.col("hit_id").cast("bigint")], cols[1:]
    if len(cols) != len(HIT_COLUMNS):
        raise ValueError(f"expected {len(HIT_COLUMNS)} hit columns, got {len(cols)}")
    return df.select(*lead, *[F.col(f"`{c}`").cast("string").alias(n)
                              for c, n in zip(cols, HIT_COLUMNS)])


def scan_tsv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headered tab-separated hit file with the fixed 12-column schema.

    Columns bind by position; the header line is skipped, not used for names or
    types.  Empty cells read as null.  ``multi_line`` allows quoted line breaks at
    the price of one task per file.
    """
    return (spark.read.options(**_DELIMITED)
            .option("sep", "\t").option("header", "true")
            .option("multiLine", str(multi_line).lower())
            .option("mode", "PERMISSIVE")
            .schema(HIT_SCHEMA).csv(path))


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read hits from a TSV file or folder, or from a parquet hit table.

    Parquet input is bound to the fixed schema by position like the TSV form, and
    keeps its ``hit_id`` when it has one.
    """
    if path.rstrip("/").endswith(".parquet"):
        return conform_hits(spark.read.parquet(path))
    return scan_tsv(spark, path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write a headered delimited text folder that reads back unchanged.

    Values are quoted as needed, quotes doubled, white space kept and nulls written
    as empty cells.  An empty first cell is quoted, because readers skip blank lines and a
    row of nulls between tabs would be one.
    """
    first = df.columns[0]
    cells = df.withColumn(first, F.coalesce(F.col(f"`{first}`").cast("string"), F.lit("")))
    (cells.write.mode(mode).options(**_DELIMITED)
     .option("sep", sep).option("header", "true")
     .option("emptyValue", '""').option("nullValue", "")
     .option("quoteAll", "false").csv(path))


def scan_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV taking names from the header and inferring column types.

    Doubled quotes inside quoted cells are unescaped; empty cells read as null.
    Inference costs one extra pass over the input; pass a schema where one is known.
    """
    return (spark.read.options(**_DELIMITED)
            .option("header", "true").option("inferSchema", "true")
            .option("multiLine", str(multi_line).lower())
            .csv(path))


def scan_csv(spark: SparkSession, path: str, schema, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV with a given schema, binding columns by position."""
    return (spark.read.options(**_DELIMITED).option("header", "true")
            .option("multiLine", str(multi_line).lower()).schema(schema).csv(path))


def scan_json_records(spark: SparkSession, path: str, schema=None,
                      array_file: bool = False) -> DataFrame:
    """Read JSON records: JSON Lines by default, or files holding one top-level array."""
    reader = spark.read.option("multiLine", str(array_file).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_array_items(spark: SparkSession, path: str) -> DataFrame:
    """The JSON text of every element, as it was written, of files holding one top-level array.

    One row per element, column ``value``, without line breaks.  A file that is no array stops
    the job.  Each file is read by one task; split large extracts over several files.
    """
    items = F.from_json("value", "array<string>", {"mode": "FAILFAST"})
    return (spark.read.text(path, wholetext=True).select(F.explode(items).alias("item"))
            .select(F.regexp_replace(F.coalesce("item", F.lit("null")), r"[\r\n]+", " ").alias("value")))


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of JSON Lines records, writing null fields explicitly."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def replace_json_records(df: DataFrame, path: str) -> str:
    """Replace the JSON records published at ``path`` by ``df``.

    The records go to the next version folder under ``path``; earlier versions are
    left in place and no longer read.  Returns the new version's folder.
    """
    target = versions.next_path(df.sparkSession, path)
    write_json_records(df, target)
    return target


def read_json_records(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the newest complete version of JSON records published with
    ``replace_json_records`` (or a plain JSON folder when it has no versions)."""
    return scan_json_records(spark, versions.current(spark, path) or path, schema=schema)
