"""Rating jobs: the rating feed, contract checks and rating reports joined to the
company extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfeed.functions.clickstream import trim_ws
from clickfeed.operators.messages import (
    DECIMAL_LITERAL, delivery_audit, encode_json, frame, number_from_text, publish,
    store_delivery, to_topic_records,
)
from clickfeed.operators.shaping import latest_by_key
from clickfeed.operators.typos import one_edit_pairs
from clickfeed.schemas import DEFAULT_SCHEMA_ID, RATING_TOPIC
from clickfeed.session import run_dir, table
from clickfeed.sources.files import scan_csv_inferred

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table of ``data_dir`` (both cells as text)."""
    return table(spark, data_dir, "rating_rows")


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered ratings CSV, names from the header and types inferred."""
    return scan_csv_inferred(spark, path)


def checked_ratings(df: DataFrame) -> DataFrame:
    """Add ``rating_value`` (double or null) and ``violations`` (['Rating'] or empty).

    A trimmed decimal literal is a number, null or empty is null, anything else is
    a contract violation.  CustomerId is text or null, so it never fails.
    """
    value, bad = number_from_text(F.col("Rating"))
    return (df.withColumn("rating_value", value)
            .withColumn("violations", F.when(bad, F.array(F.lit("Rating")))
                        .otherwise(F.array().cast("array<string>"))))


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating row with its contract violations and a validity flag."""
    return checked_ratings(ratings(spark, data_dir)).select(
        "CustomerId", "Rating", (F.size("violations") == 0).alias("valid"), "violations")


def stamp(now: str | None = None) -> Column:
    """One time stamp per query (or micro-batch), as 'yyyy-MM-dd HH:mm:ss' text."""
    if now is not None:
        return F.date_format(F.to_timestamp(F.lit(now)), STAMP_FORMAT)
    return F.date_format(F.current_timestamp(), STAMP_FORMAT)


def rating_messages(df: DataFrame, now: str | None = None) -> DataFrame:
    """Rating messages, accepted or not, with their JSON value.

    Rejected rows (a Rating cell that is not a number) keep ``accepted`` false and
    a null Rating; only accepted rows are meant to be published.
    """
    checked = checked_ratings(df)
    msgs = checked.select(
        F.lit(RATING_TOPIC).alias("topic"), F.col("CustomerId").alias("key"), "CustomerId",
        F.col("rating_value").alias("Rating"), stamp(now).alias("Timestamp"),
        (F.size("violations") == 0).alias("accepted"), "violations", F.col("Rating").alias("raw"))
    return msgs.withColumn("value", F.when(
        F.col("accepted"), encode_json(["CustomerId", "Rating", "Timestamp"])))


def framed_ratings(df: DataFrame, schema_id: int = DEFAULT_SCHEMA_ID,
                   now: str | None = None) -> DataFrame:
    """Rating messages with their framed bytes; rejected ones have none."""
    return rating_messages(df, now).withColumn(
        "framed", F.when(F.col("accepted"), frame(F.col("value"), schema_id)))


RATING_FEED_COLUMNS = ["topic", "key", "CustomerId", "Rating", "Timestamp", "accepted"]


def rating_feed(spark: SparkSession, csv_path: str, now: str | None = None) -> DataFrame:
    """Every rating of a headered CSV as a time-stamped message keyed by customer id.

    Columns are found by their names in the header, whatever their order.  Rejected ratings are
    quarantined and accepted ones published (see ``run_rating_feed``).
    """
    cells = read_ratings_csv(spark, csv_path).select(
        F.col("CustomerId").cast("string"), F.col("Rating").cast("string"))
    return run_rating_feed(spark, cells, run_dir(spark, "rating_feed"), now=now)


def run_rating_feed(spark: SparkSession, ratings_df: DataFrame, out_dir: str,
                    sink_format: str = "parquet", sink_options: dict | None = None,
                    schema_id: int = DEFAULT_SCHEMA_ID, now: str | None = None) -> DataFrame:
    """The rating feed job: check, quarantine, frame and publish every rating.

    All messages are stored once under ``out_dir``/messages (so the stamp is fixed);
    rejected rows with their violations go to ``out_dir``/quarantine; accepted ones
    are framed and published keyed by CustomerId (with the default parquet sink, a
    topic log under ``out_dir``/topic).  Returns the stored messages.
    """
    msgs = framed_ratings(ratings_df, schema_id, now)
    stored = f"{out_dir}/messages"
    msgs.write.parquet(stored)
    sent = spark.read.parquet(stored)
    (sent.where(~F.col("accepted")).select("CustomerId", "raw", "violations")
     .write.parquet(f"{out_dir}/quarantine"))
    publish(to_topic_records(sent.where("accepted"), RATING_TOPIC), sink_format, sink_options,
            path=f"{out_dir}/topic")
    if sink_format == "parquet":  # other topics are read back first, see audit_rating_feed
        store_delivery(audit_rating_feed(spark, out_dir), out_dir)
    return sent.select(*RATING_FEED_COLUMNS)


def audit_rating_feed(spark: SparkSession, out_dir: str,
                      topic_log: DataFrame | None = None) -> DataFrame:
    """Delivery of every accepted rating message of a run (see ``delivery_audit``)."""
    sent = (spark.read.parquet(f"{out_dir}/messages").where("accepted")
            .select(F.monotonically_increasing_id().alias("position"),
                    F.lit(RATING_TOPIC).alias("topic"), F.encode("key", "UTF-8").alias("key"),
                    F.col("framed").alias("value")))
    if topic_log is None:
        topic_log = (spark.read.parquet(f"{out_dir}/topic")
                     .withColumn("partition", F.lit(0))
                     .withColumn("offset", F.monotonically_increasing_id()))
    return delivery_audit(sent, topic_log)


def contract_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rejected raw Rating text: rows holding it and distinct customers."""
    rejected = checked_ratings(ratings(spark, data_dir)).where(F.size("violations") > 0)
    return (rejected.groupBy(F.col("Rating").alias("raw_rating"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("CustomerId").alias("customers")))


def company_key(customer_id) -> Column:
    """A rating's company key: CustomerId trimmed and lower-cased."""
    return F.lower(trim_ws(customer_id))


def valid_rating(cell) -> Column:
    """The rating as a double when the trimmed cell is a number from 1 to 5, else null."""
    t = trim_ws(cell)
    v = F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))
    return F.when((v >= 1) & (v <= 5), v)


def ratings_per_company(df: DataFrame) -> DataFrame:
    """Valid ratings aggregated per company key (map-side combined, skew-safe)."""
    return (df.select(company_key("CustomerId").alias("id"), valid_rating("Rating").alias("r"))
            .where(F.col("r").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("ratings"), F.sum("r").alias("_sum"),
                               F.min("r").alias("min_rating"), F.max("r").alias("max_rating")))


def latest_companies(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Each company id with ``cols`` taken from its line with the largest src_line."""
    lines = table(spark, data_dir, "company_records").select("id", "src_line", *cols)
    return latest_by_key(lines, "id", ["src_line"]).drop("src_line")


def rating_summary_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, average, minimum and maximum valid rating per known company.

    Ratings are aggregated per key before the join, so a company named by a large
    share of all ratings is one row on each side of the join.
    """
    per = ratings_per_company(ratings(spark, data_dir))
    names = latest_companies(spark, data_dir, ["name"])
    return per.join(names, "id").select(
        "id", "name", "ratings", (F.col("_sum") / F.col("ratings")).alias("avg_rating"),
        "min_rating", "max_rating")


def ratings_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per company key that names no known company (null and '' included)."""
    per_key = (ratings(spark, data_dir).groupBy(company_key("CustomerId").alias("customer_key"))
               .agg(F.count(F.lit(1)).alias("rows")))
    ids = table(spark, data_dir, "company_records").select(F.col("id").alias("customer_key"))
    return per_key.join(ids.distinct(), "customer_key", "left_anti")


def typo_matches(typed: DataFrame, lines: DataFrame) -> DataFrame:
    """Companies that ratings with an unknown customer id probably mean.

    ``typed`` holds one row per rating with its ``typed_id``, ``lines`` the companies' ``id``.
    One row per unknown typed id and company id one character apart, with the ratings under the
    typed id and the number of its candidates; a single candidate is a clear match.
    """
    ids = lines.select("id").distinct()
    counts = typed.groupBy("typed_id").agg(F.count(F.lit(1)).alias("ratings"))
    unknown = counts.join(ids, F.col("typed_id") == F.col("id"), "left_anti")
    pairs = one_edit_pairs(unknown.select("typed_id"), ids).toDF("typed_id", "id")
    candidates = F.count(F.lit(1)).over(Window.partitionBy("typed_id")).alias("candidates")
    return pairs.select("*", candidates).join(counts, "typed_id").select("typed_id", "id", "ratings", "candidates")


def rating_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings, rated companies and average rating per company industry."""
    per = ratings_per_company(ratings(spark, data_dir))
    industries = latest_companies(spark, data_dir, ["industry"])
    return (per.join(industries, "id").groupBy("industry")
            .agg(F.sum("ratings").cast("bigint").alias("ratings"),
                 F.count(F.lit(1)).alias("companies"),
                 (F.sum("_sum") / F.sum("ratings")).alias("avg_rating")))
