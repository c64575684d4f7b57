"""Company extract jobs: customer extract, reward tiers, customer messages, keyed
company table and duplicate-company groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfeed.functions.clickstream import trim_ws
from clickfeed.operators.components import connected_components
from clickfeed.operators.history import extend_history, read_history
from clickfeed.operators.messages import (
    assert_schema_valid, assert_valid, with_contract_violations, delivery_audit, encode_json, frame,
    publish, store_delivery, to_topic_records, unframe,
)
from clickfeed.operators.ordering import row_ordinal
from clickfeed.operators.shaping import head_rows, select_existing
from clickfeed.operators.upsert import merge_latest, read_versioned
from clickfeed.schemas import (
    COMPANY_SCHEMA, CUSTOMER_COLUMNS, CUSTOMER_CONTRACT, CUSTOMER_TOPIC, DEFAULT_SCHEMA_ID,
)
from clickfeed.session import run_dir, table
from clickfeed.sources.files import (
    json_array_items, read_json_records, replace_json_records, scan_json_records,
)

CUSTOMER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS])


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company extract table of ``data_dir``."""
    return table(spark, data_dir, "company_records")


def customer_columns(df: DataFrame) -> DataFrame:
    """The six customer columns in message order; other columns are dropped."""
    return select_existing(df, CUSTOMER_COLUMNS)


def write_customer_extract(df: DataFrame, path: str) -> str:
    """Write the six customer columns as JSON records, replacing earlier output.

    Returns the folder of the new version (see ``replace_json_records``).
    """
    return replace_json_records(customer_columns(df), path)


def customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the company extract to the customer columns, write JSON, read it back."""
    out = run_dir(spark, "customer_extract")
    write_customer_extract(companies(spark, data_dir), out)
    return read_json_records(spark, out, schema=CUSTOMER_SCHEMA)


def tier(position) -> F.Column:
    """Reward tier of a 0-based file position: Gold every 3rd, then Platinum every 5th."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.when(p % 3 == 0, "Gold").when(p % 5 == 0, "Platinum").otherwise("Silver"))


def with_tiers(df: DataFrame, order_col: str = "src_line", offset: int = 0) -> DataFrame:
    """Add the gap-free file position (by ``order_col``, from ``offset``) and the tier."""
    positioned = row_ordinal(df, [order_col], "position")
    if offset:
        positioned = positioned.withColumn("position", F.col("position") + F.lit(offset))
    return positioned.withColumn("rewardstatus", tier("position"))


def reward_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company line's gap-free position by src_line and its reward tier."""
    return with_tiers(companies(spark, data_dir).select("src_line")) \
        .select("src_line", "position", "rewardstatus")


def encode_customers(df: DataFrame) -> DataFrame:
    """Add ``json``: the six customer fields as one JSON object, nulls explicit."""
    return df.withColumn("json", encode_json(CUSTOMER_COLUMNS))


def encode_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company line with its customer JSON object."""
    return encode_customers(companies(spark, data_dir)).select("src_line", "json")


def frame_messages(spark: SparkSession, data_dir: str,
                   schema_id: int = DEFAULT_SCHEMA_ID) -> DataFrame:
    """Every company line's framed customer message, split back into its parts."""
    framed = encode_customers(companies(spark, data_dir)).select(
        "src_line", frame(F.col("json"), schema_id).alias("framed"))
    header, payload, total = unframe(F.col("framed"))
    return framed.select("src_line", header.alias("header_hex"), payload.alias("payload_json"),
                         total.alias("total_bytes"))


def customer_messages(df: DataFrame, schema_id: int = DEFAULT_SCHEMA_ID,
                      check_payloads: bool = False, offset: int = 0) -> DataFrame:
    """Customer messages: position, tier, JSON value and framed bytes.

    ``df`` holds company lines with ``src_line`` and the customer columns; positions
    start at ``offset`` (the number of lines published before).  The
    contract is checked against the message schema; with ``check_payloads`` every
    JSON value is parsed and checked too, adding a ``violations`` column.
    """
    fields = CUSTOMER_COLUMNS + ["rewardstatus"]
    tiered = with_tiers(df.select("src_line", *CUSTOMER_COLUMNS), offset=offset)
    assert_schema_valid(tiered, fields, CUSTOMER_CONTRACT)
    msgs = tiered.select(F.lit(CUSTOMER_TOPIC).alias("topic"), F.col("id").alias("key"),
                         "position", *fields, encode_json(fields).alias("value"))
    if check_payloads:
        msgs = with_contract_violations(msgs, "value", CUSTOMER_CONTRACT)
    return msgs.withColumn("framed", frame(F.col("value"), schema_id))


MESSAGE_COLUMNS = ["topic", "key", "position", *CUSTOMER_COLUMNS, "rewardstatus", "value"]


def run_customer_feed(spark: SparkSession, extract_path: str, out_dir: str,
                      sink_format: str = "parquet", sink_options: dict | None = None,
                      schema_id: int = DEFAULT_SCHEMA_ID, limit: int | None = None,
                      array_file: bool = False) -> DataFrame:
    """The customer feed job over a JSON-records company extract.

    The extract holds one record per line or, with ``array_file``, one top-level array per
    file, whose elements are first stored line by line in the shared folder.

    ``limit`` publishes only the first lines by src_line (a trial run); by default
    every line is published.

    Checks every record of the extract, as it was written, against the customer contract
    (a violation or a broken line stops the run before anything is published), stores the
    messages under ``out_dir``/messages, publishes keyed
    framed records to the customer topic, and returns the stored messages.
    With the default parquet sink the topic log goes to ``out_dir``/topic.
    """
    if array_file:
        lines_path = run_dir(spark, "customer_extract")
        json_array_items(spark, extract_path).write.text(lines_path)
        extract_path = lines_path
    records = spark.read.text(extract_path).where(trim_ws("value") != "")
    assert_valid(with_contract_violations(records, "value", CUSTOMER_CONTRACT))
    lines = scan_json_records(spark, extract_path, schema=COMPANY_SCHEMA)
    if limit is not None:
        lines = head_rows(lines, ["src_line"], limit)
    messages = customer_messages(lines, schema_id)
    stored = f"{out_dir}/messages"
    messages.write.parquet(stored)
    sent = spark.read.parquet(stored)
    publish(to_topic_records(sent, CUSTOMER_TOPIC), sink_format, sink_options,
            path=f"{out_dir}/topic")
    if sink_format == "parquet":  # other topics are read back first, see audit_customer_feed
        store_delivery(audit_customer_feed(spark, out_dir), out_dir)
    return sent.select(*MESSAGE_COLUMNS)


def audit_customer_feed(spark: SparkSession, out_dir: str,
                        topic_log: DataFrame | None = None) -> DataFrame:
    """Delivery of every message of a customer feed run, one row per message.

    ``topic_log`` holds the records read back from the topic (topic, key, value,
    partition, offset), for example ``spark.read.format("kafka")`` output; by
    default the parquet topic log the run wrote is used, with the file's row
    position standing in for the offset.
    """
    sent = spark.read.parquet(f"{out_dir}/messages").select(
        "position", F.lit(CUSTOMER_TOPIC).alias("topic"), F.encode("key", "UTF-8").alias("key"),
        F.col("framed").alias("value"))
    if topic_log is None:
        topic_log = (spark.read.parquet(f"{out_dir}/topic")
                     .withColumn("partition", F.lit(0))
                     .withColumn("offset", F.monotonically_increasing_id()))
    return delivery_audit(sent, topic_log)


def upsert_companies(spark: SparkSession, table_path: str, lines: DataFrame) -> str:
    """Merge extract lines into the keyed company table: the largest src_line wins."""
    return merge_latest(spark, table_path, lines.select(*COMPANY_SCHEMA.names), "id", ["src_line"])


def company_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed company table after merging the whole extract."""
    path = run_dir(spark, "company_table")
    upsert_companies(spark, path, companies(spark, data_dir))
    return read_versioned(spark, path)


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each company record with the extract lines between which it held.

    Later portions of the extract go to the same history with ``extend_history``.
    """
    path = run_dir(spark, "company_history")
    extend_history(spark, path, companies(spark, data_dir).select(*COMPANY_SCHEMA.names), "id", "src_line")
    return read_history(spark, path, "id", "src_line")


def name_key(name) -> F.Column:
    """A company name reduced to lower-case Unicode letters and digits."""
    return F.regexp_replace(F.lower(F.col(name)), r"[^\p{L}\p{Nd}]", "")


def company_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of company ids linked, transitively, by a shared website or name key."""
    lines = companies(spark, data_dir).select("id", "name", "website")
    site = F.lower(trim_ws("website"))
    key = name_key("name")
    edges = (lines.select("id", F.when(site != "", F.concat(F.lit("w:"), site)).alias("attr"))
             .unionByName(lines.select("id", F.when(key != "", F.concat(F.lit("n:"), key))
                                       .alias("attr")))
             .where(F.col("attr").isNotNull())
             .withColumnRenamed("id", "node"))
    comps = connected_components(lines.select(F.col("id").alias("node")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size")
