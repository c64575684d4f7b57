"""A partitioned topic log in files that a stream extends exactly once.

Each micro-batch becomes one folder of the log, which appears under its name only when it is
complete: readers see a batch as a whole or not at all.  If a run stops after a batch was sent
but before the stream recorded it as done, the next run finds the folder and sends nothing.
Every record has a partition, chosen by its key, and a gap-free offset in it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfeed.operators.messages import to_topic_records, unframe
from clickfeed.operators.ordering import ordinal_in_group
from clickfeed.plans.companies import CUSTOMER_SCHEMA, customer_messages
from clickfeed.schemas import COMPANY_SCHEMA, CUSTOMER_TOPIC, DEFAULT_SCHEMA_ID
from clickfeed.session import path_exists
from clickfeed.streaming.common import drain, for_each_batch, read_files, scratch, write_batch_once

#: Partitions of a topic.
PARTITIONS = 3
RECORD_SCHEMA = "topic string, key binary, value binary, partition int, offset long, batch_id int"


def topic_partition(key: Column, partitions: int = PARTITIONS) -> Column:
    """The partition of a text key: the CRC-32 of its UTF-8 bytes; null keys go to the first."""
    return F.coalesce(F.crc32(F.encode(key, "UTF-8")) % partitions, F.lit(0)).cast("int")


def committed_counts(spark: SparkSession, log: str, before: int) -> dict[int, int]:
    """Records per partition in all batches up to ``before``, from one small row for each."""
    if not path_exists(spark, f"{log}/counts"):
        return {}
    counts = spark.read.parquet(f"{log}/counts").where(F.col("batch_id") < before)
    return {p: n for p, n in counts.groupBy("partition").agg(F.sum("records")).collect()}


def append_batch(messages: DataFrame, topic: str, log: str, batch_id: int,
                 partitions: int = PARTITIONS) -> None:
    """Append framed messages (``key``, ``position``, ``framed``) to the log, in position order.

    Offsets follow on those of earlier batches.  A batch that is in the log already is left as
    it is, and only its counts are stored if they are missing.
    """
    spark = messages.sparkSession
    path = f"{log}/records/batch_id={batch_id}"
    if not path_exists(spark, path):
        base = F.lit(0)
        for partition, n in committed_counts(spark, log, batch_id).items():
            base = F.when(F.col("partition") == partition, n).otherwise(base)
        placed = ordinal_in_group(messages.withColumn("partition", topic_partition(F.col("key"), partitions)),
                                  "partition", ["position"], "offset").withColumn("offset", F.col("offset") + base)
        records = to_topic_records(placed, topic, keep=("partition", "offset"))
        write_batch_once(records, path)
    counts = spark.read.parquet(path).groupBy("partition").agg(F.count(F.lit(1)).alias("records"))
    write_batch_once(counts, f"{log}/counts/batch_id={batch_id}")


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """Every record of the log (none before its first batch)."""
    if not path_exists(spark, f"{log}/records"):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{log}/records")


def start_customer_log(spark: SparkSession, source: str, log: str, checkpoint: str,
                       schema_id: int = DEFAULT_SCHEMA_ID, available_now: bool = True,
                       max_files: int | None = None) -> StreamingQuery:
    """Publish customer messages to the log as files of the extract arrive, in src_line order."""
    lines = read_files(spark, source, COMPANY_SCHEMA, "parquet", max_files)

    def work(batch: DataFrame, batch_id: int) -> None:
        earlier = sum(committed_counts(batch.sparkSession, log, batch_id).values())
        append_batch(customer_messages(batch, schema_id, offset=earlier), CUSTOMER_TOPIC, log, batch_id)

    return for_each_batch(lines, work, checkpoint, available_now)


def customer_log(spark: SparkSession, log: str) -> DataFrame:
    """The customer messages of the log with the fields of their values."""
    _, payload, _ = unframe(F.col("value"))
    message = CUSTOMER_SCHEMA.simpleString()[:-1] + ",rewardstatus:string>"
    return read_log(spark, log).select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                                       F.from_json(payload, message).alias("m")) \
        .select("topic", "partition", "offset", "key", "m.*")


def topic_commit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer messages as readers of the topic log find them after the stream ran."""
    log, checkpoint = scratch(spark, "customer_log")
    drain(start_customer_log(spark, os.path.join(data_dir, "company_records*.parquet"), log, checkpoint))
    return customer_log(spark, log)
