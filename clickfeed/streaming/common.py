"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickfeed.operators.messages import publish, to_topic_records
from clickfeed.session import run_dir
from clickfeed.sources import versions


def read_files(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet",
               max_files: int | None = None, options: dict | None = None) -> DataFrame:
    """A stream of the rows of new files under ``source`` (folder or glob), fixed schema."""
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(source)


def append_files(df: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 partition_by: list[str] | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a file sink; each micro-batch is committed exactly once."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process all input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def scratch(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (output, checkpoint) folder pair in the shared folder."""
    base = run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def write_batch_once(batch: DataFrame, path: str) -> bool:
    """Write one micro-batch's output to its own folder, exactly once.

    Each try writes a hidden folder of its own, which gets its final name once it is
    complete.  A replayed batch finds the finished folder and skips the write; files of
    an interrupted try are never read.  Returns whether it wrote.
    """
    spark = batch.sparkSession
    if versions.complete(spark, path):
        return False
    attempt = f"{path.rsplit('/', 1)[0]}/_attempt-{uuid.uuid4().hex}"
    batch.write.parquet(attempt)
    versions.move(spark, attempt, path)
    return True


def publish_batch(messages: DataFrame, topic: str, out: str, batch_id: int,
                  sink_format: str = "parquet", sink_options: dict | None = None) -> None:
    """Store the messages of a micro-batch, then publish those that are framed.

    The stored messages fix random keys, time stamps and positions, so a replay publishes
    the same bytes.  A parquet topic log (``out``/topic) gets every batch exactly once.
    Other sinks cannot take part in that: a batch is marked under ``out``/published after it
    was sent, and sent again only if the job died between the two.
    """
    spark = messages.sparkSession
    stored = f"{out}/messages/batch_id={batch_id}"
    write_batch_once(messages, stored)
    records = to_topic_records(spark.read.parquet(stored).where("framed is not null"), topic)
    if sink_format == "parquet":
        write_batch_once(records, f"{out}/topic/batch_id={batch_id}")
        return
    mark = f"{out}/published/batch_id={batch_id}"
    if not versions.complete(spark, mark):
        publish(records, sink_format, sink_options)
        write_batch_once(spark.range(1), mark)


def for_each_batch(rows: DataFrame, work, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``work(batch, batch_id)`` over the micro-batches of a stream."""
    writer = rows.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
