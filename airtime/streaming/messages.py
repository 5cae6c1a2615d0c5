"""Streaming relay and archive.

The relay is stateless: decode, decorate and append to an output topic through the
exactly-once file sink (or Kafka, at least once). The archive numbers messages
across micro-batches: each batch starts after the last number the previous batch
stored, numbers its own messages in (partition, offset) order, and overwrites its
own folder and last-number snapshot, so a retried batch reuses the same numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions import text as X
from airtime.operators import messages as M
from airtime.operators import ordered as O
from airtime.sinks.tables import batch_path, write_batch
from airtime.sinks.topics import as_records, with_source
from airtime.streaming.runner import Follow, persisted, run


def relay_writer(
    topic_stream: DataFrame,
    out_topic: str | None = None,
    prefix: str = X.RELAY_PREFIX,
    suffix: str = X.RELAY_SUFFIX,
    *,
    servers: str | None = None,
    out_topic_name: str | None = None,
):
    """The relay as a stream writer: decorated texts as UTF-8 records without a
    key, each with its source partition and offset. To Kafka (``servers``), acknowledged by
    the partition leader only and at least once, with the source in the record's headers;
    otherwise appended to a file topic through the exactly-once file sink."""
    records = as_records(M.relay_records(topic_stream, prefix, suffix))
    if servers:
        return (
            with_source(records)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", out_topic_name)
            .option("kafka.acks", "1")
        )
    return records.writeStream.format("parquet").outputMode("append").option("path", out_topic)


def stream_relay(topic_stream: DataFrame, out_topic: str, checkpoint: str, follow: Follow | None = None) -> None:
    """Run the relay into a file topic until the input topic is drained, or as ``follow`` says."""
    run(relay_writer(topic_stream, out_topic), checkpoint, follow)


@dataclass(frozen=True)
class ArchiveStream:
    """Paths of one streaming archive job."""

    root: str

    @property
    def entries(self) -> str:
        return f"{self.root}/archive"

    @property
    def last(self) -> str:
        return f"{self.root}/last"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def archive(self, spark: SparkSession, base: DataFrame) -> DataFrame:
        """The whole archive: stored rows plus every batch's new rows."""
        new = spark.read.schema(ENTRY_SCHEMA).parquet(self.entries)
        numbered = new.select(F.col("key").cast("bigint").alias("archive_id"), F.col("value").alias("msg"))
        return base.select("archive_id", "msg").unionByName(numbered)


# Archive entries written by the stream: the number as text, the message, and the
# coordinates of the record it came from (used to drop republished records).
ENTRY_SCHEMA = "key STRING, value STRING, partition INT, offset BIGINT, batch BIGINT"


def not_yet_archived(messages: DataFrame, paths: ArchiveStream, batch_id: int) -> DataFrame:
    """Drop records this stream has archived before, by their record coordinates.

    A topic written at least once (such as a Kafka relay after a producer retry)
    can hold a record twice. Copies within the batch collapse to one; copies of
    records archived by earlier batches are removed by an anti-join against those
    batches' entries. A republished record follows its original, so each partition's entries
    are read from its own lowest offset in the batch on (one filter for each topic partition,
    pushed down to the files). Only earlier batches are read, so a retried batch makes the
    same choice."""
    messages = messages.dropDuplicates(["partition", "offset"])
    lows = messages.groupBy("partition").agg(F.min("offset").alias("low")).collect() if batch_id else []
    if not lows:
        return messages
    reached = [(F.col("partition") == row["partition"]) & (F.col("offset") >= row["low"]) for row in lows]
    earlier = (
        messages.sparkSession.read.schema(ENTRY_SCHEMA)
        .parquet(paths.entries)
        .where((F.col("batch") < batch_id) & reduce(or_, reached))
        .select("partition", "offset")
    )
    return messages.join(earlier, ["partition", "offset"], "left_anti")


def archive_batch(
    paths: ArchiveStream,
    base: DataFrame,
    decode: bool = True,
    after_batch: Callable[[ArchiveStream, int], None] | None = None,
    once_per_record: bool = False,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the archive stream. With
    ``once_per_record``, a record already archived (same partition and offset) is
    not archived again."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            start_at = M.last_archive_id(base)
        else:
            start_at = spark.read.schema("last_id BIGINT").parquet(batch_path(paths.last, batch_id - 1))
        messages = M.decode_messages(batch) if decode else batch.select("partition", "offset", "msg")
        if once_per_record:
            messages = not_yet_archived(messages, paths, batch_id)
        buckets = O.buckets_for(messages.select("offset"), "offset")
        numbered = M.number_messages(messages, buckets, start=start_at)
        key = F.col("archive_id").cast("string").alias("key")
        entries = numbered.select(key, F.col("msg").alias("value"), "partition", "offset")
        write_batch(entries, paths.entries, batch_id)
        written = spark.read.schema("key STRING").parquet(batch_path(paths.entries, batch_id))
        last = written.select(F.col("key").cast("bigint").alias("last_id")).unionByName(start_at).agg(
            F.max("last_id").alias("last_id")
        )
        write_batch(last, paths.last, batch_id)
        if after_batch is not None:
            after_batch(paths, batch_id)

    return persisted(process)


def stream_archive(
    topic_stream: DataFrame,
    base: DataFrame,
    root: str,
    after_batch: Callable[[ArchiveStream, int], None] | None = None,
    once_per_record: bool = False,
    follow: Follow | None = None,
) -> ArchiveStream:
    """Run the archive under ``root`` until the topic is drained, or as ``follow`` says; restarting
    with the same ``root`` continues the numbering from the checkpoint.
    ``after_batch(job, batch_id)`` is called once a batch is written and before Spark counts it
    as done. Use
    ``once_per_record`` on a topic that may hold a record twice, such as the
    output of an at-least-once relay."""
    paths = ArchiveStream(root)
    process = archive_batch(paths, base, True, after_batch, once_per_record)
    writer = topic_stream.writeStream.foreachBatch(process)
    run(writer, paths.checkpoint, follow)
    return paths
