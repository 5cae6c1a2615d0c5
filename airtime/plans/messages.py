"""Relay, archive and bulk publishing as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions import text as X
from airtime.operators import messages as M
from airtime.operators import ordered as O
from airtime.session import fresh_dir
from airtime.sinks.files import exists
from airtime.sinks.tables import read_back, upsert, write_table
from airtime.sinks.topics import as_records, publish_log, write_topic
from airtime.sources.topics import committed_offsets, read_topic

RELAYED_SCHEMA = "partition INT, offset BIGINT, value BINARY"


def relay_job(
    topic: DataFrame,
    out_topic: str | None = None,
    *,
    servers: str | None = None,
    out_topic_name: str | None = None,
    prefix: str = X.RELAY_PREFIX,
    suffix: str = X.RELAY_SUFFIX,
) -> None:
    """Decode each record, wrap it in ``prefix`` and ``suffix`` and publish it as
    UTF-8 without a key, acknowledged by the partition leader only.

    Records of one source partition are sent in the order they were read; in a file
    topic each file is sorted, and the records keep their source partition and offset.
    """
    records = as_records(M.relay_records(topic, prefix, suffix))
    if servers:
        # Kafka delivers each partition in offset order, one range per task.
        write_topic(records, servers=servers, topic=out_topic_name, acks="1")
    else:
        write_topic(records.sortWithinPartitions("partition", "offset"), out_topic, mode="errorifexists")


def read_relayed(spark: SparkSession, out_topic: str) -> DataFrame:
    """The relay's output records with the text decoded: (partition, offset, value)."""
    records = read_topic(spark, out_topic, schema=RELAYED_SCHEMA)
    return records.select("partition", "offset", X.decode_utf8(F.col("value")).alias("value"))


# Archive entries in one partition of the stored archive, by number.
ARCHIVE_PART = 1_000_000


def store_entries(numbered: DataFrame, path: str) -> None:
    """Store each ``(archive_id, msg)`` under its number as a text key."""
    number = F.col("key").cast("bigint")
    upsert(M.archive_entries(numbered), path, ("key",), F.floor(number / ARCHIVE_PART))


def archive_job(archive: DataFrame, topic: DataFrame, out_path: str) -> str:
    """Number the topic's messages after the largest number in ``archive`` and store each
    under its number as a text key in the table at ``out_path``. A new table first
    receives the archive; an existing one only gains rows."""
    buckets = O.buckets_for(topic.select("offset"), "offset")
    numbered = M.number_messages(M.decode_messages(topic), buckets, start=M.last_archive_id(archive))
    new = numbered.select("archive_id", "msg")
    if not exists(topic.sparkSession, out_path):
        new = archive.select("archive_id", "msg").unionByName(new)
    store_entries(new, out_path)
    return out_path


def consume_topic(spark: SparkSession, topic: str, root: str) -> str:
    """Take in what a file topic received since the last call with the same ``root``, and
    return the folder it was written to. The offsets reached are saved under ``root``
    only then, so records of a failed call are read again."""
    committed = f"{root}/committed"
    last = read_back(spark, committed, "partition INT, offset BIGINT") if exists(spark, committed) else None
    batch = fresh_dir(spark, "topic_batch")
    write_table(read_topic(spark, topic, committed=last), batch)
    upsert(committed_offsets(read_back(spark, batch)), committed, ("partition",), F.lit(0))
    return batch


def relay_archive_chain(
    spark: SparkSession, topic: DataFrame, archive: DataFrame, out_root: str
) -> str:
    """Relay the topic into ``<out_root>/relayed``, then archive the relayed topic
    (not the input) into ``<out_root>/archive``."""
    relayed_path = f"{out_root}/relayed"
    relay_job(topic, relayed_path)
    relayed = read_topic(spark, relayed_path, schema=RELAYED_SCHEMA)
    return archive_job(archive, relayed, f"{out_root}/archive")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The stored archive with its numbers as integers: ``(archive_id, msg)``."""
    stored = read_back(spark, path, "key STRING, value STRING")
    return stored.select(F.col("key").cast("bigint").alias("archive_id"), F.col("value").alias("msg"))


def bulk_publish(log: DataFrame, out_topic: str, codec: str = "gzip") -> str:
    """Load the log into a single-partition topic, offsets 0, 1, 2, ... by seq."""
    publish_log(log, out_topic, codec=codec)
    return out_topic
