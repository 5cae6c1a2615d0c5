"""Message topics as Spark sources.

A topic is read either from Kafka (``format("kafka")``, when bootstrap servers are
given) or from a folder of Parquet files with Kafka's record columns, which stands
in for a topic offline. Both give ``(partition INT, offset BIGINT, value BINARY,
...)`` rows; a batch read can resume after committed offsets, and a streaming read
keeps its position in the query checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the record headers that say where a relayed record came from.
SOURCE_PARTITION, SOURCE_OFFSET = "source-partition", "source-offset"

EARLIEST = -2  # Kafka's number for the earliest offset

TOPIC_SCHEMA = "partition INT, offset BIGINT, value BINARY, published TIMESTAMP"


def _kafka(reader, servers: str, topic: str, starting: str):
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("includeHeaders", "true")
    )


def source_of(records: DataFrame) -> DataFrame:
    """Kafka records under the partition and offset that their headers name as their source, if any.
    A relayed record that was sent twice is known by them."""

    def header(name: str) -> Column:
        found = F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))
        return found["value"].cast("string")

    partition = F.coalesce(header(SOURCE_PARTITION).cast("int"), "partition")
    offset = F.coalesce(header(SOURCE_OFFSET).cast("bigint"), "offset")
    return records.withColumns({"partition": partition, "offset": offset})


def _kafka_columns(df: DataFrame, by_source: bool = False) -> DataFrame:
    records = source_of(df) if by_source else df
    return records.select("partition", "offset", "value", F.col("timestamp").alias("published"))


def starting_offsets(committed: DataFrame | None, topic: str, partitions: int | None = None) -> str:
    """Where a Kafka batch read begins: after the ``committed`` ``(partition, offset)`` of each
    partition, and at the earliest record of the others.

    Kafka wants every partition named. ``partitions`` is their number, by default up to the
    highest committed one; the read fails if there are more."""
    if committed is None:
        return "earliest"
    reached = {row["partition"]: row["offset"] for row in committed_offsets(committed).collect()}
    count = max([partitions or 0, *(p + 1 for p in reached)])
    after = {str(p): reached[p] + 1 if p in reached else EARLIEST for p in range(count)}
    return json.dumps({topic: after}) if after else "earliest"


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    servers: str | None = None,
    topic: str | None = None,
    schema: str = TOPIC_SCHEMA,
    committed: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a whole topic as a batch, from the earliest offset, or only the records
    after ``committed`` ``(partition, offset)`` (the last processed offset of each
    partition; partitions without an entry are read whole). Kafka sends only those; its
    ``partitions`` are as in :func:`starting_offsets`."""
    if servers:
        return _kafka_columns(_kafka(spark.read, servers, topic, starting_offsets(committed, topic, partitions)).load())
    records = spark.read.schema(schema).parquet(path)
    return after_committed(records, committed) if committed is not None else records


def after_committed(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Records whose offset is above the committed offset of their partition.

    The committed table has at most one row per topic partition, a bound set by
    the topic rather than the data, so it is broadcast and records are never
    shuffled."""
    last = committed.groupBy("partition").agg(F.max("offset").alias("_committed"))
    joined = records.join(F.broadcast(last), "partition", "left")
    return joined.where(F.col("_committed").isNull() | (F.col("offset") > F.col("_committed"))).select(
        *records.columns
    )


def committed_offsets(records: DataFrame) -> DataFrame:
    """``(partition, offset)``: the last offset of each partition in ``records``,
    to be saved once a batch over them has completed."""
    return records.groupBy("partition").agg(F.max("offset").alias("offset"))


def stream_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    servers: str | None = None,
    topic: str | None = None,
    schema: str = TOPIC_SCHEMA,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    by_source: bool = False,
) -> DataFrame:
    """Read a topic as a stream from the earliest offset. With ``by_source``, a relayed Kafka
    record counts under its source's partition and offset, as it does in a file topic. A file topic delivers its
    files oldest first; ``max_files_per_trigger`` bounds each micro-batch."""
    if servers:
        reader = _kafka(spark.readStream, servers, topic, "earliest")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return _kafka_columns(reader.load(), by_source)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
