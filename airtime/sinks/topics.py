"""Publishing rows to message topics.

Records are published without a key, the value encoded as UTF-8. With Kafka
bootstrap servers the batch or stream goes to ``format("kafka")`` with the given
acknowledgement level and compression; otherwise to a folder of Parquet files with
the same record columns, compressed with the same codec.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions import text as X
from airtime.operators import ordered as O
from airtime.sources.topics import SOURCE_OFFSET, SOURCE_PARTITION


def as_records(df: DataFrame, value: str = "value") -> DataFrame:
    """``value`` as UTF-8 bytes, with every other column kept (no key)."""
    col = F.col(value)
    encoded = F.when(col.isNull(), F.lit(None).cast("binary")).otherwise(X.encode_utf8(col))
    if dict(df.dtypes)[value] == "binary":
        encoded = col
    return df.withColumn(value, encoded)


def with_source(records: DataFrame) -> DataFrame:
    """``(value, headers)``: Kafka records that carry their source partition and offset as headers."""

    def header(name: str, column: str) -> Column:
        return F.struct(F.lit(name).alias("key"), X.encode_utf8(F.col(column).cast("string")).alias("value"))

    headers = F.array(header(SOURCE_PARTITION, "partition"), header(SOURCE_OFFSET, "offset"))
    return records.select("value", headers.alias("headers"))


def write_topic(
    records: DataFrame,
    path: str | None = None,
    *,
    servers: str | None = None,
    topic: str | None = None,
    acks: str = "1",
    codec: str | None = None,
    mode: str = "append",
) -> None:
    """Publish a batch of records (``value`` BINARY, no key). To Kafka, records that have a
    ``partition`` and an ``offset`` carry them as their source; without an ``offset``, ``partition``
    is the one to write to."""
    if servers:
        relayed = {"partition", "offset"} <= set(records.columns)
        writer = (
            (with_source(records) if relayed else records)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("kafka.acks", acks)
        )
        if codec:
            writer = writer.option("kafka.compression.type", codec)
        writer.save()
        return
    writer = records.write.mode(mode)
    if codec:
        writer = writer.option("compression", codec)
    writer.parquet(path)


def publish_log(
    log: DataFrame, path: str, *, codec: str = "gzip", buckets: O.Buckets | None = None
) -> DataFrame:
    """Load a log table into a single-partition file topic, one record per non-NULL
    line, in ascending ``seq``: offsets run 0, 1, 2, ... without gaps. Lines are
    published unvalidated, replays included.

    Offsets come from the gap-free two-level numbering, so no single task orders
    the log. Returns the published ``(offset, value)`` records.
    """
    lines = log.where(F.col("msg").isNotNull()).select("seq", "msg")
    if buckets is None:
        buckets = O.buckets_for(log.select("seq"), "seq")  # reads no text
    numbered = O.number_rows(lines, buckets, order=("seq",), out="_n", tiebreak=("msg",))
    records = numbered.select(
        (F.col("_n") - F.lit(1)).cast("bigint").alias("offset"),
        X.encode_utf8(F.col("msg")).alias("value"),
    )
    write_topic(records, path, codec=codec, mode="errorifexists")
    return records


def publish_in_order(
    log: DataFrame, send: Callable[[DataFrame], None], *, partition: int = 0, after: int | None = None,
    rows: int = O.DEFAULT_ROWS_PER_BUCKET,
) -> Iterator[int]:
    """Load a log table into one partition of a broker's topic, in ascending ``seq``.

    A broker appends records in the order they reach it, so ranges of at most about ``rows``
    lines are sent one after another, each by one task. ``send`` gets ``(value, partition)`` rows,
    for example ``lambda r: write_topic(r, servers=..., topic=..., codec="gzip")``. Yields the
    ``seq`` that each range ends before. Saved as ``after``, it lets a failed load go on there; only
    the records of one range can then stand in the topic twice.
    """
    lines = log.where(F.col("msg").isNotNull())
    if after is not None:
        lines = lines.where(F.col("seq") >= after)
    for lo, hi in O.buckets_for(lines.select("seq"), "seq", rows).ranges():
        part = lines.where((F.col("seq") >= lo) & (F.col("seq") < hi)).repartition(1).sortWithinPartitions("seq", "msg")
        send(part.select(X.encode_utf8(F.col("msg")).alias("value"), F.lit(partition).alias("partition")))
        yield hi


def segment_bounds(rows: DataFrame, order: str, segments: int) -> list[tuple[int, int]]:
    """Cut the range of ``order`` into ``segments`` contiguous ``[lo, hi]`` ranges
    (one small aggregate job reading only that column)."""
    lo, hi, n = O.order_bounds(rows, order)
    if n == 0:
        return []
    width = max(1, -(-(hi - lo + 1) // segments))
    return [(start, min(hi, start + width - 1)) for start in range(lo, hi + 1, width)]


def publish_range(
    rows: DataFrame, path: str, order: str, lo: int | None, hi: int | None, codec: str | None = None
) -> None:
    """Append the rows with ``lo <= order <= hi`` to a file topic, written in
    parallel. A stream started after the append reads them as one new batch.
    With ``lo`` None, appends all rows (an empty table still writes its schema)."""
    part = rows if lo is None else rows.where((F.col(order) >= lo) & (F.col(order) <= hi))
    write_topic(part, path, codec=codec, mode="append")
