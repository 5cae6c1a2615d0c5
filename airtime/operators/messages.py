"""Message topics: decoding, decoration, gap-free numbering and the archive.

A topic is a table ``(partition INT, offset BIGINT, value BINARY, ...)``; within a
partition, offsets give the order. The relay wraps each decoded message in a
prefix and a suffix; the archive numbers messages 1, 2, 3, ... in (partition,
offset) order, continuing after the numbers already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions import text as X
from airtime.operators import ordered as O


def decode_messages(topic: DataFrame) -> DataFrame:
    """``(partition, offset, msg)`` for every record with a non-NULL payload,
    decoded as UTF-8 with ill-formed bytes replaced by U+FFFD."""
    return topic.where(F.col("value").isNotNull()).select(
        "partition", "offset", X.decode_utf8(F.col("value")).alias("msg")
    )


def decorate_messages(
    decoded: DataFrame, prefix: str = X.RELAY_PREFIX, suffix: str = X.RELAY_SUFFIX
) -> DataFrame:
    """``(partition, offset, nmsg)`` with ``nmsg = prefix + msg + suffix``."""
    return decoded.select("partition", "offset", X.decorate(F.col("msg"), prefix, suffix).alias("nmsg"))


def relay_records(topic: DataFrame, prefix: str = X.RELAY_PREFIX, suffix: str = X.RELAY_SUFFIX) -> DataFrame:
    """The relay's output: ``(partition, offset, value)`` with the decorated text as
    ``value``, identified by the source partition and offset. Narrow: no shuffle."""
    return decorate_messages(decode_messages(topic), prefix, suffix).withColumnRenamed("nmsg", "value")


def number_messages(
    messages: DataFrame,
    buckets: O.Buckets | None = None,
    start: DataFrame | None = None,
    msg_col: str = "msg",
) -> DataFrame:
    """``(archive_id, partition, offset, msg)``: messages numbered from 1 (or after
    ``start``, a one-row, one-column table) in (partition, offset) order, with no
    gap; equal payloads get their own numbers."""
    if buckets is None:
        buckets = O.buckets_for(messages.select("offset"), "offset")
    numbered = O.number_rows(
        messages, buckets, order=("partition", "offset"), start=start, out="archive_id", tiebreak=(msg_col,)
    )
    return numbered.select("archive_id", "partition", "offset", F.col(msg_col).alias("msg"))


def last_archive_id(archive: DataFrame) -> DataFrame:
    """One row, one column: the largest stored number (NULL when the archive is
    empty, which numbering treats as 0)."""
    return archive.agg(F.max("archive_id").alias("last_id"))


def archive_append(
    archive: DataFrame,
    messages: DataFrame,
    buckets: O.Buckets | None = None,
    msg_col: str = "msg",
) -> DataFrame:
    """The archive after storing ``messages`` under the numbers following its
    largest stored number. Stored rows are kept unchanged and never overwritten."""
    numbered = number_messages(messages, buckets, start=last_archive_id(archive), msg_col=msg_col)
    return archive.select("archive_id", "msg").unionByName(numbered.select("archive_id", "msg"))


def archive_entries(numbered: DataFrame) -> DataFrame:
    """``(key, value)``: each message stored under its number as decimal text."""
    return numbered.select(F.col("archive_id").cast("string").alias("key"), F.col("msg").alias("value"))
