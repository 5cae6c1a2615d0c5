"""Keeping an external key-value store up to date from the streams.

After each batch, and before Spark counts it as done, the entries that the batch changed are
sent. All are absolute values under a fixed key, so a batch that is sent again after a crash
leaves the same entries.

An entry has a ``kind``, a ``key``, a ``field`` (NULL for plain values) and a text ``value``. The kind
is part of the address, so entries of different kinds never meet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import counters as C
from airtime.operators import ratings as R
from airtime.sinks.tables import batch_path, send_to_store, write_batch
from airtime.streaming.messages import ArchiveStream
from airtime.streaming.viewlog import RatingStream

ENTRY_SCHEMA = "kind STRING, key STRING, field STRING, value STRING"


class EntryStore(Protocol):
    """What the streams need of a key-value store."""

    def send(self, entries: DataFrame, batch_id: int) -> None:
        """Take in all ``entries`` (unique by kind, key and field), or raise."""


@dataclass(frozen=True)
class ClientStore:
    """Any key-value server, through the caller's client.

    ``make_client`` runs in each task and returns an object with ``set(key, value)`` and
    ``hset(key, field, value)``. Keys are written as ``<kind>:<key>``.
    """

    make_client: Callable

    def send(self, entries: DataFrame, batch_id: int) -> None:
        address = F.concat_ws(":", "kind", "key")
        send_to_store(entries.where("field IS NULL").select(address, "value"), self.make_client)
        send_to_store(entries.where("field IS NOT NULL").select(address, "field", "value"), self.make_client, "HSET")


@dataclass(frozen=True)
class FolderStore:
    """A stand-in for a server: keeps its entries in a shared folder, for trials and tests."""

    path: str

    def send(self, entries: DataFrame, batch_id: int) -> None:
        write_batch(entries, self.path, batch_id)

    def entries(self, spark: SparkSession) -> DataFrame:
        """Every entry with the value sent last."""
        sent = spark.read.schema(f"{ENTRY_SCHEMA}, batch BIGINT").parquet(self.path)
        latest = F.max(F.struct("batch", "value")).alias("_last")
        return sent.groupBy("kind", "key", "field").agg(latest).select("kind", "key", "field", "_last.value")


def counter_entries(counters: DataFrame) -> DataFrame:
    """Viewer counters, absolute, by scope and name."""
    value = F.col("viewers").cast("string").alias("value")
    return counters.select(F.lit("counter").alias("kind"), F.col("scope").alias("key"), F.col("name").alias("field"), value)


def rating_entries(ratings: DataFrame) -> DataFrame:
    """Ratings as JSON objects, by time key and channel."""
    names = F.col("user_ts").alias("key"), F.col("channel").alias("field"), F.col("payload").alias("value")
    return ratings.select(F.lit("rating").alias("kind"), *names)


def send_opening(store: EntryStore, spark: SparkSession, counters: DataFrame | None, ratings: DataFrame) -> None:
    """Fill an empty store with the counters and ratings that the stream starts from."""
    opening = counter_entries(C.opening_counters(spark, counters))
    store.send(opening.unionByName(rating_entries(ratings.dropDuplicates(["user_ts", "channel"]))), -1)


def ratings_to(
    spark: SparkSession, store: EntryStore, first_counters: DataFrame | None
) -> Callable[[RatingStream, int], None]:
    """For ``after_batch`` of the rating stream: send the counters and ratings that the batch changed."""

    def send(job: RatingStream, batch_id: int) -> None:
        before = C.opening_counters(spark, job.opening(spark, batch_id, first_counters))
        now = spark.read.parquet(batch_path(job.counters, batch_id))
        changed = now.join(before, ["scope", "name", "viewers"], "left_anti")
        latest = R.with_payload(spark.read.parquet(batch_path(job.ratings.changes, batch_id)))
        store.send(counter_entries(changed).unionByName(rating_entries(latest)), batch_id)

    return send


def archive_to(spark: SparkSession, store: EntryStore) -> Callable[[ArchiveStream, int], None]:
    """For ``after_batch`` of the archive stream: send each message under its number as text."""

    def send(job: ArchiveStream, batch_id: int) -> None:
        stored = spark.read.parquet(batch_path(job.entries, batch_id))
        field = F.lit(None).cast("string").alias("field")
        store.send(stored.select(F.lit("archive").alias("kind"), "key", field, "value"), batch_id)

    return send


def read_entries(entries: DataFrame) -> DataFrame:
    """Counters and ratings of a store as typed columns: ``kind, key, field, viewers, album_id,
    rating``; those of the other kind are NULL."""
    stored = entries.select(
        "kind", F.col("key").alias("user_ts"), F.col("field").alias("channel"), F.col("value").alias("payload")
    )
    counts = F.when(F.col("kind") == "counter", F.col("payload").try_cast("bigint"))
    typed = R.read_rating_store(
        stored.withColumn("_viewers", counts)
        .withColumn("payload", F.when(F.col("kind") == "rating", F.col("payload"))),
        keep=("kind", "_viewers"),
    )
    names = F.col("user_ts").alias("key"), F.col("channel").alias("field"), F.col("_viewers").alias("viewers")
    return typed.select("kind", *names, "album_id", "rating")
