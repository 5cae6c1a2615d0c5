"""Streaming versions of log ingest, the viewer counters and the rating job.

The log arrives as a stream of ``(seq, msg, published)`` rows in ascending ``seq``.

* Ingest is stateless: each line is classified and appended to an exactly-once
  file sink partitioned by status.
* Counters are a streaming aggregation (the state store keeps one row per
  channel); every batch writes the absolute counters, opening balances included,
  to its own folder.
* Ratings need each event's running counts, which a streaming aggregation cannot
  give and which an analytic window cannot compute on a stream. Each micro-batch
  therefore runs the batch operators: it opens at the counter snapshot of the
  *previous* batch (never "the latest", which a retry would count twice), rates
  its events, and overwrites its own rating and snapshot folders. A retried batch
  rewrites the same rows, so a restart neither skips nor repeats a line.

Checkpoint, snapshots and outputs of one job live under one root.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions import text as X
from airtime.operators import counters as C
from airtime.operators import ordered as O
from airtime.operators import ratings as R
from airtime.operators import viewlog as VL
from airtime.plans.rating import COUNTER_SCHEMA, INGEST_STATUSES, IngestOutputs, ingest_rows
from airtime.sinks.rating_store import RatingStore
from airtime.sinks.tables import batch_path, few_parts, newest_batch, write_batch, write_table
from airtime.streaming.runner import Follow, persisted, run

LOG_SCHEMA = "seq BIGINT, msg STRING, published TIMESTAMP"
HISTORY_SCHEMA = "batch_id BIGINT, as_of TIMESTAMP, scope STRING, name STRING, viewers BIGINT"


def stream_ingest(log_stream: DataFrame, root: str, follow: Follow | None = None) -> IngestOutputs:
    """Classify each arriving line and append it to ``<root>/table`` (partitioned by
    status) through the exactly-once file sink; runs until the source is drained, or as
    ``follow`` says."""
    writer = (
        ingest_rows(log_stream)
        .writeStream.format("parquet")
        .partitionBy("status")
        .outputMode("append")
        .option("path", f"{root}/table")
    )
    with few_parts(log_stream.sparkSession, len(INGEST_STATUSES)):
        run(writer, f"{root}/checkpoint", follow)
    return IngestOutputs(f"{root}/table")


def latest_counters(spark: SparkSession, root: str) -> DataFrame:
    """The counters written by the last completed batch under ``root``."""
    return spark.read.schema(COUNTER_SCHEMA).parquet(batch_path(root, newest_batch(spark, root)))


def stream_counters(
    log_stream: DataFrame, opening: DataFrame | None, root: str, follow: Follow | None = None
) -> str:
    """Keep total and per-channel counters as lines arrive; after each batch write
    the absolute counters (opening balances plus all deltas so far) to
    ``<root>/counters/batch=<id>``. State never expires.

    The opening balances are saved with the first batch, so later changes to the stored
    counters don't alter a restarted stream."""
    sums = VL.accepted_events(log_stream).groupBy("channel").agg(
        F.sum("delta").cast("bigint").alias("viewers")
    )
    out, opened = f"{root}/counters", f"{root}/opening"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            write_table(C.opening_counters(spark, opening), opened)
        stored = spark.read.schema(COUNTER_SCHEMA).parquet(opened)
        write_batch(C.counters_from_sums(batch, stored), out, batch_id)

    run(sums.writeStream.outputMode("complete").foreachBatch(persisted(write)), f"{root}/checkpoint", follow)
    return out


@dataclass(frozen=True)
class CounterHistory:
    """Paths of one stream that keeps the counters after every batch of the log."""

    root: str

    def read(self, spark: SparkSession) -> DataFrame:
        """``batch_id, as_of, scope, name, viewers``. A batch that lines arrived for in several
        micro-batches counts as the last of them wrote it."""
        rows = spark.read.schema(f"{HISTORY_SCHEMA}, batch BIGINT").parquet(f"{self.root}/history")
        last = rows.groupBy("batch_id").agg(F.max("batch").alias("batch"))
        return rows.join(last, ["batch_id", "batch"], "left_semi").drop("batch")


def stream_counter_history(
    log_stream: DataFrame,
    counters: DataFrame | None,
    root: str,
    batch_span: int = 1_000_000,
    after_batch: Callable[[int], None] | None = None,
    follow: Follow | None = None,
) -> CounterHistory:
    """Keep the absolute counters after every ``batch_span`` numbers of ``seq``, however the lines
    arrive (see :func:`airtime.operators.counters.counter_history`).

    Each micro-batch goes on from where the one before ended, saved in ``<root>/last``, and
    overwrites its own folders, so a repeated one writes the same rows again."""
    history, last = f"{root}/history", f"{root}/last"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            before = C.opening_counters(spark, counters).withColumn("as_of", F.lit(None).cast("timestamp"))
        else:
            before = spark.read.schema(f"{COUNTER_SCHEMA}, as_of TIMESTAMP").parquet(batch_path(last, batch_id - 1))
        as_of = before.agg(F.max("as_of")).scalar()
        write_batch(C.counter_history(batch, before, batch_span, as_of), history, batch_id)
        written = spark.read.schema(HISTORY_SCHEMA).parquet(batch_path(history, batch_id))
        ended = written.where(F.col("batch_id") == written.agg(F.max("batch_id")).scalar())
        # A micro-batch without lines leaves the counters as they were.
        kept = before if ended.isEmpty() else ended
        write_batch(kept.select("scope", "name", "viewers", "as_of"), last, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    run(log_stream.writeStream.foreachBatch(persisted(process)), f"{root}/checkpoint", follow)
    return CounterHistory(root)


@dataclass(frozen=True)
class RatingStream:
    """Paths of one rating job that works batch by batch."""

    root: str

    @cached_property
    def ratings(self) -> RatingStore:
        return RatingStore(self.root)

    @property
    def counters(self) -> str:
        return f"{self.root}/counters"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def opening(self, spark: SparkSession, batch_id: int, first: DataFrame | None) -> DataFrame | None:
        """Counters at the start of ``batch_id``: the snapshot of the batch before,
        or ``first`` for batch 0. A missing snapshot is an error, never a reset."""
        if batch_id == 0:
            return first
        return spark.read.schema(COUNTER_SCHEMA).parquet(batch_path(self.counters, batch_id - 1))

    def store(self, spark: SparkSession, base_store: DataFrame) -> DataFrame:
        """The rating store: ``base_store``, or the base folded since, merged with the later
        batches' latest ratings."""
        return self.ratings.read(spark, base_store)

    def final_counters(self, spark: SparkSession) -> DataFrame:
        return latest_counters(spark, self.counters)

    def counter_history(self, spark: SparkSession) -> DataFrame:
        """``(batch, scope, name, viewers)``: the absolute counters after every batch."""
        return spark.read.parquet(self.counters).select("batch", "scope", "name", "viewers")


def rate_log_batch(
    log: DataFrame, batch_id: int, paths: RatingStream, first_counters: DataFrame | None
) -> None:
    """Rate one micro-batch of log rows ``(seq, msg, ...)``: open at the previous
    batch's counters, overwrite this batch's latest ratings and counters."""
    spark = log.sparkSession
    opening = paths.opening(spark, batch_id, first_counters)
    buckets = O.buckets_for(log.select("seq"), "seq")
    summary = R.delta_summary(log, buckets).persist()
    try:
        rated = R.event_ratings(log, opening, buckets, summary=summary)
        paths.ratings.write(R.latest_ratings(rated), batch_id)
        write_batch(C.counters_from_sums(R.channel_sums(summary), opening), paths.counters, batch_id)
    finally:
        summary.unpersist()


def sequenced_log(records: DataFrame, last_seq: DataFrame | None) -> DataFrame:
    """Log rows ``(seq, msg, published)`` from raw topic records.

    Producers send no key, so a topic with several partitions has no total order.
    The records of a batch are numbered in (partition, offset) order after
    ``last_seq`` (one row, one column: the last number of the previous batch), so
    a retried batch gets the same numbers. With one partition this is the offset
    order."""
    decoded = records.select("partition", "offset", X.decode_utf8(F.col("value")).alias("msg"), "published")
    buckets = O.buckets_for(decoded.select("offset"), "offset")
    numbered = O.number_rows(decoded, buckets, order=("partition", "offset"), start=last_seq, out="seq")
    return numbered.select("seq", "msg", "published")


def stream_ratings_from_topic(
    records_stream: DataFrame,
    first_counters: DataFrame | None,
    root: str,
    after_batch: Callable[[RatingStream, int], None] | None = None,
    follow: Follow | None = None,
) -> RatingStream:
    """The rating job over a raw topic stream ``(partition, offset, value,
    published)``, such as Kafka: each batch's lines are numbered after the last
    number of the previous batch (kept in ``<root>/seq``), then rated."""
    paths = RatingStream(root)
    seq_root = f"{root}/seq"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = None
        if batch_id > 0:
            last = spark.read.schema("last_seq BIGINT").parquet(batch_path(seq_root, batch_id - 1))
        log = sequenced_log(batch, last).persist()
        try:
            rate_log_batch(log, batch_id, paths, first_counters)
            ends = log.select(F.col("seq").alias("last_seq"))
            if last is not None:
                ends = ends.unionByName(last)
            write_batch(ends.agg(F.max("last_seq").alias("last_seq")), seq_root, batch_id)
        finally:
            log.unpersist()
        if after_batch is not None:
            after_batch(paths, batch_id)

    run(records_stream.writeStream.foreachBatch(persisted(process)), paths.checkpoint, follow)
    return paths


def stream_ratings(
    log_stream: DataFrame,
    first_counters: DataFrame | None,
    root: str,
    after_batch: Callable[[RatingStream, int], None] | None = None,
    follow: Follow | None = None,
) -> RatingStream:
    """Run the streaming rating job under ``root`` until the source is drained, or as ``follow``
    says. Restarting with the same ``root`` resumes from its checkpoint.

    ``after_batch(job, batch_id)`` is called once a batch's outputs are written and before Spark
    counts the batch as done: the place to fold the store (:func:`fold_every`) or to hand the
    changes on (:mod:`airtime.streaming.delivery`)."""
    paths = RatingStream(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        rate_log_batch(batch, batch_id, paths, first_counters)
        if after_batch is not None:
            after_batch(paths, batch_id)

    run(log_stream.writeStream.foreachBatch(persisted(process)), paths.checkpoint, follow)
    return paths


def fold_every(batches: int, base_store: DataFrame) -> Callable[[RatingStream, int], None]:
    """For ``after_batch``: fold the store's batches into a new base after every ``batches`` of them."""

    def fold(job: RatingStream, batch_id: int) -> None:
        if (batch_id + 1) % batches == 0:
            job.ratings.fold(base_store.sparkSession, base_store, batch_id)

    return fold
