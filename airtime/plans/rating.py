"""The rating job, the counter job and log ingest, as batch jobs over whole tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions import viewlog as V
from airtime.operators import counters as C
from airtime.operators import ordered as O
from airtime.operators import ratings as R
from airtime.operators import viewlog as VL
from airtime.sinks.tables import few_parts, read_back, write_table

COUNTER_SCHEMA = "scope STRING, name STRING, viewers BIGINT"
INGEST_STATUSES = ("accepted", "rejected")


@dataclass(frozen=True)
class RatingOutputs:
    rating_store: str
    counters: str


def audience_rating_job(
    log: DataFrame, counters: DataFrame, store: DataFrame, out_root: str
) -> RatingOutputs:
    """Validate the raw log, count viewers per event from the stored counters, rate
    each event, and write the merged rating store and the final counters.

    Rejected lines are dropped once. The rating store keeps every stored key; a key
    with a new winning rating is replaced. Counters are written as absolute values,
    so re-running the job over the same inputs writes the same tables.
    """
    buckets = O.buckets_for(log.select("seq"), "seq")
    # The per-bucket, per-channel sums serve both outputs: the running counts'
    # opening balances and the final counters. They are bounded by buckets x
    # channels, so they are kept for the two writes instead of parsing the log
    # a second time; lost blocks are recomputed from the log.
    summary = R.delta_summary(log, buckets).persist()
    try:
        rated = R.event_ratings(log, counters, buckets, summary=summary)
        outputs = RatingOutputs(f"{out_root}/rating_store", f"{out_root}/counters")
        write_table(R.merge_into_store(store, rated), outputs.rating_store)
        write_table(C.counters_from_sums(R.channel_sums(summary), counters), outputs.counters)
    finally:
        summary.unpersist()
    return outputs


# Partition column of a rating store kept in place: "h" + the first ten characters
# of the time key (its hour when the key is valid). The prefix keeps the value
# from ever being empty, which Spark would store as a NULL partition.
STORE_PARTITION = "time_part"
STORE_SCHEMA = "user_ts STRING, channel STRING, payload STRING"


def store_partition(user_ts):
    """The store partition of a time key column."""
    return F.concat(F.lit("h"), F.substring(user_ts, 1, 10))


def write_partitioned_store(store: DataFrame, path: str) -> str:
    """Lay out a whole rating store ``(user_ts, channel, payload)`` partitioned by
    :func:`store_partition`, ready for :func:`update_rating_store`."""
    part = store_partition(F.col("user_ts")).alias(STORE_PARTITION)
    rows = store.select("user_ts", "channel", "payload", part)
    write_table(rows.hint("rebalance", STORE_PARTITION), path, partition_by=(STORE_PARTITION,))
    return path


def update_rating_store(log: DataFrame, counters: DataFrame, store_path: str, counters_path: str) -> None:
    """The rating job against a store kept in place at ``store_path``.

    The store grows with every time key ever rated, so rewriting all of it per
    run would cost the whole history each time. Here a run computes its winning
    ratings once (kept for the run), reads only the store partitions those
    winners fall in,
    merges, and overwrites just those partitions; all other partitions keep
    their files. Counters are written to ``counters_path`` as absolute values.
    """
    spark = log.sparkSession
    buckets = O.buckets_for(log.select("seq"), "seq")
    summary = R.delta_summary(log, buckets).persist()
    winners = None
    try:
        rated = R.event_ratings(log, counters, buckets, summary=summary)
        part = store_partition(F.col("user_ts"))
        winners = R.latest_ratings(rated).withColumn(STORE_PARTITION, part).persist()
        touched = winners.select(STORE_PARTITION).distinct()
        stored = spark.read.schema(f"{STORE_SCHEMA}, {STORE_PARTITION} STRING").parquet(store_path)
        # A join on the partition column: partitions that no winner falls in are pruned
        # at run time.
        affected = stored.join(touched, STORE_PARTITION, "left_semi")
        merged = R.merge_into_store(affected, winners)
        (
            merged.withColumn(STORE_PARTITION, store_partition(F.col("user_ts")))
            .select("user_ts", "channel", "payload", STORE_PARTITION)
            .hint("rebalance", STORE_PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(STORE_PARTITION)
            .parquet(store_path)
        )
        write_table(C.counters_from_sums(R.channel_sums(summary), counters), counters_path)
    finally:
        summary.unpersist()
        if winners is not None:
            winners.unpersist()


def read_rating_store_table(spark, store_path: str) -> DataFrame:
    """A store kept by :func:`update_rating_store`: ``user_ts, channel, album_id,
    rating, payload`` (album and rating parsed from the payload)."""
    stored = spark.read.schema(f"{STORE_SCHEMA}, {STORE_PARTITION} STRING").parquet(store_path)
    parsed = R.read_rating_store(stored, keep=("payload",))
    return parsed.select("user_ts", "channel", "album_id", "rating", "payload")


def viewer_counter_job(log: DataFrame, counters: DataFrame | None, out_path: str) -> str:
    """Write the counters after the log, continued from ``counters`` (or from zero
    when ``counters`` is None), as absolute values: one row per counter."""
    write_table(C.counter_table(VL.accepted_events(log), counters), out_path)
    return out_path


@dataclass(frozen=True)
class IngestOutputs:
    table: str

    def accepted(self, spark) -> DataFrame:
        """Accepted events: seq, published, the eight raw fields and delta."""
        rows = read_back(spark, self.table).where(F.col("status") == "accepted")
        return rows.select("seq", "published", *V.LOG_FIELDS, F.col("delta").cast("int"))

    def quarantine(self, spark) -> DataFrame:
        """Rejected lines: seq, msg and the first rule they fail."""
        rows = read_back(spark, self.table).where(F.col("status") == "rejected")
        return rows.select("seq", "msg", "reason")


def ingest_rows(log: DataFrame) -> DataFrame:
    """Every log line classified once: accepted rows keep their parsed fields,
    rejected rows their raw text and reason; ``status`` tells them apart."""
    classified = VL.classify_lines(log, keep=("seq", "msg", "published"))
    accepted = F.col("reason").isNull()
    return classified.select(
        "seq",
        "published",
        F.when(~accepted, F.col("msg")).alias("msg"),
        *[F.when(accepted, F.col(c)).alias(c) for c in V.LOG_FIELDS],
        F.when(accepted, F.col("delta")).alias("delta"),
        "reason",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )


def view_log_ingest(log: DataFrame, out_path: str) -> IngestOutputs:
    """Parse and validate the log in one pass and write accepted events and the
    quarantine as one table partitioned by ``status``; readers prune to one side."""
    with few_parts(log.sparkSession, len(INGEST_STATUSES)):
        write_table(ingest_rows(log), out_path, partition_by=("status",))
    return IngestOutputs(out_path)
