"""Viewer counters: starts minus stops, per channel and in total.

Counters count events, not devices: stops are not paired with starts and replayed
lines count again, so counts can be negative. Channel names match as exact text,
and a channel literally named ``total`` is an ordinary channel; the total lives in
its own scope. A stored counter table has columns ``(scope, name, viewers)`` with
scope ``channel`` or ``total``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.operators import ordered as O
from airtime.operators import viewlog as VL

SCOPE_CHANNEL = "channel"
SCOPE_TOTAL = "total"
TOTAL_NAME = "total"


def viewers_by_channel(events: DataFrame) -> DataFrame:
    """``(channel, viewers)``: the sum of ``delta`` per exact channel text.
    A partial (map-side) aggregation, so a hot channel costs one row per task."""
    return events.groupBy("channel").agg(F.sum("delta").cast("bigint").alias("viewers"))


def viewers_total(events: DataFrame) -> DataFrame:
    """``(total_viewers)``: one row, the sum of ``delta`` over all events (0 if none)."""
    return events.agg(F.coalesce(F.sum("delta"), F.lit(0)).cast("bigint").alias("total_viewers"))


def _distinct_counters(counters: DataFrame) -> DataFrame:
    # (scope, name) identifies a counter; repeated rows are copies of one counter.
    return counters.groupBy("scope", "name").agg(F.max("viewers").cast("bigint").alias("viewers"))


def opening_channels(counters: DataFrame) -> DataFrame:
    """``(channel, viewers)`` from the channel scope of a stored counter table."""
    return (
        _distinct_counters(counters.where(F.col("scope") == SCOPE_CHANNEL))
        .select(F.col("name").alias("channel"), "viewers")
    )


def opening_total(counters: DataFrame) -> DataFrame:
    """``(viewers)``: the stored total, as at most one row."""
    return _distinct_counters(counters.where(F.col("scope") == SCOPE_TOTAL)).agg(
        F.sum("viewers").cast("bigint").alias("viewers")
    ).where(F.col("viewers").isNotNull())


def opening_total_value(counters: DataFrame) -> Column:
    """The stored total as a scalar subquery (0 when absent); evaluated once."""
    return (
        _distinct_counters(counters.where(F.col("scope") == SCOPE_TOTAL))
        .agg(F.coalesce(F.sum("viewers"), F.lit(0)).cast("bigint"))
        .scalar()
    )


def _total_row(spark: SparkSession) -> DataFrame:
    """One row: a total of zero."""
    return spark.range(1).select(
        F.lit(SCOPE_TOTAL).alias("scope"), F.lit(TOTAL_NAME).alias("name"), F.lit(0).cast("bigint").alias("viewers")
    )


def counter_table(events: DataFrame, counters: DataFrame | None = None) -> DataFrame:
    """Absolute counters after ``events``, continued from a stored counter table.

    One row per stored counter, plus a channel row for each new channel, plus a
    total row named ``total`` if none was stored. The per-channel sums are computed
    once; the total is derived from them, so the events are read once.
    """
    return counters_from_sums(viewers_by_channel(events), counters)


def counters_from_sums(by_channel: DataFrame, counters: DataFrame | None = None) -> DataFrame:
    """Absolute counters from per-channel sums ``(channel, viewers)`` of new events,
    continued from a stored counter table (or from zero)."""
    spark = by_channel.sparkSession
    if counters is None:
        counters = _total_row(spark).where(F.lit(False))
    stored = _distinct_counters(counters)

    stored_channels = stored.where(F.col("scope") == SCOPE_CHANNEL).select(
        F.col("name").alias("channel"), F.col("viewers").alias("_open")
    )
    channels = stored_channels.join(by_channel, "channel", "full_outer").select(
        F.lit(SCOPE_CHANNEL).alias("scope"),
        F.col("channel").alias("name"),
        (F.coalesce("_open", F.lit(0)) + F.coalesce("viewers", F.lit(0))).cast("bigint").alias("viewers"),
    )

    delta_total = by_channel.agg(F.coalesce(F.sum("viewers"), F.lit(0)).cast("bigint")).scalar()
    stored_totals = stored.where(F.col("scope") == SCOPE_TOTAL)
    # Every stored total row is continued; without one, a row named 'total' opens at 0.
    new_total = _total_row(spark).join(stored_totals.select("scope"), "scope", "left_anti")
    totals = stored_totals.unionByName(new_total).withColumn(
        "viewers", (F.col("viewers") + delta_total).cast("bigint")
    )
    return channels.unionByName(totals.select("scope", "name", "viewers"))


def opening_counters(spark: SparkSession, counters: DataFrame | None) -> DataFrame:
    """``(scope, name, viewers)``: a stored counter table, one row per counter, with a total of 0 if
    none was stored."""
    total = _total_row(spark)
    if counters is None:
        return total
    stored = _distinct_counters(counters)
    return stored.unionByName(total.join(stored.select("scope"), "scope", "left_anti"))


def counter_history(
    log: DataFrame, opening: DataFrame, batch_span: int, as_of: Column | None = None
) -> DataFrame:
    """The counters after every batch of ``log``: ``batch_id, as_of, scope, name, viewers``.

    A batch holds the lines with equal ``seq / batch_span``, rounded down. Each one lists every
    counter known by then, changed or not, and the latest ``published`` so far. ``opening`` is
    an :func:`opening_counters` table; ``as_of`` the latest ``published`` before ``log``, if any.

    Lines are reduced to one row per batch and channel at once; what follows works on those.
    """
    span = int(batch_span)
    batch = F.expr(f"(seq - pmod(seq, {span})) div {span}").alias("batch_id")
    in_order = Window.orderBy("batch_id")
    so_far = F.max("latest").over(in_order)
    batches = log.groupBy(batch).agg(F.max("published").alias("latest")).select(
        "batch_id",
        (so_far if as_of is None else F.greatest(so_far, as_of)).alias("as_of"),
        F.row_number().over(in_order).cast("bigint").alias("_n"),
    )
    sums = (
        VL.accepted_events(log).groupBy(batch, F.col("channel").alias("name")).agg(F.sum("delta").alias("_d"))
    ).join(batches.select("batch_id", "_n"), "batch_id")
    # The opening counters come before the first batch, and the total changes with every channel.
    before = opening.select("scope", "name", F.lit(0).cast("bigint").alias("_n"), F.col("viewers").alias("_d"))
    totals = sums.groupBy(F.lit(SCOPE_TOTAL).alias("scope"), "_n").agg(F.sum("_d").alias("_d"))
    steps = (
        before.unionByName(sums.select(F.lit(SCOPE_CHANNEL).alias("scope"), "name", "_n", "_d"))
        .unionByName(totals.join(opening.select("scope", "name"), "scope"))
    )
    of_counter = Window.partitionBy("scope", "name").orderBy("_n")
    held = steps.select(
        "scope",
        "name",
        F.sum("_d").over(of_counter).cast("bigint").alias("viewers"),
        F.greatest("_n", F.lit(1)).alias("_from"),
        F.coalesce(F.lead("_n").over(of_counter) - 1, batches.agg(F.count(F.lit(1))).scalar()).alias("_last"),
    )
    each = O.each_between(held, "_from", "_last", "_n")
    return each.join(batches, "_n").select("batch_id", "as_of", "scope", "name", "viewers")


def attach_counters(events: DataFrame, counters: DataFrame) -> DataFrame:
    """Add the stored count of each event's channel (0 if none) and the stored
    total (0 if none) as opening balances.

    Adaptive execution broadcasts the counters when they are small, and splits a hot
    channel's partition when they are not."""
    opening = opening_channels(counters).withColumnRenamed("viewers", "channel_viewers")
    return events.join(opening, "channel", "left").select(
        *events.columns,
        F.coalesce("channel_viewers", F.lit(0)).cast("bigint").alias("channel_viewers"),
        opening_total_value(counters).alias("total_viewers"),
    )


def replay_drift(log: DataFrame) -> DataFrame:
    """How far lines delivered more than once have shifted each counter: ``scope, name, events,
    replays, viewers, viewers_once``.

    Every copy of an accepted line after the first is a replay. Equal lines have the same
    channel and change, so counting them by their text is enough, and copies are reduced
    before the shuffle. The total has a row even if nothing was accepted.
    """
    numbers = ("events", "replays", "viewers", "viewers_once")
    lines = VL.accepted_events(log, keep=("msg",)).groupBy("msg", "channel", "delta").agg(F.count(F.lit(1)).alias("n"))
    channels = lines.groupBy("channel").agg(
        F.sum("n").alias("events"),
        F.sum(F.col("n") - 1).alias("replays"),
        F.sum(F.col("n") * F.col("delta")).alias("viewers"),
        F.sum("delta").alias("viewers_once"),
    )
    total = channels.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in numbers))
    return channels.select(F.lit("channel").alias("scope"), F.col("channel").alias("name"), *numbers).unionByName(
        total.select(F.lit("total").alias("scope"), F.lit("total").alias("name"), *numbers)
    )
