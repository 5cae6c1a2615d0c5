"""Per-event audience ratings, the latest rating per (time key, channel), and the
rating store.

For every accepted event, in arrival order, the channel's viewers and the total
viewers just after the event give the share ``channel / total`` and its rating,
the share rounded to two decimals. The store keeps, per (time key, channel), the
rating of the last-arriving event with a non-NULL rating, as a JSON object.

Arrival order is ``seq``; the client time ``user_ts`` is only a key and is never
used for ordering, so a late event writes the current share under its old time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions import share as S
from airtime.operators import counters as C
from airtime.operators import ordered as O
from airtime.operators import viewlog as VL

RATED_COLUMNS = ("seq", "user_ts", "channel", "album_id", "channel_viewers", "total_viewers", "rating")


def running_counts(
    log: DataFrame,
    counters: DataFrame | None = None,
    buckets: O.Buckets | None = None,
    keep: tuple[str, ...] = ("user_ts", "album_id"),
    summary: DataFrame | None = None,
    log_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Accepted events of ``log`` with ``delta``, ``channel_viewers`` and
    ``total_viewers`` just after each event, opening at ``counters`` (or at 0).
    ``keep`` names parsed fields and ``log_columns`` columns of the log to carry.

    ``buckets`` plans the two-level running sum; by default it is planned from the
    log's ``seq`` column alone (a cheap scan of one column). ``summary`` is
    :func:`delta_summary` of the same log and buckets, if already computed.
    """
    if buckets is None:
        buckets = O.buckets_for(log.select("seq"), "seq")
    events = VL.accepted_events(log, keep=("seq", *log_columns)).select(
        "seq", "channel", "delta", *keep, *log_columns
    )
    opening_keys = opening_total = None
    if counters is not None:
        opening_keys = C.opening_channels(counters)
        opening_total = C.opening_total(counters)
    return O.running_viewers(
        events, buckets, opening_keys=opening_keys, opening_total=opening_total, summary=summary
    )


def delta_summary(log: DataFrame, buckets: O.Buckets) -> DataFrame:
    """Per bucket and channel, the sum of the accepted events' deltas: the small
    table that both the running counts and the final counters derive from."""
    return O.bucket_summary(VL.accepted_events(log).select("seq", "channel", "delta"), buckets)


def channel_sums(summary: DataFrame) -> DataFrame:
    """``(channel, viewers)``: the per-channel totals of a :func:`delta_summary`."""
    return summary.groupBy("channel").agg(F.sum("_d").cast("bigint").alias("viewers"))


def with_rating(counted: DataFrame) -> DataFrame:
    """Add ``share`` and its rounded ``rating`` (NULL when the total is 0)."""
    share = S.audience_share(F.col("channel_viewers"), F.col("total_viewers"))
    return counted.withColumn("share", share).withColumn("rating", S.round_share(F.col("share")))


def event_ratings(
    log: DataFrame,
    counters: DataFrame | None = None,
    buckets: O.Buckets | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """One row per accepted event: ``seq, user_ts, channel, album_id,
    channel_viewers, total_viewers, rating``."""
    return with_rating(running_counts(log, counters, buckets, summary=summary)).select(*RATED_COLUMNS)


def latest_ratings(rated: DataFrame) -> DataFrame:
    """Per (user_ts, channel), the event with the highest ``seq`` among those with a
    non-NULL rating: ``user_ts, channel, seq, album_id, rating``.

    ``max`` of a struct ordered by ``seq`` first is a partial aggregate, so a hot
    key is reduced map-side before the shuffle; ties on ``seq`` resolve
    deterministically on the later struct fields.
    """
    best = F.max(F.struct("seq", "album_id", "rating")).alias("_best")
    return (
        rated.where(F.col("rating").isNotNull())
        .groupBy("user_ts", "channel")
        .agg(best)
        .select("user_ts", "channel", "_best.seq", "_best.album_id", "_best.rating")
    )


def with_payload(ratings: DataFrame) -> DataFrame:
    """Add the stored JSON object of each rating as ``payload``."""
    return ratings.withColumn(
        "payload", S.rating_payload(F.col("user_ts"), F.col("channel"), F.col("album_id"), F.col("rating"))
    )


def rating_records(rated: DataFrame) -> DataFrame:
    """``(seq, payload)`` for every event with a non-NULL rating."""
    return with_payload(rated.where(F.col("rating").isNotNull())).select("seq", "payload")


def read_rating_store(store: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored ratings with their JSON parsed into typed columns: ``user_ts,
    channel, album_id, rating, payload_ts, payload_channel`` (plus the ``keep``
    columns of the store). A missing member, a member of another type or a
    payload that is not JSON gives NULL, never an error.
    """
    doc = S.parse_payload(F.col("payload"))
    parsed = store.select("user_ts", "channel", *keep, doc.alias("_doc"))
    return parsed.select(
        "user_ts",
        "channel",
        *keep,
        S.payload_string(F.col("_doc"), "albumId").alias("album_id"),
        S.payload_number(F.col("_doc"), "audienceRatingPercent").alias("rating"),
        S.payload_string(F.col("_doc"), "userTs").alias("payload_ts"),
        S.payload_string(F.col("_doc"), "chnName").alias("payload_channel"),
    )


def merge_into_store(store: DataFrame, rated: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Upsert the latest ratings of ``rated`` into ``store``.

    Output: one row per (user_ts, channel) in the store or with a new rating:
    ``user_ts, channel, album_id, rating, payload``. A new rating wins (the one
    highest in ``order`` among new ones); other stored keys keep their stored
    album and rating.

    Instead of computing the latest ratings and then joining them to the store,
    the stored rows enter the same aggregation as candidates of lower priority, so
    the whole merge costs one shuffle with map-side reduction.
    """
    stored = read_rating_store(store).select(
        "user_ts",
        "channel",
        F.lit(0).alias("_prio"),
        *[F.lit(None).cast("bigint").alias(c) for c in order],
        "album_id",
        "rating",
    )
    fresh = rated.where(F.col("rating").isNotNull()).select(
        "user_ts", "channel", F.lit(1).alias("_prio"), *[F.col(c).cast("bigint") for c in order],
        "album_id", "rating",
    )
    best = F.max(F.struct("_prio", *order, "album_id", "rating")).alias("_best")
    merged = (
        stored.unionByName(fresh)
        .groupBy("user_ts", "channel")
        .agg(best)
        .select("user_ts", "channel", "_best.album_id", "_best.rating")
    )
    return with_payload(merged)


def channel_peaks(counted: DataFrame) -> DataFrame:
    """``(channel, peak_viewers, peak_seq, peak_user_ts)``: per channel, the highest
    running viewer count and the first event (lowest seq) that reached it.

    A per-channel aggregation reduced map-side, so a hot channel costs one partial
    row per task."""
    best = F.max(F.struct("channel_viewers", (-F.col("seq")).alias("neg_seq"), "user_ts")).alias("_p")
    return counted.groupBy("channel").agg(best).select(
        "channel",
        F.col("_p.channel_viewers").alias("peak_viewers"),
        (-F.col("_p.neg_seq")).alias("peak_seq"),
        F.col("_p.user_ts").alias("peak_user_ts"),
    )


def hourly_audience(counted: DataFrame) -> DataFrame:
    """``(channel, hour, channel_viewers, total_viewers, last_seq)``: per channel
    and receive hour (UTC), the counts just after the channel's last event
    received in that hour. An audience curve by arrival time; a per-(channel,
    hour) aggregation reduced map-side."""
    micros = F.unix_micros(F.col("published"))
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    last = F.max(F.struct("seq", "channel_viewers", "total_viewers")).alias("_l")
    return (
        counted.withColumn("hour", hour)
        .groupBy("channel", "hour")
        .agg(last)
        .select(
            "channel", "hour", "_l.channel_viewers", "_l.total_viewers", F.col("_l.seq").alias("last_seq")
        )
    )


def top_channels(latest: DataFrame, k: int = 3) -> DataFrame:
    """``(user_ts, rank, channel, rating)``: per time key, the ``k`` channels with
    the highest latest rating (ties by channel text). The window per time key
    holds at most one row per channel."""
    w = Window.partitionBy("user_ts").orderBy(F.col("rating").desc(), F.col("channel"))
    ranked = latest.select("user_ts", "channel", "rating", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("user_ts", "rank", "channel", "rating")


def rating_time_series(records: DataFrame) -> DataFrame:
    """``(user_ts, ratings)``: per time key, a map from channel to its payload.

    The map of one time key holds one entry per channel rated at that time, so it
    is bounded by the number of channels, not by the data.
    """
    return records.groupBy("user_ts").agg(
        F.map_from_entries(F.collect_list(F.struct("channel", "payload"))).alias("ratings")
    )


def latest_shares(shared: DataFrame) -> DataFrame:
    """Per channel and well-formed time key, the ``share`` of the event with the highest ``seq``."""
    usable = F.col("share").isNotNull() & (F.length("user_ts") == 14) & F.col("user_ts").rlike("^[0-9]{14}")
    best = F.max(F.struct("seq", "share")).alias("_best")
    return shared.where(usable).groupBy("channel", "user_ts").agg(best).select("channel", "user_ts", "_best.share")


def share_timeline(shares: DataFrame) -> DataFrame:
    """Each channel's share at every time key from its own first one on: ``channel, user_ts,
    share, from_user_ts``, the last being the key that the share was carried forward from.

    ``shares`` (see :func:`latest_shares`) is read several times, so it should be a stored
    table. The keys are numbered, and each share is handed to the numbers up to the channel's
    next one: an equality join gives them their keys.
    """
    at = F.col("user_ts").cast("bigint").alias("_at")
    keys = shares.select("user_ts", at).distinct()
    buckets = O.buckets_for(shares.select(at), "_at")
    numbered = O.number_rows(keys, buckets, order=("_at",), out="_n").drop("_at")
    placed = shares.select("*", at).join(numbered, "user_ts")
    held = O.with_neighbour(placed, buckets, F.struct("_n"), "_next", key="channel", step=1, order="_at")
    last = F.coalesce(F.col("_next._n") - 1, keys.agg(F.count(F.lit(1))).scalar())
    each = O.each_between(held.withColumn("_last", last).withColumnRenamed("_n", "_from"), "_from", "_last", "_n")
    spread = each.select("channel", "share", F.col("user_ts").alias("from_user_ts"), "_n")
    return spread.join(numbered, "_n").select("channel", "user_ts", "share", "from_user_ts")


def timed_changes(log: DataFrame) -> DataFrame:
    """Viewer changes by when things happened, not by when their lines arrived: ``user_ts, channel,
    delta, album_id``, one row per time key and channel.

    Late events count at their own time key and repeated lines once (the first). Keys that aren't 14
    digits can't be placed and don't count.
    """
    usable = (F.length("user_ts") == 14) & F.col("user_ts").rlike("^[0-9]{14}")
    lines = VL.accepted_events(log, keep=("seq", "msg")).where(usable)
    once = lines.groupBy("msg", "user_ts", "channel", "album_id", "delta").agg(F.min("seq").alias("seq"))
    return once.groupBy("user_ts", "channel").agg(
        F.sum("delta").alias("delta"), F.max_by("album_id", "seq").alias("album_id")
    )


def restated_ratings(changes: DataFrame, counters: DataFrame | None = None) -> DataFrame:
    """The rating of each of ``changes``: ``user_ts, channel, album_id, channel_viewers, total_viewers,
    rating``.

    ``changes`` (see :func:`timed_changes`) is read several times, so it should be a stored table.
    Counters open at ``counters`` and add up all changes with the same or a smaller time key, so they
    depend neither on the order of arrival nor on repeats. Times without any viewer in total have no
    rating and are left out.
    """
    changes = changes.withColumn("_at", F.col("user_ts").cast("bigint"))
    buckets = O.buckets_for(changes.select("_at"), "_at")
    opening = {} if counters is None else {
        "opening_keys": C.opening_channels(counters), "opening_total": C.opening_total(counters)
    }
    rated = with_rating(O.running_viewers(changes, buckets, order="_at", **opening)).where("rating IS NOT NULL")
    return rated.select("user_ts", "channel", "album_id", "channel_viewers", "total_viewers", "rating")
