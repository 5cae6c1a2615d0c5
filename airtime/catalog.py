"""Named queries over a folder of Parquet tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``view_log.parquet``, ``relay_topic.parquet``, ...) and returns a
DataFrame. Jobs that write outputs (sinks, whole jobs, streams) write under a
fresh folder below the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import counters as C
from airtime.operators import keyed as K
from airtime.operators import messages as M
from airtime.operators import ordered as O
from airtime.operators import programmes as PG
from airtime.operators import ratings as R
from airtime.operators import sessions as SE
from airtime.operators import times as TM
from airtime.operators import viewlog as VL
from airtime.plans import keyed as PK
from airtime.plans import messages as PM
from airtime.plans import rating as PR
from airtime.plans import runs as PH
from airtime.session import fresh_dir
from airtime.sinks.tables import read_back, upsert, write_table
from airtime.sinks.topics import as_records, publish_range, segment_bounds, write_topic
from airtime.sources.tables import SCHEMAS, read_table
from airtime.sources.topics import stream_topic
from airtime.streaming import delivery as SD
from airtime.streaming import keyed as SK
from airtime.streaming import messages as SM
from airtime.streaming import viewlog as SV

# Arrivals per replayed stream: a table is published to its topic in this many
# contiguous ranges, and the stream consumes each as one micro-batch.
STREAM_SEGMENTS = 4


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_log")


def _buckets(spark: SparkSession, tables_dir: str, name: str = "view_log", col: str = "seq") -> O.Buckets:
    """Buckets of an order column, planned from a plain scan of that one column."""
    return O.buckets_for(read_table(spark, tables_dir, name).select(col), col)


def _counted(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted events with running channel and total viewers, from zero."""
    return R.running_counts(_log(spark, tables_dir), buckets=_buckets(spark, tables_dir), keep=keep)


def _rated(spark: SparkSession, tables_dir: str, counters: DataFrame | None = None) -> DataFrame:
    """Per-event ratings, from zero or from stored counters."""
    return R.event_ratings(_log(spark, tables_dir), counters, _buckets(spark, tables_dir))


# --- viewing-log validation -------------------------------------------------


def filter_well_formed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines with exactly eight fields."""
    return VL.filter_well_formed(_log(spark, tables_dir))


def parse_view_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed log lines as eight named text columns."""
    return VL.parse_view_log(_log(spark, tables_dir))


def filter_live_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events of live type with the rated action."""
    return VL.filter_live_actions(VL.parse_view_log(_log(spark, tables_dir)))


def play_state_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events with their viewer change."""
    return VL.play_state_delta(_log(spark, tables_dir))


def project_rating_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programme, channel and time key of each accepted event."""
    return VL.project_rating_keys(_log(spark, tables_dir))


def view_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected log line with the first rule it fails; returns the table."""
    out = fresh_dir(spark, "view_log_quarantine")
    write_table(VL.quarantine(_log(spark, tables_dir)), out)
    return read_back(spark, out)


def view_log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per outcome."""
    return VL.quality_report(_log(spark, tables_dir))


def format_view_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events written back as pipe-separated lines."""
    return VL.format_view_log(VL.parse_view_log(_log(spark, tables_dir)))


def invalid_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events whose time key is not a valid time."""
    return VL.invalid_time_keys(_log(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events received more than a minute after their client time."""
    return VL.late_events(_log(spark, tables_dir))


# --- counters -----------------------------------------------------------------


def viewers_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts minus stops over all channels."""
    return C.viewers_total(VL.accepted_events(_log(spark, tables_dir)))


def viewers_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts minus stops per exact channel name."""
    return C.viewers_by_channel(VL.accepted_events(_log(spark, tables_dir)))


def attach_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored channel count and stored total attached to each accepted event."""
    events = VL.accepted_events(_log(spark, tables_dir)).select("seq", "channel")
    return C.attach_counters(events, read_table(spark, tables_dir, "counter_state"))


# --- running counts and ratings -----------------------------------------------


def running_total_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total viewers just after each accepted event."""
    return _counted(spark, tables_dir).select("seq", "delta", "total_viewers")


def running_channel_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers of the event's channel just after each accepted event."""
    return _counted(spark, tables_dir).select("seq", "channel", "delta", "channel_viewers")


def audience_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel share of all viewers just after each accepted event."""
    counted = R.with_rating(_counted(spark, tables_dir))
    return counted.select("seq", "channel_viewers", "total_viewers", "share")


def round_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each share rounded to two decimals on its exact binary value."""
    counted = R.with_rating(_counted(spark, tables_dir))
    return counted.select("seq", "share", "rating")


def event_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating of every accepted event, counters from zero."""
    return _rated(spark, tables_dir)


def resumed_event_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating of every accepted event, counters opening at the stored counters."""
    return _rated(spark, tables_dir, read_table(spark, tables_dir, "counter_state"))


def latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-NULL rating per (time key, channel), with its seq."""
    return R.latest_ratings(_rated(spark, tables_dir))


def flagship_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's latest audience share at each reported time."""
    return latest_ratings(spark, tables_dir).select("user_ts", "channel", "album_id", "rating")


def rating_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored JSON object of each rated event."""
    return R.rating_records(_rated(spark, tables_dir))


def rating_store_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rating JSON read back into typed columns."""
    return R.read_rating_store(read_table(spark, tables_dir, "rating_store"))


def rating_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored ratings with the latest ones upserted; returns the table."""
    store = read_table(spark, tables_dir, "rating_store")
    out = fresh_dir(spark, "rating_store_merge")
    write_table(R.merge_into_store(store, _rated(spark, tables_dir)), out)
    return read_back(spark, out)


def rating_time_series_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per time key, a map from channel to its stored rating JSON."""
    latest = R.with_payload(R.latest_ratings(_rated(spark, tables_dir)))
    return R.rating_time_series(latest)


def channel_peak_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's highest running viewer count and when it was first reached."""
    return R.channel_peaks(_counted(spark, tables_dir, ("user_ts",)))


def channel_hourly_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and receive hour, the viewers after the hour's last event."""
    log = _log(spark, tables_dir)
    counted = R.running_counts(log, buckets=_buckets(spark, tables_dir), keep=(), log_columns=("published",))
    return R.hourly_audience(counted)


def top_channels_per_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-rated channels at each reported time."""
    return R.top_channels(R.latest_ratings(_rated(spark, tables_dir)), 3)


def channel_share_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's share at every time key, carried forward where it had no event."""
    shared = R.with_rating(_counted(spark, tables_dir, keep=("user_ts",)))
    path = fresh_dir(spark, "latest_shares")
    write_table(R.latest_shares(shared), path)
    return R.share_timeline(read_back(spark, path))


def replay_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far lines delivered more than once have shifted each viewer counter."""
    return C.replay_drift(_log(spark, tables_dir))


# --- device sessions -------------------------------------------------------------


def viewing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's viewing sessions, from the starts and stops it reported."""
    return SE.viewing_sessions(read_table(spark, tables_dir, "device_log"), _buckets(spark, tables_dir, "device_log"))


def quarter_hour_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing time, average audience, reach and share per quarter hour and channel."""
    latest = read_table(spark, tables_dir, "device_log").agg(F.max("published")).scalar()
    return SE.slot_audience(viewing_sessions(spark, tables_dir), latest)


def programme_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broadcast's viewing time, average audience, reach and share of all viewing."""
    log = read_table(spark, tables_dir, "device_log")
    latest, times = log.agg(F.max("published")).scalar(), O.buckets_for(PG.report_times(log), "_at")
    shows = PG.broadcasts(log, latest, times)
    return PG.programme_ratings(shows, viewing_sessions(spark, tables_dir), latest, times)


def audience_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many viewers left each broadcast for which other one, or for none."""
    log, numbers = read_table(spark, tables_dir, "device_log"), _buckets(spark, tables_dir, "device_log")
    shows = PG.broadcasts(log, log.agg(F.max("published")).scalar())
    return PG.audience_flow(shows, SE.viewing_sessions(log, numbers), numbers)


# --- time columns ----------------------------------------------------------------


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time keys of accepted events read as UTC timestamps."""
    return TM.parse_timestamps(_log(spark, tables_dir))


def shift_epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receive times as epoch milliseconds, and one second later."""
    return TM.shift_epoch_millis(_log(spark, tables_dir))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar fields and display text of each receive time, in UTC."""
    return TM.calendar_parts(_log(spark, tables_dir))


def format_report_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receive times written as 14-digit time keys."""
    return TM.format_report_time(_log(spark, tables_dir))


# --- message topics --------------------------------------------------------------


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "relay_topic")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic payloads decoded as UTF-8."""
    return M.decode_messages(_topic(spark, tables_dir))


def decorate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages wrapped in the relay prefix and suffix."""
    return M.decorate_messages(M.decode_messages(_topic(spark, tables_dir)))


def number_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages numbered 1, 2, 3, ... in topic order."""
    buckets = _buckets(spark, tables_dir, "relay_topic", "offset")
    return M.number_messages(M.decode_messages(_topic(spark, tables_dir)), buckets)


# --- key-value tables ------------------------------------------------------------


def _kv(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "kv_store"), read_table(spark, tables_dir, "kv_ops")


def kv_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after its set commands."""
    return K.kv_upsert(*_kv(spark, tables_dir))


def kv_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store without the keys of its delete commands."""
    return K.kv_delete(*_kv(spark, tables_dir))


def kv_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every get command answered from the store as it was before the log."""
    return K.kv_lookup(*_kv(spark, tables_dir))


def kv_point_in_time_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every get command answered with the value at that point of the log."""
    return K.kv_point_in_time_lookup(*_kv(spark, tables_dir), _buckets(spark, tables_dir, "kv_ops"))



# --- sources and sinks -----------------------------------------------------------


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the relay topic from the earliest offset, then save the offsets reached;
    returns the records taken in."""
    topic = f"{tables_dir.rstrip('/')}/relay_topic.parquet"
    return read_back(spark, PM.consume_topic(spark, topic, fresh_dir(spark, "topic_source")))


def topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the relayed texts as UTF-8 records without key; returns the records."""
    out = fresh_dir(spark, "topic_sink")
    records = as_records(M.relay_records(_topic(spark, tables_dir)))
    write_topic(records.sortWithinPartitions("partition", "offset"), out, mode="errorifexists")
    return read_back(spark, out, PM.RELAYED_SCHEMA).select("value")


def counter_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the counters of the log (from zero) as absolute values by key."""
    out = fresh_dir(spark, "counter_sink")
    upsert(C.counter_table(VL.accepted_events(_log(spark, tables_dir))), out, ("scope", "name"), F.col("scope"))
    return read_back(spark, out, PR.COUNTER_SCHEMA).select("scope", "name", "viewers")


def rating_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest rating JSON per (time key, channel)."""
    out = fresh_dir(spark, "rating_sink")
    latest = R.with_payload(R.latest_ratings(_rated(spark, tables_dir)))
    rows = latest.select("user_ts", "channel", "album_id", "rating", "payload")
    upsert(rows, out, ("user_ts", "channel"), PR.store_partition(F.col("user_ts")))
    return read_back(spark, out).select(*rows.columns)


def archive_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each numbered message under its number as a text key."""
    out = fresh_dir(spark, "archive_sink")
    PM.store_entries(number_messages(spark, tables_dir), out)
    return read_back(spark, out, "key STRING, value STRING").select("key", "value")


# --- whole jobs ------------------------------------------------------------------


def audience_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole rating job; returns the merged rating store it wrote."""
    out = fresh_dir(spark, "audience_rating_job")
    written = PR.audience_rating_job(
        _log(spark, tables_dir),
        read_table(spark, tables_dir, "counter_state"),
        read_table(spark, tables_dir, "rating_store"),
        out,
    )
    return read_back(spark, written.rating_store)


def viewer_counter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters continued from the stored counters; returns the written table."""
    out = fresh_dir(spark, "viewer_counter_job")
    PR.viewer_counter_job(_log(spark, tables_dir), read_table(spark, tables_dir, "counter_state"), out)
    return read_back(spark, out, PR.COUNTER_SCHEMA)


def view_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the log; returns the accepted events it wrote."""
    written = PR.view_log_ingest(_log(spark, tables_dir), fresh_dir(spark, "view_log_ingest"))
    return written.accepted(spark)


def relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the topic; returns the published records with decoded text."""
    out = fresh_dir(spark, "relay_job")
    PM.relay_job(_topic(spark, tables_dir), out)
    return PM.read_relayed(spark, out)


def archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic after the stored archive; returns the archive."""
    out = fresh_dir(spark, "archive_job")
    PM.archive_job(read_table(spark, tables_dir, "archive_store"), _topic(spark, tables_dir), out)
    return PM.read_archive(spark, out)


def relay_archive_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay, then archive the relayed texts; returns the archive."""
    out = PM.relay_archive_chain(
        spark, _topic(spark, tables_dir), read_table(spark, tables_dir, "archive_store"),
        fresh_dir(spark, "relay_archive_chain"),
    )
    return PM.read_archive(spark, out)


def kv_apply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the command log to the store; returns the written store."""
    out = PK.kv_apply_job(*_kv(spark, tables_dir), fresh_dir(spark, "kv_apply_job"))
    return read_back(spark, out, "key STRING, value STRING")


def bulk_publish_view_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the log to a gzip-compressed single-partition topic; returns it."""
    out = PM.bulk_publish(_log(spark, tables_dir), fresh_dir(spark, "bulk_publish_view_log"))
    return read_back(spark, out, "offset BIGINT, value BINARY")



def rating_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings corrected for late and repeated lines, written over those of the rating job; returns
    them beside the old ones."""
    out = fresh_dir(spark, "rating_restatement")
    counters = read_table(spark, tables_dir, "counter_state")
    old = audience_rating_job(spark, tables_dir)
    write_table(R.timed_changes(_log(spark, tables_dir)), f"{out}/changes")
    write_table(R.restated_ratings(read_back(spark, f"{out}/changes"), counters), f"{out}/restated")
    restated = read_back(spark, f"{out}/restated")
    part, keys = PR.store_partition(F.col("user_ts")), ("user_ts", "channel")
    upsert(old, f"{out}/store", keys, part)
    upsert(R.with_payload(restated).select(*old.columns), f"{out}/store", keys, part)
    before = old.select(*keys, F.col("rating").alias("old_rating"))
    return restated.join(before, list(keys), "left").select(*restated.columns, "old_rating")


# --- streams ---------------------------------------------------------------------


def _replay(spark: SparkSession, tables_dir: str, name: str, order: str, root: str, run):
    """Replay a table as arrivals on a file topic under ``root``: the table is cut
    into ``STREAM_SEGMENTS`` contiguous ranges of ``order``; each range is appended
    (in parallel) and ``run(stream)`` then consumes it as one micro-batch,
    resuming from the job's checkpoint. Returns the last result of ``run``."""
    table = read_table(spark, tables_dir, name)
    topic = f"{root}/topic"
    ranges = segment_bounds(table, order, STREAM_SEGMENTS) or [(None, None)]
    result = None
    for lo, hi in ranges:
        publish_range(table, topic, order, lo, hi)
        result = run(stream_topic(spark, topic, schema=SCHEMAS[name]))
    return result


def stream_view_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of the log; returns the accepted events it wrote."""
    root = fresh_dir(spark, "stream_view_log_ingest")
    job = _replay(spark, tables_dir, "view_log", "seq", root, lambda s: SV.stream_ingest(s, f"{root}/job"))
    return job.accepted(spark)


def stream_viewer_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming counters over the log; returns the counters after the last batch."""
    root = fresh_dir(spark, "stream_viewer_counters")
    opening = read_table(spark, tables_dir, "counter_state")
    out = _replay(
        spark, tables_dir, "view_log", "seq", root, lambda s: SV.stream_counters(s, opening, f"{root}/job")
    )
    return SV.latest_counters(spark, out)


def stream_audience_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming rating job; returns the rating store once the log is drained."""
    root = fresh_dir(spark, "stream_audience_rating")
    opening = read_table(spark, tables_dir, "counter_state")
    job = _replay(
        spark, tables_dir, "view_log", "seq", root, lambda s: SV.stream_ratings(s, opening, f"{root}/job")
    )
    return job.store(spark, read_table(spark, tables_dir, "rating_store"))


def stream_kv_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming key-value maintenance; returns the table once drained."""
    root = fresh_dir(spark, "stream_kv_apply")
    job = _replay(spark, tables_dir, "kv_ops", "seq", root, lambda s: SK.stream_kv_apply(s, f"{root}/job"))
    return job.table(spark, read_table(spark, tables_dir, "kv_store"))


def stream_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming relay; returns the distinct published records, text decoded."""
    root = fresh_dir(spark, "stream_relay")
    _replay(
        spark, tables_dir, "relay_topic", "offset", root,
        lambda s: SM.stream_relay(s, f"{root}/relayed", f"{root}/checkpoint"),
    )
    return PM.read_relayed(spark, f"{root}/relayed").dropDuplicates(["partition", "offset"])


def stream_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming archive; returns the whole archive once drained."""
    root = fresh_dir(spark, "stream_archive")
    base = read_table(spark, tables_dir, "archive_store")
    job = _replay(
        spark, tables_dir, "relay_topic", "offset", root, lambda s: SM.stream_archive(s, base, f"{root}/job")
    )
    return job.archive(spark, base)


def stream_relay_archive_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay and archive streams chained through the relayed topic; after each
    arrival the relay publishes and the archive consumes what it published.
    Returns the archive once both are drained."""
    root = fresh_dir(spark, "stream_relay_archive_chain")
    relayed = f"{root}/relayed"
    base = read_table(spark, tables_dir, "archive_store")

    def run(stream):
        SM.stream_relay(stream, relayed, f"{root}/relay-checkpoint")
        relayed_stream = stream_topic(spark, relayed, schema=PM.RELAYED_SCHEMA)
        return SM.stream_archive(relayed_stream, base, f"{root}/archive-job", once_per_record=True)

    return _replay(spark, tables_dir, "relay_topic", "offset", root, run).archive(spark, base)



def rating_store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming rating job that folds its batches into a new base store as it goes; returns the
    base alone, after the last batch is folded and all folded batches are dropped."""
    root = fresh_dir(spark, "rating_store_compaction")
    counters, store = read_table(spark, tables_dir, "counter_state"), read_table(spark, tables_dir, "rating_store")
    jobs = []

    def run(stream):
        jobs.append(SV.stream_ratings(stream, counters, f"{root}/job", SV.fold_every(2, store)))

    _replay(spark, tables_dir, "view_log", "seq", root, run)
    ratings = jobs[-1].ratings
    ratings.fold(spark, store)
    for job in jobs:
        job.ratings.drop_folded(spark)
    return ratings.base(spark, store).select("user_ts", "channel", "album_id", "rating")


def counter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming counters that keep every counter's value after each million numbers of the log."""
    root = fresh_dir(spark, "counter_history")
    opening = read_table(spark, tables_dir, "counter_state")
    job = _replay(
        spark, tables_dir, "view_log", "seq", root, lambda s: SV.stream_counter_history(s, opening, f"{root}/job")
    )
    return job.read(spark)


def hourly_rating_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating job run once for each hour of the log; returns what each run read and changed."""
    runs = PH.RatingRuns(fresh_dir(spark, "hourly_rating_runs"))
    counters, store = read_table(spark, tables_dir, "counter_state"), read_table(spark, tables_dir, "rating_store")
    for _ in runs.run_new_hours(_log(spark, tables_dir), counters, store, open_hour=True):
        pass
    return runs.finished(spark)


def stream_store_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming rating job that sends each batch's changed counters and ratings to a key-value
    store; returns the store's entries once the log is drained."""
    root = fresh_dir(spark, "stream_store_delivery")
    counters, ratings = read_table(spark, tables_dir, "counter_state"), read_table(spark, tables_dir, "rating_store")
    store = SD.FolderStore(f"{root}/entries")
    SD.send_opening(store, spark, counters, ratings)
    send = SD.ratings_to(spark, store, counters)
    _replay(
        spark, tables_dir, "view_log", "seq", root, lambda s: SV.stream_ratings(s, counters, f"{root}/job", send)
    )
    return SD.read_entries(store.entries(spark))


# --- reference SQL -------------------------------------------------------------
#
# DuckDB SQL that states what some of the queries above return, over views named
# like the tables. It is written the plain way (global ordered windows, a join to
# the stored counters) so that it shares nothing with the two-level Spark plans;
# the tests compare both. Payload JSON text is not compared byte for byte, so
# queries returning it have no SQL here.

_PARSED_SQL = """
parsed AS (
    SELECT seq, msg, published, string_split(rtrim(msg, '|'), '|') AS f
    FROM view_log WHERE msg IS NOT NULL
),
well_formed AS (
    SELECT seq, msg, published,
           f[1] AS vod_type, f[2] AS action, f[3] AS mac, f[4] AS pl,
           f[5] AS pt, f[6] AS channel, f[7] AS user_ts, f[8] AS album_id
    FROM parsed WHERE len(f) = 8
),
accepted AS (
    SELECT *, CASE WHEN pt = '0' THEN 1 ELSE -1 END AS delta
    FROM well_formed
    WHERE upper(vod_type) = 'LIVOD' AND action = '5' AND pt IN ('0', '1', '2')
)"""

_ROUND_SQL = """
    CASE WHEN share IS NULL THEN NULL ELSE
        sign(share)::DOUBLE * (floor(abs(share) * 100.0)
            + CASE WHEN ((abs(share) * 128.0 - (2.0 * floor(abs(share) * 100.0) + 1.0))
                         + abs(share) * 64.0) + abs(share) * 8.0 >= 0.0 THEN 1.0 ELSE 0.0 END)
        / 100.0 + 0.0
    END"""

_RATED_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
counted AS (
    SELECT seq, user_ts, channel, album_id, delta,
           SUM(delta) OVER (PARTITION BY channel ORDER BY seq)::BIGINT AS channel_viewers,
           SUM(delta) OVER (ORDER BY seq)::BIGINT AS total_viewers
    FROM accepted
),
shared AS (
    SELECT *, CASE WHEN total_viewers = 0 THEN NULL
                   ELSE channel_viewers::DOUBLE / total_viewers::DOUBLE END AS share
    FROM counted
),
rated AS (SELECT *, """
    + _ROUND_SQL
    + """ AS rating FROM shared)
"""
)

_RESUMED_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
open_channel AS (
    SELECT name AS channel, max(viewers) AS viewers FROM counter_state
    WHERE scope = 'channel' GROUP BY name
),
open_total AS (
    SELECT coalesce(sum(viewers), 0) AS viewers
    FROM (SELECT DISTINCT name, viewers FROM counter_state WHERE scope = 'total')
),
counted AS (
    SELECT a.seq, a.user_ts, a.channel, a.album_id,
           (coalesce(o.viewers, 0)
            + SUM(a.delta) OVER (PARTITION BY a.channel ORDER BY a.seq))::BIGINT AS channel_viewers,
           ((SELECT viewers FROM open_total)
            + SUM(a.delta) OVER (ORDER BY a.seq))::BIGINT AS total_viewers
    FROM accepted a LEFT JOIN open_channel o ON a.channel = o.channel
),
shared AS (
    SELECT *, CASE WHEN total_viewers = 0 THEN NULL
                   ELSE channel_viewers::DOUBLE / total_viewers::DOUBLE END AS share
    FROM counted
),
rated AS (SELECT *, """
    + _ROUND_SQL
    + """ AS rating FROM shared)
"""
)

_LATEST_SQL = """
latest AS (
    SELECT user_ts, channel, seq, album_id, rating FROM (
        SELECT *, row_number() OVER (PARTITION BY user_ts, channel ORDER BY seq DESC) AS rn
        FROM rated WHERE rating IS NOT NULL
    ) WHERE rn = 1
)"""

FILTER_WELL_FORMED_SQL = "WITH" + _PARSED_SQL + " SELECT seq, msg FROM well_formed"

PARSE_VIEW_LOG_SQL = (
    "WITH" + _PARSED_SQL + " SELECT seq, vod_type, action, mac, pl, pt, channel, user_ts, album_id"
    " FROM well_formed"
)

FILTER_LIVE_ACTIONS_SQL = (
    "WITH" + _PARSED_SQL + " SELECT seq, vod_type, action, mac, pl, pt, channel, user_ts, album_id"
    " FROM well_formed WHERE upper(vod_type) = 'LIVOD' AND action = '5'"
)

PLAY_STATE_DELTA_SQL = (
    "WITH" + _PARSED_SQL + " SELECT seq, channel, user_ts, album_id, pt, delta FROM accepted"
)

PROJECT_RATING_KEYS_SQL = "WITH" + _PARSED_SQL + " SELECT seq, user_ts, channel, album_id FROM accepted"

VIEW_LOG_QUARANTINE_SQL = """
WITH split AS (
    SELECT seq, msg, string_split(rtrim(msg, '|'), '|') AS f FROM view_log
)
SELECT seq, msg,
       CASE WHEN msg IS NULL THEN 'null'
            WHEN len(f) <> 8 THEN 'field_count'
            WHEN NOT (upper(f[1]) = 'LIVOD' AND f[2] = '5') THEN 'not_live'
            WHEN f[5] NOT IN ('0', '1', '2') THEN 'play_state'
       END AS reason
FROM split
WHERE msg IS NULL OR len(f) <> 8 OR NOT (upper(f[1]) = 'LIVOD' AND f[2] = '5')
   OR f[5] NOT IN ('0', '1', '2')
"""

VIEW_LOG_QUALITY_REPORT_SQL = (
    """
WITH outcomes AS (SELECT * FROM (VALUES ('accepted'), ('null'), ('field_count'), ('not_live'),
                                       ('play_state')) AS t(outcome)),
quarantined AS ("""
    + VIEW_LOG_QUARANTINE_SQL
    + """),
labelled AS (
    SELECT coalesce(q.reason, 'accepted') AS outcome
    FROM view_log v LEFT JOIN quarantined q ON v.seq = q.seq
)
SELECT o.outcome, count(l.outcome)::BIGINT AS lines
FROM outcomes o LEFT JOIN labelled l ON o.outcome = l.outcome
GROUP BY o.outcome
"""
)

FORMAT_VIEW_LOG_SQL = (
    "WITH" + _PARSED_SQL + " SELECT seq, concat_ws('|', vod_type, action, mac, pl, pt, channel,"
    " user_ts, album_id) AS msg FROM well_formed"
)

INVALID_TIME_KEYS_SQL = (
    "WITH"
    + _PARSED_SQL
    + """ SELECT seq, channel, user_ts FROM accepted
WHERE NOT regexp_full_match(user_ts, '[0-9]{14}')
   OR try_strptime(user_ts, '%Y%m%d%H%M%S') IS NULL"""
)

LATE_EVENTS_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
timed AS (
    SELECT *, CASE WHEN regexp_full_match(user_ts, '[0-9]{14}')
                   THEN try_strptime(user_ts, '%Y%m%d%H%M%S') END AS ts
    FROM accepted
)
SELECT seq, channel, user_ts, published,
       floor((epoch_us(published) - epoch_us(ts)) / 1000000.0)::BIGINT AS lag_seconds
FROM timed
WHERE ts IS NOT NULL AND floor((epoch_us(published) - epoch_us(ts)) / 1000000.0) > 60"""
)

VIEWERS_TOTAL_SQL = (
    "WITH" + _PARSED_SQL + " SELECT coalesce(sum(delta), 0)::BIGINT AS total_viewers FROM accepted"
)

VIEWERS_BY_CHANNEL_SQL = (
    "WITH" + _PARSED_SQL + " SELECT channel, sum(delta)::BIGINT AS viewers FROM accepted GROUP BY channel"
)

ATTACH_COUNTERS_SQL = (
    "WITH"
    + _PARSED_SQL
    + """
SELECT a.seq, a.channel,
       coalesce((SELECT max(c.viewers) FROM counter_state c
                 WHERE c.scope = 'channel' AND c.name = a.channel), 0)::BIGINT AS channel_viewers,
       coalesce((SELECT sum(viewers) FROM (SELECT DISTINCT name, viewers FROM counter_state
                                           WHERE scope = 'total')), 0)::BIGINT AS total_viewers
FROM accepted a"""
)

RUNNING_TOTAL_VIEWERS_SQL = _RATED_SQL + " SELECT seq, delta, total_viewers FROM rated"

RUNNING_CHANNEL_VIEWERS_SQL = _RATED_SQL + " SELECT seq, channel, delta, channel_viewers FROM rated"

AUDIENCE_SHARE_SQL = _RATED_SQL + " SELECT seq, channel_viewers, total_viewers, share FROM rated"

ROUND_SHARE_SQL = _RATED_SQL + " SELECT seq, share, rating FROM rated"

EVENT_RATINGS_SQL = (
    _RATED_SQL
    + " SELECT seq, user_ts, channel, album_id, channel_viewers, total_viewers, rating FROM rated"
)

RESUMED_EVENT_RATINGS_SQL = (
    _RESUMED_SQL
    + " SELECT seq, user_ts, channel, album_id, channel_viewers, total_viewers, rating FROM rated"
)

LATEST_RATINGS_SQL = (
    _RATED_SQL + "," + _LATEST_SQL + " SELECT user_ts, channel, seq, album_id, rating FROM latest"
)

FLAGSHIP_LATEST_RATINGS_SQL = (
    _RATED_SQL + "," + _LATEST_SQL + " SELECT user_ts, channel, album_id, rating FROM latest"
)

RATING_STORE_READ_SQL = """
SELECT user_ts, channel,
       CASE WHEN json_type(try_cast(payload AS JSON), '$.albumId') = 'VARCHAR'
            THEN json_extract_string(try_cast(payload AS JSON), '$.albumId') END AS album_id,
       CASE WHEN json_type(try_cast(payload AS JSON), '$.audienceRatingPercent')
                 IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
            THEN CAST(json_extract(try_cast(payload AS JSON), '$.audienceRatingPercent') AS DOUBLE)
       END AS rating,
       CASE WHEN json_type(try_cast(payload AS JSON), '$.userTs') = 'VARCHAR'
            THEN json_extract_string(try_cast(payload AS JSON), '$.userTs') END AS payload_ts,
       CASE WHEN json_type(try_cast(payload AS JSON), '$.chnName') = 'VARCHAR'
            THEN json_extract_string(try_cast(payload AS JSON), '$.chnName') END AS payload_channel
FROM rating_store
"""


PARSE_TIMESTAMPS_SQL = (
    "WITH"
    + _PARSED_SQL
    + """ SELECT seq, user_ts,
       CASE WHEN regexp_full_match(user_ts, '[0-9]{14}')
            THEN try_strptime(user_ts, '%Y%m%d%H%M%S') END AS ts
FROM accepted"""
)

SHIFT_EPOCH_MILLIS_SQL = """
SELECT seq, floor(epoch_us(published) / 1000)::BIGINT AS epoch_ms,
       make_timestamp((floor(epoch_us(published) / 1000)::BIGINT + 1000) * 1000) AS shifted
FROM view_log
"""

CALENDAR_PARTS_SQL = """
SELECT seq, year(published)::INTEGER AS year, month(published)::INTEGER AS month,
       (dayofweek(published) + 1)::INTEGER AS dayofweek, hour(published)::INTEGER AS hour,
       minute(published)::INTEGER AS minute, second(published)::INTEGER AS second,
       strftime(published, '%Y-%m-%d %H:%M:%S') AS display
FROM view_log
"""

FORMAT_REPORT_TIME_SQL = "SELECT seq, strftime(published, '%Y%m%d%H%M%S') AS user_ts FROM view_log"

KV_UPSERT_SQL = """
WITH last_set AS (
    SELECT key, value FROM (
        SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
        FROM kv_ops WHERE op = 'set' AND value IS NOT NULL
    ) WHERE rn = 1
)
SELECT key, value FROM last_set
UNION ALL
SELECT key, value FROM kv_store WHERE key NOT IN (SELECT key FROM last_set)
"""

KV_DELETE_SQL = """
SELECT key, value FROM kv_store
WHERE key NOT IN (SELECT key FROM kv_ops WHERE op = 'del')
"""

KV_LOOKUP_SQL = """
SELECT o.seq, o.key, s.value
FROM kv_ops o LEFT JOIN kv_store s ON o.key = s.key
WHERE o.op = 'get'
"""

_KV_WRITES_SQL = """
writes AS (
    SELECT seq, key, op = 'set' AS present, CASE WHEN op = 'set' THEN value END AS value
    FROM kv_ops WHERE (op = 'set' AND value IS NOT NULL) OR op = 'del'
)"""

KV_APPLY_JOB_SQL = (
    "WITH"
    + _KV_WRITES_SQL
    + """,
last_write AS (
    SELECT key, present, value FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM writes
    ) WHERE rn = 1
)
SELECT key, value FROM last_write WHERE present
UNION ALL
SELECT key, value FROM kv_store WHERE key NOT IN (SELECT key FROM last_write)
"""
)

KV_POINT_IN_TIME_LOOKUP_SQL = (
    "WITH"
    + _KV_WRITES_SQL
    + """,
gets AS (SELECT seq, key FROM kv_ops WHERE op = 'get'),
prior AS (
    SELECT g.seq, g.key, w.seq AS wseq, w.present, w.value
    FROM gets g ASOF LEFT JOIN writes w ON g.key = w.key AND g.seq > w.seq
)
SELECT p.seq, p.key,
       CASE WHEN p.wseq IS NOT NULL THEN CASE WHEN p.present THEN p.value END
            ELSE s.value END AS value
FROM prior p LEFT JOIN kv_store s ON p.key = s.key
"""
)

TOPIC_SOURCE_SQL = 'SELECT "partition", "offset", value, published FROM relay_topic'

COUNTER_SINK_SQL = (
    "WITH"
    + _PARSED_SQL
    + """
SELECT 'channel' AS scope, channel AS name, sum(delta)::BIGINT AS viewers FROM accepted GROUP BY channel
UNION ALL
SELECT 'total', 'total', coalesce(sum(delta), 0)::BIGINT FROM accepted"""
)

VIEWER_COUNTER_JOB_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
stored AS (SELECT scope, name, max(viewers) AS viewers FROM counter_state GROUP BY scope, name),
sums AS (SELECT channel, sum(delta) AS d FROM accepted GROUP BY channel),
channels AS (
    SELECT 'channel' AS scope, coalesce(s.name, m.channel) AS name,
           (coalesce(s.viewers, 0) + coalesce(m.d, 0))::BIGINT AS viewers
    FROM (SELECT * FROM stored WHERE scope = 'channel') s
    FULL OUTER JOIN sums m ON s.name = m.channel
),
totals AS (
    SELECT scope, name, viewers FROM stored WHERE scope = 'total'
    UNION ALL
    SELECT 'total', 'total', 0 WHERE NOT EXISTS (SELECT 1 FROM stored WHERE scope = 'total')
)
SELECT * FROM channels
UNION ALL
SELECT scope, name, (viewers + (SELECT coalesce(sum(delta), 0) FROM accepted))::BIGINT FROM totals"""
)

VIEW_LOG_INGEST_SQL = (
    "WITH"
    + _PARSED_SQL
    + """ SELECT seq, published, vod_type, action, mac, pl, pt, channel, user_ts, album_id, delta
FROM accepted"""
)



BULK_PUBLISH_VIEW_LOG_SQL = """
SELECT (row_number() OVER (ORDER BY seq) - 1)::BIGINT AS "offset", encode(msg) AS value
FROM view_log WHERE msg IS NOT NULL
"""

CHANNEL_PEAK_VIEWERS_SQL = (
    _RATED_SQL
    + """
SELECT channel, channel_viewers AS peak_viewers, seq AS peak_seq, user_ts AS peak_user_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY channel_viewers DESC, seq) AS rn FROM rated
) WHERE rn = 1"""
)

TOP_CHANNELS_PER_TIME_SQL = (
    _RATED_SQL
    + ","
    + _LATEST_SQL
    + """
SELECT user_ts, rank, channel, rating FROM (
    SELECT user_ts, channel, rating,
           row_number() OVER (PARTITION BY user_ts ORDER BY rating DESC, channel) AS rank
    FROM latest
) WHERE rank <= 3"""
)

CHANNEL_HOURLY_AUDIENCE_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
counted AS (
    SELECT seq, channel, published,
           SUM(delta) OVER (PARTITION BY channel ORDER BY seq)::BIGINT AS channel_viewers,
           SUM(delta) OVER (ORDER BY seq)::BIGINT AS total_viewers
    FROM accepted
),
hourly AS (
    SELECT *, make_timestamp((epoch_us(published) // 3600000000) * 3600000000) AS hour,
           row_number() OVER (PARTITION BY channel, epoch_us(published) // 3600000000 ORDER BY seq DESC) AS rn
    FROM counted
)
SELECT channel, hour, channel_viewers, total_viewers, seq AS last_seq FROM hourly WHERE rn = 1"""
)

CHANNEL_SHARE_TIMELINE_SQL = (
    _RATED_SQL
    + """,
shares AS (
    SELECT channel, user_ts, arg_max(share, seq) AS share FROM rated
    WHERE share IS NOT NULL AND regexp_full_match(user_ts, '[0-9]{14}') GROUP BY ALL
),
points AS (
    SELECT * FROM (SELECT DISTINCT channel FROM shares) CROSS JOIN (SELECT DISTINCT user_ts FROM shares)
)
SELECT p.channel, p.user_ts, s.share, s.user_ts AS from_user_ts
FROM points p ASOF JOIN shares s ON p.channel = s.channel AND p.user_ts >= s.user_ts"""
)

REPLAY_DRIFT_REPORT_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
marked AS (SELECT *, row_number() OVER (PARTITION BY msg ORDER BY seq) > 1 AS replay FROM accepted),
counters AS (
    SELECT 'channel' AS scope, channel AS name, delta, replay FROM marked
    UNION ALL SELECT 'total', 'total', delta, replay FROM marked
    UNION ALL SELECT 'total', 'total', NULL, NULL
)
SELECT scope, name, count(delta) AS events, count(*) FILTER (replay) AS replays,
       coalesce(sum(delta), 0)::BIGINT AS viewers, coalesce(sum(delta) FILTER (NOT replay), 0)::BIGINT AS viewers_once
FROM counters GROUP BY scope, name"""
)

_SESSIONS_SQL = """
reports AS (
    SELECT *, CASE WHEN pt = '0' THEN channel END AS watched FROM device_log
    WHERE device_id IS NOT NULL AND pt IN ('0', '1', '2')
),
changes AS (
    SELECT * FROM reports
    QUALIFY watched IS DISTINCT FROM lag(watched) OVER (PARTITION BY device_id ORDER BY seq)
),
sessions AS (
    SELECT seq AS start_seq, device_id, channel, album_id, published AS started,
           lead(published) OVER later AS ended,
           CASE lead(pt) OVER later WHEN '0' THEN 'switch' WHEN '1' THEN 'stop' WHEN '2' THEN 'stop' END AS ended_by
    FROM changes WINDOW later AS (PARTITION BY device_id ORDER BY seq)
    QUALIFY pt = '0'
)"""

VIEWING_SESSIONS_SQL = "WITH" + _SESSIONS_SQL + " SELECT * FROM sessions"

QUARTER_HOUR_AUDIENCE_SQL = (
    "WITH"
    + _SESSIONS_SQL
    + """,
spans AS (
    SELECT channel, device_id, epoch_us(started) AS a,
           epoch_us(coalesce(ended, (SELECT max(published) FROM device_log))) AS b
    FROM sessions
),
pieces AS (
    SELECT channel, device_id, slot, least(b, (slot + 1) * 900000000) - greatest(a, slot * 900000000) AS micros
    FROM (SELECT *, unnest(range(a // 900000000, (b - 1) // 900000000 + 1)) AS slot FROM spans WHERE a < b)
)
SELECT make_timestamp(slot * 900000000) AS slot_start, channel, sum(micros) / 1e6 AS viewing_seconds,
       sum(micros) / 1e6 / 900 AS average_audience, count(DISTINCT device_id) AS reach,
       sum(micros) / sum(sum(micros)) OVER (PARTITION BY slot) AS share
FROM pieces GROUP BY slot, channel"""
)

_BROADCASTS_SQL = (
    _SESSIONS_SQL
    + """,
runs AS (
    SELECT * FROM device_log WHERE album_id IS NOT NULL
    QUALIFY album_id IS DISTINCT FROM lag(album_id) OVER (PARTITION BY channel ORDER BY published, seq)
),
broadcasts AS (
    SELECT channel, album_id, published AS started,
           coalesce(lead(published) OVER (PARTITION BY channel ORDER BY published, seq),
                    (SELECT max(published) FROM device_log)) AS ended
    FROM runs QUALIFY started < ended
)"""
)

PROGRAMME_RATINGS_SQL = (
    "WITH"
    + _BROADCASTS_SQL
    + """,
spans AS (
    SELECT channel, device_id, started AS a, coalesce(ended, (SELECT max(published) FROM device_log)) AS b
    FROM sessions WHERE a < b
),
seen AS (
    SELECT p.channel, p.started, s.device_id, s.channel = p.channel AS own,
           epoch_us(least(b, ended)) - epoch_us(greatest(a, started)) AS micros
    FROM broadcasts p JOIN spans s ON a < ended AND b > started
),
viewed AS (
    SELECT channel, started, coalesce(sum(micros) FILTER (own), 0) AS micros,
           count(DISTINCT device_id) FILTER (own) AS reach, sum(micros) AS everyone
    FROM seen GROUP BY ALL
)
SELECT channel, started, ended, album_id, coalesce(micros, 0) / 1e6 AS viewing_seconds,
       coalesce(micros, 0) / (epoch_us(ended) - epoch_us(started)) AS average_audience,
       coalesce(reach, 0) AS reach, micros / everyone AS share
FROM broadcasts LEFT JOIN viewed USING (channel, started)"""
)

AUDIENCE_FLOW_SQL = (
    "WITH"
    + _BROADCASTS_SQL
    + """,
followed AS (
    SELECT *, lead(started) OVER later AS next_started, lead(channel) OVER later AS next_channel
    FROM sessions WINDOW later AS (PARTITION BY device_id ORDER BY start_seq)
),
moves AS (
    SELECT channel, ended, next_started,
           CASE WHEN next_started <= ended + INTERVAL 60 SECOND THEN next_channel END AS to_channel
    FROM followed WHERE ended IS NOT NULL
)
SELECT b.channel, b.started, b.album_id, m.to_channel, t.started AS to_started, t.album_id AS to_album_id,
       count(*) AS departures
FROM moves m
JOIN broadcasts b ON b.channel = m.channel AND b.started < m.ended AND m.ended <= b.ended
LEFT JOIN broadcasts t ON t.channel = m.to_channel AND t.started <= m.next_started AND m.next_started < t.ended
GROUP BY ALL"""
)

_PAIRS_SQL = (
    _RESUMED_SQL
    + """,
hours AS (
    SELECT seq, date_trunc('hour', max(published) OVER (ORDER BY seq)) AS run_hour FROM view_log
),
pairs AS (
    SELECT DISTINCT run_hour, user_ts, channel FROM rated JOIN hours USING (seq) WHERE rating IS NOT NULL
)"""
)

HOURLY_RATING_RUNS_SQL = (
    _PAIRS_SQL
    + """,
firsts AS (
    SELECT user_ts, channel, min(run_hour) AS first_hour FROM pairs GROUP BY ALL
),
changes AS (
    SELECT run_hour, count(*) FILTER (NOT known) AS added, count(*) FILTER (known) AS replaced
    FROM (
        SELECT run_hour,
               run_hour > first_hour OR (user_ts, channel) IN (SELECT (user_ts, channel) FROM rating_store) AS known
        FROM pairs JOIN firsts USING (user_ts, channel)
    ) GROUP BY run_hour
),
runs AS (
    SELECT run_hour, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS lines,
           count(a.delta) AS accepted, coalesce(sum(a.delta), 0) AS d
    FROM hours LEFT JOIN (SELECT seq, delta FROM accepted) a USING (seq) GROUP BY run_hour
)
SELECT run_hour, first_seq, last_seq, lines, accepted,
       coalesce(added, 0) AS added, coalesce(replaced, 0) AS replaced,
       ((SELECT viewers FROM open_total) + sum(d) OVER (ORDER BY run_hour))::BIGINT AS total_viewers
FROM runs LEFT JOIN changes USING (run_hour)"""
)

COUNTER_HISTORY_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
stored AS (SELECT scope, name, max(viewers) AS viewers FROM counter_state GROUP BY scope, name),
ends AS (
    SELECT batch_id, max(latest) OVER (ORDER BY batch_id) AS as_of
    FROM (SELECT seq // 1000000 AS batch_id, max(published) AS latest FROM view_log GROUP BY 1)
),
opened AS (
    SELECT -1 AS batch_id, scope, name, viewers FROM stored
    UNION ALL
    SELECT -1, 'total', 'total', 0 WHERE NOT EXISTS (SELECT 1 FROM stored WHERE scope = 'total')
),
steps AS (
    SELECT * FROM opened
    UNION ALL
    SELECT seq // 1000000, 'channel', channel, delta FROM accepted
    UNION ALL
    SELECT seq // 1000000, scope, name, delta FROM accepted, (SELECT scope, name FROM opened WHERE scope = 'total')
)
SELECT e.batch_id, e.as_of, scope, name, sum(viewers)::BIGINT AS viewers
FROM ends e JOIN steps s ON s.batch_id <= e.batch_id GROUP BY ALL"""
)

RATING_STORE_COMPACTION_SQL = (
    _RESUMED_SQL
    + ","
    + _LATEST_SQL
    + ", old AS ("
    + RATING_STORE_READ_SQL
    + """)
SELECT user_ts, channel, album_id, rating FROM latest
UNION ALL
SELECT user_ts, channel, any_value(album_id), any_value(rating) FROM old
WHERE (user_ts, channel) NOT IN (SELECT (user_ts, channel) FROM latest) GROUP BY ALL"""
)

STREAM_STORE_DELIVERY_SQL = f"""
SELECT 'counter' AS kind, scope AS key, name AS field, viewers, NULL AS album_id, NULL AS rating
FROM ({VIEWER_COUNTER_JOB_SQL})
UNION ALL
SELECT 'rating', user_ts, channel, NULL, album_id, rating FROM ({RATING_STORE_COMPACTION_SQL})"""


RATING_RESTATEMENT_SQL = (
    "WITH store AS ("
    + RATING_STORE_COMPACTION_SQL
    + "), "
    + _PARSED_SQL
    + """,
counted AS (
    SELECT * FROM accepted WHERE regexp_full_match(user_ts, '[0-9]{14}')
    QUALIFY row_number() OVER (PARTITION BY msg ORDER BY seq) = 1
),
opened AS (SELECT scope, name, max(viewers) AS viewers FROM counter_state GROUP BY ALL),
changes AS (
    SELECT user_ts, channel, sum(delta) AS delta, arg_max(album_id, seq) AS album_id FROM counted GROUP BY ALL
),
running AS (
    SELECT user_ts, channel, album_id,
           (coalesce((SELECT viewers FROM opened WHERE scope = 'channel' AND name = channel), 0)
            + sum(delta) OVER (PARTITION BY channel ORDER BY user_ts))::BIGINT AS channel_viewers,
           (coalesce((SELECT sum(viewers) FROM opened WHERE scope = 'total'), 0)
            + sum(delta) OVER (ORDER BY user_ts))::BIGINT AS total_viewers
    FROM changes
),
shared AS (SELECT *, channel_viewers::DOUBLE / total_viewers::DOUBLE AS share FROM running WHERE total_viewers <> 0),
restated AS (SELECT *, """
    + _ROUND_SQL
    + """ AS rating FROM shared)
SELECT r.user_ts, r.channel, r.album_id, channel_viewers, total_viewers, r.rating, s.rating AS old_rating
FROM restated r LEFT JOIN store s USING (user_ts, channel)"""
)
