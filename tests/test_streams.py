"""Streams, once drained, equal their batch jobs."""

from __future__ import annotations

import duckdb

from airtime import catalog
from tests.oracle import assert_same
from tests.payloads import parsed_rows


def test_stream_ingest_equals_batch(spark, sf001):
    assert_same(catalog.stream_view_log_ingest(spark, sf001), catalog.VIEW_LOG_INGEST_SQL, sf001)


def test_stream_counters_equal_batch(spark, sf001):
    assert_same(catalog.stream_viewer_counters(spark, sf001), catalog.VIEWER_COUNTER_JOB_SQL, sf001)


def test_stream_kv_apply_equals_batch(spark, sf001):
    assert_same(catalog.stream_kv_apply(spark, sf001), catalog.KV_APPLY_JOB_SQL, sf001)


def test_stream_rating_equals_batch(spark, sf001):
    streamed = parsed_rows(catalog.stream_audience_rating(spark, sf001))
    assert streamed
    assert streamed == parsed_rows(catalog.audience_rating_job(spark, sf001))


def test_stream_relay_equals_batch(spark, sf001):
    streamed = sorted(map(tuple, catalog.stream_relay(spark, sf001).collect()))
    assert streamed and streamed == sorted(map(tuple, catalog.relay_job(spark, sf001).collect()))


def _stored_ids(tables_dir):
    return dict(duckdb.connect().execute(
        f"SELECT archive_id, msg FROM read_parquet('{tables_dir}/archive_store.parquet')"
    ).fetchall())


def _check_archive(archive, stored, new_msgs):
    ids = [r["archive_id"] for r in archive]
    assert len(ids) == len(set(ids))
    got = {r["archive_id"]: r["msg"] for r in archive}
    for k, v in stored.items():
        assert got.pop(k) == v
    m = max(stored) if stored else 0
    assert sorted(got) == list(range(m + 1, m + 1 + len(new_msgs)))
    assert sorted(got.values()) == sorted(new_msgs)


def test_stream_archive(spark, sf001):
    stored = _stored_ids(sf001)
    decoded = [r["msg"] for r in catalog.decode_messages(spark, sf001).collect()]
    _check_archive(catalog.stream_archive(spark, sf001).collect(), stored, decoded)


def test_stream_chain(spark, sf001):
    stored = _stored_ids(sf001)
    relayed = [r["value"] for r in catalog.relay_job(spark, sf001).collect()]
    _check_archive(catalog.stream_relay_archive_chain(spark, sf001).collect(), stored, relayed)


def test_stream_from_raw_topic_equals_batch(spark, sf001):
    from pyspark.sql import functions as F

    from airtime.session import fresh_dir
    from airtime.sinks.topics import publish_range, segment_bounds
    from airtime.sources.topics import TOPIC_SCHEMA, stream_topic
    from airtime.streaming import viewlog as SV

    root = fresh_dir(spark, "raw-topic-test")
    log = spark.read.parquet(f"{sf001}/view_log.parquet")
    records = log.select(
        F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.encode("msg", "UTF-8").alias("value"),
        "published",
    )
    counters = spark.read.parquet(f"{sf001}/counter_state.parquet")
    for lo, hi in segment_bounds(records, "offset", 3):
        publish_range(records, f"{root}/topic", "offset", lo, hi)
        stream = stream_topic(spark, f"{root}/topic", schema=TOPIC_SCHEMA)
        job = SV.stream_ratings_from_topic(stream, counters, f"{root}/job")
    store = job.store(spark, spark.read.parquet(f"{sf001}/rating_store.parquet"))
    assert parsed_rows(store) == parsed_rows(catalog.audience_rating_job(spark, sf001))
    assert_same(job.final_counters(spark), catalog.VIEWER_COUNTER_JOB_SQL, sf001)
    history = job.counter_history(spark)
    assert sorted(r["batch"] for r in history.select("batch").distinct().collect()) == [0, 1, 2]
    folded = job.ratings.fold(spark, spark.read.parquet(f"{sf001}/rating_store.parquet"))
    assert parsed_rows(spark.read.parquet(folded)) == parsed_rows(store)


def test_archive_keeps_one_copy_of_republished_records(spark):
    import tempfile

    from airtime.plans.messages import RELAYED_SCHEMA
    from airtime.sources.topics import stream_topic
    from airtime.streaming import messages as SM

    root = tempfile.mkdtemp(prefix="republished-")
    topic = f"{root}/relayed"
    base = spark.createDataFrame([(7, "stored")], "archive_id bigint, msg string")
    # Made-up relayed records: (1, 1) is published again in the second arrival,
    # and (0, 2) twice within it, as an at-least-once producer may do.
    arrivals = [
        [(0, 0, b"a"), (1, 1, b"b")],
        [(1, 1, b"b"), (0, 2, b"c"), (0, 2, b"c"), (1, 3, b"d")],
    ]
    job = None
    for rows in arrivals:
        spark.createDataFrame(rows, RELAYED_SCHEMA).write.mode("append").parquet(topic)
        stream = stream_topic(spark, topic, schema=RELAYED_SCHEMA)
        job = SM.stream_archive(stream, base, f"{root}/job", once_per_record=True)
    got = sorted((r["archive_id"], r["msg"]) for r in job.archive(spark, base).collect())
    assert got == [(7, "stored"), (8, "a"), (9, "b"), (10, "c"), (11, "d")]


def test_stream_counters_after_every_batch(spark, sf001):
    import tempfile

    from airtime.sinks.topics import publish_range, segment_bounds
    from airtime.sources.tables import SCHEMAS
    from airtime.sources.topics import stream_topic
    from airtime.streaming import viewlog as SV

    root = tempfile.mkdtemp(prefix="counters-")
    log = spark.read.parquet(f"{sf001}/view_log.parquet")
    opening = spark.read.parquet(f"{sf001}/counter_state.parquet")
    ranges = segment_bounds(log, "seq", 3)
    for lo, hi in ranges:
        publish_range(log, f"{root}/topic", "seq", lo, hi)
        stream = stream_topic(spark, f"{root}/topic", schema=SCHEMAS["view_log"])
        out = SV.stream_counters(stream, opening, f"{root}/job")
    history = spark.read.parquet(out)
    for batch, (_, hi) in enumerate(ranges):
        snapshot = history.where(f"batch = {batch}").select("scope", "name", "viewers")
        sql = catalog.VIEWER_COUNTER_JOB_SQL.replace("FROM view_log WHERE msg IS NOT NULL",
                                                     f"FROM view_log WHERE msg IS NOT NULL AND seq <= {hi}")
        assert sql != catalog.VIEWER_COUNTER_JOB_SQL
        assert_same(snapshot, sql, sf001)


def test_attach_counters_without_a_broadcast(spark, sf001):
    from airtime.operators import counters as C
    from airtime.operators import viewlog as VL

    log = spark.read.parquet(f"{sf001}/view_log.parquet")
    counters = spark.read.parquet(f"{sf001}/counter_state.parquet")
    events = VL.accepted_events(log).select("seq", "channel")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same(C.attach_counters(events, counters), catalog.ATTACH_COUNTERS_SQL, sf001)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stream_kv_table_after_every_batch(spark, sf001):
    import tempfile

    from pyspark.sql import functions as F

    from airtime.operators import keyed as K
    from airtime.sinks.topics import publish_range, segment_bounds
    from airtime.sources.tables import SCHEMAS
    from airtime.sources.topics import stream_topic
    from airtime.streaming import keyed as SKE

    root = tempfile.mkdtemp(prefix="kv-")
    ops = spark.read.parquet(f"{sf001}/kv_ops.parquet")
    store = spark.read.parquet(f"{sf001}/kv_store.parquet")
    ranges = segment_bounds(ops, "seq", 3)
    job = None
    for lo, hi in ranges:
        publish_range(ops, f"{root}/topic", "seq", lo, hi)
        stream = stream_topic(spark, f"{root}/topic", schema=SCHEMAS["kv_ops"])
        job = SKE.stream_kv_apply(stream, f"{root}/job")
    changes = spark.read.schema(SKE.CHANGE_SCHEMA).parquet(job.changes)
    for batch, (_, hi) in enumerate(ranges):
        table = K.replay_writes(store, changes.where(F.col("batch") <= batch))
        sql = catalog.KV_APPLY_JOB_SQL.replace(
            "FROM kv_ops WHERE", f"FROM (SELECT * FROM kv_ops WHERE seq <= {hi}) AS kv_ops WHERE"
        )
        assert sql != catalog.KV_APPLY_JOB_SQL
        assert_same(table, sql, sf001)


def test_stream_archive_numbers_rise_with_offset(spark, sf001):
    import tempfile

    from airtime.sinks.topics import publish_range, segment_bounds
    from airtime.sources.tables import SCHEMAS
    from airtime.sources.topics import stream_topic
    from airtime.streaming import messages as SM

    root = tempfile.mkdtemp(prefix="archive-")
    topic = spark.read.parquet(f"{sf001}/relay_topic.parquet")
    base = spark.read.parquet(f"{sf001}/archive_store.parquet")
    job = None
    for lo, hi in segment_bounds(topic, "offset", 3):
        publish_range(topic, f"{root}/topic", "offset", lo, hi)
        stream = stream_topic(spark, f"{root}/topic", schema=SCHEMAS["relay_topic"])
        job = SM.stream_archive(stream, base, f"{root}/job")
    entries = spark.read.schema(SM.ENTRY_SCHEMA).parquet(job.entries).collect()
    by_partition = {}
    for r in sorted(entries, key=lambda r: int(r["key"])):
        by_partition.setdefault(r["partition"], []).append(r["offset"])
    assert by_partition
    assert all(offsets == sorted(offsets) for offsets in by_partition.values())
