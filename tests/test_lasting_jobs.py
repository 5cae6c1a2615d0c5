"""Jobs that go on from saved state: folded stores, counter history, hourly runs, running streams
and deliveries, also after a crash."""

from __future__ import annotations

import datetime
import glob
import json
import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from airtime import catalog
from airtime.operators import viewlog as VL
from airtime.plans.rating import viewer_counter_job
from airtime.plans.runs import RatingRuns, hour_starts
from airtime.session import fresh_dir
from airtime.sinks.rating_store import RatingStore
from airtime.sinks.tables import upsert
from airtime.sinks.topics import publish_range, segment_bounds
from airtime.sources.tables import SCHEMAS
from airtime.sources.topics import stream_topic
from airtime.streaming import delivery as SD
from airtime.streaming import messages as SM
from airtime.streaming import viewlog as SV
from airtime.streaming.runner import Follow

CHANGES = "user_ts string, channel string, seq bigint, album_id string, rating double"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def tables(spark, folder):
    return (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("view_log", "counter_state", "rating_store"))


class Stopped(RuntimeError):
    """Stands for a crash in these tests."""


def stop(*_):
    raise Stopped


def crashing(run):
    with pytest.raises(Exception, match="Stopped"):
        run()


def stored(spark):
    payload = '{"userTs": "1", "chnName": "a", "albumId": "old", "audienceRatingPercent": 0.5}'
    return spark.createDataFrame([("1", "a", payload), ("1", "b", payload)], "user_ts string, channel string, payload string")


def test_folding_keeps_what_readers_see_and_drops_exactly_the_folded_batches(spark):
    first, store = stored(spark), RatingStore(fresh_dir(spark, "fold"))
    for batch, rating in enumerate((0.1, 0.2, 0.3)):
        store.write(spark.createDataFrame([("1", "a", 1, "new", rating), ("2", f"c{batch}", 2, "x", rating)], CHANGES), batch)
    before = rows(store.read(spark, first))
    lazy = store.read(spark, first)
    store.fold(spark, first, 1)
    assert rows(store.read(spark, first)) == before == rows(lazy)
    store.drop_folded(spark)
    assert [*map(os.path.basename, glob.glob(f"{store.changes}/batch=*"))] == ["batch=2"]
    assert rows(store.read(spark, first)) == before
    assert {r["channel"]: r["rating"] for r in store.base(spark, first).collect()} == {"a": 0.2, "b": 0.5, "c0": 0.1, "c1": 0.2}
    store.fold(spark, first)
    store.fold(spark, first)
    store.drop_folded(spark)
    assert rows(store.base(spark, first)) == before
    assert glob.glob(f"{store.changes}/batch=*") == [] and len(glob.glob(f"{store.root}/bases/*")) == 1


def test_a_fold_that_fails_before_the_switch_changes_nothing(spark, monkeypatch):
    first, store = stored(spark), RatingStore(fresh_dir(spark, "fold"))
    store.write(spark.createDataFrame([("1", "a", 1, "new", 0.1)], CHANGES), 0)
    before = rows(store.read(spark, first))
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "range", stop)
        with pytest.raises(Stopped):
            store.fold(spark, first)
    assert store.current(spark)[0] is None and rows(store.read(spark, first)) == before
    store.fold(spark, first)
    assert rows(store.base(spark, first)) == before


def test_folded_batches_of_an_earlier_run_are_not_read_again(spark):
    first, earlier = stored(spark), RatingStore(fresh_dir(spark, "fold"))
    earlier.write(spark.createDataFrame([("1", "a", 1, "new", 0.1)], CHANGES), 0)
    later = RatingStore(earlier.root)
    later.fold(spark, first)
    later.drop_folded(spark)
    later.write(spark.createDataFrame([("1", "a", 2, "newer", 0.2)], CHANGES), 1)
    assert {r["album_id"] for r in later.read(spark, first).where("channel = 'a'").collect()} == {"newer"}
    assert later.keys(spark, first, 0).distinct().count() == 2


def test_hours_follow_the_latest_time_so_far(spark):
    def at(hour):
        return datetime.datetime(2026, 1, 1, hour)

    log = spark.createDataFrame([(1, at(5)), (2, at(4)), (3, at(7)), (4, at(6)), (5, at(8))], "seq bigint, published timestamp")
    assert [tuple(r)[1:] for r in hour_starts(log).orderBy("hour").collect()] == [(1, 3), (3, 5), (5, None)]
    assert hour_starts(log.limit(0)).collect() == []


def test_a_failed_hourly_run_is_repeated_and_later_hours_go_on(spark, sf001, monkeypatch):
    log, counters, store = tables(spark, sf001)
    runs = RatingRuns(fresh_dir(spark, "runs"))
    half = log.where(F.col("seq") <= log.agg(F.avg("seq")).scalar())
    assert [*runs.run_new_hours(half, counters, store)] == [0, 1]
    with monkeypatch.context() as patch:
        patch.setattr("airtime.plans.runs.write_batch", stop)  # after the ratings and counters
        with pytest.raises(Stopped):
            next(runs.run_new_hours(log, counters, store))
    assert runs.finished(spark).count() == 2
    assert [*runs.run_new_hours(log, counters, store, open_hour=True)] == [2, 3, 4, 5]
    assert rows(runs.finished(spark)) == rows(catalog.hourly_rating_runs(spark, sf001))
    whole = catalog.audience_rating_job(spark, sf001)
    assert rows(runs.job.store(spark, store)) == rows(whole)
    assert rows(runs.job.final_counters(spark)) == rows(catalog.viewer_counter_job(spark, sf001))
    assert [*runs.run_new_hours(log, counters, store, open_hour=True)] == []


def replay(spark, table, root, segments, run):
    for lo, hi in segment_bounds(table, "seq", segments):
        publish_range(table, f"{root}/topic", "seq", lo, hi)
        last = run(stream_topic(spark, f"{root}/topic", schema=SCHEMAS["view_log"]), lo)
    return last


def test_counter_history_equals_the_job_up_to_each_batch_also_after_crashes(spark, sf001):
    log, counters, _ = tables(spark, sf001)
    root, span = fresh_dir(spark, "history"), 100_000

    def run(stream, lo):
        def once(hook=None):
            return SV.stream_counter_history(stream, counters, f"{root}/job", span, hook)

        if lo:
            crashing(lambda: once(stop))
        return once()

    history = replay(spark, log, root, 3, run).read(spark)
    batches = sorted(r[0] for r in history.select("batch_id").distinct().collect())
    assert batches == sorted({r[0] // span for r in log.select("seq").collect()})
    for batch in batches:
        upto = log.where(F.col("seq") < (batch + 1) * span)
        path = viewer_counter_job(upto, counters, fresh_dir(spark, "counters"))
        of_batch = history.where(F.col("batch_id") == batch)
        assert rows(of_batch.select("scope", "name", "viewers")) == rows(spark.read.parquet(path))
        assert {r[0] for r in of_batch.select("as_of").collect()} == {upto.agg(F.max("published")).first()[0]}


def test_opening_counters_are_kept_from_the_first_batch(spark, sf001):
    log, counters, _ = tables(spark, sf001)
    root = fresh_dir(spark, "opening")

    def run(stream, lo):
        return SV.stream_counters(stream, counters if not lo else counters.withColumn("viewers", F.lit(7)), f"{root}/job")

    assert rows(SV.latest_counters(spark, replay(spark, log, root, 2, run))) == rows(catalog.viewer_counter_job(spark, sf001))


def test_a_running_stream_takes_in_later_lines_until_it_is_stopped(spark, sf001):
    log, counters, _ = tables(spark, sf001)
    root, done = fresh_dir(spark, "follow"), threading.Event()
    ranges = segment_bounds(log, "seq", 2)
    publish_range(log, f"{root}/topic", "seq", *ranges[0])
    stream = stream_topic(spark, f"{root}/topic", schema=SCHEMAS["view_log"])
    follow = Follow(done.is_set, "1 second", 0.2)
    job = threading.Thread(target=SV.stream_ingest, args=(stream, f"{root}/job", follow))
    job.start()

    def accepted(upto):
        wanted = VL.accepted_events(log.where(F.col("seq") <= upto)).count()
        for _ in range(300):
            taken = glob.glob(f"{root}/job/table/_spark_metadata/*")
            if taken and spark.read.parquet(f"{root}/job/table").where("status = 'accepted'").count() == wanted:
                return True
            time.sleep(0.2)
        return False

    try:
        assert accepted(ranges[0][1])
        publish_range(log, f"{root}/topic", "seq", *ranges[1])
        assert accepted(ranges[1][1]) and job.is_alive()
    finally:
        done.set()
        job.join(60)
    assert not job.is_alive()


def file_client(folder):
    """Makes clients of a made-up store that keeps each entry as a file."""

    class Client:
        def set(self, key, value):
            self.hset(key, "", value)

        def hset(self, key, field, value):
            with open(os.path.join(folder, f"{key}|{field}".replace("/", "%")), "w", encoding="utf-8") as out:
                json.dump([key, field, value], out)

    return Client


def test_store_ends_with_the_jobs_values_after_a_crash(spark, sf001, tmp_path):
    log, counters, store = tables(spark, sf001)
    root = fresh_dir(spark, "delivery")
    # Long keys make file names too long, and only the counters and archive are compared here.
    client = SD.ClientStore(lambda: file_client(str(tmp_path))())

    class CountersOnly:
        def send(self, entries, batch_id):
            client.send(entries.where("kind = 'counter'"), batch_id)

    SD.send_opening(CountersOnly(), spark, counters, store)
    send = SD.ratings_to(spark, CountersOnly(), counters)

    def run(stream, lo):
        if lo:
            crashing(lambda: SV.stream_ratings(stream, counters, f"{root}/job", lambda *a: (send(*a), stop())))
        SV.stream_ratings(stream, counters, f"{root}/job", send)

    replay(spark, log, root, 2, run)
    got = sorted(tuple(json.loads(path.read_text(encoding="utf-8"))) for path in tmp_path.iterdir())
    wanted = catalog.viewer_counter_job(spark, sf001).collect()
    assert got == sorted((f"counter:{r['scope']}", r["name"], str(r["viewers"])) for r in wanted)


def test_archive_messages_are_sent_under_their_number(spark, tmp_path):
    root = fresh_dir(spark, "archive")
    spark.createDataFrame([(0, 1, b"a"), (0, 2, b"b")], "partition int, offset bigint, value binary").write.parquet(f"{root}/topic")
    stream = stream_topic(spark, f"{root}/topic", schema="partition int, offset bigint, value binary")
    base = spark.createDataFrame([(7, "stored")], "archive_id bigint, msg string")
    SM.stream_archive(stream, base, f"{root}/job", SD.archive_to(spark, SD.ClientStore(lambda: file_client(str(tmp_path))())))
    got = sorted(json.loads(path.read_text()) for path in tmp_path.iterdir())
    assert got == [["archive:8", "", "a"], ["archive:9", "", "b"]]


def test_a_keyed_table_has_one_file_per_partition(spark):
    path = fresh_dir(spark, "files")
    df = spark.range(1000).repartition(8).select("id", (F.col("id") % 5).alias("hour"))
    upsert(df, path, ("id",), F.col("hour"))
    upsert(df.where("id < 50"), path, ("id",), F.col("hour"))
    assert spark.read.parquet(path).count() == 1000
    assert {len(glob.glob(f"{folder}/*.parquet")) for folder in glob.glob(f"{path}/part=*")} == {1}
