"""Tables updated by key, topics taken in batch by batch, and strict time keys and payloads."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import functions as F

from airtime.functions.share import rating_payload
from airtime.functions.times import parse_utc
from airtime.plans import messages as PM
from airtime.session import fresh_dir
from airtime.sinks.tables import upsert


def _rows(spark, path):
    return sorted((r["key"], r["value"]) for r in spark.read.parquet(path).collect())


def _files(path):
    return {part: sorted(glob.glob(f"{part}/*.parquet")) for part in glob.glob(f"{path}/part=*")}


def test_upsert_keeps_other_keys_and_partitions(spark):
    table = fresh_dir(spark, "upsert_test")
    part = F.substring("key", 1, 1)
    upsert(spark.createDataFrame([("a1", "x"), ("a2", "y"), ("b1", "z")], "key string, value string"), table, ("key",), part)
    before = _files(table)
    change = spark.createDataFrame([("a1", "new"), ("c1", "w")], "key string, value string")
    for _ in range(2):  # repeating a run changes nothing
        upsert(change, table, ("key",), part)
        assert _rows(spark, table) == [("a1", "new"), ("a2", "y"), ("b1", "z"), ("c1", "w")]
    untouched = f"{table}/part=pb"
    assert _files(table)[untouched] == before[untouched]


def test_a_failed_batch_of_a_topic_is_read_again(spark, monkeypatch):
    root, topic = fresh_dir(spark, "consume_test"), fresh_dir(spark, "consume_topic")

    def publish(*offsets):
        columns = "partition int, offset bigint, value binary, published timestamp"
        spark.createDataFrame([(0, o, b"m", None) for o in offsets], columns).write.mode("append").parquet(topic)

    def consume():
        return sorted(r["offset"] for r in spark.read.parquet(PM.consume_topic(spark, topic, root)).collect())

    publish(1, 2)
    assert consume() == [1, 2]
    publish(3)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PM, "write_table", lambda *a: (_ for _ in ()).throw(OSError("disk full")))
        consume()
    assert consume() == [3]
    assert consume() == []


def test_archive_is_stored_under_text_keys_and_continued(spark):
    out = fresh_dir(spark, "archive_test")
    archive = spark.createDataFrame([(1, "old")], "archive_id bigint, msg string")
    topic = spark.createDataFrame([(0, 5, b"new")], "partition int, offset bigint, value binary")
    PM.archive_job(archive, topic, out)
    PM.archive_job(PM.read_archive(spark, out), topic, out)
    assert _rows(spark, out) == [("1", "old"), ("2", "new"), ("3", "new")]


def test_time_keys_have_exactly_fourteen_digits(spark):
    keys = ["20161018105522", "-20161018105522", "+120161018105522", "-0161018105522", "2016101810552", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select(parse_utc(F.col("k")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False, False, False, False]


def test_payloads_always_have_four_members(spark):
    payload = rating_payload(F.lit("20161018105522"), F.lit("ORB-1"), F.lit(None).cast("string"), F.lit(0.5))
    (row,) = spark.range(1).select(payload).collect()
    assert json.loads(row[0]) == {
        "userTs": "20161018105522", "chnName": "ORB-1", "albumId": None, "audienceRatingPercent": 0.5,
    }
