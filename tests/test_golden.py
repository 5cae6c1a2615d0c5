"""Small hand-built inputs with known results, covering every branch."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from airtime.functions import share as S
from airtime.operators import counters as C
from airtime.operators import keyed as K
from airtime.operators import messages as M
from airtime.operators import ordered as O
from airtime.operators import ratings as R
from airtime.operators import times as TM
from airtime.operators import viewlog as VL

# A made-up viewing log: one line per branch of validation and counting.
GOLDEN_LINES = [
    "LIVOD|5|m1|0|0|CH-1|20151127090000|news",
    "livod|5|m2|1|0|CH-2|20151127090000|sport",
    "LIVOD|5|m3|2|0|CH-1|20151127090000|新闻",
    "VOD|5|m4|0|0|CH-1|20151127090001|news",
    "LIVOD|4|m4|0|0|CH-1|20151127090001|news",
    "LIVOD|5|m4|0|3|CH-1|20151127090001|news",
    "LIVOD|5|m4|0|0|CH-1|20151127090001|",
    "LIVOD|5|m4|0|0|CH-1|20151127090001|a|b",
    "LIVOD|05|m4|0|0|CH-1|20151127090001|news",
    "LIVOD|5|m1|0|1|CH-1|20151127090002|news||",
    "LIVOD|5|m2|0|2|CH-2|20151127096060|sport",
    "LIVOD|5|m3|0|1|CH-1|20151127090002|film",
    "LIVOD|5|m9|0|1|CH-3|20151127090003|a/b",
    "LIVOD|5|||0|CH-1|20151127090004|news",
    "LIVOD|5|m5|0|0|CH-1|20151127085959|news",
]

# seq -> (user_ts, channel, album_id, channel_viewers, total_viewers, rating)
GOLDEN_RATED = {
    1: ("20151127090000", "CH-1", "news", 1, 1, 1.0),
    2: ("20151127090000", "CH-2", "sport", 1, 2, 0.5),
    3: ("20151127090000", "CH-1", "新闻", 2, 3, 0.67),
    10: ("20151127090002", "CH-1", "news", 1, 2, 0.5),
    11: ("20151127096060", "CH-2", "sport", 0, 1, 0.0),
    12: ("20151127090002", "CH-1", "film", 0, 0, None),
    13: ("20151127090003", "CH-3", "a/b", -1, -1, 1.0),
    14: ("20151127090004", "CH-1", "news", 1, 0, None),
    15: ("20151127085959", "CH-1", "news", 2, 1, 2.0),
}
GOLDEN_LATEST = {2, 3, 10, 11, 13, 15}


@pytest.fixture(scope="module")
def golden_log(spark):
    published = datetime.datetime(2015, 11, 27, 9, 0, 0)
    rows = [(i + 1, line, published) for i, line in enumerate(GOLDEN_LINES)]
    return spark.createDataFrame(rows, "seq bigint, msg string, published timestamp")


@pytest.mark.parametrize("width", [1, 2, 3, 5, 100])
def test_event_ratings_for_every_bucket_width(golden_log, width):
    rated = R.event_ratings(golden_log, buckets=O.Buckets(1, width))
    got = {r["seq"]: tuple(r)[1:] for r in rated.collect()}
    assert got == GOLDEN_RATED


def test_latest_ratings_keep_last_non_null(golden_log):
    latest = R.latest_ratings(R.event_ratings(golden_log))
    got = {(r["user_ts"], r["channel"]): r["seq"] for r in latest.collect()}
    want = {(GOLDEN_RATED[s][0], GOLDEN_RATED[s][1]): s for s in GOLDEN_LATEST}
    assert got == want


def test_final_counters(golden_log):
    table = C.counter_table(VL.accepted_events(golden_log))
    got = {(r["scope"], r["name"]): r["viewers"] for r in table.collect()}
    assert got == {
        ("channel", "CH-1"): 2,
        ("channel", "CH-2"): 0,
        ("channel", "CH-3"): -1,
        ("total", "total"): 1,
    }


def test_quarantine_reasons(golden_log, spark):
    extra = spark.createDataFrame(
        [(100, None, None), (101, "", None), (102, " LIVOD|5|m|0|0|C|t|a", None), (103, "LIVOD| 5|m|0|0|C|t|a", None),
         (104, "LIVOD|5|m|0|0 |C|t|a", None), (105, "LIVOD,5,m,0,0,C,t,a", None)],
        "seq bigint, msg string, published timestamp",
    )
    q = VL.quarantine(golden_log.unionByName(extra))
    got = {r["seq"]: r["reason"] for r in q.collect()}
    assert got == {
        4: "not_live", 5: "not_live", 6: "play_state", 7: "field_count", 8: "field_count",
        9: "not_live", 100: "null", 101: "field_count", 102: "not_live", 103: "not_live",
        104: "play_state", 105: "field_count",
    }
    report = {r["outcome"]: r["lines"] for r in VL.quality_report(golden_log.unionByName(extra)).collect()}
    assert report == {"accepted": 9, "null": 1, "field_count": 4, "not_live": 5, "play_state": 2}


def test_payload_names_and_values(golden_log):
    rated = R.event_ratings(golden_log).where(F.col("seq") == 2)
    (row,) = R.rating_records(rated).collect()
    assert json.loads(row["payload"]) == {
        "userTs": "20151127090000",
        "chnName": "CH-2",
        "albumId": "sport",
        "audienceRatingPercent": 0.5,
    }


def test_parse_then_format_gives_the_line_back(golden_log):
    lines = VL.format_view_log(VL.parse_view_log(golden_log))
    want = {i + 1: line.rstrip("|") for i, line in enumerate(GOLDEN_LINES) if line.rstrip("|").count("|") == 7}
    assert {r["seq"]: r["msg"] for r in lines.collect()} == want


def test_line_endings_stay_in_the_last_field(spark):
    log = spark.createDataFrame([(1, "LIVOD|5|m|0|0|C|t|album\r\n")], "seq bigint, msg string")
    (row,) = VL.parse_view_log(log).collect()
    assert row["album_id"] == "album\r\n"


ROUNDING = [
    (1, 3, 0.33), (1, 8, 0.13), (-1, 8, -0.13), (1, 40, 0.03), (3, 40, 0.07),
    (29, 200, 0.14), (-1, 1000, 0.0), (1, 0, None), (0, 0, None), (7, 1, 7.0),
]


def test_rounding_on_the_exact_binary_value(spark):
    df = spark.createDataFrame([(c, t) for c, t, _ in ROUNDING], "c bigint, t bigint")
    out = df.select("c", "t", S.round_share(S.audience_share(F.col("c"), F.col("t"))).alias("r"))
    got = {(r["c"], r["t"]): r["r"] for r in out.collect()}
    assert got == {(c, t): want for c, t, want in ROUNDING}
    # No negative zero: the sign bit of -1/1000 rounded must be clear.
    assert str(got[(-1, 1000)]) == "0.0"


def test_opening_counters_and_channel_named_total(spark):
    # Made-up log lines and stored counters, with a channel literally named 'total'.
    log = spark.createDataFrame(
        [(1, "LIVOD|5|m|0|0|total|t1|a"), (2, "LIVOD|5|m|0|0|CH-9|t1|b"), (3, "LIVOD|5|m|0|1|total|t2|c")],
        "seq bigint, msg string",
    )
    counters = spark.createDataFrame(
        [("channel", "total", 5), ("total", "total", 100), ("channel", "CH-1", 7)],
        "scope string, name string, viewers bigint",
    )
    rated = {r["seq"]: (r["channel_viewers"], r["total_viewers"]) for r in R.event_ratings(log, counters).collect()}
    assert rated == {1: (6, 101), 2: (1, 102), 3: (5, 101)}
    table = {(r["scope"], r["name"]): r["viewers"] for r in C.counter_table(VL.accepted_events(log), counters).collect()}
    assert table == {("channel", "total"): 5, ("channel", "CH-9"): 1, ("channel", "CH-1"): 7, ("total", "total"): 101}
    attached = {r["seq"]: (r["channel_viewers"], r["total_viewers"])
                for r in C.attach_counters(VL.accepted_events(log), counters).collect()}
    assert attached == {1: (5, 100), 2: (0, 100), 3: (5, 100)}


# A made-up topic: empty, null, duplicate, multi-byte and invalid payloads.
TOPIC = [
    (0, 0, bytes.fromhex("6869")),
    (0, 1, b""),
    (0, 2, None),
    (0, 5, bytes.fromhex("6869")),
    (0, 6, bytes.fromhex("E696B0")),
    (0, 7, bytes.fromhex("61FF62")),
    (1, 3, bytes.fromhex("E696")),
]


def test_relay_and_archive(spark):
    topic = spark.createDataFrame(TOPIC, "partition int, offset bigint, value binary")
    relayed = {(r["partition"], r["offset"]): r["value"] for r in M.relay_records(topic).collect()}
    assert relayed == {
        (0, 0): "I'mhi .;", (0, 1): "I'm .;", (0, 5): "I'mhi .;", (0, 6): "I'm新 .;",
        (0, 7): "I'ma�b .;", (1, 3): "I'm� .;",
    }
    stored = spark.createDataFrame([(1, "old"), (2, "older")], "archive_id bigint, msg string")
    archive = M.archive_append(stored, M.decode_messages(topic), O.Buckets(0, 2))
    got = {r["archive_id"]: r["msg"] for r in archive.collect()}
    assert got == {1: "old", 2: "older", 3: "hi", 4: "", 5: "hi", 6: "新", 7: "a�b", 8: "�"}
    entries = {r["key"]: r["value"] for r in M.archive_entries(M.number_messages(M.decode_messages(topic))).collect()}
    assert sorted(entries) == ["1", "2", "3", "4", "5", "6"]


def test_keyed_table(spark):
    # A made-up store and command log covering every command and key variant.
    store = spark.createDataFrame([("a", "old"), ("c", "kept"), ("d", "gone")], "key string, value string")
    ops = spark.createDataFrame(
        [(1, "set", "a", "x"), (2, "set", "b", "新闻"), (3, "get", "a", None), (4, "set", "a", "y"),
         (5, "del", "d", None), (6, "get", "d", None), (7, "set", "d", "back"), (8, "set", "c", None),
         (9, "del", "zz", None), (10, "get", "a ", None), (11, "SET", "c", "ignored"), (12, "get", "d", None)],
        "seq bigint, op string, key string, value string",
    )
    def table(df):
        return {r["key"]: r["value"] for r in df.collect()}

    assert table(K.kv_upsert(store, ops)) == {"a": "y", "b": "新闻", "c": "kept", "d": "back"}
    assert table(K.kv_delete(store, ops)) == {"a": "old", "c": "kept"}
    assert table(K.kv_apply(store, ops)) == {"a": "y", "b": "新闻", "c": "kept", "d": "back"}
    lookups = {r["seq"]: r["value"] for r in K.kv_lookup(store, ops).collect()}
    assert lookups == {3: "old", 6: "gone", 10: None, 12: "gone"}
    for width in (1, 2, 5, 50):
        at = {r["seq"]: r["value"] for r in K.kv_point_in_time_lookup(store, ops, O.Buckets(1, width)).collect()}
        assert at == {3: "x", 6: None, 10: None, 12: "back"}


def test_time_columns(spark):
    log = spark.createDataFrame(
        [(1, datetime.datetime(2016, 10, 18, 10, 55, 22, 999)), (2, datetime.datetime(2016, 10, 18, 10, 56, 12))],
        "seq bigint, published timestamp",
    )
    shifted = {r["seq"]: (r["epoch_ms"], r["shifted"]) for r in TM.shift_epoch_millis(log).collect()}
    assert shifted[1] == (1476788122000, datetime.datetime(2016, 10, 18, 10, 55, 23))
    parts = {r["seq"]: tuple(r)[1:] for r in TM.calendar_parts(log).collect()}
    assert parts[1] == (2016, 10, 3, 10, 55, 22, "2016-10-18 10:55:22")
    keys = {r["seq"]: r["user_ts"] for r in TM.format_report_time(log).collect()}
    assert keys == {1: "20161018105522", 2: "20161018105612"}


def test_time_keys_parse_strictly(spark):
    # Made-up time keys: one valid, the others malformed in different ways.
    texts = ["20161018105522", "20161018106060", "2016-10-18 10:55:22", "2016101810552", "20161018105522Z", "",
             " 20161018105522", "20160230120000"]
    log = spark.createDataFrame(
        [(i, f"LIVOD|5|m|0|0|C|{t}|a") for i, t in enumerate(texts)], "seq bigint, msg string"
    )
    parsed = {r["user_ts"]: r["ts"] for r in TM.parse_timestamps(log).collect()}
    assert parsed.pop("20161018105522") == datetime.datetime(2016, 10, 18, 10, 55, 22)
    assert set(parsed.values()) == {None}
    invalid = {r["user_ts"] for r in VL.invalid_time_keys(log).collect()}
    assert invalid == set(texts) - {"20161018105522"}


def test_time_functions_ignore_the_session_zone(spark):
    log = spark.createDataFrame(
        [(1, datetime.datetime(2016, 10, 18, 10, 55, 22))], "seq bigint, published timestamp"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        keys = [r["user_ts"] for r in TM.format_report_time(log).collect()]
        parsed = spark.createDataFrame([(1, "LIVOD|5|m|0|0|C|20161018105522|a")], "seq bigint, msg string")
        epoch = [r[0] for r in TM.parse_timestamps(parsed).select(F.unix_seconds("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert keys == ["20161018105522"]
    assert epoch == [1476788122]


@pytest.mark.parametrize("partitions", [1, 3, 13])
def test_results_do_not_depend_on_the_partition_count(spark, golden_log, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        spread = golden_log.repartition(partitions)
        rated = R.event_ratings(spread, buckets=O.Buckets(1, 4))
        got = {r["seq"]: tuple(r)[1:] for r in rated.collect()}
        numbered = O.number_rows(spread, O.Buckets(1, 3), order=("seq",), out="n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == GOLDEN_RATED
    assert sorted((r["n"], r["seq"]) for r in numbered) == [(i, i) for i in range(1, len(GOLDEN_LINES) + 1)]


def test_report_time_round_trip(spark, sf01):
    from airtime.functions import times as T

    log = spark.read.parquet(f"{sf01}/view_log.parquet").select("seq", "published")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        keyed = TM.format_report_time(log).join(log, "seq")
        back = keyed.select(
            (T.parse_utc(F.col("user_ts")) == F.date_trunc("second", F.col("published"))).alias("same"),
            F.length("user_ts").alias("n"),
        )
        outcome = {(r["same"], r["n"]) for r in back.distinct().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert outcome == {(True, 14)}


def test_late_events_boundaries(spark):
    # Made-up events received at 10:01:00.5 UTC with client times around one minute earlier.
    published = datetime.datetime(2016, 10, 18, 10, 1, 0, 500000)
    keys = {
        1: "20161018100000",  # 60.5 s late: 60 whole seconds, not more than 60
        2: "20161018095959",  # 61.5 s late: 61
        3: "20161018100100",  # 0.5 s late
        4: "20161018100200",  # client ahead of the broker
        5: "20161018099999",  # unreadable
        6: "20161017100100",  # a day late
    }
    log = spark.createDataFrame(
        [(seq, f"LIVOD|5|m|0|0|C|{ts}|a", published) for seq, ts in keys.items()],
        "seq bigint, msg string, published timestamp",
    )
    got = {r["seq"]: r["lag_seconds"] for r in VL.late_events(log).collect()}
    assert got == {2: 61, 6: 86400}
    assert {r["seq"] for r in VL.late_events(log, max_lag_seconds=0).collect()} == {1, 2, 6}
