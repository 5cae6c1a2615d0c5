"""Viewing sessions, with expected rows worked out by hand, and rows split over many buckets."""

from __future__ import annotations

import datetime
from airtime.operators.counters import replay_drift
from airtime.operators.ratings import share_timeline
from airtime.sources.tables import SCHEMAS

# Reports made up for the test: (device, play state, channel), one a minute from 00:10 on.
REPORTS = [
    (1, "1", "A"),  # a stop with nothing open
    (1, "0", "A"),
    (2, "0", "A"),
    (1, "0", "A"),  # already open
    (1, "0", "B"),  # switch
    (None, "0", "A"),
    (1, "3", "B"),  # neither start nor stop
    (1, "2", "C"),  # stops B all the same
    (1, "0", "A"),  # still open at the end
]


def device_log(spark):
    start = datetime.datetime(2024, 1, 1, 0, 10)
    rows = [(i, d, pt, c, None, start + datetime.timedelta(minutes=i)) for i, (d, pt, c) in enumerate(REPORTS)]
    return spark.createDataFrame(rows, SCHEMAS["device_log"])


def test_shares_are_carried_forward(spark):
    keys = ["20240101000059", "20240101000060", "20240101000100"]
    rows = [("A", keys[0], 0.5), ("A", keys[2], 0.25), ("B", keys[1], 1.0)]
    shares = spark.createDataFrame(rows, "channel STRING, user_ts STRING, share DOUBLE")
    assert {tuple(r) for r in share_timeline(shares).collect()} == {
        ("A", keys[0], 0.5, keys[0]),
        ("A", keys[1], 0.5, keys[0]),
        ("A", keys[2], 0.25, keys[2]),
        ("B", keys[1], 1.0, keys[1]),
        ("B", keys[2], 1.0, keys[1]),
    }
    assert share_timeline(shares.limit(0)).isEmpty()
