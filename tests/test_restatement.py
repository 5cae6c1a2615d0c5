"""Restated ratings go through the log once."""

from __future__ import annotations

from pyspark.sql import functions as F

from airtime import catalog


def test_each_line_is_read_once_for_the_restated_ratings(spark, tmp_path, monkeypatch):
    # Made-up lines: two devices, the first line sent twice.
    lines = [
        (0, "LIVOD|5|aa:Lobby|0|0|ORB-1|20260314180000|Canyon"),
        (1, "LIVOD|5|aa:Lobby|0|0|ORB-1|20260314180000|Canyon"),
        (2, "LIVOD|5|bb:Lobby|0|0|DUO-2|20260314175900|Ridge"),
    ]
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(msg):
        read.add(1)
        return msg

    log = spark.createDataFrame(lines, "seq bigint, msg string").withColumn("msg", counted.asNondeterministic()("msg"))
    old = spark.createDataFrame(
        [("20260314180000", "ORB-1", "Canyon", 0.67, "{}")],
        "user_ts string, channel string, album_id string, rating double, payload string",
    )
    counters = spark.createDataFrame([], "scope string, name string, viewers bigint")
    counters.write.parquet(f"{tmp_path}/counter_state.parquet")
    monkeypatch.setattr(catalog, "_log", lambda *_: log)
    monkeypatch.setattr(catalog, "audience_rating_job", lambda *_: old)
    rows = sorted(map(tuple, catalog.rating_restatement(spark, str(tmp_path)).collect()))
    assert rows == [
        ("20260314175900", "DUO-2", "Ridge", 1, 1, 1.0, None),
        ("20260314180000", "ORB-1", "Canyon", 1, 2, 0.5, 0.67),
    ]
    assert read.value == len(lines)
