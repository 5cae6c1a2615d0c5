"""What is handed to and taken from a message broker, without one running."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from airtime.session import fresh_dir
from airtime.sinks.topics import publish_in_order, with_source
from airtime.sources import topics
from airtime.streaming import messages as SM


class Reader:
    """Notes the options that a reader is given."""

    def __init__(self):
        self.options = {}

    def format(self, name):
        return self

    def option(self, key, value):
        self.options[key] = value
        return self


def test_a_batch_read_starts_after_the_committed_offsets(spark):
    committed = spark.createDataFrame([(0, 4), (0, 9), (2, 5)], "partition int, offset bigint")
    reader = topics._kafka(Reader(), "broker:9092", "lines", topics.starting_offsets(committed, "lines", 4))
    assert json.loads(reader.options["startingOffsets"]) == {"lines": {"0": 10, "1": -2, "2": 6, "3": -2}}
    assert topics.starting_offsets(None, "lines") == "earliest" == topics.starting_offsets(committed.limit(0), "lines")


def test_a_record_relayed_twice_is_archived_once(spark):
    relayed = spark.createDataFrame([(3, 7, b"a"), (3, 8, b"b")], "partition int, offset bigint, value binary")
    # The broker gives the copies offsets of their own.
    sent = with_source(relayed.union(relayed.limit(1)))
    received = sent.withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id()})
    found = topics.source_of(received).select("partition", "offset", F.col("value").cast("string").alias("msg"))
    assert sorted(map(tuple, found.collect())) == [(3, 7, "a"), (3, 7, "a"), (3, 8, "b")]
    once = SM.not_yet_archived(found, SM.ArchiveStream(fresh_dir(spark, "none")), 0)
    assert sorted(map(tuple, once.collect())) == [(3, 7, "a"), (3, 8, "b")]
    bare = received.withColumn("headers", F.lit(None).cast("array<struct<key:string,value:binary>>"))
    assert {r["partition"] for r in topics.source_of(bare).collect()} == {0}


def test_lines_reach_the_broker_in_order_and_a_load_can_go_on(spark):
    log = spark.range(500).select((F.col("id") * 3).alias("seq"), F.col("id").cast("string").alias("msg")).repartition(7)
    sent = []
    reached = [*publish_in_order(log, lambda part: sent.append(part.collect()), partition=2, rows=50)]
    texts = [bytes(r["value"]).decode() for part in sent for r in part]
    assert texts == [str(i) for i in range(500)] and {r["partition"] for part in sent for r in part} == {2}
    rest = []
    for _ in publish_in_order(log, lambda part: rest.extend(part.collect()), after=reached[4]):
        pass
    assert len(rest) == 500 - sum(map(len, sent[:5]))
    assert [*publish_in_order(log.limit(0), sent.append)] == []
