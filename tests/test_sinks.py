"""Sinks: the key-value sender and batch folders."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from airtime.sinks.tables import batch_path, send_to_store, write_batch


def _recording_client_factory(folder: str):
    # A made-up store client for the test: it appends each command to a file.
    def make():
        class Recorder:
            def __init__(self):
                self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl")
                self.file = open(self.path, "a", encoding="utf-8")

            def set(self, key, value):
                self.file.write(json.dumps(["SET", key, value]) + "\n")

            def hset(self, key, field, value):
                self.file.write(json.dumps(["HSET", key, field, value]) + "\n")

            def close(self):
                self.file.close()

        return Recorder()

    return make


def _commands(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as f:
            out += [tuple(json.loads(line)) for line in f]
    return sorted(out)


def test_send_set_and_hset(spark):
    folder = tempfile.mkdtemp(prefix="sender-")
    kv = spark.createDataFrame([("1", "I'mhi .;"), ("2", "新")], "key string, value string").repartition(2)
    send_to_store(kv, _recording_client_factory(folder))
    assert _commands(folder) == [("SET", "1", "I'mhi .;"), ("SET", "2", "新")]

    folder = tempfile.mkdtemp(prefix="sender-")
    ratings = spark.createDataFrame([("20151127090000", "CH-1", "{}")], "user_ts string, channel string, payload string")
    send_to_store(ratings, _recording_client_factory(folder), command="HSET")
    assert _commands(folder) == [("HSET", "20151127090000", "CH-1", "{}")]


def test_batch_folders_are_replaced_on_retry(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="batches-"), "out")
    write_batch(spark.createDataFrame([(1,), (2,)], "x int"), root, 0)
    write_batch(spark.createDataFrame([(3,)], "x int"), root, 1)
    write_batch(spark.createDataFrame([(4,)], "x int"), root, 1)
    rows = {(r["x"], r["batch"]) for r in spark.read.parquet(root).collect()}
    assert rows == {(1, 0), (2, 0), (4, 1)}
    assert batch_path(root, 3).endswith("batch=3")
