"""Streaming key-value maintenance.

Commands arrive in ascending ``seq``. Each micro-batch reduces its commands to
the last effective write per key and overwrites its own change folder; the table
is the stored table replayed with all change folders, the last command winning.
A retried batch rewrites the same changes, so the table never drifts. Old change
folders can be folded into a new base table at any time by the same replay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import keyed as K
from airtime.sinks.tables import write_batch, write_table
from airtime.streaming.runner import Follow, persisted, run

OPS_SCHEMA = "seq BIGINT, op STRING, key STRING, value STRING, issued TIMESTAMP"
CHANGE_SCHEMA = "seq BIGINT, key STRING, present BOOLEAN, value STRING, batch BIGINT"


@dataclass(frozen=True)
class KeyedStream:
    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, spark: SparkSession, base: DataFrame) -> DataFrame:
        """The keyed table after every committed batch."""
        changes = spark.read.schema(CHANGE_SCHEMA).parquet(self.changes)
        return K.replay_writes(base, changes)

    def compact(self, spark: SparkSession, base: DataFrame, out_path: str) -> str:
        """Write the table as it stands to ``out_path``, to serve as a new base."""
        write_table(self.table(spark, base), out_path)
        return out_path


def stream_kv_apply(ops_stream: DataFrame, root: str, follow: Follow | None = None) -> KeyedStream:
    """Apply the command stream batch by batch under ``root`` until drained, or as ``follow`` says."""
    paths = KeyedStream(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        writes = K.effective_writes(batch)
        last = writes.groupBy("key").agg(F.max(F.struct("seq", "present", "value")).alias("_w"))
        changes = last.select("_w.seq", "key", "_w.present", "_w.value")
        write_batch(changes, paths.changes, batch_id)

    run(ops_stream.writeStream.foreachBatch(persisted(process)), paths.checkpoint, follow)
    return paths
