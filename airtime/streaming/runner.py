"""Running streaming queries: until their source is drained, or until they are stopped."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class Follow:
    """Keeps a stream running: it takes in what has arrived once every ``every`` (such as
    ``"10 seconds"``), until ``stop()`` is true."""

    stop: Callable[[], bool]
    every: str = "1 minute"
    poll_seconds: float = 1.0


def run(writer: DataStreamWriter, checkpoint: str, follow: Follow | None = None) -> None:
    """Run a query with its own checkpoint, in the calling thread; re-raise its failure.

    Without ``follow`` it processes what the source holds at the start, in as many micro-batches
    as its limits allow, and ends. With ``follow`` it goes on, and a running micro-batch is
    finished before it stops. Either way, a later run goes on from the checkpoint.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if follow is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime=follow.every).start()
    while not query.awaitTermination(follow.poll_seconds):
        if follow.stop():
            while query.status["isTriggerActive"]:
                time.sleep(follow.poll_seconds)
            query.stop()


BatchFn = Callable[[DataFrame, int], None]


def persisted(fn: BatchFn) -> BatchFn:
    """Wrap a ``foreachBatch`` function so the micro-batch is read once from the
    source and kept (memory, then disk) while the function reads it several times."""

    def wrapped(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return wrapped
