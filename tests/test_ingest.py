"""Log ingest writes lines as it reads them."""

from __future__ import annotations

import glob
import time

import pytest
from pyspark.sql import functions as F

from airtime.plans.rating import view_log_ingest
from airtime.session import fresh_dir
from airtime.streaming.viewlog import stream_ingest


@pytest.mark.parametrize("streamed", [False, True])
def test_files_are_begun_before_the_last_line_is_read(spark, streamed):
    root, lines = fresh_dir(spark, "ingest_test"), 20_000
    folder, begun = root.removeprefix("file:"), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(seq):
        if seq == lines - 1:
            for _ in range(100):
                parts = {p.split("/status=")[1].split("/")[0] for p in glob.glob(f"{folder}/**/status=*/*", recursive=True)}
                if len(parts) == 2:
                    begun.add(1)
                    break
                time.sleep(0.1)
        # A made-up line; every other one is of a type that is not rated.
        return f"{('LIVOD', 'VOD')[seq % 2]}|5|aa-bb:Lobby|0|0|ORB-1|20260314180000|Canyon"

    rows = spark.range(0, lines, 1, 1).select(F.col("id").alias("seq"), F.lit(None).cast("timestamp").alias("published"))
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    if streamed:
        source = fresh_dir(spark, "ingest_source")
        rows.write.parquet(source)
        rows = spark.readStream.schema(rows.schema).parquet(source)
    log = rows.withColumn("msg", read.asNondeterministic()("seq"))
    written = stream_ingest(log, root) if streamed else view_log_ingest(log, root)
    assert begun.value == 1
    assert written.accepted(spark).count() == written.quarantine(spark).count() == lines // 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
