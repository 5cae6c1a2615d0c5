"""Bucket planning and the command-line runner."""

from __future__ import annotations

import os
import tempfile

from airtime.__main__ import available, main
from airtime.operators.ordered import buckets_for


def test_small_and_large_inputs_are_planned_alike(spark):
    for rows in (1_000, 200_000):
        keys = spark.range(rows).withColumnRenamed("id", "seq")
        buckets = buckets_for(keys, "seq", rows_per_bucket=5_000)
        sizes = [r["count"] for r in buckets.assign(keys, "seq").groupBy("_bucket").count().collect()]
        assert len(sizes) > 10 and max(sizes) < 3 * rows / len(sizes)


def test_a_dense_run_of_large_keys_is_split(spark):
    keys = spark.range(20_000).selectExpr(f"id + {2**60} AS seq").union(spark.range(1).selectExpr(f"{2**59}L + id"))
    buckets = buckets_for(keys, "seq", rows_per_bucket=1_000)
    sizes = [r["count"] for r in buckets.assign(keys, "seq").groupBy("_bucket").count().collect()]
    assert max(sizes) < 3_000


def test_no_order_keys_make_one_bucket(spark):
    assert buckets_for(spark.range(0), "id").width == 1


def test_cli_lists_and_runs(spark, sf001, capsys):
    assert "flagship_latest_ratings" in available()
    main(["--list"])
    assert "latest_ratings" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "viewers")
    main(["viewers_by_channel", sf001, out])
    assert spark.read.parquet(out).count() > 0


def test_work_folders_are_new_and_under_the_checkpoint_root(spark):
    from airtime.session import fresh_dir, work_root

    root = work_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
