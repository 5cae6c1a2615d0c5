"""Keyed tables on storage: counters, the rating store, the archive, key-value stores.

:func:`upsert` updates a lasting table by key. Where a job has merged old and new
rows itself, :func:`write_table` writes the whole table to a folder that no job reads
in the same plan. Repeating either write leaves the same rows. Tables that many writers update (streams) are
kept as one folder per batch, ``<root>/batch=<id>``, each overwritten as a whole
by its batch, and read back merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.session import fresh_dir
from airtime.sinks.files import exists, names

PART = "part"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: tuple[str, ...] = (),
    codec: str | None = None,
) -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if codec:
        writer = writer.option("compression", codec)
    writer.parquet(path)


@contextmanager
def few_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """For tables partitioned into at most ``parts`` values: tasks keep a file open for each.

    Otherwise, a task sorts all its rows by partition before it writes the first, in memory that
    grows with its input. The setting holds for what is started within this block."""
    before = spark.conf.get(OPEN_FILES)
    # Tasks turn to sorting as soon as this many files are open, not beyond it.
    spark.conf.set(OPEN_FILES, max(int(before), parts + 1))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def read_back(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a written table (lazily)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def upsert(df: DataFrame, path: str, keys: tuple[str, ...], part: Column) -> None:
    """Store ``df`` (one row per key) in the table at ``path``: rows with the same ``keys``
    are replaced, all others stay.

    The table is partitioned by ``part``, which must follow from the keys; partitions
    without new rows keep their files. Rows are gathered by partition before writing, so each has
    few files, and adaptive execution splits a large one. Before an existing table is updated, the
    new rows are written aside, so a failure while they are computed leaves it as it was.
    """
    spark = df.sparkSession
    # The prefix keeps the value from being empty, which Spark would store as NULL.
    rows = df.withColumn(PART, F.concat(F.lit("p"), part.cast("string")))
    if exists(spark, path):
        aside = fresh_dir(spark, "upsert")
        write_table(rows, aside)
        new = spark.read.parquet(aside)
        old = spark.read.schema(new.schema).parquet(path)
        touched = old.join(new.select(PART).distinct(), PART, "left_semi")
        rows = touched.join(new.select(*keys), list(keys), "left_anti").unionByName(new)
    writer = rows.select(*df.columns, PART).hint("rebalance", PART).write.mode("overwrite").partitionBy(PART)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    """The folder of one batch. Folders are named ``batch=<id>``, so reading the
    root adds the batch id as a partition column named ``batch``; the rows
    themselves do not carry it."""
    return f"{root}/batch={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Overwrite the folder of one batch; a retried batch replaces its own rows."""
    write_table(df, batch_path(root, batch_id))


def batch_of(folder: str) -> int:
    """The number of a batch's folder."""
    return int(folder.rsplit("=", 1)[1])


def newest_batch(spark: SparkSession, root: str) -> int:
    """The last batch that is completely written under ``root``, or -1."""
    batches = sorted((batch_of(name) for name in names(spark, root) if "=" in name), reverse=True)
    return next((b for b in batches if exists(spark, f"{batch_path(root, b)}/_SUCCESS")), -1)


def send_to_store(df: DataFrame, make_client, command: str = "SET") -> None:
    """Send ``(key, value)`` rows (``SET``) or ``(key, field, value)`` rows
    (``HSET``) to an external key-value store from the executors, one client per
    partition. ``make_client`` is a picklable factory returning an object with
    ``set(key, value)`` and ``hset(key, field, value)``. Rows must have unique keys
    (apply the latest-row operators first) so no two tasks write the same key."""

    def send(rows):
        client = make_client()
        try:
            for row in rows:
                if command == "HSET":
                    client.hset(row[0], row[1], row[2])
                else:
                    client.set(row[0], row[1])
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(send)
