"""A rating store as a base table with batches of changes on top.

Each batch of a rating job overwrites its own folder, so a repeated batch leaves the same
ratings. Readers merge the base with the batches that it doesn't hold yet. Folding writes a new
base completely and then switches readers to it by one small record, so they see the same
ratings before, during and after it, and a fold that fails on the way changes nothing.

::

    <root>/ratings/batch=<id>   changes of one batch
    <root>/bases/<name>         whole stores
    <root>/current/fold=<n>     which base counts, and the last batch in it; the highest n holds
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import ratings as R
from airtime.sinks.files import exists, remove
from airtime.sinks.tables import batch_of, batch_path, newest_batch, write_batch, write_table

CHANGE_SCHEMA = "user_ts STRING, channel STRING, seq BIGINT, album_id STRING, rating DOUBLE, batch BIGINT"
BASE_SCHEMA = "user_ts STRING, channel STRING, album_id STRING, rating DOUBLE, payload STRING"
CURRENT_SCHEMA = "base STRING, last_batch BIGINT, fold BIGINT"


@dataclass(frozen=True)
class RatingStore:
    """The store under ``root``. ``first`` in its methods is the store that the job started
    from ``(user_ts, channel, payload)``; it counts until the first fold."""

    root: str
    made: set[str] = field(default_factory=set, compare=False, repr=False)

    @property
    def changes(self) -> str:
        return f"{self.root}/ratings"

    def write(self, latest: DataFrame, batch_id: int) -> None:
        """Store the latest ratings of one batch; a repeated batch replaces its own."""
        self.made.add(batch_path(self.changes, batch_id))
        write_batch(latest, self.changes, batch_id)

    def current(self, spark: SparkSession) -> tuple[str | None, int, int]:
        """The base that counts (None before the first fold), the last batch that it holds, and
        the number of folds so far."""
        if not exists(spark, f"{self.root}/current"):
            return None, -1, 0
        folds = spark.read.schema(CURRENT_SCHEMA).parquet(f"{self.root}/current")
        last = folds.agg(F.max(F.struct("fold", "base", "last_batch")).alias("last")).first()["last"]
        return (None, -1, 0) if last is None else (last["base"], last["last_batch"], last["fold"] + 1)

    def base(self, spark: SparkSession, first: DataFrame) -> DataFrame:
        """The base alone, without the batches on top."""
        path, _, _ = self.current(spark)
        return first if path is None else spark.read.schema(BASE_SCHEMA).parquet(path)

    def _layers(self, spark: SparkSession, first: DataFrame, upto: int | None) -> tuple[DataFrame, DataFrame]:
        path, folded, _ = self.current(spark)
        if upto is not None and upto < folded:
            raise ValueError(f"the base already holds batch {folded}")
        base = first if path is None else spark.read.schema(BASE_SCHEMA).parquet(path)
        if not exists(spark, self.changes):
            return base, spark.createDataFrame([], CHANGE_SCHEMA)
        changes = spark.read.schema(CHANGE_SCHEMA).parquet(self.changes).where(F.col("batch") > folded)
        return base, changes if upto is None else changes.where(F.col("batch") <= upto)

    def read(self, spark: SparkSession, first: DataFrame, upto: int | None = None) -> DataFrame:
        """``user_ts, channel, album_id, rating, payload``: the ratings after batch ``upto``, or
        after the last one. Later batches win."""
        base, changes = self._layers(spark, first, upto)
        return R.merge_into_store(base, changes, order=("batch", "seq"))

    def keys(self, spark: SparkSession, first: DataFrame, upto: int) -> DataFrame:
        """``(user_ts, channel)`` of the ratings after batch ``upto``, possibly repeated."""
        base, changes = self._layers(spark, first, upto)
        return base.select("user_ts", "channel").union(changes.select("user_ts", "channel"))

    def fold(self, spark: SparkSession, first: DataFrame, upto: int | None = None) -> str:
        """Put every complete batch (up to ``upto``) into a new base and switch readers to it.
        Returns the base's path.

        What the fold before has replaced is dropped first, so readers that began before a fold
        have until the next one to finish. :meth:`drop_folded` drops the rest.
        """
        self.drop_folded(spark)
        path, folded, folds = self.current(spark)
        last = newest_batch(spark, self.changes) if upto is None else upto
        if path is not None and last <= folded:
            return path
        new = f"{self.root}/bases/{uuid.uuid4().hex}"
        self.made.add(new)
        write_table(self.read(spark, first, last), new)
        record = spark.range(1).select(F.lit(new).alias("base"), F.lit(last).cast("bigint").alias("last_batch"))
        write_table(record.coalesce(1), f"{self.root}/current/fold={folds}")
        return new

    def drop_folded(self, spark: SparkSession) -> None:
        """Remove the batches that the base holds, and bases that no longer count.

        Only folders that this run wrote are removed. Those of an earlier run, before a restart,
        stay where they are and are no longer read."""
        path, folded, _ = self.current(spark)
        for folder in sorted(self.made):
            is_base = folder.startswith(f"{self.root}/bases/")
            if folder != path if is_base else batch_of(folder) <= folded:
                remove(spark, folder)
                self.made.discard(folder)
