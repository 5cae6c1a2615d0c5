"""The rating job in runs, one per hour of the log, each going on from what the last one saved."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.operators import counters as C
from airtime.operators import viewlog as VL
from airtime.sinks.tables import batch_path, newest_batch, write_batch
from airtime.streaming.viewlog import RatingStream, rate_log_batch

REPORT_SCHEMA = (
    "run_hour TIMESTAMP, first_seq BIGINT, last_seq BIGINT, lines BIGINT, accepted BIGINT, "
    "added BIGINT, replaced BIGINT, total_viewers BIGINT"
)
HOUR = 3_600_000_000  # microseconds


def hour_starts(log: DataFrame) -> DataFrame:
    """``(hour, first_seq, next_seq)``: where each hour of the log begins and the next one does.

    A line belongs to the hour of the latest ``published`` among the lines up to it, so an hour
    begins with its first line unless a later hour has begun before. One row per hour is enough
    to tell, so no line is sorted. ``next_seq`` is NULL for the last hour.
    """
    micros = F.unix_micros("published")
    firsts = log.groupBy((micros - F.pmod(micros, F.lit(HOUR))).alias("hour")).agg(F.min("seq").alias("first_seq"))
    later = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    starts = firsts.withColumn("next_seq", F.min("first_seq").over(later))
    return starts.where("next_seq IS NULL OR first_seq < next_seq")


@dataclass(frozen=True)
class RatingRuns:
    """Hourly runs of the rating job under ``root``.

    Each run overwrites its own ratings and counters, which no run before reads, and writes its
    report last. The report is the saved position, so a run that failed on the way is repeated
    from the same state and leaves the same rows.
    """

    root: str

    @cached_property
    def job(self) -> RatingStream:
        return RatingStream(self.root)

    @property
    def reports(self) -> str:
        return f"{self.root}/runs"

    def finished(self, spark: SparkSession) -> DataFrame:
        """One row per finished run: what it read and changed."""
        if newest_batch(spark, self.reports) < 0:
            return spark.createDataFrame([], REPORT_SCHEMA)
        return spark.read.schema(f"{REPORT_SCHEMA}, batch BIGINT").parquet(self.reports).drop("batch")

    def run_new_hours(
        self, log: DataFrame, counters: DataFrame | None, store: DataFrame, open_hour: bool = False
    ) -> Iterator[int]:
        """Run the job for every hour that is complete (a later one has begun) and not yet done,
        yielding each run's number. ``open_hour`` includes the hour that the log ends in; lines
        that arrive for it afterwards make a run of their own.

        The first run starts from ``counters`` and ``store``, later ones from their predecessor.
        """
        spark = log.sparkSession
        number = newest_batch(spark, self.reports) + 1
        if number:
            report = spark.read.schema(REPORT_SCHEMA).parquet(batch_path(self.reports, number - 1))
            last = report.select("last_seq", F.unix_micros("run_hour").alias("hour")).first()
            log = log.where(F.col("seq") > last["last_seq"])
            # Lines that are late for their hour belong to the one that had begun.
            log = log.withColumn("published", F.greatest("published", F.timestamp_micros(F.lit(last["hour"]))))
        for hour, first, end in sorted(map(tuple, hour_starts(log).collect())):
            if end is None and not open_hour:
                return
            lines = log.where(F.col("seq") >= first)
            self.run(lines if end is None else lines.where(F.col("seq") < end), number, hour, counters, store)
            yield number
            number += 1

    def run(self, lines: DataFrame, number: int, hour: int, counters: DataFrame | None, store: DataFrame) -> None:
        """Run number ``number`` over its ``lines``: rate them, save counters and ratings, report."""
        spark = lines.sparkSession
        rate_log_batch(lines, number, self.job, counters)
        after = spark.read.parquet(batch_path(self.job.counters, number))
        rated = spark.read.parquet(batch_path(self.job.ratings.changes, number)).select("user_ts", "channel")
        known = self.job.ratings.keys(spark, store, number - 1)
        accepted = VL.accepted_events(lines).agg(F.count(F.lit(1))).scalar()
        changed = rated.agg(F.count(F.lit(1))).scalar()
        replaced = rated.join(known, ["user_ts", "channel"], "left_semi").agg(F.count(F.lit(1))).scalar()
        report = lines.agg(
            F.timestamp_micros(F.lit(hour)).alias("run_hour"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("lines"),
        )
        totals = C.opening_total(after).agg(F.coalesce(F.sum("viewers"), F.lit(0))).scalar()
        counted = report.select(
            "*",
            accepted.alias("accepted"),
            (changed - replaced).alias("added"),
            replaced.alias("replaced"),
            totals.alias("total_viewers"),
        )
        write_batch(counted, self.reports, number)
