"""Time columns of the viewing log: parsing time keys and rendering receive times.

All conversions are in UTC whatever the session time zone (see
:mod:`airtime.functions.times`). Time keys stay text everywhere else: they are
result keys, and invalid keys (minute 60, separators, ...) are still valid keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions import times as T
from airtime.operators import viewlog as VL


def parse_timestamps(log: DataFrame, pattern: str = T.REPORT_TIME_PATTERN) -> DataFrame:
    """``(seq, user_ts, ts)`` per accepted event; ``ts`` is NULL when the time key
    is not a real UTC time in exactly ``pattern``."""
    ts = T.parse_utc(F.col("user_ts"), pattern)
    return VL.accepted_events(log).select("seq", "user_ts", ts.alias("ts"))


def shift_epoch_millis(log: DataFrame, offset_ms: int = 1000) -> DataFrame:
    """``(seq, epoch_ms, shifted)``: receive time as epoch milliseconds (rounded
    down) and the instant ``offset_ms`` later."""
    ms = T.epoch_millis(F.col("published"))
    return log.select(
        "seq", ms.alias("epoch_ms"), T.from_epoch_millis(ms + F.lit(offset_ms)).alias("shifted")
    )


def calendar_parts(log: DataFrame) -> DataFrame:
    """``(seq, year, month, dayofweek, hour, minute, second, display)`` of each
    receive time, in UTC; weekday 1 is Sunday."""
    parts = T.utc_calendar_parts(F.col("published"))
    return log.select("seq", *[c.alias(name) for name, c in parts.items()])


def format_report_time(log: DataFrame) -> DataFrame:
    """``(seq, user_ts)``: each receive time as the 14-digit UTC time key."""
    return log.select("seq", T.format_utc(F.col("published")).alias("user_ts"))
