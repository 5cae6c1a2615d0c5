"""Validation and parsing of raw viewing-log lines.

Input: a log table ``(seq BIGINT, msg STRING, ...)`` where ``seq`` gives arrival
order. A line is *accepted* when it has exactly eight fields, is of live type with
the rated action, and its play state starts or stops viewing. Every other line is
*rejected* with the first rule it fails. All checks compare raw text: nothing is
trimmed, and only the live type ignores letter case.

These are narrow transformations (no shuffle); filters on the parsed text cannot
reach the Parquet scan, but ``msg IS NOT NULL`` does, and only the columns a caller
keeps are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions import viewlog as V
from airtime.functions import times as T

_FIELDS = "_fields"


def _with_fields(log: DataFrame) -> DataFrame:
    return log.withColumn(_FIELDS, V.split_fields(F.col("msg")))


def _expand(df: DataFrame, keep: list[str]) -> DataFrame:
    fields = F.col(_FIELDS)
    return df.select(*keep, *[V.field(fields, name).alias(name) for name in V.LOG_FIELDS])


def filter_well_formed(log: DataFrame) -> DataFrame:
    """Lines with exactly eight fields (after trailing separators are dropped);
    ``seq`` and ``msg`` unchanged. NULL lines are dropped."""
    return (
        log.where(F.col("msg").isNotNull())
        .where(F.size(V.split_fields(F.col("msg"))) == len(V.LOG_FIELDS))
        .select("seq", "msg")
    )


def parse_view_log(log: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Well-formed lines split into the eight named text columns by position."""
    df = _with_fields(log.where(F.col("msg").isNotNull()))
    df = df.where(F.size(F.col(_FIELDS)) == len(V.LOG_FIELDS))
    return _expand(df, list(keep))


def filter_live_actions(events: DataFrame) -> DataFrame:
    """Parsed events of live type (any case) with exactly the rated action."""
    return events.where(V.is_live_action(F.col("vod_type"), F.col("action")))


def with_delta(events: DataFrame) -> DataFrame:
    """Add the viewer change of each play state and drop events whose play state
    neither starts nor stops viewing."""
    return events.withColumn("delta", V.play_state_delta(F.col("pt"))).where(F.col("delta").isNotNull())


def accepted_events(log: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The accepted events of a log with their ``delta`` (+1 start, -1 stop), the
    eight raw fields, and the ``keep`` columns of the log.

    The same rows as :func:`with_delta` of :func:`filter_live_actions` of
    :func:`parse_view_log`, with every rule checked in one filter on the split line.
    """
    df = _with_fields(log.where(F.col("msg").isNotNull()))
    df = df.where(V.holds(F.col(_FIELDS), V.is_accepted))
    fields = F.col(_FIELDS)
    return df.select(
        *keep,
        *[V.field(fields, name).alias(name) for name in V.LOG_FIELDS],
        V.play_state_delta(V.field(fields, "pt")).alias("delta"),
    )


def play_state_delta(log: DataFrame) -> DataFrame:
    """``(seq, channel, user_ts, album_id, pt, delta)`` per accepted event."""
    return accepted_events(log).select("seq", "channel", "user_ts", "album_id", "pt", "delta")


def project_rating_keys(log: DataFrame) -> DataFrame:
    """Programme, channel and time key of each accepted event; no deduplication."""
    return accepted_events(log).select("seq", "user_ts", "channel", "album_id")


def classify_lines(log: DataFrame, keep: tuple[str, ...] = ("seq", "msg")) -> DataFrame:
    """Every line with its eight fields, ``delta`` and ``reason`` (NULL when the
    line is accepted). One pass serves both the accepted table and quarantine."""
    df = _with_fields(log)
    fields = F.col(_FIELDS)
    return df.select(
        *keep,
        *[V.field(fields, name).alias(name) for name in V.LOG_FIELDS],
        V.play_state_delta(V.field(fields, "pt")).alias("delta"),
        V.rejection_reason(F.col("msg"), fields).alias("reason"),
    )


def quarantine(log: DataFrame) -> DataFrame:
    """Rejected lines: ``seq``, ``msg`` (NULL kept) and the first failed rule.
    The rejection test splits each line once (see :func:`V.holds`)."""
    msg = F.col("msg")
    rejected = V.holds(F.col(_FIELDS), lambda f: V.rejection_reason(msg, f).isNotNull())
    df = _with_fields(log).where(rejected)
    return df.select("seq", "msg", V.rejection_reason(msg, F.col(_FIELDS)).alias("reason"))


def quality_report(log: DataFrame) -> DataFrame:
    """Line counts per outcome: 'accepted' and each rejection reason, 0 if none.

    One aggregation pass with conditional counts; the five rows are then built with
    ``stack``, so no outcome can go missing.
    """
    reason = V.rejection_reason(F.col("msg"), V.split_fields(F.col("msg")))
    outcomes = ("accepted",) + V.REJECTION_REASONS
    counts = log.select(F.coalesce(reason, F.lit("accepted")).alias("outcome")).agg(
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in outcomes]
    )
    stack = ", ".join(f"'{o}', `{o}`" for o in outcomes)
    return counts.select(F.expr(f"stack({len(outcomes)}, {stack}) AS (outcome, lines)"))


def format_view_log(events: DataFrame) -> DataFrame:
    """Events back to pipe-separated lines, the inverse of :func:`parse_view_log`."""
    return events.select("seq", V.join_fields(*[F.col(c) for c in V.LOG_FIELDS]).alias("msg"))


def invalid_time_keys(log: DataFrame, pattern: str = T.REPORT_TIME_PATTERN) -> DataFrame:
    """Accepted events whose time key is not a valid time in ``pattern``."""
    return (
        accepted_events(log)
        .where(T.parse_utc(F.col("user_ts"), pattern).isNull())
        .select("seq", "channel", "user_ts")
    )


def late_events(log: DataFrame, max_lag_seconds: int = 60) -> DataFrame:
    """Accepted events whose client time lies more than ``max_lag_seconds`` before
    the broker's receive time. Unreadable time keys are left out."""
    ev = accepted_events(log, keep=("seq", "published")).withColumn(
        "_ts", T.parse_utc(F.col("user_ts"))
    )
    lag = T.whole_seconds_between(F.col("published"), F.col("_ts"))
    return (
        ev.where(F.col("_ts").isNotNull())
        .select("seq", "channel", "user_ts", "published", lag.alias("lag_seconds"))
        .where(F.col("lag_seconds") > F.lit(max_lag_seconds))
    )
