"""Expressions over raw viewing-log lines.

A viewing-log line is eight text fields joined by ``|``, with no header, quoting or
escaping. Trailing empty fields are not counted: the line is stripped of every
trailing ``|`` before it is split, so ``a|b|c|d|e|f|g|h||`` has eight fields and
``a|b|c|d|e|f|g|`` has seven.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a viewing-log line, in the order they appear on the line.
LOG_FIELDS = ("vod_type", "action", "mac", "pl", "pt", "channel", "user_ts", "album_id")

SEPARATOR = "|"

# Acceptance rules of the rating job: live programmes (type compared upper-cased),
# the rated action code, and the play states that start or stop viewing.
LIVE_TYPE = "LIVOD"
RATED_ACTION = "5"
START_STATES = ("0",)
STOP_STATES = ("1", "2")

# Rejection reasons, in the order the checks are applied.
REASON_NULL = "null"
REASON_FIELD_COUNT = "field_count"
REASON_NOT_LIVE = "not_live"
REASON_PLAY_STATE = "play_state"
REJECTION_REASONS = (REASON_NULL, REASON_FIELD_COUNT, REASON_NOT_LIVE, REASON_PLAY_STATE)


def split_fields(msg: Column) -> Column:
    """Split a line into its fields after dropping trailing separators.

    Spark's ``split`` keeps trailing empty strings, so the trailing separators are
    trimmed first. A ``\\r\\n`` ending is not a separator and stays in the last field.
    """
    return F.split(F.rtrim(msg, F.lit(SEPARATOR)), r"\|", -1)


def field(fields: Column, name: str) -> Column:
    """The named field of a split line (NULL when the line is too short)."""
    return F.get(fields, LOG_FIELDS.index(name))


def is_live_action(vod_type: Column, action: Column) -> Column:
    """Live type in any letter case, and exactly the rated action. No trimming."""
    return (F.upper(vod_type) == F.lit(LIVE_TYPE)) & (action == F.lit(RATED_ACTION))


def play_state_delta(pt: Column) -> Column:
    """+1 for a start, -1 for a stop, NULL for any other play state."""
    return (
        F.when(pt.isin(*START_STATES), F.lit(1))
        .when(pt.isin(*STOP_STATES), F.lit(-1))
        .otherwise(F.lit(None).cast("int"))
    )


def rejection_reason(msg: Column, fields: Column) -> Column:
    """The first acceptance rule a line fails, or NULL for an accepted line."""
    return (
        F.when(msg.isNull(), F.lit(REASON_NULL))
        .when(F.size(fields) != len(LOG_FIELDS), F.lit(REASON_FIELD_COUNT))
        .when(
            ~is_live_action(field(fields, "vod_type"), field(fields, "action")),
            F.lit(REASON_NOT_LIVE),
        )
        .when(play_state_delta(field(fields, "pt")).isNull(), F.lit(REASON_PLAY_STATE))
    )


def is_accepted(fields: Column) -> Column:
    """True for a split line that the rating job accepts: eight fields, live type
    with the rated action, and a start or stop play state."""
    return (
        (F.size(fields) == len(LOG_FIELDS))
        & is_live_action(field(fields, "vod_type"), field(fields, "action"))
        & field(fields, "pt").isin(*START_STATES, *STOP_STATES)
    )


def holds(fields: Column, predicate) -> Column:
    """``predicate(fields)`` with the split evaluated once.

    Pushing a filter below the projection that splits the line would otherwise
    repeat the split for every condition that reads a field; binding the split
    array to a lambda variable (``exists`` over a one-element array) keeps it to
    one evaluation per line, about half the parsing cost.
    """
    return F.exists(F.array(fields), predicate)


def join_fields(*cols: Column) -> Column:
    """Join fields into a line; a NULL field is written as '' so later fields keep
    their positions (``concat_ws`` alone would skip it)."""
    return F.concat_ws(SEPARATOR, *[F.coalesce(c, F.lit("")) for c in cols])
