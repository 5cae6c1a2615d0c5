"""Time expressions that do not depend on the session time zone.

Log time keys and receive times are UTC. Spark parses and formats timestamps in
the session zone, so these helpers pin UTC explicitly: parsing appends a ``+0000``
offset to the text, and formatting first turns the instant into a UTC wall-clock
``TIMESTAMP_NTZ`` (epoch + microseconds), whose fields and text are zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the log time key: 14 zero-padded digits, year to second.
REPORT_TIME_PATTERN = "yyyyMMddHHmmss"
DISPLAY_PATTERN = "yyyy-MM-dd HH:mm:ss"



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def parse_utc(text: Column, pattern: str = REPORT_TIME_PATTERN) -> Column:
    """Read text with a fixed layout as a UTC instant; NULL for anything that is not
    a real calendar time in exactly that layout (minute 60, separators, other
    lengths, zone letters, '')."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(pattern + "Z"))
    # The parser also reads signed and longer years.
    return F.when((F.length(text) == len(pattern)) & text.rlike("^[0-9]"), parsed)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 UTC, rounded down."""
    return F.unix_millis(ts)


def from_epoch_millis(ms: Column) -> Column:
    """The instant ``ms`` milliseconds after the epoch."""
    return F.timestamp_millis(ms)


def format_utc(ts: Column, pattern: str = REPORT_TIME_PATTERN) -> Column:
    """Render an instant in UTC with a fixed layout (fractions dropped)."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, weekday (1 = Sunday), hour, minute, whole second and display
    text of an instant, in UTC."""
    wall = utc_wall_clock(ts)
    return {
        "year": F.year(wall),
        "month": F.month(wall),
        "dayofweek": F.dayofweek(wall),
        "hour": F.hour(wall),
        "minute": F.minute(wall),
        "second": F.second(wall).cast("int"),
        "display": F.date_format(wall, DISPLAY_PATTERN),
    }


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in whole seconds, rounded down (also when negative)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    whole = micros - F.pmod(micros, F.lit(1_000_000))
    return (whole / F.lit(1_000_000)).cast("bigint")
