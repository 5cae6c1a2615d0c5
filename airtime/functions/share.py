"""Audience share, its two-decimal rating, and the stored rating JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of the stored rating object: time key, channel, programme, rounded share.
PAYLOAD_KEYS = ("userTs", "chnName", "albumId", "audienceRatingPercent")


def audience_share(channel_viewers: Column, total_viewers: Column) -> Column:
    """Channel count / total count in double precision; NULL for a zero total.

    A fraction, not a percent. Counts may be negative, so the share may be negative
    or above 1.
    """
    return F.try_divide(channel_viewers.cast("double"), total_viewers.cast("double"))


def round_share(share: Column) -> Column:
    """Round to two decimals, ties away from zero, on the exact binary value.

    ``round`` first turns the double into its shortest decimal text, so 3/40
    (stored just below 0.075) would become 0.08; the exact value rounds to 0.07.
    With ``k = floor(100 a)`` for ``a = |x|``, the result rounds up exactly when
    ``200 a >= 2k + 1``. ``200 a`` is evaluated as ``128 a + 64 a + 8 a`` with
    ``2k + 1`` subtracted first: multiplying by a power of two is exact and, near a
    tie, every addition cancels without rounding error, so the comparison is exact.
    The final ``+ 0.0`` turns -0.0 into 0.0. NULL stays NULL.
    """
    a = F.abs(share)
    k = F.floor(a * F.lit(100.0)).cast("double")
    up = ((a * F.lit(128.0) - (k * F.lit(2.0) + F.lit(1.0))) + a * F.lit(64.0)) + a * F.lit(8.0)
    units = k + F.when(up >= F.lit(0.0), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.signum(share) * units / F.lit(100.0) + F.lit(0.0)


def rating_payload(user_ts: Column, channel: Column, album_id: Column, rating: Column) -> Column:
    """The stored JSON object of one rating; a NULL member is written as ``null``."""
    return F.to_json(
        F.struct(
            user_ts.alias(PAYLOAD_KEYS[0]),
            channel.alias(PAYLOAD_KEYS[1]),
            album_id.alias(PAYLOAD_KEYS[2]),
            rating.cast("double").alias(PAYLOAD_KEYS[3]),
        ),
        {"ignoreNullFields": "false"},
    )


def parse_payload(payload: Column) -> Column:
    """Parse a JSON payload once into a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(payload)


def _is_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL"
    )


def payload_string(doc: Column, key: str) -> Column:
    """A string member of a parsed payload; NULL when it is absent or not a string.
    Escapes such as ``\\/`` and ``\\u65b0`` are already decoded by the parser."""
    value = F.try_variant_get(doc, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def payload_number(doc: Column, key: str) -> Column:
    """A numeric member of a parsed payload as a double; NULL otherwise."""
    value = F.try_variant_get(doc, f"$.{key}", "variant")
    return F.when(_is_number(value), F.try_variant_get(value, "$", "double"))
