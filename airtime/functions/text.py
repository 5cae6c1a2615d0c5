"""Text expressions for message topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default wrapping of relayed messages: a prefix with no space after it, and a
# suffix of one space, a dot and a semicolon.
RELAY_PREFIX = "I'm"
RELAY_SUFFIX = " .;"


def decode_utf8(value: Column) -> Column:
    """Decode binary payloads as UTF-8, replacing each maximal ill-formed byte
    subsequence with one U+FFFD (the Unicode standard's recommended practice).

    ``decode`` raises on bad bytes and a bare cast keeps them; ``make_valid_utf8``
    repairs the cast string. An empty payload gives ''. NULL stays NULL.
    """
    return F.make_valid_utf8(value.cast("string"))


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def decorate(msg: Column, prefix: str = RELAY_PREFIX, suffix: str = RELAY_SUFFIX) -> Column:
    """prefix + msg + suffix, untrimmed."""
    return F.concat(F.lit(prefix), msg, F.lit(suffix))
