"""Credentials in texts: where they are, and texts without them.

One Aho-Corasick pass over the lower-cased text finds every keyword; a regular
expression is tried only where a keyword begins. Kinds of finding:

``assign``  a password, secret, token or API key being given a value of 6 characters or more
``access``  an access key id: ``AKIA`` and capitals or digits, 20 characters or more
``hex``     24 or more lower-case hexadecimal digits; every run of four is a keyword
``github``, ``npm``  tokens whose last six characters are the CRC-32 of the 30 before them,
            in base 62; others of that shape are left alone
"""

from __future__ import annotations

import re
import zlib
from itertools import product

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.rows import quoted, read, with_result

FOUND = "array<struct<kind: string, start: int, end: int>>"

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CHECKED = re.compile(r"(?:gh[opusr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def checksum(entropy: str) -> str:
    """The CRC-32 of a token's random part as six base-62 digits."""
    value, digits = zlib.crc32(entropy.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


# For each kind, in the order of ties: its pattern, its keywords (for hex, every four digits),
# and the test a match must pass.
KINDS = {
    "assign": (ASSIGN, ("password", "passwd", "secret", "token", "api_key", "apikey"), lambda m: len(m[2]) >= 6),
    "access": (ACCESS, ("akia",), lambda m: len(m[0]) >= 20),
    "hex": (HEX, (), lambda m: len(m[0]) >= 24),
    "github": (CHECKED, ("gho_", "ghp_", "ghu_", "ghs_", "ghr_"), lambda m: checksum(m[1]) == m[2]),
    "npm": (CHECKED, ("npm_",), lambda m: checksum(m[1]) == m[2]),
}


class Finder:
    def __init__(self):
        self.keywords = ahocorasick.Automaton()
        for kind, (_, keywords, _) in KINDS.items():
            for keyword in keywords or map("".join, product("0123456789abcdef", repeat=4)):
                self.keywords.add_word(keyword, (kind, len(keyword) - 1))
        self.keywords.make_automaton()

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of each secret, by start and kind; none overlap within a kind."""
        if not text:
            return []
        lowered = text.encode().translate(LOWER).decode()
        searched = dict.fromkeys(KINDS, 0)  # up to here, the kind's matches are known
        found = []
        for last, (kind, back) in self.keywords.iter(lowered):
            start = last - back
            if start < searched[kind]:
                continue
            pattern, _, passes = KINDS[kind]
            if match := pattern.match(text, start):
                searched[kind] = match.end()
                if passes(match):
                    found.append((kind, start, match.end()))
        order = list(KINDS)
        return sorted(found, key=lambda f: (f[1], order.index(f[0])))

    def redact(self, text: str | None, mark: str) -> str | None:
        """The text with every secret, or run of overlapping ones, replaced by ``mark``."""
        kept, at = [], 0
        for _, start, end in self.find(text):
            if start >= at:
                kept += [text[at:start], mark]
            at = max(at, end)
        return "".join(kept) + text[at:] if kept else text


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets", keep=None) -> DataFrame:
    """Each row's secrets in column ``out``, with positions in code points (end exclusive).
    A null or empty text has none."""

    def make():
        find = Finder().find
        return lambda value: [dict(zip(("kind", "start", "end"), f)) for f in find(value)]

    return with_result(docs, text, out, FOUND, make, keep)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The rows with each secret in column ``text`` replaced by ``mark``; null stays null."""

    def make():
        finder = Finder()
        return lambda value: finder.redact(value, mark)

    return with_result(docs, text, text, "string", make).select(*map(quoted, docs.columns))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of secrets of each main kind, a digest of those, and all spans."""
    found = find_secrets(read(spark, tables_dir, "documents"), keep=["doc_id"])
    main = ["assign", "access", "hex"]

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *map(count, main),
        F.sha2(listed(F.filter("secrets", lambda s: s.kind.isin(main))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
