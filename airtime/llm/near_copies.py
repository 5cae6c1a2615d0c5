"""Groups of nearly equal texts, found by SetSketch registers and confirmed on full sets.

A text's set holds its distinct shingles. Its registers are exponentially spaced levels of
truncated minima, one hash function each: the registers of a union are the larger of each pair,
and two sets agree on a register about as often as they share elements. Texts that agree on all
registers of any band become candidates. In each group of candidates the similarity is first
estimated from how many registers are larger, smaller and equal (maximum likelihood, given
both set sizes), then computed from the sets themselves.

Texts with equal sets count once. Candidates gather around the smallest id that they share a
band with; a group larger than ``BLOCK`` is compared block by block in separate tasks. Only as
many links leave a group as connect it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.components import components
from airtime.llm.rows import quoted, read, stored, with_result

BANDS, BAND_ROWS = 40, 6  # misses a pair of similarity 0.85 once in 10^8, one of 0.8 once in 10^5
REGISTERS = BANDS * BAND_ROWS
LEVEL, RATE = 1.001, 20.0  # ratio of neighbouring levels, and the rate of the first
DEVIATIONS = 7.0  # standard errors by which an estimate may fall short of the threshold
BLOCK = 4096
CHUNK = 4096  # shingles hashed at once

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(11)
FACTORS = _random.integers(0, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, REGISTERS, np.uint32)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, or of all words if fewer.
    Words lie between spaces and ASCII control spaces, after A-Z are lower-cased."""
    words = (text or "").encode().translate(LOWER).split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), size)] if words else [], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = len(words) - size + 1
    found = np.zeros(runs, np.uint64)
    for i in range(size):
        found = mix(found + hashed[i : i + runs])
    return np.unique(found)


def registers(elements: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a set that isn't empty."""
    low = elements.astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), CHUNK):
        hashed = FACTORS[:, None] * low[i : i + CHUNK] + OFFSETS[:, None]
        least = np.minimum(least, hashed.min(1))
    # The least of n uniform numbers, as the least of n exponential ones, by levels.
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(1 - np.log(exponential / RATE) / np.log(LEVEL), 0, 65535).astype(np.uint16)


def similarities(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of one set to others, from registers and set sizes."""
    larger, smaller = (own > others).sum(1), (own < others).sum(1)
    equal = REGISTERS - larger - smaller
    u, v = size / (size + sizes), sizes / (size + sizes)
    # Where the derivative of the log-likelihood is zero.
    b = equal * (u * u + v * v) + larger * v * v + smaller * u * u
    return (b - np.sqrt(np.maximum(b * b - 4 * REGISTERS * equal * (u * v) ** 2, 0))) / (2 * REGISTERS * u * v)


def link(ids: list[int], sketches: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what pairs of sufficient similarity connect, each from a smallest id."""
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(ids))  # by position; members of a group share a number
    least = percent / 100 - DEVIATIONS * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    for i in range(1, len(ids)):
        likely = similarities(sketches[i], sizes[i], sketches[:i], sizes[:i])
        likely[100 * np.minimum(sizes[:i], sizes[i]) < percent * np.maximum(sizes[:i], sizes[i])] = 0
        for j in np.argsort(-likely)[: (likely >= least).sum()].tolist():
            if group[i] != group[j]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    group[group == group[i]] = group[j]
    first: dict[int, int] = {}
    for i in np.argsort(ids).tolist():
        first.setdefault(group[i], ids[i])
    return [(first[g], i) for g, i in zip(group.tolist(), ids) if first[g] != i]


def near_copies(
    docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(id, n_shingles, component)`` per row: the smallest id that the row is connected with by
    texts whose sets of ``size``-word shingles share ``percent`` % of their union or more.

    A text of fewer words has all of them as its one shingle. A null or blank text has none and
    stays alone. Rows without an id have no component. Repeated ids count as one text each.
    """

    def sketch():
        def of(value):
            found = shingles(value, size)
            if not len(found):
                return {"n": 0, "digest": None, "bands": []}
            bands = registers(found).reshape(BANDS, BAND_ROWS)
            keys = [xxhash.xxh3_64_intdigest(band.tobytes(), i) - (1 << 63) for i, band in enumerate(bands)]
            return {"n": len(found), "digest": xxhash.xxh3_128_digest(found.tobytes()), "bands": keys}

        return of

    source = docs.select(F.col(quoted(doc_id)).cast("bigint").alias("id"), F.col(quoted(text)).alias("text"))
    kind = "struct<n: bigint, digest: binary, bands: array<bigint>>"
    sketched = stored(with_result(source, "text", "s", kind, sketch, ["id"]).select("id", "s.*"), "sketches")
    distinct = sketched.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"))

    # Who shares a band with whom: everyone with the smallest id there.
    banded = sketched.join(distinct.select(F.col("first").alias("id")), "id", "left_semi")
    banded = banded.select("id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    near = banded.join(leaders.where("leader != last"), "band").select("leader", "id").distinct()
    near = stored(near, "candidates")
    blocks = near.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    groups = (
        near.join(blocks, "leader")
        .select("id", "leader", own.alias("own"), other.alias("other"))
        .select("id", F.struct("leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("g"))
        .groupBy("id")
        .agg(F.collect_list("g").alias("groups"))
    )

    def full():
        def of(value):
            found = shingles(value, size)
            return {"registers": registers(found).tobytes(), "elements": found.tobytes()}

        return of

    texts = source.join(groups.hint("shuffle_hash"), "id")
    sets = with_result(texts, "text", "s", "struct<registers: binary, elements: binary>", full, ["id", "groups"])

    def linked(table: pa.Table) -> pa.Table:
        rows = {i: (r, e) for i, r, e in zip(*(table[c].to_pylist() for c in ("id", "registers", "elements")))}
        sketches = np.stack([np.frombuffer(r, np.uint16) for r, _ in rows.values()])
        found = link([*rows], sketches, [np.frombuffer(e, np.uint64) for _, e in rows.values()], percent)
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    links = (
        sets.select(F.explode("groups").alias("g"), "id", "s.*")
        .select("g.*", "id", "registers", "elements")
        .groupBy("leader", "i", "j")
        .applyInArrow(linked, "a bigint, b bigint")
    )
    joined = components(links)
    classes = distinct.join(joined.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component")
    )
    return sketched.join(classes, "digest", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of three-word shingles, the smallest id among its near copies
    (85 % or more in common), and whether it is the one to keep."""
    return near_copies(read(spark, tables_dir, "documents"), 3, 85).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
