"""Passages that repeat across texts, found from hashes of short stretches of them.

Every ``LENGTH``-byte string belongs to the ``GRAM``-byte string with the least hash inside it,
so equal strings belong to equal grams wherever they stand. Neighbouring strings of one gram
form a stretch, and only 128 bits per stretch are sorted, through Spark's disk-backed sort:

1. A stretch that occurs in several texts is repeated in all but the first of them.
2. Where different stretches of one gram occur, the first text of each is compared string by
   string with those before it, in a stream sorted by gram and text. Strings of a crowded gram
   are sorted one by one instead, so that no task holds many.
3. What holds for a stretch is carried over to the strings it was sampled from.

Of the 128 bits, 48 tell the gram and 80 the stretch's bytes. Stretches of unlike grams are never
taken for one another on fewer than 128 bits, and those of one gram on fewer than 80: in 100 TB of
text with a thousand million surroundings of each common phrase, none is to be expected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.rows import quoted, read, stored, with_result

LENGTH, GRAM = 50, 20
STRINGS = LENGTH - GRAM + 1  # most strings in a stretch; fewer than the bits of a mask
CROWDED = 4096  # stretches of one gram in all texts
PIECE = 1 << 20  # bytes of a text looked at together

TAG = 16  # bits of a stretch's tag that tell its bytes; the others tell its gram


class Rolling:
    """Hashes of any part of a piece, as differences of running sums modulo 2^64."""

    def __init__(self, base: int, seed: int):
        self.powers, self.inverses = (
            np.cumprod(np.r_[np.uint64(1), np.full(PIECE + LENGTH, b, np.uint64)]) for b in (base, pow(base, -1, 1 << 64))
        )
        self.bytes = np.random.default_rng(seed).integers(0, 1 << 63, 256).astype(np.uint64)

    def sums(self, piece: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(self.bytes[piece] * self.powers[: len(piece)], out=sums[1:])
        return sums

    def parts(self, sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix((sums[starts + lengths] - sums[starts]) * self.inverses[starts] + lengths.astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


FIRST, SECOND = Rolling(0x9E3779B97F4A7C15, 5), Rolling(0xD1342543DE82EF95, 6)


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(tag, key, start, strings) of each stretch. The tag's upper 48 bits tell the gram; its other
    bits and the key tell the stretch's bytes."""
    found = []
    for at in range(0, len(text) - LENGTH + 1, PIECE):
        piece = np.frombuffer(text, np.uint8, min(len(text) - at, PIECE + LENGTH - 1), at)
        sums = FIRST.sums(piece)
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * FIRST.inverses[: len(piece) - GRAM + 1])
        least, width = grams, 1  # the least hash of `width` grams, doubled up to STRINGS
        while 2 * width <= STRINGS:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = STRINGS - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        position = np.arange(len(least))
        change = np.r_[True, least[1:] != least[:-1]]
        begun = np.maximum.accumulate(np.where(change, position, 0))
        starts = np.flatnonzero((position - begun) % STRINGS == 0)
        counts = np.diff(starts, append=len(least))
        lengths, bits = counts + LENGTH - 1, np.uint64(TAG)
        keys = FIRST.parts(sums, starts, lengths)
        more = SECOND.parts(SECOND.sums(piece), starts, lengths) >> np.uint64(64 - TAG)
        tags = mix(least[starts]) >> bits << bits | more
        found.append((tags.view(np.int64), keys.view(np.int64), starts + at, counts))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def without(text: bytes, marked_tags: np.ndarray, marked: np.ndarray, masks: np.ndarray) -> dict:
    """The text without the strings whose bits are set in their stretch's mask (-1: all)."""
    cover = np.zeros(len(text) + 1, np.int32)
    if len(marked):
        tags, keys, starts, counts = stretches(text)
        marked, first, same = np.unique(marked, return_index=True, return_inverse=True)
        tag_of, joined = marked_tags[first], np.zeros(len(marked), np.int64)
        np.bitwise_or.at(joined, same, np.where(tag_of[same] == marked_tags, masks, 0))
        at = np.searchsorted(marked, keys).clip(max=len(marked) - 1)
        masks = np.where((marked[at] == keys) & (tag_of[at] == tags), joined[at], 0)
        whole = masks == -1
        np.add.at(cover, starts[whole], 1)
        np.add.at(cover, starts[whole] + counts[whole] + LENGTH - 1, -1)
        some = np.flatnonzero(~whole & (masks != 0))
        stretch, string = np.nonzero(masks[some, None] >> np.arange(STRINGS) & 1)
        np.add.at(cover, starts[some[stretch]] + string, 1)
        np.add.at(cover, starts[some[stretch]] + string + LENGTH, -1)
    removed = cover[:-1].cumsum() > 0
    spans = int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum())
    kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
    return {"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": spans, "kept": kept}


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` per row: what is left of the text's UTF-8 bytes
    without every 50-byte string that also starts in a text with a smaller id.

    Strings are judged on the texts as given, and never reach from one text into another. Null
    counts as empty. Rows without an id keep their text and take none away; rows that repeat an
    id are treated as one text each and don't shorten each other.
    """
    source = docs.select(F.col(quoted(doc_id)).cast("bigint").alias("id"), F.col(quoted(text)).alias("text"))
    # Texts are shuffled twice, so they are packed.
    pack = lambda: lambda value: zstandard.compress((value or "").encode(), 3)
    packed = with_result(source, "text", "packed", "binary", pack, ["id"])

    def sample(batches):
        for batch in batches:
            for i, value in zip(*batch.columns):
                tags, keys, *_ = stretches(value.as_py().encode())
                keys, first = np.unique(keys, return_index=True)
                columns = np.full(len(keys), i.as_py()), tags[first], keys
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "tag", "key"])

    samples = source.dropna().where(F.octet_length("text") >= LENGTH).mapInArrow(sample, "id bigint, tag bigint, key bigint")
    gram, stretch = Window.partitionBy("gram"), Window.partitionBy("gram", "tag", "key")
    one_tag, one_key = (F.min(c).over(gram) == F.max(c).over(gram) for c in ("tag", "key"))
    sorted_samples = (
        samples.withColumn("gram", F.shiftright("tag", TAG))
        .withColumn("first", F.min("id").over(stretch))
        .withColumn("alone", one_tag & one_key)
        .withColumn("crowded", F.count("*").over(gram) > CROWDED)
        .withColumn("repeated", F.col("id") != F.col("first"))
    )
    shared = stored(sorted_samples.where("repeated or not alone").select("id", "tag", "key", "repeated", "crowded"), "stretches")

    # The bytes of stretches that must be compared string by string.
    def excerpts():
        def of(value):
            text, wanted = zstandard.decompress(value["packed"]), {k["key"]: k["crowded"] for k in value["keys"]}
            tags, keys, starts, counts = stretches(text)
            distinct, first = np.unique(keys, return_index=True)
            rows, found = first[np.isin(distinct, [*wanted])], []
            for tag, key, start, count in zip(*(column[rows].tolist() for column in (tags, keys, starts, counts))):
                if wanted[key]:
                    strings = [(k, text[start + k : start + k + LENGTH]) for k in range(count)]
                else:
                    strings = [(None, text[start : start + count + LENGTH - 1])]
                found += [{"tag": tag, "key": key, "string": k, "bytes": part} for k, part in strings]
            return found

        return of

    def compare(batches):
        """Rows come by group, then by id: a string seen before was seen in a smaller id."""
        last, seen = None, {}
        for batch in batches:
            found = []
            for group, i, tag, key, string, content in zip(*(column.to_pylist() for column in batch.columns)):
                if group != last:
                    last, seen = group, {}
                mask = 0
                for k in range(len(content) - LENGTH + 1):
                    if seen.setdefault(content[k : k + LENGTH], i) < i:
                        mask |= 1 << k + (string or 0)
                if mask:
                    found.append((i, tag, key, mask))
            if found:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["id", "tag", "key", "mask"])

    wanted = shared.where("not repeated").groupBy("id").agg(F.collect_list(F.struct("key", "crowded")).alias("keys"))
    texts = packed.join(wanted.hint("shuffle_hash"), "id").select("id", F.struct("packed", "keys").alias("_of"))
    kind = "array<struct<tag: bigint, key: bigint, string: int, bytes: binary>>"
    group = F.when(F.col("e.string").isNull(), F.shiftright("e.tag", TAG)).otherwise(F.xxhash64("e.bytes"))
    compared = (
        with_result(texts, "_of", "e", kind, excerpts, ["id"])
        .select("id", F.explode("e").alias("e"))
        .select(group.alias("group"), "id", "e.tag", "e.key", "e.string", "e.bytes")
        .repartition("group")
        .sortWithinPartitions("group", "id")
        .mapInArrow(compare, "id bigint, tag bigint, key bigint, mask bigint")
    )
    every = shared.where("repeated").select("id", "tag", "key", F.lit(-1).cast("bigint").alias("mask")).union(compared)
    marks = every.groupBy("id").agg(F.collect_list(F.struct("tag", "key", "mask")).alias("marks"))

    def shorten():
        def of(value):
            marks = (np.array(value[name] or [], np.int64) for name in ("tags", "keys", "masks"))
            return without(zstandard.decompress(value["packed"]), *marks)

        return of

    given = F.struct("packed", *(F.col(f"marks.{c}").alias(f"{c}s") for c in ("tag", "key", "mask")))
    joined = packed.join(marks.hint("shuffle_hash"), "id", "left").select("id", given.alias("_of"))
    kind = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>"
    return with_result(joined, "_of", "r", kind, shorten, ["id"]).select("id", "r.*")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, how much of it earlier documents hold, and a digest of the rest."""
    return remove_repeats(read(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
