"""Benchmark passages in training texts.

The benchmark's windows of ``window`` words form a hash set that every task holds; a rolling
hash of each text's windows is looked up in it, and each hit is confirmed on the words. A
large benchmark is taken in blocks of bounded size, one pass over the texts for each.

Words are runs of digits, a-z and non-ASCII characters after A-Z are lower-cased. An item of
fewer than ``window`` words is one window.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.rows import quoted, read, stored, with_result

WINDOW = 10
# Characters of benchmark text in one block: its windows take about 200 MB in a task.
BLOCK_CHARS = 4_000_000
LEAK = "struct<n_words: bigint, hit: array<int>, items: array<string>>"

# Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Scanner:
    """Finds the windows of benchmark items in texts."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.windows: dict[bytes, set[str]] = defaultdict(set)
        by_length = defaultdict(list)
        for item, text in items:
            words = words_of(text)
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                key = b" ".join(words[i : i + length])
                if key not in self.windows:
                    by_length[length].append(words[i : i + length])
                self.windows[key].update([] if item is None else [item])
        self.powers = self.inverses = np.ones(1, np.uint64)
        self.tables = {}
        for length, windows in by_length.items():
            # At most one slot in 32 is taken, so few windows of a text need the exact test.
            shift = 64 - len(windows).bit_length() - 5
            table = np.zeros(1 << 64 - shift, bool)
            for words in windows:
                table[self.rolling(words, (length,))[length] >> np.uint64(shift)] = True
            self.tables[length] = table, np.uint64(shift)

    def rolling(self, words: list[bytes], lengths) -> dict[int, np.ndarray]:
        """For each length, the polynomial hash of every run of so many words."""
        n = len(words)
        if n > len(self.powers):
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                factors = np.full(2 * n, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(np.fromiter(map(hash, words), np.int64, n).view(np.uint64) * self.powers[:n], out=sums[1:])
        return {k: (sums[k:] - sums[: n + 1 - k]) * self.inverses[: n + 1 - k] for k in lengths if k <= n}

    def scan(self, text: str | None) -> dict:
        words = words_of(text)
        hit, items = set(), set()
        for length, hashes in self.rolling(words, self.tables).items():
            table, shift = self.tables[length]
            for i in np.flatnonzero(table[hashes >> shift]).tolist():
                found = self.windows.get(b" ".join(words[i : i + length]))
                if found is not None:
                    hit.update(range(i, i + length))
                    items |= found
        return {"n_words": len(words), "hit": sorted(hit), "items": sorted(items)}


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    out: str = "leak",
    keep: list[str] | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Column ``out`` for each row: the number of words, the positions of words inside any
    benchmark window, and the ids (as text) of the items those windows come from.

    A null or empty text has no words. Items without text have no windows; windows of an
    item without id count as hits but name no item. Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(quoted(item_id)).cast("string"), F.col(quoted(item_text)))
    (chars,) = items.agg(F.sum(F.length(quoted(item_text)))).first()
    blocks = 1 + (chars or 0) // block_chars
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != out.lower()]
    # Names of its own for all columns, which therefore can't clash with the results.
    named = {f"_{i}": c for i, c in enumerate(keep)}
    source = docs.select(F.col(quoted(text)).alias("_text"), *(F.col(quoted(c)).alias(n) for n, c in named.items()))
    parts = []
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("*"), F.lit(blocks)) == i).collect()
        block = spark.sparkContext.broadcast([tuple(row) for row in rows])
        last = i == blocks - 1
        source = with_result(
            source,
            "_text",
            f"_leak{i}",
            LEAK,
            lambda block=block: Scanner(block.value, window).scan,
            [*named, *parts] if last else ["_text", *named, *parts],
        )
        parts.append(f"_leak{i}")
        if not last:
            source = stored(source, "leaks")

    def union(field: str):
        return F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f"{p}.{field}") for p in parts)))))

    leak = F.struct(F.col("_leak0.n_words"), union("hit").alias("hit"), union("items").alias("items"))
    return source.select(*(F.col(n).alias(c) for n, c in named.items()), leak.alias(out))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark windows, and from which items."""
    docs, benchmark = read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    return find_leaks(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        "leak.n_words",
        F.size("leak.hit").cast("long").alias("n_hit"),
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.size("leak.hit") > 0).alias("contaminated"),
    )
