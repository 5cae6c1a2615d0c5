"""How far the sources of a language differ in their words.

A group is one source within one language. Each term's share of a group follows from its count
there alone, so all terms with the same counts in two groups add the same to their divergence.
Blocks of terms become indicator matrices with a column for every (group, count) in the block;
the product of such a matrix with its transpose is the joint table of every two groups: how many
terms have one count here and another there. Each joint table is then priced once.

All numbers are whole, so results don't depend on the order of the work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.rows import quoted, read, stored

UNIT = 1_000_000_000  # a share of 1
LEAST_DOCS = 3
TOP_TERMS = 200

# Counted terms that a task holds before it hands them on, and bytes of a text split at once.
HELD_TERMS = 1 << 19
PIECE = 1 << 20
# Groups in one block of a product, and columns that a block of terms may have for them.
GROUPS = 64
COLUMNS = 512

# Every byte that belongs to no term becomes a space, and A-Z becomes a-z.
LETTERS = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def term_counts(text: bytes) -> Counter[bytes]:
    """Every term of a UTF-8 text: runs of ASCII letters and of characters beyond ASCII."""
    found: Counter[bytes] = Counter()
    start = 0
    while start < len(text):
        piece = text[start : start + PIECE].translate(LETTERS)
        if start + PIECE < len(text):
            cut = piece.rfind(b" ") + 1
            while not cut:  # a term longer than a piece
                piece += text[start + len(piece) : start + 2 * len(piece)].translate(LETTERS)
                cut = piece.rfind(b" ") + 1 or (start + len(piece) >= len(text)) * len(piece)
            piece = piece[:cut]
        found.update(piece.split())
        start += len(piece)
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["language", "source", "term", "n", "docs"]
    totals: dict[tuple, tuple[Counter, Counter]] = {}

    def hand_on():
        for (language, source), (n, docs) in totals.items():
            terms = [*n]
            columns = [pa.repeat(language, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary())]
            counts = [pa.array([of[t] for t in terms], pa.int64()) for of in (n, docs)]
            yield pa.RecordBatch.from_arrays([*columns, *counts], names)
        totals.clear()

    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for language, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            n, docs = totals.setdefault((language, source), (Counter(), Counter()))
            counts = term_counts(text.as_py())
            n.update(counts)
            docs.update(counts.keys())
            if len(counts) > HELD_TERMS:
                yield from hand_on()
        if sum(len(n) for n, _ in totals.values()) > HELD_TERMS:
            yield from hand_on()
    yield from hand_on()


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group, in billionths, rounded down, plus one."""
    wide = "decimal(38,0)"
    scaled = (count.cast(wide) + 1) * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + terms).cast("decimal(20,0)")) + 1


def joint_values(counts: np.ndarray, totals: list[int], others: np.ndarray, other_totals: list[int]) -> np.ndarray:
    """The divergence of each group of ``counts`` (terms x groups) from each of ``others``, over these
    terms. ``totals`` are each group's divisors."""

    def levels(of: np.ndarray, divisors: list[int]):
        # One column for every (group, count), groups in order, and the share that it stands for.
        groups = np.broadcast_to(np.arange(of.shape[1]), of.shape)
        order = np.lexsort((of.ravel(), groups.ravel()))
        keys = np.stack([groups.ravel()[order], of.ravel()[order]])
        new = np.ones(len(order), bool)
        new[1:] = (keys[:, 1:] != keys[:, :-1]).any(0)
        column = np.empty(len(order), int)
        column[order] = new.cumsum() - 1
        found = keys[:, new]
        shares = [1 + UNIT * (int(c) + 1) // divisors[g] for g, c in found.T.tolist()]
        return column.reshape(of.shape), np.array(shares), np.searchsorted(found[0], np.arange(of.shape[1]))

    rows = len(counts)
    one, two = levels(counts, totals), levels(others, other_totals)
    if rows > 1 and max(len(one[1]), len(two[1])) > max(COLUMNS, 2 * GROUPS):
        half = rows // 2
        return joint_values(counts[:half], totals, others[:half], other_totals) + joint_values(
            counts[half:], totals, others[half:], other_totals
        )

    def indicators(column: np.ndarray, width: int) -> np.ndarray:
        hot = np.zeros((rows, width), np.float32)  # exact: no product exceeds the number of rows
        hot[np.arange(rows)[:, None], column] = 1
        return hot

    joint = indicators(one[0], len(one[1])).T @ indicators(two[0], len(two[1]))
    p, q = one[1][:, None], two[1][None, :]
    priced = joint.astype(np.int64) * ((p - q) * (p - q) // q)
    return np.add.reduceat(np.add.reduceat(priced, one[2], 0), two[2], 1)


def _pair_values(groups: dict[str, tuple[list[str], list[int]]]):
    """For batches of terms with their counts by source: what they add to each pair of groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch.column(0)).to_pylist():
                sources, totals = groups[language]
                listed = batch.filter(pc.equal(batch.column(0), language)).column(1)
                entries = listed.flatten()
                counts = np.zeros((len(listed), len(sources)), np.int64)
                row = np.repeat(np.arange(len(listed)), np.asarray(listed.value_lengths()))
                column = pc.index_in(entries.field(0), value_set=pa.array(sources, entries.field(0).type))
                counts[row, np.asarray(column)] = np.asarray(entries.field(1))
                counts = counts[counts.sum(1).argsort(kind="stable")]  # alike terms together: fewer columns
                for i in range(0, len(sources), GROUPS):
                    for j in range(0, len(sources), GROUPS):
                        ours, theirs = slice(i, i + GROUPS), slice(j, j + GROUPS)
                        value = joint_values(counts[:, ours], totals[ours], counts[:, theirs], totals[theirs])
                        a, b = np.indices(value.shape).reshape(2, -1)
                        names = [pa.repeat(language, len(a)), *(pa.array(sources).take(pa.array(x)) for x in (a + i, b + j))]
                        yield pa.RecordBatch.from_arrays(
                            [*names, pa.array(value.ravel())], ["language", "source", "item", "value"]
                        )

    return run


def divergence(
    docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
    least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """``language, source, part, item, value, rank``: how far each source of a language is from each
    other one (part ``pair``), and the terms that set it apart from the whole language (``term``,
    the first ``top_terms``).

    A language keeps the terms in at least ``least_docs`` of its documents. With ``p`` and ``q`` the
    smoothed shares of a term in billionths, its value is ``(p - q)^2 / q``, rounded down; pairs add up
    all terms. Null texts, languages and sources count as empty. Every source that occurs has its
    pairs, with value 0 where the language keeps no term. Ranks start at 1 for each source and part,
    highest value first, ties by name. Repeated rows are documents of their own; an empty table
    gives no rows.
    """
    columns = {"language": language, "source": source, "text": text}
    rows = docs.select(*(F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")).alias(n) for n, c in columns.items()))
    counts = rows.mapInArrow(_count, "language string, source string, term binary, n bigint, docs bigint")
    by_source = counts.groupBy("language", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A term has one entry per source; the result has a row for each two of them.
    terms = by_source.groupBy("language", F.col("term").cast("string").alias("term")).agg(
        F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    kept = stored(terms.where(F.col("docs") >= least_docs).select("language", "counts", "term", "n"), "terms")

    sizes = kept.groupBy("language").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("all"))
    entries = kept.select("language", "term", F.col("n").alias("in_all"), F.inline("counts"))
    totals = entries.groupBy("language", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("language", "source").distinct().join(sizes, "language", "left")
    zero = F.lit(0).cast("bigint")
    groups = stored(
        groups.join(totals, ["language", "source"], "left").select(
            "language", "source", *(F.coalesce(c, zero).alias(c) for c in ("terms", "all", "total"))
        ),
        "groups",
    )

    # One row per source: fewer than the result has for it, so the driver can hold them.
    listed: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.where("terms > 0").orderBy("language", "source").collect():
        sources, divisors = listed.setdefault(row["language"], ([], []))
        sources.append(row["source"])
        divisors.append(row["total"] + row["terms"])
    values = kept.select("language", "counts").mapInArrow(
        _pair_values(listed), "language string, source string, item string, value bigint"
    )
    values = values.groupBy("language", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("language", F.col("source").alias("item"))
    pairs = groups.select("language", "source").join(others, "language").where("source != item")
    pairs = pairs.join(values, ["language", "source", "item"], "left").withColumn("value", F.coalesce("value", zero))

    shares = entries.join(groups, ["language", "source"]).select(
        "language",
        "source",
        F.col("term").alias("item"),
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_all"), F.col("all"), F.col("terms")).alias("q"),
    )
    value = F.expr("(p - q) * (p - q) div q").alias("value")
    telling = shares.where("p > q").select("language", "source", "item", value)

    order = Window.partitionBy("language", "source").orderBy(F.desc("value"), "item")
    columns = ("language", "source", "part", "item", "value", "rank")
    rank = F.row_number().over(order)
    ranked_pairs = pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank"))
    ranked_terms = telling.select("*", F.lit("term").alias("part"), rank.alias("rank")).where(F.col("rank") <= top_terms)
    return ranked_pairs.select(*columns).union(ranked_terms.select(*columns))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ within each language."""
    return divergence(read(spark, tables_dir, "documents")).withColumnRenamed("language", "lang")
