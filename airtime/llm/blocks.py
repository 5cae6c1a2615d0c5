"""Vectors of whole numbers, and blocks of them compared with one another."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.rows import quoted

BLOCK_ROWS = 1 << 14
MOST_TASKS = 1 << 15


def finite(vector: Column) -> Column:
    """Whether a vector has no null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def whole_vectors(df: DataFrame, vec_id: str, vector: str, scale: int, label: str | None = None) -> DataFrame:
    """``(id, v)``, or ``(id, v, label)``: every component times ``scale``, rounded down.

    Rows without an id, a label (if asked for) or a :func:`finite` vector are left out. Repeated
    rows count once; of different rows with one id, the greatest vector counts.
    """
    v = F.transform(F.col(quoted(vector)), lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    columns = [v.alias("v")] + ([F.col(quoted(label)).cast("string").alias("label")] if label else [])
    ids = F.col(quoted(vec_id)).cast("bigint")
    used = ids.isNotNull() & finite(F.col(quoted(vector)))
    if label:
        used &= F.col(quoted(label)).isNotNull()
    rows = df.where(used).select(ids.alias("id"), F.struct(*columns).alias("row"))
    return rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def by_length(vectors: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of components, rows, and their vectors as a matrix; only equal lengths compare."""
    vectors = vectors.combine_chunks()
    lengths, values = np.asarray(vectors.value_lengths()), np.asarray(vectors.flatten()).astype(float)
    starts = lengths.cumsum() - lengths
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        yield int(size), rows, values[starts[rows][:, None] + np.arange(size)]


def against_all(
    asked: DataFrame, held: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``search`` of every block of ``asked`` with every block of ``held``.

    Both have a column ``id``, by whose hash they are dealt into blocks of about ``block_rows``, so a
    task holds two blocks, however large the tables are, and nothing passes through the driver.
    Blocks are small for what is done with them, so the number of partitions is set: adaptive
    execution would judge them by their size and gather them in few tasks.
    """
    blocks, others = (1 + df.count() // block_rows for df in (asked, held))
    tasks = min(MOST_TASKS, 4 * blocks * others)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Blocks are ints on both sides; with unlike types, equal numbers would be dealt apart.
        placed = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return placed.repartition(tasks, "_asked", "_held").groupBy("_asked", "_held")

    left = dealt(asked, "_asked", blocks, "_held", others)
    right = dealt(held, "_held", others, "_asked", blocks)
    return left.cogroup(right).applyInArrow(search, schema)
