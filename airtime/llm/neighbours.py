"""Nearest vectors by cosine, through forests of sorted hash strings.

The vectors are indexed in segments of bounded size, wherever Spark reads them. A segment
holds ``TREES`` sorted arrays of ``BITS``-bit strings, one bit for the side of a random plane.
A query descends to its longest matching prefix in every tree, then ascends in all trees at
once, a bit at a time, until the prefixes cover enough rows; those are compared exactly. The
queries reach every segment in blocks of bounded size, and only each segment's best rows are
shuffled, so neither a frequent vector nor a crowded prefix gathers anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.rows import quoted, read

TREES = 64
BITS = 24
SEGMENT_ROWS = 1 << 16
QUERY_BLOCK = 20_000
# Rows that the prefixes of all trees must cover together. Isolated vectors need about this
# share for nine in ten of their true neighbours; vectors in clusters need far less.
COVER_SHARE = 0.6
COVER_ROWS = 2_000

NEAR = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrices(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by the number of components; only vectors of equal length compare."""
    ids, lengths = np.asarray(ids), np.asarray(vectors.value_lengths())
    values, ends = np.asarray(vectors.flatten()).astype(float), lengths.cumsum()
    found = {}
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        found[int(size)] = ids[rows], values[(ends[rows] - size)[:, None] + np.arange(size)]
    return found


def distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows without copies, which would take the places of other rows."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    rows = [*{(i, v.tobytes()): row for row, (i, v) in enumerate(zip(ids.tolist(), vectors))}.values()]
    return ids[rows], vectors[rows]


class Forest:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.norms = np.sqrt((vectors * vectors).sum(1))
        hashes = self.hash(vectors)
        self.order = hashes.argsort(1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, 1)

    @staticmethod
    def hash(vectors: np.ndarray) -> np.ndarray:
        """For each tree, every vector's bit string as a number."""
        planes = np.random.default_rng(7).standard_normal((TREES, vectors.shape[1], BITS))
        powers = 1 << np.arange(BITS)[::-1]
        return np.stack([(vectors @ plane > 0) @ powers for plane in planes])

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the sorted rows that share the prefix at which the query's
        ascent ends: the longest one, equal in all trees, that covers enough rows."""
        hashes, enough = self.hash(queries), COVER_ROWS + COVER_SHARE * len(self.vectors)
        first, last = np.zeros(hashes.shape, int), np.full(hashes.shape, len(self.vectors))
        waiting = np.arange(len(queries))
        for free in range(BITS):
            low = hashes[:, waiting] >> free << free
            starts = np.stack([s.searchsorted(x) for s, x in zip(self.sorted, low)])
            ends = np.stack([s.searchsorted(x) for s, x in zip(self.sorted, low + (1 << free))])
            done = (ends - starts).sum(0) >= enough
            first[:, waiting[done]], last[:, waiting[done]] = starts[:, done], ends[:, done]
            waiting = waiting[~done]
        return first, last

    def nearest(self, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
        """(query id, id, cosine) of the ``k`` nearest candidates of each query, ties to smaller ids."""
        first, last = self.ranges(queries)
        most = k * int(np.unique(ids, return_counts=True)[1].max())  # rows that hold k ids, even where vectors share one
        for i, query in enumerate(queries):
            covered = np.zeros(len(ids), bool)
            for order, start, end in zip(self.order, first[:, i], last[:, i]):
                covered[order[start:end]] = True
            rows = np.flatnonzero(covered & (ids != query_ids[i]))
            if len(rows) > most:
                rough = self.vectors[rows] @ query / self.norms[rows]
                least = np.partition(rough, -most)[-most]
                rows = rows[rough >= least - 1e-9 * abs(least)]
            # Summed row by row, so that equal vectors get equal scores.
            scores = (self.vectors[rows] * query).sum(1) / (self.norms[rows] * np.sqrt((query * query).sum()))
            best: dict[int, float] = {}
            for j in np.lexsort((ids[rows], -scores))[:most]:
                if len(best) < k:
                    best.setdefault(int(ids[rows[j]]), float(scores[j]))
            for found, score in best.items():
                yield int(query_ids[i]), found, score


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest vectors, nearest first.

    Rows with the query's own id are no candidates. Rows without an id, and vectors that are
    null or zero or hold null or non-finite components, take no part; vectors compare with
    those of equal length. Repeated rows count once. Ties go to the smaller id.
    """

    def columns(df: DataFrame) -> DataFrame:
        ids, values = F.col(quoted(vec_id)).cast("bigint"), F.col(quoted(vector))
        return df.select(ids.alias("id"), values.alias("v")).where(ids.isNotNull() & usable(values))

    asked, indexed = columns(queries), columns(vectors)
    blocks = 1 + asked.count() // QUERY_BLOCK
    parts = []
    for i in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toArrow().combine_chunks()
        block = {}
        if table.num_rows:
            block = matrices(*(c.combine_chunks() for c in table.columns))
        held = queries.sparkSession.sparkContext.broadcast(block)

        def search(batches, held=held):
            def segments():
                waiting, rows = [], 0
                for batch in batches:
                    waiting.append(batch)
                    rows += batch.num_rows
                    if rows >= SEGMENT_ROWS:
                        yield waiting
                        waiting, rows = [], 0
                if rows:
                    yield waiting

            for segment in segments():
                parts = [pa.concat_arrays([batch.column(c) for batch in segment]) for c in (0, 1)]
                for size, (ids, values) in matrices(*parts).items():
                    if size in held.value:
                        ids, values = distinct(ids, values)
                        found = [*zip(*Forest(values).nearest(ids, *held.value[size], k))]
                        if found:
                            yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["query_id", "vec_id", "score"])

        parts.append(indexed.mapInArrow(search, NEAR))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every embedding whose id is divisible by 50."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors)
