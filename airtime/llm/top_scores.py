"""The highest inner products of each query, from sorted lists that are only read in order.

Every component has a list of the vectors, sorted by it. What a vector adds to a query's score
through one component falls along that component's list, read from one end or the other by the
query's sign. So after some depth, every vector has a lower and an upper bound for its score: what
was read of it, plus for each list where it hasn't come up yet the list's worst or last read value.
Reading stops once few enough vectors can still be among the best; only their scores are then
worked out. Queries read together, so that the bounds of all are products of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.blocks import against_all, by_length, whole_vectors
from airtime.llm.rows import read

SCALE = 1024
FIRST_SHARE = 4  # the first round reads one entry in so many of each list; every round doubles that
RESOLVED = 512  # vectors whose scores are worked out instead of reading on
QUERIES = 256  # that read together

FOUND = "query_id bigint, vec_id bigint, score bigint"


class SortedLists:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.sort(vectors, 0)

    def bounds(self, depth: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores (queries x vectors) after ``depth`` entries of each list.

        Equal entries are read together."""
        least, greatest = self.lists[0], self.lists[-1]
        from_top, from_bottom = self.lists[-depth], self.lists[depth - 1]  # the last values read
        top, bottom = self.vectors >= from_top, self.vectors <= from_bottom
        signs = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], 1)

        def scores(top_unread: np.ndarray, bottom_unread: np.ndarray) -> np.ndarray:
            known = [np.where(top, self.vectors, top_unread), np.where(bottom, self.vectors, bottom_unread)]
            return signs @ np.concatenate(known, 1).T

        return scores(least, greatest), scores(from_top, from_bottom)

    def top(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query, its id and the ids and scores of the ``k`` highest inner products with vectors
        of other ids, ties to smaller ids."""
        going, depth = np.arange(len(queries)), 1 + len(self.ids) // FIRST_SHARE
        while len(going):
            depth = min(depth, len(self.ids))
            lower, upper = self.bounds(depth, queries[going])
            lower[own[going][:, None] == self.ids] = -np.inf
            kth = np.partition(lower, -k, 1)[:, -k] if len(self.ids) > k else np.full(len(going), -np.inf)
            qualify = (upper >= kth[:, None]) & (own[going][:, None] != self.ids)
            done = (qualify.sum(1) <= max(k, RESOLVED)) | (depth == len(self.ids))
            for i in np.flatnonzero(done):
                rows = np.flatnonzero(qualify[i])
                scores = self.vectors[rows] @ queries[going[i]]
                best = np.lexsort((self.ids[rows], -scores))[:k]
                yield int(own[going[i]]), self.ids[rows[best]], scores[best]
            going, depth = going[~done], 2 * depth


def top_scores(
    queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = SCALE, vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query with the other
    vectors (all, if fewer), ties to smaller ids.

    Components count as whole numbers, ``scale`` times their value rounded down, so scores are exact
    (up to 2^53). Rows without an id, and null vectors or those with null or non-finite components,
    take no part; vectors compare with those of equal length. Repeated rows count once. Empty
    tables give no rows.
    """

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        lists = {
            size: SortedLists(np.asarray(held["id"])[rows], matrix) for size, rows, matrix in by_length(held["v"])
        }
        found = [np.empty((3, 0), np.int64)]
        for size, rows, matrix in by_length(asked["v"]):
            own = np.asarray(asked["id"])[rows]
            for start in range(0, len(own) if size in lists else 0, QUERIES):
                some = slice(start, start + QUERIES)
                for query, ids, scores in lists[size].top(matrix[some], own[some], k):
                    found.append(np.stack([np.full(len(ids), query), ids, scores.astype(np.int64)]))
        return pa.table([*np.concatenate(found, 1)], names=["query_id", "vec_id", "score"])

    asked, held = (whole_vectors(df, vec_id, vector, scale) for df in (queries, vectors))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = against_all(asked, held, search, FOUND).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every embedding whose id is divisible by 100."""
    vectors = read(spark, tables_dir, "embeddings")
    return top_scores(vectors.where(F.col("vec_id") % 100 == 0), vectors)
