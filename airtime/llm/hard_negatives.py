"""Hard negatives for contrastive training: near vectors of other labels, for each anchor and positive.

Anchors are clustered by direction. For a whole cluster, the vectors are sorted once by an upper
bound of their inner product with any member: its angle to the cluster's centre less the widest
angle of a member. Every member walks this list from the top and stops as soon as the bound of what
is left proves that nothing better can follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.blocks import against_all, by_length, whole_vectors
from airtime.llm.rows import stored

SCALE = 256
CLUSTER_ROWS = 64  # members of a cluster, on average
ROUNDS = 4  # of moving the clusters' centres
FIRST_STEP = 256  # rows of the shared list, doubled in every step
SLACK = 1e-9  # rounding of bounds, as a share of the greatest score possible

FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 (zero vectors stay zero), and the lengths."""
    lengths = np.sqrt((vectors * vectors).sum(1))
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def clusters(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each direction's cluster, and the clusters' centres. The results don't depend on them."""
    count = 1 + len(units) // CLUSTER_ROWS
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(ROUNDS):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        moved, lengths = directions(sums)
        centres = np.where(lengths[:, None] > 0, moved, centres)
    return (units @ centres.T).argmax(1), centres


class Walk:
    """The best ``k`` of what the members of one cluster have met so far."""

    def __init__(self, members: int, k: int):
        self.k, self.members = k, members
        self.member, self.row, self.score = np.empty(0, int), np.empty(0, int), np.empty(0)

    def meet(self, member: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        member, row = np.concatenate([self.member, member]), np.concatenate([self.row, row])
        score = np.concatenate([self.score, score])
        order = np.lexsort((ids[row], -score, member))
        rank = np.arange(len(order)) - np.searchsorted(member[order], member[order])
        kept = order[rank < self.k]
        self.member, self.row, self.score = member[kept], row[kept], score[kept]

    def last(self) -> np.ndarray:
        """The score that a row must reach to be among a member's best."""
        least = np.full(self.members, -np.inf)
        full = np.bincount(self.member, minlength=self.members) == self.k
        ends = np.searchsorted(self.member, np.flatnonzero(full), "right") - 1
        least[full] = self.score[ends]
        return least


def best_fitting(asked: DataFrame, held: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each row of ``asked`` (``id, positive_id, positive_score, v, label, low, high``), the rows of
    ``held`` with the highest scores from ``low`` to ``high`` whose label is the same, or another one.

    Gives at least the best ``k`` of them, from every block some.
    """

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        labels = {label: i for i, label in enumerate({*asked["label"].to_pylist(), *held["label"].to_pylist()})}
        wanted, own = (np.array([labels[x] for x in t["label"].to_pylist()], int) for t in (asked, held))
        anchor, low, high = (np.asarray(asked[c]) for c in ("id", "low", "high"))
        lists = {size: (rows, matrix) for size, rows, matrix in by_length(held["v"])}
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for size, members, matrix in by_length(asked["v"]):
            if size not in lists:
                continue
            rows, vectors = lists[size]
            ids, of_row = np.asarray(held["id"])[rows], own[rows]
            (units, lengths), (others, reach) = directions(matrix), directions(vectors)
            cluster, centres = clusters(units)
            for c in np.unique(cluster):
                mine = np.flatnonzero(cluster == c)
                widest = np.arccos(np.clip(units[mine] @ centres[c], -1, 1)).max()
                apart = np.arccos(np.clip(others @ centres[c], -1, 1)) - widest
                bound = reach * np.cos(np.maximum(apart, 0)) + SLACK * reach.max()
                order = (-bound).argsort(kind="stable")
                walk, start, step = Walk(len(mine), k), 0, FIRST_STEP
                going = np.arange(len(mine))
                while start < len(order) and len(going):
                    part = order[start : start + step]
                    member = members[mine[going]]
                    scores = matrix[mine[going]] @ vectors[part].T
                    fits = (wanted[member][:, None] == of_row[part]) == same_label
                    fits &= (scores >= np.maximum(low[member], walk.last()[going])[:, None]) & (scores <= high[member][:, None])
                    fits &= anchor[member][:, None] != ids[part]
                    i, j = fits.nonzero()
                    walk.meet(going[i], part[j], scores[i, j], ids)
                    start, step = start + step, 2 * step
                    if start < len(order):
                        best = lengths[mine] * bound[order[start]]  # of what is left
                        going = np.flatnonzero(best >= np.maximum(low[members[mine]], walk.last()))
                found.append((members[mine[walk.member]], ids[walk.row], walk.score))
        request, ids, scores = (np.concatenate(column) for column in zip(*found))
        told = asked.select(["id", "positive_id", "positive_score"]).take(pa.array(request, pa.int64()))
        return pa.table(
            [*told.columns, pa.array(ids, pa.int64()), pa.array(scores.astype(np.int64))],
            names=["anchor_id", "positive_id", "positive_score", "id", "score"],
        )

    return against_all(asked, held, search, FOUND)


def hard_negatives(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, k: int = 10, least: int = 30, most: int = 90,
    scale: int = SCALE, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner
    products. For each, the negatives are the ``k`` highest-scoring rows of other labels (all, if
    fewer) whose score is from ``least`` to ``most`` percent of the positive's; nearer ones are too
    likely to be mislabelled. Ties go to smaller ids.

    Components count as whole numbers, ``scale`` times their value rounded down, so scores are exact
    (up to 2^53). Rows without an id or label, and null vectors or those with null or non-finite
    components, take no part; vectors compare with those of equal length. Repeated rows count once.
    Empty tables give no rows.
    """
    asked, held = (whole_vectors(df, vec_id, vector, scale, label) for df in (anchors, vectors))

    def first(found: DataFrame, count: int, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    none, far = F.lit(None).cast("bigint"), F.lit(1 << 62)
    any_score = {"positive_id": none, "positive_score": none, "low": -far, "high": far}
    near = first(best_fitting(asked.withColumns(any_score), held, positives, True), positives, "anchor_id")
    pairs = near.select(F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = stored(pairs, "positives")
    # From least/100 of the positive's score, rounded up, to most/100, rounded down.
    bounds = {
        "low": F.expr(f"-((-{int(least)} * positive_score - pmod(-{int(least)} * positive_score, 100)) div 100)"),
        "high": F.expr(f"({int(most)} * positive_score - pmod({int(most)} * positive_score, 100)) div 100"),
    }
    found = best_fitting(pairs.withColumns(bounds).join(asked, "id"), held, k, False)
    return first(found, k, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
