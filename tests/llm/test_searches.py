"""Exact vector searches against comparing every pair of rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from airtime.llm import blocks, hard_negatives, top_scores

RNG = np.random.default_rng(5)
SCHEMA = "vec_id bigint, embedding array<float>, label int, score double"


def made_up(rows, size=8):
    """Clustered vectors with ties, zeros, repeated rows, a busy vector and unusable ones."""
    centres = RNG.standard_normal((5, size))
    table = [(i, (centres[i % 5] + RNG.standard_normal(size) * 0.3).tolist(), i % 4, 0.0) for i in range(rows)]
    table += [(rows + i, [0.5] * size, i % 3, 0.0) for i in range(rows // 3)]
    odd = [[0.0] * size, None, [None] + [1.0] * (size - 1), [math.nan] * size, [math.inf] * size, [1.0, 2.0], [1.0, 1.0], []]
    table += [(10_000 + i * 10, v, 1, None) for i, v in enumerate(odd)]
    return [*table, table[0], table[0], (None, [1.0] * size, 1, 0.0), (20_000, [1.0] * size, None, 0.0)]


def whole(table, scale, labelled=False):
    usable = {}
    for vec_id, vector, label, _ in table:
        if vec_id is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        if label is not None or not labelled:
            usable[vec_id] = [math.floor(scale * float(np.float32(x))) for x in vector], label
    return usable


def inner(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture
def small_blocks(monkeypatch):
    """Several blocks and rounds, even for a few rows."""
    monkeypatch.setattr(blocks.against_all, "__defaults__", (70,))
    monkeypatch.setattr(top_scores, "RESOLVED", 12)
    monkeypatch.setattr(top_scores, "QUERIES", 7)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", 8)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ROWS", 4)


@pytest.mark.parametrize("rows, k", [(150, 10), (6, 10)])
def test_top_scores_equal_all_pairs(spark, small_blocks, rows, k):
    table = made_up(rows)
    vectors = spark.createDataFrame(table, SCHEMA)
    got = top_scores.top_scores(vectors.where("vec_id % 10 = 0"), vectors, k)
    usable = whole(table, 1024)
    expected = set()
    for query in (i for i in usable if i % 10 == 0):
        others = [i for i in usable if i != query and len(usable[i][0]) == len(usable[query][0])]
        best = sorted((-inner(usable[query][0], usable[i][0]), i) for i in others)[:k]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len({*found}) and {*found} == expected


@pytest.mark.parametrize("rows", [150, 6])
def test_hard_negatives_equal_all_pairs(spark, small_blocks, rows):
    table = made_up(rows)
    vectors = spark.createDataFrame(table, SCHEMA)
    got = hard_negatives.hard_negatives(vectors.where("vec_id % 10 = 0"), vectors)
    usable = whole(table, 256, labelled=True)
    expected = set()
    for anchor in (i for i in usable if i % 10 == 0):
        vector, label = usable[anchor]
        near = sorted((-inner(vector, v), i, other) for i, (v, other) in usable.items() if i != anchor and len(v) == len(vector))
        for positive, i, _ in [x for x in near if x[2] == label][:5]:
            fit = [x for x in near if x[2] != label and -30 * positive <= -100 * x[0] <= -90 * positive]
            expected |= {(anchor, i, rank, j, -positive, -s) for rank, (s, j, _) in enumerate(fit[:10], 1)}
    found = [tuple(r) for r in got.collect()]
    assert expected and len(found) == len({*found}) and {*found} == expected


def test_bounds_hold_the_scores_and_rule_out_most_vectors_early():
    centres = RNG.standard_normal((40, 16)) * 500
    vectors = np.floor(np.repeat(centres, 50, 0) + RNG.standard_normal((2000, 16)) * 20)
    lists, scores = top_scores.SortedLists(np.arange(2000), vectors), vectors[:9] @ vectors.T
    for depth in (1, 250, 1000, 2000):
        lower, upper = lists.bounds(depth, vectors[:9])
        assert (lower <= scores).all() and (scores <= upper).all()
        if depth == 1000:
            assert ((upper >= np.partition(lower, -10, 1)[:, -10:-9]).mean(1) < 0.5).all()
    assert (lower == upper).all()


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_scores.top_scores(none, none).collect() == []
    assert hard_negatives.hard_negatives(none, none).collect() == []


def test_query_returns_ten_rows_for_each_hundredth_vector(spark, sf001):
    found = top_scores.top_embeddings(spark, sf001)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    count = spark.read.parquet(f"{sf001}/embeddings.parquet").where("vec_id % 100 = 0").count()
    assert found.count() == 10 * count > 0
