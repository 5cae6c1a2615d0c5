"""The stages of the corpus pipeline on odd rows: each one alone, and on an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline

# Made-up texts. Columns named like the stages' own results, or hard to quote, must not matter.
SCHEMA = "doc_id bigint, text string, lang string, ids string, language int, leak int, `a.b` int"
PROSE = "the old river runs past a quiet mill and seven grey geese sleep beside the wooden bridge"
TEXTS = [PROSE, None, "", PROSE, PROSE + " while the miller counts his sacks of flour by lamplight", "½ ² !", "ok " * 50_000]
KEPT = {"language": {0, 3, 4, 6}, "near_copies": {0, 1, 2, 4, 5, 6}, "benchmark": {0, 1, 2, 3, 4, 5, 6}}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "x", 1, 2, 3) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_and_clean_rows(spark, sf001, docs, name, stage):
    kept = stage(spark, docs, sf001)
    assert {*docs.columns} <= {*kept.columns} and len({*kept.columns}) == len(kept.columns)
    if name != "tokens":
        assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(KEPT.get(name, range(len(TEXTS))))
    assert all(r["a.b"] == 3 and r["text"] == TEXTS[r["doc_id"]] for r in rows)
    assert stage(spark, docs.limit(0), sf001).collect() == []
