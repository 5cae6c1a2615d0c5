"""Plan shape: no Python on executors, filters and columns reach the scan, and no
window over event rows runs in a single task."""

from __future__ import annotations

import json

import pytest

from airtime import catalog

PLANNED = [
    "flagship_latest_ratings",
    "event_ratings",
    "resumed_event_ratings",
    "rating_time_series_view",
    "kv_point_in_time_lookup",
    "number_messages",
    "parse_view_log",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udfs(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def _tree(df):
    """The physical plan (before adaptive re-planning) as nested dicts."""
    nodes = json.loads(df._jdf.queryExecution().executedPlan().inputPlan().toJSON())

    def build(i):
        node = dict(nodes[i])
        node["children"], j = [], i + 1
        for _ in range(node["num-children"]):
            child, j = build(j)
            node["children"].append(child)
        return node, j

    return build(0)[0]


def _walk(node):
    yield node
    for child in node["children"]:
        yield from _walk(child)


@pytest.mark.parametrize("name", [name for name in PLANNED if name != "parse_view_log"])
def test_single_task_windows_only_over_summaries(spark, sf001, name):
    windows = [n for n in _walk(_tree(getattr(catalog, name)(spark, sf001))) if n["class"].endswith(".WindowExec")]
    assert windows
    for window in windows:
        if not window["partitionSpec"]:
            # A window without partitioning must sit above an aggregation: it runs
            # over the per-bucket summary, never over event rows.
            below = [n["class"] for n in _walk(window)]
            assert any(c.endswith("HashAggregateExec") for c in below), below


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(catalog.running_total_viewers(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,msg:string>" in plan
    assert "PushedFilters: [IsNotNull(msg)]" in plan
