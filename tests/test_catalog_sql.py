"""Every catalog query that has reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from airtime import catalog
from tests.oracle import assert_same

# Queries whose result the reference SQL states completely.
WITH_SQL = [
    "filter_well_formed",
    "parse_view_log",
    "filter_live_actions",
    "play_state_delta",
    "project_rating_keys",
    "view_log_quarantine",
    "view_log_quality_report",
    "format_view_log",
    "invalid_time_keys",
    "late_events",
    "viewers_total",
    "viewers_by_channel",
    "attach_counters",
    "running_total_viewers",
    "running_channel_viewers",
    "audience_share",
    "round_share",
    "event_ratings",
    "resumed_event_ratings",
    "latest_ratings",
    "flagship_latest_ratings",
    "rating_store_read",
    "parse_timestamps",
    "shift_epoch_millis",
    "calendar_parts",
    "format_report_time",
    "kv_upsert",
    "kv_delete",
    "kv_lookup",
    "kv_point_in_time_lookup",
    "topic_source",
    "counter_sink",
    "viewer_counter_job",
    "view_log_ingest",
    "kv_apply_job",
    "bulk_publish_view_log",
    "channel_peak_viewers",
    "top_channels_per_time",
    "channel_hourly_audience",
    "channel_share_timeline",
    "replay_drift_report",
    "viewing_sessions",
    "quarter_hour_audience",
    "programme_ratings",
    "audience_flow",
    "hourly_rating_runs",
    "counter_history",
    "rating_store_compaction",
    "stream_store_delivery",
    "rating_restatement",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    sql = getattr(catalog, name.upper() + "_SQL")
    assert_same(df, sql, sf001)


@pytest.mark.parametrize("name", ["event_ratings", "resumed_event_ratings", "latest_ratings"])
def test_rating_queries_match_sql_at_larger_scale(spark, sf01, name):
    df = getattr(catalog, name)(spark, sf01)
    assert_same(df, getattr(catalog, name.upper() + "_SQL"), sf01)


# The timeline has millions of rows there, too many to compare in Python.
ODD_SQL = [name for name in WITH_SQL if name != "channel_share_timeline"] + [
    "topic_source", "counter_sink", "viewer_counter_job", "view_log_ingest", "kv_apply_job",
    "bulk_publish_view_log",
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    import os

    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(set(ODD_SQL)))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(catalog, name)(spark, odd_dir)
    assert_same(df, getattr(catalog, name.upper() + "_SQL"), odd_dir, require_rows=False)


def test_quantile_buckets_end_to_end(spark, sf001):
    from airtime.operators import keyed as K
    from airtime.operators import messages as M
    from airtime.operators import ordered as O
    from airtime.operators import ratings as R
    from airtime.sources.tables import read_table

    log = read_table(spark, sf001, "view_log")
    buckets = O.buckets_for(log.select("seq"), "seq", rows_per_bucket=100)
    assert buckets.splits
    assert_same(R.event_ratings(log, buckets=buckets), catalog.EVENT_RATINGS_SQL, sf001)
    ops = read_table(spark, sf001, "kv_ops")
    ops_buckets = O.buckets_for(ops.select("seq"), "seq", rows_per_bucket=20)
    assert ops_buckets.splits
    lookups = K.kv_point_in_time_lookup(read_table(spark, sf001, "kv_store"), ops, ops_buckets)
    assert_same(lookups, catalog.KV_POINT_IN_TIME_LOOKUP_SQL, sf001)
    topic = read_table(spark, sf001, "relay_topic")
    offsets = O.buckets_for(topic.select("offset"), "offset", rows_per_bucket=10)
    numbered = M.number_messages(M.decode_messages(topic), offsets).collect()
    plain = M.number_messages(M.decode_messages(topic)).collect()
    assert sorted(map(tuple, numbered)) == sorted(map(tuple, plain))
