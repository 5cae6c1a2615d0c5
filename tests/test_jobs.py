"""Jobs, sinks and JSON-returning queries checked against independent results."""

from __future__ import annotations

import json

import duckdb
import pytest

from airtime import catalog
from tests.oracle import duckdb_rows
from tests.payloads import assert_payload_consistent


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _latest_from_sql(tables_dir):
    _, rows = duckdb_rows(catalog.LATEST_RATINGS_SQL, tables_dir)
    return {(u, c): (a, r) for u, c, _s, a, r in rows}


def test_rating_json_matches_event_ratings(spark, tables):
    rated = {r["seq"]: r for r in catalog.event_ratings(spark, tables).collect()}
    records = catalog.rating_json(spark, tables).collect()
    assert records
    assert {r["seq"] for r in records} == {s for s, r in rated.items() if r["rating"] is not None}
    for rec in records:
        row = rated[rec["seq"]]
        assert json.loads(rec["payload"]) == {
            "userTs": row["user_ts"], "chnName": row["channel"], "albumId": row["album_id"],
            "audienceRatingPercent": row["rating"],
        }


def test_rating_sink_holds_the_latest_ratings(spark, tables):
    sink = catalog.rating_sink(spark, tables)
    assert_payload_consistent(sink)
    got = {(r["user_ts"], r["channel"]): (r["album_id"], r["rating"]) for r in sink.collect()}
    assert got == _latest_from_sql(tables)


def _stored(tables_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT user_ts, channel, payload FROM read_parquet('{tables_dir}/rating_store.parquet')"
    ).fetchall()
    out = {}
    for u, c, p in rows:
        doc = json.loads(p)
        out[(u, c)] = (doc.get("albumId"), doc.get("audienceRatingPercent"))
    return out


def test_rating_store_merge(spark, tables):
    merged = catalog.rating_store_merge(spark, tables)
    assert_payload_consistent(merged)
    want = _stored(tables)
    want.update(_latest_from_sql(tables))
    got = {(r["user_ts"], r["channel"]): (r["album_id"], r["rating"]) for r in merged.collect()}
    assert got == want


def test_audience_rating_job(spark, tables):
    job = catalog.audience_rating_job(spark, tables)
    assert_payload_consistent(job)
    _, rated = duckdb_rows(catalog.RESUMED_EVENT_RATINGS_SQL, tables)
    latest = {}
    for seq, u, c, a, _cv, _tv, r in sorted(rated):
        if r is not None:
            latest[(u, c)] = (a, r)
    want = _stored(tables)
    want.update(latest)
    got = {(r["user_ts"], r["channel"]): (r["album_id"], r["rating"]) for r in job.collect()}
    assert got == want


def test_time_series_view(spark, tables):
    view = catalog.rating_time_series_view(spark, tables).collect()
    latest = _latest_from_sql(tables)
    got = {}
    for r in view:
        for channel, payload in r["ratings"].items():
            doc = json.loads(payload)
            assert doc["userTs"] == r["user_ts"] and doc["chnName"] == channel
            got[(r["user_ts"], channel)] = (doc["albumId"], doc["audienceRatingPercent"])
    assert got == latest


def _decoded_topic(tables_dir):
    con = duckdb.connect()
    rows = con.execute(
        f'SELECT "partition", "offset", value FROM read_parquet(\'{tables_dir}/relay_topic.parquet\')'
    ).fetchall()
    return {(p, o): bytes(v).decode("utf-8", "replace") for p, o, v in rows if v is not None}


def test_decode_and_relay_match_python(spark, tables):
    want = _decoded_topic(tables)
    got = {(r["partition"], r["offset"]): r["msg"] for r in catalog.decode_messages(spark, tables).collect()}
    assert got == want
    relayed = {(r["partition"], r["offset"]): r["value"] for r in catalog.relay_job(spark, tables).collect()}
    assert relayed == {k: "I'm" + v + " .;" for k, v in want.items()}
    decorated = {(r["partition"], r["offset"]): r["nmsg"] for r in catalog.decorate_messages(spark, tables).collect()}
    assert decorated == relayed
    sink = sorted(bytes(r["value"]) for r in catalog.topic_sink(spark, tables).collect())
    assert sink == sorted(("I'm" + v + " .;").encode("utf-8") for v in want.values())


def _stored_archive(tables_dir):
    con = duckdb.connect()
    return dict(con.execute(
        f"SELECT archive_id, msg FROM read_parquet('{tables_dir}/archive_store.parquet')"
    ).fetchall())


@pytest.mark.parametrize("name, decorate", [("archive_job", False), ("relay_archive_chain", True)])
def test_archive_jobs_number_after_the_store(spark, tables, name, decorate):
    decoded = _decoded_topic(tables)
    stored = _stored_archive(tables)
    m = max(stored)
    ordered = [decoded[k] for k in sorted(decoded)]
    if decorate:
        ordered = ["I'm" + v + " .;" for v in ordered]
    want = dict(stored)
    want.update({m + i + 1: v for i, v in enumerate(ordered)})
    got = {r["archive_id"]: r["msg"] for r in getattr(catalog, name)(spark, tables).collect()}
    assert got == want


def test_numbering_and_archive_sink(spark, tables):
    decoded = _decoded_topic(tables)
    numbered = catalog.number_messages(spark, tables).collect()
    assert [(r["partition"], r["offset"]) for r in sorted(numbered, key=lambda r: r["archive_id"])] == sorted(decoded)
    assert sorted(r["archive_id"] for r in numbered) == list(range(1, len(decoded) + 1))
    entries = {r["key"]: r["value"] for r in catalog.archive_sink(spark, tables).collect()}
    assert entries == {str(r["archive_id"]): r["msg"] for r in numbered}


def test_relay_topic_source_resumes_after_committed(spark, sf001):
    from airtime.sources.topics import read_topic

    path = f"{sf001}/relay_topic.parquet"
    committed = spark.createDataFrame([(0, 1000), (2, 0)], "partition int, offset bigint")
    rows = read_topic(spark, path, committed=committed).select("partition", "offset").collect()
    every = read_topic(spark, path).select("partition", "offset").collect()
    want = {(p, o) for p, o in every if (p != 0 or o > 1000) and (p != 2 or o > 0)}
    assert {(p, o) for p, o in rows} == want
    assert len(rows) == len(want)


def test_quality_report_adds_up(spark, sf01):
    report = {r["outcome"]: r["lines"] for r in catalog.view_log_quality_report(spark, sf01).collect()}
    total = spark.read.parquet(f"{sf01}/view_log.parquet").count()
    assert set(report) == {"accepted", "null", "field_count", "not_live", "play_state"}
    assert sum(report.values()) == total


def test_ingest_writes_every_line_once(spark, sf001):
    from airtime.plans.rating import view_log_ingest
    from airtime.session import fresh_dir

    log = spark.read.parquet(f"{sf001}/view_log.parquet")
    written = view_log_ingest(log, fresh_dir(spark, "ingest-test"))
    accepted = {r["seq"] for r in written.accepted(spark).select("seq").collect()}
    rejected = {r["seq"]: r["reason"] for r in written.quarantine(spark).collect()}
    assert not accepted & set(rejected)
    assert accepted | set(rejected) == {r["seq"] for r in log.select("seq").collect()}
    assert rejected == {r["seq"]: r["reason"] for r in catalog.view_log_quarantine(spark, sf001).collect()}


def test_rating_store_updated_in_place(spark, sf001):
    import glob
    import os
    import tempfile

    from airtime.plans.rating import read_rating_store_table, update_rating_store, write_partitioned_store
    from tests.oracle import assert_same

    root = tempfile.mkdtemp(prefix="store-")
    # A made-up stored rating in an hour that no event of the log reaches.
    old = spark.createDataFrame(
        [("20200101000000", "CH-0", '{"userTs":"20200101000000","chnName":"CH-0","albumId":"x","audienceRatingPercent":0.5}')],
        "user_ts string, channel string, payload string",
    )
    stored = spark.read.parquet(f"{sf001}/rating_store.parquet").unionByName(old)
    store_path = write_partitioned_store(stored, f"{root}/store")
    before = {p: sorted(os.listdir(p)) for p in glob.glob(f"{store_path}/time_part=*")}
    log = spark.read.parquet(f"{sf001}/view_log.parquet")
    counters = spark.read.parquet(f"{sf001}/counter_state.parquet")
    update_rating_store(log, counters, store_path, f"{root}/counters")
    got = read_rating_store_table(spark, store_path)
    assert_payload_consistent(got)
    want = {(r["user_ts"], r["channel"]): (r["album_id"], r["rating"])
            for r in catalog.audience_rating_job(spark, sf001).collect()}
    want[("20200101000000", "CH-0")] = ("x", 0.5)
    assert {(r["user_ts"], r["channel"]): (r["album_id"], r["rating"]) for r in got.collect()} == want
    assert_same(spark.read.parquet(f"{root}/counters"), catalog.VIEWER_COUNTER_JOB_SQL, sf001)
    after = {p: sorted(os.listdir(p)) for p in glob.glob(f"{store_path}/time_part=*")}
    untouched = [p for p in before if p.endswith("time_part=h2020010100")]
    assert untouched and all(before[p] == after[p] for p in untouched)


def test_bulk_publish_compresses_with_the_codec(spark, sf001):
    import glob
    import tempfile

    import pyarrow.parquet as pq

    from airtime.plans.messages import bulk_publish

    out = bulk_publish(spark.read.parquet(f"{sf001}/view_log.parquet"), tempfile.mkdtemp(prefix="topic-") + "/t")
    files = glob.glob(f"{out}/*.parquet")
    assert files
    codecs = {pq.ParquetFile(f).metadata.row_group(0).column(1).compression for f in files
              if pq.ParquetFile(f).metadata.num_row_groups}
    assert codecs == {"GZIP"}
    offsets = sorted(r["offset"] for r in spark.read.parquet(out).select("offset").collect())
    assert offsets == list(range(len(offsets)))
