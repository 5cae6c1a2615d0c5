"""Generated inputs compared with sequential Python models."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtime.functions import share as S
from airtime.operators import counters as C
from airtime.operators import keyed as K
from airtime.operators import ordered as O
from airtime.operators import ratings as R

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def exact_rating(c: int, t: int):
    if t == 0:
        return None
    x = float(c) / float(t)
    r = float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return r + 0.0


def test_rounding_matches_exact_decimal_on_many_pairs(spark):
    # Every pair with a denominator that makes ties likely, plus a dense grid.
    pairs = [(c, t) for t in (8, 40, 80, 200, 400, 1000, 2000, 8000) for c in range(-t - 5, t + 6)]
    pairs += [(c, t) for t in range(-60, 61) for c in range(-130, 131, 3)]
    df = spark.createDataFrame(pairs, "c bigint, t bigint")
    out = df.select("c", "t", S.round_share(S.audience_share(F.col("c"), F.col("t"))).alias("r")).collect()
    wrong = [(r["c"], r["t"], r["r"]) for r in out if r["r"] != exact_rating(r["c"], r["t"])]
    assert not wrong, wrong[:10]


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**7, 10**7), st.integers(-10**7, 10**7)), min_size=1, max_size=200))
def test_rounding_property(spark, pairs):
    df = spark.createDataFrame(pairs, "c bigint, t bigint")
    out = df.select("c", "t", S.round_share(S.audience_share(F.col("c"), F.col("t"))).alias("r")).collect()
    for r in out:
        assert r["r"] == exact_rating(r["c"], r["t"]), (r["c"], r["t"], r["r"])


channels = st.sampled_from(["A", "a", "A ", "total", "新", "B"])
events = st.lists(
    st.tuples(st.integers(0, 5000), channels, st.sampled_from([1, -1])), min_size=1, max_size=60,
    unique_by=lambda e: e[0],
)


def sequential_counts(rows, opening=None, total=0):
    per = dict(opening or {})
    out = {}
    for seq, ch, d in sorted(rows):
        per[ch] = per.get(ch, 0) + d
        total += d
        out[seq] = (per[ch], total)
    return out


@SETTINGS
@given(events, st.integers(1, 700), st.booleans())
def test_running_counts_match_a_sequential_model(spark, rows, width, with_opening):
    df = spark.createDataFrame(rows, "seq bigint, channel string, delta int")
    opening = {"A": 3, "total": -2} if with_opening else {}
    total = 10 if with_opening else 0
    keys = spark.createDataFrame(list(opening.items()), "channel string, viewers bigint")
    tot = spark.createDataFrame([(total,)], "viewers bigint")
    out = O.running_viewers(
        df, O.Buckets(0, width), opening_keys=keys if with_opening else None,
        opening_total=tot if with_opening else None,
    ).collect()
    got = {r["seq"]: (r["channel_viewers"], r["total_viewers"]) for r in out}
    assert got == sequential_counts(rows, opening, total)


@SETTINGS
@given(events)
def test_counter_table_matches_the_final_running_counts(spark, rows):
    df = spark.createDataFrame(rows, "seq bigint, channel string, delta int")
    table = {(r["scope"], r["name"]): r["viewers"] for r in C.counter_table(df).collect()}
    model = sequential_counts(rows)
    last = {}
    for seq, ch, _ in sorted(rows):
        last[ch] = model[seq][0]
    assert table == {**{("channel", k): v for k, v in last.items()}, ("total", "total"): model[max(model)][1]}


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 400)), min_size=1, max_size=80),
    st.integers(1, 90),
    st.integers(0, 50),
)
def test_numbering_is_gap_free_in_order(spark, keys, width, start):
    df = spark.createDataFrame([(p, o, f"{p}:{o}") for p, o in keys], "partition int, offset bigint, msg string")
    first = spark.createDataFrame([(start,)], "last_id bigint")
    out = O.number_rows(df, O.Buckets(0, width), start=first, out="n").collect()
    got = sorted((r["n"], r["partition"], r["offset"]) for r in out)
    assert [n for n, _, _ in got] == list(range(start + 1, start + 1 + len(keys)))
    assert [(p, o) for _, p, o in got] == sorted(keys)


ops = st.lists(
    st.tuples(st.sampled_from(["set", "del", "get", "noop"]), st.sampled_from(["k", "K", "k ", "x"]),
              st.sampled_from(["v1", "v2", None])),
    min_size=1, max_size=50,
)


@SETTINGS
@given(ops, st.integers(1, 20))
def test_point_in_time_lookup_matches_replay(spark, commands, width):
    rows = [(i * 3, op, key, value) for i, (op, key, value) in enumerate(commands)]
    store_rows = [("k", "stored"), ("x", "sx")]
    store = spark.createDataFrame(store_rows, "key string, value string")
    log = spark.createDataFrame(rows, "seq bigint, op string, key string, value string")
    state = dict(store_rows)
    answers = {}
    for seq, op, key, value in rows:
        if op == "get":
            answers[seq] = state.get(key)
        elif op == "set" and value is not None:
            state[key] = value
        elif op == "del":
            state.pop(key, None)
    got = {r["seq"]: r["value"] for r in K.kv_point_in_time_lookup(store, log, O.Buckets(0, width)).collect()}
    assert got == answers
    assert {r["key"]: r["value"] for r in K.kv_apply(store, log).collect()} == state


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 300), st.sampled_from(["t1", "t2"]), st.sampled_from(["A", "B"]),
                          st.sampled_from(["0", "1", "2", "3"])), min_size=1, max_size=40, unique_by=lambda e: e[0]))
def test_latest_ratings_match_a_sequential_store(spark, rows):
    log = spark.createDataFrame(
        [(s, f"LIVOD|5|m|0|{pt}|{ch}|{ts}|p{s}") for s, ts, ch, pt in rows], "seq bigint, msg string"
    )
    per, total, store = {}, 0, {}
    for s, ts, ch, pt in sorted(rows):
        if pt == "3":
            continue
        d = 1 if pt == "0" else -1
        per[ch] = per.get(ch, 0) + d
        total += d
        rating = exact_rating(per[ch], total)
        if rating is not None:
            store[(ts, ch)] = (f"p{s}", rating)
    latest = R.latest_ratings(R.event_ratings(log)).collect()
    assert {(r["user_ts"], r["channel"]): (r["album_id"], r["rating"]) for r in latest} == store


@SETTINGS
@given(events, st.lists(st.integers(1, 5000), min_size=1, max_size=12))
def test_running_counts_with_split_buckets(spark, rows, cuts):
    df = spark.createDataFrame(rows, "seq bigint, channel string, delta int")
    splits = tuple(float(c) for c in sorted(set(cuts)))
    out = O.running_viewers(df, O.Buckets(0, 1, splits)).collect()
    got = {r["seq"]: (r["channel_viewers"], r["total_viewers"]) for r in out}
    assert got == sequential_counts(rows)


def test_quantile_buckets_split_a_dense_run(spark):
    # Made-up keys: a third of the rows packed into a tight run, the rest spread thin.
    from pyspark.sql import functions as G

    n = 300_000
    keys = spark.range(n).select(
        G.when(G.col("id") % 3 == 0, G.col("id")).otherwise(G.col("id") * 100_000).alias("seq")
    )
    buckets = O.buckets_for(keys, "seq", rows_per_bucket=10_000)
    assert buckets.splits
    sizes = [r["count"] for r in buckets.assign(keys, "seq").groupBy("_bucket").count().collect()]
    assert max(sizes) < 3 * n / len(sizes)  # no bucket near a third of the rows
