"""Key-value tables maintained by a command log.

A store is ``(key STRING, value STRING)`` with unique keys. A command log is
``(seq BIGINT, op STRING, key STRING, value STRING)`` applied in ascending ``seq``:
``set`` with a non-NULL value makes the key hold it, ``del`` removes the key,
``get`` and any other op change nothing. Keys match as exact text: case, spaces
and Unicode forms all count.

Replaying a log is expressed as aggregation rather than iteration: the last
effective command per key decides the key's final state, and stored rows take
part as candidates that lose to any command. Hot keys are reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators import ordered as O

OP_SET = "set"
OP_DEL = "del"
OP_GET = "get"


def effective_writes(ops: DataFrame) -> DataFrame:
    """Commands that change the store: ``set`` with a value, and ``del``.
    Adds ``present`` (true for a set, false for a delete)."""
    writes = ops.where(
        ((F.col("op") == OP_SET) & F.col("value").isNotNull()) | (F.col("op") == OP_DEL)
    )
    return writes.select(
        "seq",
        "key",
        (F.col("op") == OP_SET).alias("present"),
        F.when(F.col("op") == OP_SET, F.col("value")).alias("value"),
    )


def replay_writes(store: DataFrame, writes: DataFrame) -> DataFrame:
    """The store after ``writes`` ``(seq, key, present, value)``: per key the
    highest-seq write wins over the stored row; keys whose winner is a delete are
    dropped. One aggregation, reduced map-side for hot keys."""
    stored = store.select(
        "key",
        F.struct(
            F.lit(0).alias("prio"),
            F.lit(None).cast("bigint").alias("seq"),
            F.lit(True).alias("present"),
            F.col("value"),
        ).alias("_w"),
    )
    logged = writes.select(
        "key",
        F.struct(F.lit(1).alias("prio"), "seq", "present", "value").alias("_w"),
    )
    last = stored.unionByName(logged).groupBy("key").agg(F.max("_w").alias("_w"))
    return last.where(F.col("_w.present")).select("key", F.col("_w.value").alias("value"))


def kv_upsert(store: DataFrame, ops: DataFrame) -> DataFrame:
    """The store after its ``set`` commands only: the highest-seq set per key wins."""
    sets = effective_writes(ops.where(F.col("op") == OP_SET))
    return replay_writes(store, sets)


def kv_delete(store: DataFrame, ops: DataFrame) -> DataFrame:
    """The store without every key named by a ``del`` command. Repeated deletes of
    a hot key are reduced map-side before the anti-join."""
    deleted = ops.where(F.col("op") == OP_DEL).select("key").distinct()
    return store.join(deleted, "key", "left_anti").select("key", "value")


def kv_apply(store: DataFrame, ops: DataFrame) -> DataFrame:
    """The store after the whole command log, in ``seq`` order."""
    return replay_writes(store, effective_writes(ops))


def kv_lookup(store: DataFrame, ops: DataFrame) -> DataFrame:
    """``(seq, key, value)`` per ``get``, against the store as it was before any
    command; a missing key gives NULL. With adaptive execution, a hot key's share
    of the gets is split across tasks (skew join)."""
    gets = ops.where(F.col("op") == OP_GET).select("seq", "key")
    return gets.join(store.select("key", "value"), "key", "left").select("seq", "key", "value")


def kv_point_in_time_lookup(
    store: DataFrame, ops: DataFrame, buckets: O.Buckets | None = None
) -> DataFrame:
    """``(seq, key, value)`` per ``get``: the value its key held after all commands
    of lower seq (NULL when absent then).

    An as-of lookup per key. A window over each key alone would put a hot key in
    one task, so the log is cut into seq buckets as for running counts: the last
    write per (key, bucket) is aggregated, the state at the start of each bucket is
    the last of those over earlier buckets (with the stored value first), and that
    opening state enters each (key, bucket) window as a pseudo row.
    """
    if buckets is None:
        buckets = O.buckets_for(ops.select("seq"), "seq")
    state = F.struct(F.col("present"), F.col("value"))

    writes = effective_writes(ops).select("seq", "key", state.alias("_state"))
    gets = ops.where(F.col("op") == OP_GET).select(
        "seq", "key", F.lit(None).cast("struct<present:boolean,value:string>").alias("_state")
    )
    rows = buckets.assign(writes.unionByName(gets), "seq")

    last_in_bucket = rows.groupBy("key", "_bucket").agg(
        F.max(F.when(F.col("_state").isNotNull(), F.struct("seq", "_state"))).alias("_last")
    )
    stored = store.select(
        "key",
        F.lit(-1).cast("bigint").alias("_bucket"),
        F.struct(
            F.lit(None).cast("bigint").alias("seq"),
            F.struct(F.lit(True).alias("present"), F.col("value")).alias("_state"),
        ).alias("_last"),
    )
    w_key = Window.partitionBy("key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        last_in_bucket.unionByName(stored)
        .withColumn("_open", F.last("_last._state", ignorenulls=True).over(w_key))
        .where(F.col("_bucket") >= 0)
    )
    pseudo = opening.select(
        F.lit(None).cast("bigint").alias("seq"),
        "key",
        F.col("_open").alias("_state"),
        "_bucket",
        F.lit(0).alias("_is_row"),
    )
    real = rows.withColumn("_is_row", F.lit(1))
    w = (
        Window.partitionBy("key", "_bucket")
        .orderBy("_is_row", "seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen = real.unionByName(pseudo).withColumn("_before", F.last("_state", ignorenulls=True).over(w))
    answered = seen.where((F.col("_is_row") == 1) & F.col("seq").isNotNull())
    is_get = F.col("_state").isNull()
    return answered.where(is_get).select(
        "seq", "key", F.when(F.col("_before.present"), F.col("_before.value")).alias("value")
    )
