"""Running sums and row numbers over a global arrival order, at any scale.

``sum(...).over(Window.orderBy("seq"))`` would move every row into one task, and
partitioning by channel alone would put a hot channel into one task. Instead the
order key is cut into contiguous *buckets* and the work is done on two levels:

1. Aggregate the values per bucket (and per bucket and key). This is a partial,
   map-side aggregation whose result has one row per bucket (and key), so it is
   far smaller than the input.
2. On that summary, take the running sum over all *earlier* buckets: the opening
   balance of each bucket. Per key this is a window partitioned by key over at
   most one row per bucket; for the total it is one window over one row per
   bucket.
3. Union the opening balances into the rows as *pseudo rows* that sort before
   every real row of their bucket, and take a running sum partitioned by bucket
   (and by bucket and key). Both windows share one hash exchange on the bucket,
   because hash partitioning on the bucket also clusters (bucket, key).

Only one shuffle moves the full rows, no join is needed to bring the balances
back, and a task never holds more than one bucket. The split points come from a
small sample of the order key, so each bucket holds about ``rows_per_bucket`` rows,
with at least a few buckets per core.

Running sums use a RANGE frame, so rows with equal order keys are peers and see
each other ("all rows with seq at most this one"). Numbering uses a ROWS frame,
so equal keys still get distinct numbers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"
_IS_ROW = "_is_row"
_BEFORE = "_before"

DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Most buckets: at 10^12 rows, about 1.5e7 rows each.
MAX_BUCKETS = 1 << 16
SAMPLED_PER_BUCKET = 10


@dataclass(frozen=True)
class Buckets:
    """Contiguous ranges of an integer order key.

    Without ``splits``: equal-width ranges, bucket = (key - lo) div width. With
    ``splits`` (strictly increasing distances from ``lo``): bucket i holds the keys
    with a distance in [splits[i-1], splits[i]), found by a binary search on the JVM
    (``Bucketizer``). It compares doubles, which keep the order of the keys, so
    buckets stay contiguous however large the keys are.
    """

    lo: int
    width: int
    splits: tuple[float, ...] | None = None
    hi: int | None = None

    def ranges(self) -> list[tuple[int, int]]:
        """Each bucket of a planned input as ``(first key, key that it ends before)``."""
        if self.hi is None:
            return []
        starts = [self.lo, *(self.lo + int(split) for split in self.splits or ())]
        return [*zip(starts, [*starts[1:], self.hi + 1])]

    def of(self, col: str) -> F.Column:
        """Equal-width bucket of ``col`` as a column expression."""
        return F.expr(f"(`{col}` - {int(self.lo)}) div {int(self.width)}")

    def assign(self, df: DataFrame, col: str, out: str = "_bucket") -> DataFrame:
        """``df`` with the bucket of ``col`` added as ``out`` (BIGINT)."""
        if not self.splits:
            return df.withColumn(out, self.of(col))
        from pyspark.ml.feature import Bucketizer

        key = "_bucket_key"
        bounds = [float("-inf"), *self.splits, float("inf")]
        bucketizer = Bucketizer(splits=bounds, inputCol=key, outputCol=out)
        keyed = df.withColumn(key, (F.col(col) - F.lit(int(self.lo))).cast("double"))
        return bucketizer.transform(keyed).withColumn(out, F.col(out).cast("bigint")).drop(key)


def _parallelism(spark) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        # Sessions without a SparkContext (Spark Connect): use the shuffle width.
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def order_bounds(df: DataFrame, col: str) -> tuple[int | None, int | None, int]:
    """Min, max and row count of an order column: one small aggregate job that
    reads only that column."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return row["lo"], row["hi"], int(row["n"])


def buckets_for(df: DataFrame, col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Buckets:
    """Plan buckets of similar row counts for ``df`` ordered by ``col``.

    One aggregate reads min, max and count. The split points are taken from a sample of
    the keys, picked by their hash: ``SAMPLED_PER_BUCKET`` for each bucket, whatever the
    input's size. They only balance the work, so results don't depend on them. ``df``
    may be a cheap superset of the rows to be ordered (for example the raw table rather
    than its parsed form).
    """
    lo, hi, n = order_bounds(df, col)
    if lo is None:
        return Buckets(0, 1)
    count = min(MAX_BUCKETS, max(4 * _parallelism(df.sparkSession), math.ceil(n / rows_per_bucket)))
    one_in = max(1, n // (SAMPLED_PER_BUCKET * count))
    sampled = df.where(F.pmod(F.xxhash64(col), F.lit(one_in)) == 0).select(col).distinct()
    keys = sorted(int(row[0]) - lo for row in sampled.collect() if row[0] is not None)
    splits = {float(keys[i * len(keys) // count]) for i in range(1, count)} if keys else set()
    inner = tuple(sorted(splits - {0.0}))
    return Buckets(lo, 1, inner, hi) if inner else Buckets(lo, 1 << 62, hi=hi)  # one bucket


def _earlier_sum(value: str, order: list[str], partition: list[str] | None = None) -> F.Column:
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    earlier = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(earlier, F.lit(0)).cast("bigint")


def bucket_summary(
    events: DataFrame, buckets: Buckets, *, order: str = "seq", key: str = "channel", delta: str = "delta"
) -> DataFrame:
    """``(_bucket, key, _d)``: the sum of ``delta`` per bucket and key.

    A map-side reduced aggregation whose size is bounded by buckets x keys, far
    below the events. Its per-key totals are also the final counters, so a job
    that needs both can compute it once."""
    return (
        buckets.assign(events.select(order, key, delta), order)
        .groupBy(_BUCKET, key)
        .agg(F.sum(delta).cast("bigint").alias("_d"))
    )


def running_viewers(
    events: DataFrame,
    buckets: Buckets,
    *,
    order: str = "seq",
    key: str = "channel",
    delta: str = "delta",
    opening_keys: DataFrame | None = None,
    opening_total: DataFrame | None = None,
    key_out: str = "channel_viewers",
    total_out: str = "total_viewers",
    summary: DataFrame | None = None,
) -> DataFrame:
    """Add the running sum of ``delta`` per ``key`` and over all rows, in ``order``.

    ``key_out`` of a row is the opening value of its key plus the deltas of rows of
    the same key whose order value is at most its own; ``total_out`` is the same
    over all keys. ``opening_keys`` is ``(key, viewers)`` with at most one row per
    key (missing keys open at 0); ``opening_total`` is ``(viewers)`` with at most
    one row (0 if empty). ``summary`` is :func:`bucket_summary` of the same events
    and buckets, when the caller already has it.
    """
    cols = events.columns
    ev = buckets.assign(events, order)

    per_key = summary if summary is not None else bucket_summary(
        events, buckets, order=order, key=key, delta=delta
    )
    per_bucket = per_key.groupBy(_BUCKET).agg(F.sum("_d").cast("bigint").alias("_d"))

    keyed = per_key
    if opening_keys is not None:
        keyed = keyed.unionByName(
            opening_keys.select(
                F.lit(-1).cast("bigint").alias(_BUCKET),
                F.col(key),
                F.col("viewers").cast("bigint").alias("_d"),
            )
        )
    key_open = keyed.withColumn(_BEFORE, _earlier_sum("_d", [_BUCKET], [key])).where(F.col(_BUCKET) >= 0)

    totals = per_bucket
    if opening_total is not None:
        totals = totals.unionByName(
            opening_total.select(
                F.lit(-1).cast("bigint").alias(_BUCKET), F.col("viewers").cast("bigint").alias("_d")
            )
        )
    total_open = totals.withColumn(_BEFORE, _earlier_sum("_d", [_BUCKET])).where(F.col(_BUCKET) >= 0)

    rows = ev.select(
        *cols,
        F.col(_BUCKET),
        F.lit(1).alias(_IS_ROW),
        F.col(delta).cast("bigint").alias("_dt"),
        F.col(delta).cast("bigint").alias("_dk"),
    )
    pseudo_keys = key_open.select(
        F.col(_BUCKET),
        F.col(key),
        F.lit(0).alias(_IS_ROW),
        F.lit(0).cast("bigint").alias("_dt"),
        F.col(_BEFORE).alias("_dk"),
    )
    pseudo_totals = total_open.select(
        F.col(_BUCKET),
        F.lit(0).alias(_IS_ROW),
        F.col(_BEFORE).alias("_dt"),
        F.lit(0).cast("bigint").alias("_dk"),
    )
    allrows = rows.unionByName(pseudo_keys, allowMissingColumns=True).unionByName(
        pseudo_totals, allowMissingColumns=True
    )
    w_total = Window.partitionBy(_BUCKET).orderBy(_IS_ROW, order)
    w_key = Window.partitionBy(_BUCKET, key).orderBy(_IS_ROW, order)
    out = allrows.withColumn(total_out, F.sum("_dt").over(w_total)).withColumn(
        key_out, F.sum("_dk").over(w_key)
    )
    return out.where(F.col(_IS_ROW) == 1).select(*cols, key_out, total_out)


def number_rows(
    rows: DataFrame,
    buckets: Buckets,
    *,
    order: tuple[str, ...] = ("partition", "offset"),
    start: DataFrame | None = None,
    out: str = "number",
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` without gaps, after ``start``.

    ``order`` is one or more columns; the last one must be an integer planned by
    ``buckets``. Rows with equal order values get distinct numbers; ``tiebreak``
    columns order them, so that a recomputed task (after an executor is lost)
    assigns the same numbers. ``start`` is a one-column DataFrame with at most one
    row (the last number already used); the numbering then begins at ``start + 1``.
    """
    cols = rows.columns
    *outer, inner = order
    bucket_cols = [*outer, _BUCKET]
    r = buckets.assign(rows, inner)

    counts = r.groupBy(*bucket_cols).agg(F.count(F.lit(1)).cast("bigint").alias("_d")).withColumn(
        "_open", F.lit(1)
    )
    if start is not None:
        (start_col,) = start.columns
        counts = counts.unionByName(
            start.select(F.col(start_col).cast("bigint").alias("_d"), F.lit(0).alias("_open")),
            allowMissingColumns=True,
        )
    opened = counts.withColumn(_BEFORE, _earlier_sum("_d", ["_open", *bucket_cols])).where(
        F.col("_open") == 1
    )
    pseudo = opened.select(*bucket_cols, F.lit(0).alias(_IS_ROW), F.col(_BEFORE).alias("_d"))
    real = r.select(*cols, _BUCKET, F.lit(1).alias(_IS_ROW), F.lit(1).cast("bigint").alias("_d"))
    allrows = real.unionByName(pseudo, allowMissingColumns=True)
    w = (
        Window.partitionBy(*bucket_cols)
        .orderBy(_IS_ROW, inner, *tiebreak)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = allrows.withColumn(out, F.sum("_d").over(w))
    return numbered.where(F.col(_IS_ROW) == 1).select(*cols, out)


def running_sums(rows: DataFrame, buckets: Buckets, sums: list[str], *, order: str) -> DataFrame:
    """``rows`` with each column of ``sums`` added up to and including the row, in ``order`` (unique)."""
    real = buckets.assign(rows, order).withColumn(_IS_ROW, F.lit(1))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket opens it with the sums of those before.
    opening = real.groupBy(_BUCKET).agg(*(F.sum(c).alias(c) for c in sums)).select(
        _BUCKET, F.lit(0).alias(_IS_ROW), *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in sums)
    )
    upto = Window.partitionBy(_BUCKET).orderBy(_IS_ROW, order).rowsBetween(Window.unboundedPreceding, 0)
    summed = {c: F.sum(c).over(upto) for c in sums}
    every = real.unionByName(opening, allowMissingColumns=True).withColumns(summed)
    return every.where(F.col(_IS_ROW) == 1).select(*rows.columns)


def with_neighbour(
    rows: DataFrame, buckets: Buckets, value: F.Column, out: str, *, key: str, step: int, order: str = "seq",
    ties: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``value`` of the next (``step`` 1) or previous (-1) row of the same ``key`` as ``out``.

    Rows with equal ``order`` follow one another by ``ties``.

    ``value`` must not be NULL (wrap it in a struct), since NULL means that there is no such
    row. Most rows find their neighbour in their own bucket. Only the first and last row of
    each bucket look further, among their like, so a hot key never meets in one task.
    """
    inside = Window.partitionBy(key, _BUCKET).orderBy(order, *ties)
    near = buckets.assign(rows, order).select(
        "*",
        value.alias("_value"),
        F.lead(value, step).over(inside).alias("_near"),
        F.lead(value, -step).over(inside).isNull().alias("_edge"),
    )
    group = F.when(F.col("_edge") | F.col("_near").isNull(), F.lit(-1)).otherwise(F.col(_BUCKET))
    across = Window.partitionBy(key, "_group").orderBy(order, *ties)
    far = F.lead("_value", step).over(across)
    return near.withColumn("_group", group).select(*rows.columns, F.coalesce("_near", far).alias(out))


def each_between(df: DataFrame, first: str, last: str, out: str, block: int = 1000) -> DataFrame:
    """One row of ``df`` for every whole number ``out`` from column ``first`` to column ``last``, none
    if ``first`` is greater. In two steps, so that no row holds a long list of numbers."""
    some = df.where(F.col(first) <= F.col(last))
    blocks = some.withColumn("_block", F.explode(F.sequence(first, last, F.lit(block))))
    upto = F.least(F.col("_block") + (block - 1), last)
    return blocks.withColumn(out, F.explode(F.sequence("_block", upto))).drop("_block")
