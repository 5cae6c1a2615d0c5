"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.rows import stored


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (``a``, ``b``), with the smallest id that it
    is connected with.

    Each round maps every vertex to the first of its neighbours and itself in a random order and
    keeps the edges between what remains, so the graph shrinks by a constant factor. The
    mappings are then applied one after another.
    """
    edges, steps = stored(edges.where("a != b").distinct(), "edges"), []
    while not edges.isEmpty():
        order = F.xxhash64("b", F.lit(len(steps)))
        near = edges.union(edges.select("b", "a")).union(edges.select("a", F.col("a").alias("b")))
        near = near.union(edges.select("b", F.col("b").alias("a")))
        step = stored(near.groupBy(F.col("a").alias("id")).agg(F.min_by("b", order).alias("to")), "step")
        steps.append(step)
        moved = edges.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b")
        edges = stored(moved.where("to_a != to_b").select("to_a", "to_b").toDF("a", "b").distinct(), "edges")
    if not steps:
        return edges.toDF("id", "component")
    found = steps[0]
    for step in steps[1:]:
        found = found.join(step.toDF("to", "next"), "to", "left").select("id", F.coalesce("next", "to").alias("to"))
    least = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(least, "to").select("id", "component")
