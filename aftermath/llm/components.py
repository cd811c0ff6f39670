"""Connected components of large graphs, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.staging import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``, both of one type.

    Nodes of one component share the same ``component``, which is one of them.  Each round points
    every node at the neighbour with the smallest hash (or at itself), then joins the nodes that
    point at the same one; the graph shrinks by a constant factor a round, also when it is a long
    chain or a star of millions.  Links are only ever shuffled: no task or driver holds a component.

    Null nodes and links of a node to itself are left out; repeated links change nothing.
    """
    edges = edges.select("a", "b").where("a <> b")
    maps: list[DataFrame] = []
    left = saved(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while not left.isEmpty():
        both = left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).select("col.*")
        seed = F.lit(len(maps))
        near = F.min(F.struct(F.xxhash64(seed, "b").alias("h"), F.col("b").alias("n")))
        best = both.groupBy("a").agg(near.alias("m")).select("a", F.least("m", F.struct(F.xxhash64(seed, "a").alias("h"), F.col("a").alias("n")))["n"].alias("to"))
        step = saved(best)
        maps.append(step)
        first = left.join(step.withColumnRenamed("to", "x"), "a").select("x", "b")
        moved = first.join(step.select(F.col("a").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
        left = saved(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not maps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back: where a node went in one round, and where that node ended.
    ends = maps[-1].select("a", F.col("to").alias("end"))
    for step in reversed(maps[:-1]):
        later = ends.select(F.col("a").alias("to"), "end")
        ends = step.join(later, "to", "left").select("a", F.coalesce("end", "to").alias("end"))
    return ends.select(F.col("a").alias("node"), F.col("end").alias("component"))
