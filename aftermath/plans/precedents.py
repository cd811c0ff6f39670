"""Funded disasters that the cost forest treats like a new one: the precedents behind a forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRECEDENTS = 10
QUERY_ROWS, FUNDED_ROWS = 2_000, 50_000  # rows compared in one task


def leaves(model, rows: DataFrame) -> DataFrame:
    """Distinct ``disasterNumber, leaves`` (the leaf reached in each tree) and further columns of encoded rows."""
    reached = model.transform(rows, {model.leafCol: "_leaf", model.predictionCol: ""})
    return reached.select(*(c for c in rows.columns if c != "features"), vector_to_array("_leaf").cast("array<int>").alias("leaves")).distinct()


def _closest(waiting: pd.DataFrame, funded: pd.DataFrame, most: int) -> pd.DataFrame:
    """For each waiting disaster the funded ones that share most leaves with it, ties to the lowest number."""
    found = []
    if len(waiting) and len(funded):
        funded = funded.sort_values("precedent")
        theirs, number, cost = np.stack(funded["leaves"]), funded["precedent"].to_numpy(), funded["precedent_cost"].to_numpy()
        first = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
        for disaster, rows in waiting.groupby("disasterNumber"):
            shared = np.max([np.count_nonzero(theirs == own, axis=1) for own in rows["leaves"]], axis=0)
            shared = np.maximum.reduceat(shared, first)
            best = np.argsort(-shared, kind="stable")[:most]
            found.append(pd.DataFrame({"disasterNumber": disaster, "precedent": number[first][best], "likeness": shared[best] / theirs.shape[1], "precedent_cost": cost[first][best]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["disasterNumber", "precedent", "likeness", "precedent_cost"])


def comparable_disasters(waiting: DataFrame, funded: DataFrame, most: int = PRECEDENTS) -> DataFrame:
    """The ``most`` funded disasters most like each waiting one, ranked.

    ``waiting`` has ``disasterNumber, leaves``; ``funded`` also has ``cost``.  Likeness is the share of trees in which two rows reach the same leaf, and
    of two disasters the largest over their rows.  Of funded disasters with equal leaves only the first by number can be among the
    closest, so no more are compared.  The waiting disasters are compared with all others in blocks.
    """
    same = Window.partitionBy("leaves").orderBy("disasterNumber")
    funded = funded.withColumn("place", F.row_number().over(same)).where(F.col("place") <= most)
    funded = funded.select(F.col("disasterNumber").alias("precedent"), F.col("cost").alias("precedent_cost"), "leaves")
    q_blocks, f_blocks = waiting.count() // QUERY_ROWS + 1, funded.count() // FUNDED_ROWS + 1
    block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = waiting.withColumn("q", block("disasterNumber", q_blocks)).withColumn("f", every(f_blocks))
    right = funded.withColumn("f", block("precedent", f_blocks)).withColumn("q", every(q_blocks))
    pairs = left.groupBy("q", "f").cogroup(right.groupBy("q", "f")).applyInPandas(
        lambda a, b: _closest(a, b, most), "disasterNumber long, precedent long, likeness double, precedent_cost double"
    )
    order = Window.partitionBy("disasterNumber").orderBy(F.desc("likeness"), "precedent")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("disasterNumber", "rank", "precedent", "likeness", "precedent_cost")
