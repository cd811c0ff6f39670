"""Quantiles, ranks, histograms and splits against brute force, with a hot key."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftermath.operators.histogram import equal_width_histogram
from aftermath.operators.quantiles import approx_quantiles, exact_quantiles
from aftermath.operators.ranking import global_row_number
from aftermath.operators.splitting import row_split, with_copy_index


def _skewed_rows(n=4000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if i % 3 == 0 else rng.randint(1, 40)  # key 0 holds a third of the rows
        value = None if i % 97 == 0 else float(rng.choice([rng.randint(0, 50), rng.random() * 1000]))
        rows.append((key, value))
    rows.append((99, 5.0))  # a one-row group
    return rows


def test_exact_quantiles_match_numpy_under_skew(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k long, v double")
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    for parts in (1, 3, 8):
        got = {r["k"]: r for r in exact_quantiles(df.repartition(parts), ["k"], "v", probs, num_partitions=parts).collect()}
        for key in {k for k, _ in rows}:
            vals = np.array([v for k, v in rows if k == key and v is not None])
            for i, p in enumerate(probs):
                assert math.isclose(got[key][f"q{i}"], float(np.quantile(vals, p)), rel_tol=1e-12), (key, p)
            assert got[key]["n"] == len(vals)


def test_global_quantile_and_weights(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1), (4.0, 2)], "v double, w long")
    got = exact_quantiles(df, [], "v", [0.5, 0.99], weight="w").collect()[0]
    expanded = np.array([1.0] * 3 + [2.0] + [4.0] * 2)
    assert math.isclose(got["q0"], np.quantile(expanded, 0.5))
    assert math.isclose(got["q1"], np.quantile(expanded, 0.99))
    p99 = exact_quantiles(spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 100]], "v double"), [], "v", [0.99]).collect()[0]
    assert math.isclose(p99["q0"], 96.16)


def test_approx_quantiles_within_rank_error(spark):
    rows = _skewed_rows(6000, seed=3)
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r["k"]: r["q0"] for r in approx_quantiles(df, ["k"], "v", [0.5], 0.01).collect()}
    for key, q in got.items():
        vals = sorted(v for k, v in rows if k == key and v is not None)
        n = len(vals)
        ranks = [i for i, v in enumerate(vals) if v == q]
        assert ranks and min(abs(r - 0.5 * (n - 1)) for r in ranks) <= 0.01 * n + 1


def test_global_row_number_is_a_total_order(spark):
    rows = [(i % 17, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    ranked = global_row_number(df, [F.col("a").desc(), F.col("b").asc()], num_partitions=4).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r["rank"], r["a"], r["b"]) for r in ranked) == [(i + 1, a, b) for i, (a, b) in enumerate(expected)]


def test_histogram_counts_and_edges(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [0, 1, 2, 10]] + [("b", 3.0), ("b", 3.0), ("c", None)], "g string, v double")
    got = {(r["g"], r["bin"]): r for r in equal_width_histogram(df, "g", "v", 5).collect()}
    assert got[("a", 1)]["rows"] == 2 and got[("a", 2)]["rows"] == 1 and got[("a", 5)]["rows"] == 1
    assert sum(r["rows"] for k, r in got.items() if k[0] == "a") == 4
    assert math.isclose(got[("b", 1)]["lower"], 2.5) and math.isclose(got[("b", 5)]["upper"], 3.5)
    assert sum(r["rows"] for k, r in got.items() if k[0] == "b") == 2
    assert not any(k[0] == "c" for k in got)


def test_copy_index_is_a_permutation_per_group(spark):
    rows = [("x", 1)] * 300 + [("y", 2)] * 7 + [(None, None)] * 5
    df = spark.createDataFrame(rows, "s string, n long").repartition(6)
    got = with_copy_index(df, ["s", "n"], num_partitions=4).collect()
    for key, size in ((("x", 1), 300), (("y", 2), 7), ((None, None), 5)):
        idx = sorted(r["_copy"] for r in got if (r["s"], r["n"]) == key)
        assert idx == list(range(size))


def test_row_split_ignores_partitioning(spark):
    rows = [(f"s{i % 11}", i % 5) for i in range(2000)]
    df = spark.createDataFrame(rows, "s string, n long")
    a = sorted(tuple(r) for r in row_split(df.repartition(1)).collect())
    b = sorted(tuple(r) for r in row_split(df.repartition(7)).collect())
    assert a == b
    share = sum(1 for r in a if r[2] == "test") / len(a)
    assert abs(share - 0.2) <= 0.01 + 3 * math.sqrt(0.16 / len(a))
    assert sorted((s, n) for s, n, _ in a) == sorted(rows)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_quantiles_and_splits_hold_for_many_rows(spark, reuse):
    """Results don't rest on two reads of a range-partitioned table being planned as one."""
    n = 200_000
    df = spark.range(n, numPartitions=7).select(F.col("id"), (F.col("id") * 7919 % n).cast("double").alias("v"), F.concat(F.lit("row "), "id").alias("more"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = global_row_number(df, [F.col("v").desc()], num_partitions=9)
        assert ranked.where(F.col("rank") != n - F.col("v")).count() == 0 and ranked.count() == n
        q = exact_quantiles(df.withColumn("k", F.col("id") % 3), ["k"], "v", [0.5, 0.99], num_partitions=9).collect()
        for r in q:
            values = np.array([k * 7919 % n for k in range(r["k"], n, 3)], float)
            assert math.isclose(r["q0"], np.quantile(values, 0.5)) and math.isclose(r["q1"], np.quantile(values, 0.99))
        split = row_split(df)
        assert split.select("id").distinct().count() == split.count() == n and split.columns == [*df.columns, "split"]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
