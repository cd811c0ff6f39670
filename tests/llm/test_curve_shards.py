"""Shards along a Hilbert curve: a real curve, equal shards, and few of them for each filter."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from aftermath.llm.curve_shards import curve_place, shard_along_curve
from corpus import frame, odd_rows


@pytest.mark.parametrize("dims, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(spark, dims, bits):
    names = [f"x{k}" for k in range(dims)]
    cells = spark.createDataFrame(list(product(range(1 << bits), repeat=dims)), ", ".join(f"{n} int" for n in names))
    got = sorted((r[-1], r[:-1]) for r in cells.withColumn("at", curve_place([F.col(n) for n in names], bits)).collect())
    assert [at for at, _ in got] == list(range(1 << bits * dims))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in zip(got, got[1:]))


def test_shards_are_equal_and_narrow(spark):
    # A third of the rows share one source.
    rows = spark.range(6000).select(
        "id", F.when(F.col("id") % 3 == 0, "site-main").otherwise(F.concat(F.lit("site-"), F.col("id") % 17)).alias("source"),
        F.when(F.col("id") % 50 > 0, F.element_at(F.array(*map(F.lit, ["en", "de", "fr", "es"])), (F.xxhash64("id") % 4 + 4).cast("int") % 4 + 1)).alias("lang"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5000))).alias("length"),
    )
    placed = shard_along_curve(rows, ["lang", "source", "length"], 40, ties=["id"])
    assert placed.columns == ["id", "source", "lang", "length", "shard", "slot"]
    got = placed.collect()
    assert sorted(r.id for r in got) == list(range(6000))
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(by_shard) == list(range(40)) and {len(v) for v in by_shard.values()} == {150}
    assert all(sorted(r.slot for r in v) == list(range(150)) for v in by_shard.values())
    touched = lambda test: sum(any(map(test, v)) for v in by_shard.values())
    assert touched(lambda r: r.lang == "de") <= 18
    assert touched(lambda r: r.source == "site-5") <= 14
    assert touched(lambda r: r.length < 250) <= 24
    assert touched(lambda r: r.lang == "de" and r.length < 1000 and r.source == "site-main") <= 6


def test_odd_rows_are_placed(spark):
    docs = frame(spark).withColumn("shard_key", F.lit("x"))
    placed = shard_along_curve(docs, ["size", "text_key", "n_chars"], 7, ties=["doc_id"]).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in odd_rows())
    counts = [sum(r.shard == k for r in placed) for k in range(7)]
    assert max(counts) - min(counts) <= 1
    assert sorted(r.shard for r in shard_along_curve(frame(spark, odd_rows()[:3]), ["n_chars"], 7).collect()) == [0, 2, 4]
    assert shard_along_curve(docs.limit(0), ["size", "text_key"], 7).count() == 0
