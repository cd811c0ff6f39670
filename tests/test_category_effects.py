"""Sparse encoding against the dense one, effects against a ridge solution, and very many levels."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from aftermath import jobs
from aftermath.operators.level_encoding import level_places, with_levels
from aftermath.plans import category_effects as effects
from aftermath.plans import modeling
from aftermath.session import written


def test_same_features_and_predictions_as_dense_columns(spark, data_root):
    table = written(jobs.feature_label_table(spark, f"{data_root}/sf0.01").withColumn("id", F.monotonically_increasing_id()))
    design = modeling.learn_design(table)
    places = level_places(table, modeling.CATEGORICAL, len(modeling.NUMERIC), drop_first=True)
    names = [(r.source_column, r.level) for r in places.orderBy("place").collect()]
    assert names == [i[1:] for i in design.indicators]
    sparse = with_levels(table, places, modeling.CATEGORICAL, modeling.NUMERIC)
    dense = modeling.encode(table, design)
    values = lambda rows: rows.select("id", vector_to_array("features").alias("x"))
    assert values(sparse).exceptAll(values(dense)).isEmpty() and sparse.count() == dense.count()
    forest = modeling.fit_forest(dense, numTrees=3, maxDepth=4)
    predicted = lambda rows: forest.transform(rows).select("id", "prediction")
    assert predicted(sparse).exceptAll(predicted(dense)).isEmpty()


def test_effects_equal_a_ridge_solution(spark, data_root):
    rows = effects.funded_disasters(jobs.fact_table(spark, f"{data_root}/sf0.001"))
    columns = [*effects.SINGLE, *effects.COMBINED]
    held = rows.collect()
    got = {(r.source_column, r.level): r for r in effects.category_effects(rows).collect()}
    levels = sorted({(c, r[c]) for r in held for c in columns if r[c] is not None})
    assert sorted(got) == levels
    at = {level: k for k, level in enumerate(levels)}
    x = np.zeros((len(held), len(levels)))
    for i, r in enumerate(held):
        x[i, [at[c, r[c]] for c in columns if r[c] is not None]] = 1
    y = np.array([r.y for r in held])
    centred = x - x.mean(0)
    want = np.linalg.solve(centred.T @ centred + effects.PRIOR * np.eye(len(levels)), centred.T @ (y - y.mean()))
    assert np.allclose([got[level].effect for level in levels], want, atol=1e-3)
    assert [got[level].rows for level in levels] == x.sum(0).tolist()


def test_a_hundred_thousand_spellings(spark):
    # Made-up levels; the odd ones have a higher cost, and one holds a third of all rows.
    level = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("level "), F.col("id") % 150_000))
    rows = spark.range(0, 450_000, 1, 8).select(level.alias("c"), (F.when(level == "hot", 1).otherwise(F.col("id") % 2 * 2)).cast("double").alias("y"))
    places = level_places(rows, ["c"])
    assert places.count() == 100_001
    encoded = with_levels(rows, places, ["c"])
    scored = effects.fit_effects(encoded, prior=0.1).transform(encoded)
    assert scored.where(F.abs(F.col("prediction") - F.col("y")) > 0.1).isEmpty()


def test_odd_rows(spark):
    rows = spark.createDataFrame([("", None, 1.0), (None, "b", None), ("a", "b", 0.0), ("a", "b", 0.0)], "p string, q string, v double")
    places = level_places(rows, ["p", "q"], 1)
    assert [tuple(r) for r in places.orderBy("place").collect()] == [("p", "", 1, 1), ("p", "a", 2, 2), ("q", "b", 3, 3)]
    more = rows.unionByName(spark.createDataFrame([("new", None, None)], rows.schema))
    got = sorted(r.features.toArray().tolist() for r in with_levels(more, places, ["p", "q"], ["v"]).collect())
    assert got == [[0, 0, 0, 0], [0, 0, 0, 1], [0, 0, 1, 1], [0, 0, 1, 1], [1, 1, 0, 0]]
    assert with_levels(rows.limit(0), level_places(rows.limit(0), ["p", "q"]), ["p", "q"]).count() == 0


def test_combinations_on_unseen_disasters(spark, data_root):
    got = {(r.features, r.split): r for r in jobs.category_effects_test(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == {(f, s) for f in ("single", "combined") for s in ("train", "test")}
    assert got["combined", "train"].rmse < got["single", "train"].rmse and got["combined", "test"].levels > got["single", "test"].levels
    assert got["single", "train"].n == got["combined", "train"].n > got["single", "test"].n > 0


def test_nothing_to_learn_from(spark, data_root):
    rows = effects.funded_disasters(jobs.fact_table(spark, f"{data_root}/sf0.001")).limit(0)
    split = spark.createDataFrame([(1, "train")], "disasterNumber long, split string")
    assert effects.category_effects(rows).isEmpty() and effects.category_effects_test(rows, split).isEmpty()
