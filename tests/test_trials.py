"""Backtests and tuning: no forest sees what it is tested on."""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F
from aftermath.plans import modeling


def test_a_fit_has_no_more_tasks_than_its_rows_need(spark):
    """Every task sends statistics of all nodes it reaches, so many small tasks cost more than they save."""
    rows = spark.range(300).select(modeling.array_to_vector(F.array(F.col("id").cast("double"))).alias("features"), F.lit(1.0).alias("y"))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for most, tasks in ((200, modeling.FOREST_TASKS), (5, 5)):
            spark.conf.set("spark.sql.shuffle.partitions", most)
            dealt = modeling.spread(rows)
            assert dealt.rdd.getNumPartitions() == tasks and dealt.count() == 300
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_a_forest_learns_from_copies_as_from_one_row_with_their_number(spark):
    """Made-up rows, some a thousand times: a fit handles the 16 distinct ones."""
    rows = spark.range(40).select(F.col("id"), (F.col("id") % 8).cast("double").alias("a"), (F.col("id") % 5 == 0).cast("double").alias("b"))
    rows = rows.select("id", modeling.array_to_vector(F.array("a", "b")).alias("features"), (3 * F.col("a") + 10 * F.col("b")).alias("y"))
    copies = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("id") % 2 == 0, 1000).otherwise(1)))).drop("id", "copy")
    handled = []
    fit_trees = modeling.fit_trees
    try:
        modeling.fit_trees = lambda rows, forest: handled.append(rows.count()) or fit_trees(rows, forest)
        model = modeling.fit_forest(copies, numTrees=20, maxDepth=6)
    finally:
        modeling.fit_trees = fit_trees
    assert handled == [16]
    assert model.getNumTrees == 20 and model.featureImportances.toArray().min() > 0
    assert modeling.regression_metrics(model.transform(copies)).first()["rmse"] < 0.5
