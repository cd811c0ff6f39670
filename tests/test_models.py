"""Encoding, least squares, metrics and the forest's properties."""

import math

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from aftermath import jobs
from aftermath.plans import modeling


def test_indicators_drop_first_level(spark):
    table = spark.createDataFrame([("FM",), ("DR",), ("EM",), (None,)], "declarationType string")
    table = table.select(F.lit("TX").alias("state"), F.lit("Fire").alias("incidentType"), "declarationType")
    design = modeling.learn_design(table)
    assert [i[0] for i in design.indicators] == ["declarationType_EM", "declarationType_FM"]
    cols = [c for _, c in zip(design.names, design.columns())][-2:]
    got = [tuple(r) for r in table.select(*cols).collect()]
    assert got == [(0.0, 1.0), (0.0, 0.0), (1.0, 0.0), (0.0, 0.0)]


def test_metrics_fixture(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, prediction double")
    r = modeling.regression_metrics(df).collect()[0]
    assert math.isclose(r["rmse"], 1.154700538, rel_tol=1e-8) and math.isclose(r["r2"], -1.0)
    perfect = modeling.regression_metrics(spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, prediction double")).collect()[0]
    assert perfect["r2"] == 1.0


def test_cost_models_on_small_tables(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lin = jobs.linear_cost_model(spark, tables).collect()[0]
    bundle = jobs._bundle(spark, tables)
    train, test = jobs._encoded(bundle)
    rows = train.select(vector_to_array("features").alias("x"), "y").collect()
    x = np.column_stack([np.ones(len(rows)), np.array([r["x"] for r in rows])])
    y = np.array([r["y"] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    optimum = float(np.sqrt(np.mean((x @ beta - y) ** 2)))
    assert lin["train_rmse"] <= optimum * (1 + 1e-6) + 1e-9

    summary = {r["model"]: r for r in jobs.train_cost_models(spark, tables).collect()}
    mean_label = train.agg(F.avg("y")).collect()[0][0]
    baseline = math.sqrt(test.agg(F.avg((F.col("y") - mean_label) ** 2)).collect()[0][0])
    assert summary["forest"]["rmse"] < baseline
    assert summary["forest_without_declaration_type"]["rmse"] < baseline
    assert len({(r["n_train"], r["n_test"]) for r in summary.values()}) == 1

    forest = jobs.forest_cost_model(spark, tables).collect()[0]
    assert forest["n_trees"] == 100 and forest["max_depth"] == 10 and forest["n_train"] == lin["n_train"]
    assert math.isclose(forest["test_rmse"], summary["forest"]["rmse"], rel_tol=1e-9)

    imp = jobs.feature_importance(spark, tables).collect()
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, abs_tol=1e-9)
    assert {r["feature"] for r in imp} == set(bundle["design"].names)
    ablation = {r["variant"]: r for r in jobs.declaration_type_ablation(spark, tables).collect()}
    dropped = [n for n in bundle["design"].names if "declarationType" in n]
    assert ablation["full"]["n_features"] - ablation["without_declaration_type"]["n_features"] == len(dropped)

    resid = jobs.model_residuals(spark, tables)
    for name in ("linear", "forest"):
        mse = resid.where(F.col("model") == name).agg(F.avg(F.col("residual") ** 2)).collect()[0][0]
        assert math.isclose(mse, summary[name]["rmse"] ** 2, rel_tol=1e-9)

    scored = jobs.forest_batch_scoring(spark, tables)
    lo, hi = train.agg(F.min("y"), F.max("y")).collect()[0]
    bounds = scored.agg(F.min("prediction"), F.max("prediction")).collect()[0]
    assert lo - 1e-9 <= bounds[0] and bounds[1] <= hi + 1e-9


def test_disaster_split_keeps_disasters_whole(spark, data_root):
    tables = f"{data_root}/sf0.01"
    split = jobs.disaster_split(spark, tables).collect()
    share = sum(1 for r in split if r["split"] == "test") / len(split)
    assert abs(share - 0.2) <= 0.01 + 3 * math.sqrt(0.16 / len(split))
    assert len({r["disasterNumber"] for r in split}) == len(split)


def test_attributions_add_up_and_summary_agrees(spark, data_root):
    tables = f"{data_root}/sf0.001"
    shap = jobs.tree_shap(spark, tables)
    per_row = shap.groupBy("row_id").agg(
        F.sum("shap_value").alias("s"), F.first("prediction").alias("p"), F.first("base_value").alias("b"), F.count("*").alias("k")
    )
    worst, rows, lo, hi = per_row.agg(F.max(F.abs(F.col("b") + F.col("s") - F.col("p"))), F.count("*"), F.min("k"), F.max("k")).collect()[0]
    bundle = jobs._bundle(spark, tables)
    assert worst < 1e-6 and lo == hi == len(bundle["design"].names)
    assert rows == bundle["split"].count()
    unused = {r["feature"] for r in jobs.feature_importance(spark, tables).collect() if r["importance"] == 0}
    assert shap.where(F.col("feature").isin(*unused) & (F.col("shap_value") != 0)).count() == 0 if unused else True
    summary = {r["feature"]: r for r in jobs.shap_summary(spark, tables).collect()}
    means = {r["feature"]: r["m"] for r in shap.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("m")).collect()}
    assert all(math.isclose(summary[f]["mean_abs_shap"], m, rel_tol=1e-9, abs_tol=1e-12) for f, m in means.items())


def test_linear_scoring_matches_the_fitted_model(spark, data_root):
    tables = f"{data_root}/sf0.001"
    scored = jobs.linear_scoring(spark, tables)
    metrics = jobs.scoring_metrics(spark, tables).collect()[0]
    rows = scored.collect()
    err = [((r["label"] or 0.0) - r["prediction"]) ** 2 for r in rows]
    assert metrics["n"] == len(rows)
    assert math.isclose(metrics["rmse"], math.sqrt(sum(err) / len(err)), rel_tol=1e-9, abs_tol=1e-12)


def test_attribution_by_group_matches_plain_average(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = {(r["incident_group"], r["feature"]): r for r in jobs.attribution_by_incident_group(spark, tables).collect()}
    shap = {(r["row_id"], r["feature"]): r["shap_value"] for r in jobs.tree_shap(spark, tables).collect()}
    rows = {r["row_id"]: r["incidentType"] for r in jobs._bundle(spark, tables)["attribution_rows"].collect()}
    from aftermath.functions.incidents import INCIDENT_GROUPS

    group_of = {t: g for g, ts in INCIDENT_GROUPS.items() for t in ts}
    sums = {}
    for (row, feature), v in shap.items():
        key = (group_of.get(rows[row], "Other"), feature)
        total, count = sums.get(key, (0.0, 0))
        sums[key] = (total + abs(v), count + 1)
    assert set(sums) == set(got)
    for key, (total, count) in sums.items():
        assert got[key]["rows"] == count
        assert math.isclose(got[key]["mean_abs_shap"], total / count, rel_tol=1e-9, abs_tol=1e-12)


def test_design_columns_that_differ_in_case_can_be_written(spark, scratch):
    rows = [("Coastal Storm", 1.0), ("coastal storm", 2.0), ("Fire", None), ("Coastal Storm", 4.0)]
    table = spark.createDataFrame(rows, "incidentType string, label double")
    levels = ["Coastal Storm", "coastal storm", "Fire"]
    design = modeling.Design(tuple((f"incidentType_{x}", "incidentType", x) for x in levels), ())
    modeling.design_matrix(table, design).write.parquet(f"{scratch}/design")
    back = spark.read.parquet(f"{scratch}/design")
    assert back.columns == ["incidentType_Coastal Storm", "incidentType_coastal storm_2", "incidentType_Fire", "label"]
    assert sorted(map(tuple, back.collect())) == [(0.0, 0.0, 1.0, 0.0), (0.0, 1.0, 0.0, 2.0), (1.0, 0.0, 0.0, 1.0), (1.0, 0.0, 0.0, 4.0)]
