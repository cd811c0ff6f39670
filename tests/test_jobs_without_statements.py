"""Jobs whose results are not fixed exactly, checked against brute force or properties."""

import math

import pytest
from pyspark.sql import functions as F

from aftermath import jobs
from aftermath.plans import modeling
from aftermath.functions.incidents import INCIDENT_GROUPS

TABLES = ["sf0.01", "odd"]


def _rank_ok(values, q, target, err):
    """``q`` is a value whose 0-based rank is within ``err * n`` of ``target(n)``.

    One extra rank of slack covers targets that fall between two positions,
    which no value can hit when a group is small.
    """
    values = sorted(values)
    n = len(values)
    ranks = [i for i, v in enumerate(values) if v == q]
    return bool(ranks) and min(abs(r - target(n)) for r in ranks) <= err * n + 1


def _median_rank(n):
    return n / 2


def _interpolation_rank(p):
    return lambda n: p * (n - 1)


@pytest.mark.parametrize("tables", TABLES)
def test_approximate_medians_and_p99(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    fact = jobs.fact_table(spark, d).select("incidentType", "target_total_recovery_cost").collect()
    by_type = {}
    for r in fact:
        if r["incidentType"] is not None:
            by_type.setdefault(r["incidentType"], []).append(r["target_total_recovery_cost"])
    got = {r["incidentType"]: r for r in jobs.approx_median_cost_by_type(spark, d).collect()}
    assert set(got) == set(by_type)
    for t, vals in by_type.items():
        assert got[t]["rows"] == len(vals)
        assert _rank_ok(vals, got[t]["approx_median_total_cost"], _median_rank, 0.01)
    p99 = jobs.cost_p99_approx(spark, d).collect()[0]
    all_costs = [r["target_total_recovery_cost"] for r in fact]
    assert p99["n"] == len(all_costs) and _rank_ok(all_costs, p99["approx_p99_total_cost"], _interpolation_rank(0.99), 0.001)


@pytest.mark.parametrize("tables", TABLES)
def test_approximate_box_figures(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    exact = {(r["dimension"], r["value"]): r for r in jobs.box_stats(spark, d).collect()}
    approx = {(r["dimension"], r["value"]): r for r in jobs.approx_box_stats(spark, d).collect()}
    assert set(exact) == set(approx)
    long = jobs.fact_table(spark, d).where(F.col("log_target_total_cost").isNotNull())
    months = {}
    for r in long.select("declaration_month", "log_target_total_cost").collect():
        if r[0] is not None:
            months.setdefault(str(r[0]), []).append(r[1])
    for month, vals in months.items():
        a = approx[("declaration_month", month)]
        assert a["n"] == len(vals)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals, a[name], _interpolation_rank(p), 0.01)
        lo, hi = a["q1"] - 1.5 * (a["q3"] - a["q1"]), a["q3"] + 1.5 * (a["q3"] - a["q1"])
        assert a["outliers"] == sum(1 for v in vals if v < lo or v > hi)


def test_design_matrix_is_numeric_and_complete(spark, data_root):
    d = f"{data_root}/sf0.01"
    design = jobs.design_matrix(spark, d)
    names = jobs._bundle(spark, d)["design"].names
    assert design.columns == modeling.distinct_names(names) + ["label"]
    assert all(t == "double" for _, t in design.dtypes)
    nulls = design.select(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in design.columns]).collect()[0]
    assert sum(nulls) == 0
    assert design.count() == jobs.fact_table(spark, d).count()


def test_split_share_and_multiset(spark, data_root):
    d = f"{data_root}/sf0.01"
    split = jobs.train_test_split(spark, d)
    n = split.count()
    share = split.where("split = 'test'").count() / n
    assert abs(share - 0.2) <= 0.01 + 3 * math.sqrt(0.16 / n)
    table = jobs.feature_label_table(spark, d)
    assert sorted(map(tuple, split.drop("split").collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


def test_exploration_report_agrees_with_its_parts(spark, data_root):
    d = f"{data_root}/sf0.01"
    report = jobs.exploration_report(spark, d)
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert {"years", "category_counts", "top_states", "yearly_mean_cost", "extreme_threshold", "box_stats", "histograms"} <= sections
    p99 = report.where("section = 'extreme_threshold' AND measure = 'p99'").collect()[0]["value"]
    assert math.isclose(p99, jobs.cost_p99(spark, d).collect()[0]["p99_total_cost"], rel_tol=1e-12)
    groups = {r["item"] for r in report.where("section = 'extremes_by_group'").collect()}
    assert groups <= set(INCIDENT_GROUPS) | {"Other"}
