"""Precedents by shared leaves, fits on spans of years, and forecasts beside later summaries."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftermath import jobs
from aftermath.plans import precedents
from aftermath.plans.history_spans import history_length_test
from aftermath.plans.modeling import learn_design
from aftermath.plans.ranges import forecast_followup


def test_closest_disasters_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(precedents, "QUERY_ROWS", 7)
    monkeypatch.setattr(precedents, "FUNDED_ROWS", 11)
    draws = np.random.default_rng(1)
    # Made-up leaves: few values, so that ties and equal rows are common.
    rows = lambda count, first: [(first + k // 2, draws.integers(3, size=4).tolist(), float(k // 2)) for k in range(count)]
    waiting, funded = rows(20, 0), rows(150, 100) + [(500 + k, [0, 0, 0, 0], 0.0) for k in range(30)]
    schema = "disasterNumber long, leaves array<int>, cost double"
    got = precedents.comparable_disasters(spark.createDataFrame(waiting, schema).drop("cost"), spark.createDataFrame(funded, schema))
    likeness = {}
    for one, own, _ in waiting:
        for other, theirs, _ in funded:
            likeness[one, other] = max(likeness.get((one, other), 0), sum(a == b for a, b in zip(own, theirs)) / 4)
    want = {}
    for one in {w[0] for w in waiting}:
        order = sorted((-value, other) for (mine, other), value in likeness.items() if mine == one)[:10]
        want |= {(one, k + 1): (other, -value) for k, (value, other) in enumerate(order)}
    assert {(r.disasterNumber, r["rank"]): (r.precedent, r.likeness) for r in got.collect()} == want


def test_equal_predictors_are_alike(spark, data_root):
    got = jobs.comparable_disasters(spark, f"{data_root}/sf0.001").collect()
    funded = jobs.fact_table(spark, f"{data_root}/sf0.001").select("disasterNumber").distinct().count()
    ranks = {}
    for r in sorted(got):
        ranks.setdefault(r.disasterNumber, []).append(r.likeness)
        assert abs(r.likeness * 100 - round(r.likeness * 100)) < 1e-9 and r["rank"] == len(ranks[r.disasterNumber])
    assert ranks and all(len(values) == min(10, funded) and values == sorted(values, reverse=True) for values in ranks.values())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_spans_match_direct_fits(spark, data_root, tables):
    fact = jobs.fact_table(spark, f"{data_root}/{tables}")
    design = learn_design(fact)
    first = {r[0]: r[1] for r in fact.groupBy("disasterNumber").agg(F.year(F.min("declarationDate"))).collect()}
    use = [k for k, name in enumerate(design.names) if name != "state_disaster_frequency"]
    rows = fact.select("disasterNumber", F.array(*design.columns()), F.coalesce("log_target_total_cost", F.lit(0.0))).collect()
    rows = [r for r in rows if first[r[0]] is not None]
    year, x, y = np.array([first[r[0]] for r in rows]), np.array([r[1] for r in rows])[:, use], np.array([r[2] for r in rows])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in history_length_test(fact, design).collect()}
    years = sorted(set(year.tolist()))
    assert set(got) == {(a, b) for a in years for b in years if a < b}
    for (a, b), (n_train, n_test, train_rmse, test_rmse) in got.items():
        train, test = (year >= a) & (year < b), year == b
        middle, level = x[train].mean(axis=0), y[train].mean()
        slopes, *_ = np.linalg.lstsq(x[train] - middle, y[train] - level, rcond=1e-11)
        error = y - level - (x - middle) @ slopes
        assert (n_train, n_test) == (train.sum(), test.sum())
        assert math.isclose(train_rmse, math.sqrt((error[train] ** 2).mean()), rel_tol=1e-6, abs_tol=2e-6)
        assert math.isclose(test_rmse, math.sqrt((error[test] ** 2).mean()), rel_tol=1e-6, abs_tol=2e-6)


def test_followup_compares_on_the_log_scale(spark):
    # Made-up forecasts and summaries.
    forecasts = spark.createDataFrame([(n, None, 99.0, 9.0, 200.0) for n in (1, 2, 3)], "disasterNumber long, actual_cost double, predicted_cost double, lower_cost double, upper_cost double")
    amounts = "totalAmountIhpApproved double, totalAmountHaApproved double, totalAmountOnaApproved double, totalObligatedAmountPa double, totalObligatedAmountHmgp double"
    arrived = spark.createDataFrame([(1, 100.0, 60.0, 40.0, None, 99.0), (2, None, None, None, -50.0, None), (4, 1.0, 1.0, 0.0, 1.0, 1.0)], f"disasterNumber long, {amounts}")
    got = {r.disasterNumber: r for r in forecast_followup(forecasts, arrived).collect()}
    assert set(got) == {1, 2}
    assert got[1].actual_cost == 199 and got[1].within_range and math.isclose(got[1].log_error, math.log(2))
    assert got[2].actual_cost == 0 and not got[2].within_range and math.isclose(got[2].log_error, -math.log(100))
