"""Quantiles from stored sketches against sorted values."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aftermath import jobs
from aftermath.functions.incidents import incident_group
from aftermath.operators.sketches import RANK_ERROR, merged, sketched, with_quantiles
from aftermath.plans import project_amounts
from aftermath.plans.project_amounts import LARGE, QUANTILES

SLACK = 3 * RANK_ERROR  # sketches keep their error in 99 of 100 cases only


def check(row, values):
    """Exact counts, totals and extremes; quantiles whose rank is close."""
    values, n = sorted(values), len(values)
    assert row.projects == n and (row.smallest, row.largest) == (values[0], values[-1])
    assert math.isclose(row.total, sum(values), rel_tol=1e-9, abs_tol=1e-6)
    for name, p in QUANTILES.items():
        low, high = bisect_left(values, row[name]), bisect_right(values, row[name])
        assert low < high, "a quantile is one of the values"
        assert low - SLACK * n - 1 <= p * n <= high + SLACK * n + 1


def amounts(spark, tables, *columns):
    rows = jobs.typed_public_assistance(spark, tables).where("totalObligated is not null")
    return rows.withColumn("incident_group", incident_group("incidentType")).select(*columns, "totalObligated").collect()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_quantiles_of_any_grouping(spark, data_root, size):
    tables = f"{data_root}/{size}"
    groups = defaultdict(list)
    for kind, group, state, scale, date, amount in amounts(spark, tables, "incidentType", "incident_group", "stateNumberCode", "projectSize", "declarationDate"):
        levels = {"all": "all", "incident_type": kind, "incident_group": group, "project_size": scale}
        levels |= {"state": None if state is None else str(state), "year": None if date is None else str(date.year)}
        for key in levels.items():
            groups[key].append(amount)
    got = jobs.project_amount_quantiles(spark, tables).collect()
    assert len(got) == len(groups)
    for row in got:
        values = groups[row.dimension, row.level]
        check(row, values)
        assert abs(row.share_large - sum(v > LARGE for v in values) / len(values)) <= SLACK


def test_trailing_year(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = [(g, d.year * 12 + d.month - 1, a) for g, d, a in amounts(spark, tables, "incident_group", "declarationDate") if d]
    last = max(m for _, m, _ in rows)
    groups = defaultdict(list)
    for group, month, amount in rows:
        for end in range(month, min(month + 12, last + 1)):
            groups[group, dt.date(end // 12, end % 12 + 1, 1)].append(amount)
    got = jobs.trailing_amount_quantiles(spark, tables).collect()
    assert len(got) == len(groups)
    for row in got:
        check(row, groups[row.incident_group, row.window_end])


def test_updated_sketches_cover_the_new_projects(spark, data_root):
    projects = jobs.typed_public_assistance(spark, f"{data_root}/sf0.001")
    some = F.col("disasterNumber") % 3 == 0
    now = projects.where(~some).unionByName(projects.where(F.col("disasterNumber") % 6 == 0).withColumn("totalObligated", F.col("totalObligated") * 2))
    touched = projects.where(some).select("disasterNumber").distinct()
    exact = ["values", "smallest", "largest", *project_amounts.KEYS]
    got = project_amounts.updated_sketches(project_amounts.amount_sketches(projects), now, touched).select(exact)
    want = project_amounts.amount_sketches(now).select(exact)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_quantiles_after_new_scans(spark, data_root):
    tables = f"{data_root}/sf0.001"
    before, after = ({(r.dimension, r.level): r.projects for r in job(spark, tables).collect()} for job in (jobs.project_amount_quantiles, jobs.updated_amount_quantiles))
    assert before["all", "all"] != after["all", "all"]
    for found in (before, after):
        assert found["all", "all"] == sum(n for (d, _), n in found.items() if d == "year")


def test_odd_values_and_one_large_group(spark):
    rows = spark.range(0, 60_000, 1, 6).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 500)).alias("k"), F.col("id").cast("double").alias("v"))
    odd = spark.createDataFrame([(None, 1.0), (None, 3.0), ("nan", float("nan")), ("null", None), ("k0", float("nan"))], "k string, v double")
    found = {r.k: r for r in with_quantiles(sketched(rows.unionByName(odd), ["k"], "v"), {"median": 0.5}).collect()}
    assert "nan" not in found and "null" not in found and found[None]["values"] == 2
    assert found["hot"]["values"] == 40_000 and abs(found["hot"].median - 30_000) <= SLACK * 60_000
    whole = with_quantiles(merged(sketched(rows, ["k"], "v"), []), {"p0": 0, "median": 0.5, "p100": 1}).first()
    assert (whole["values"], whole.p0, whole.p100) == (60_000, 0, 59_999) and abs(whole.median - 30_000) <= SLACK * 60_000
    assert sketched(rows.limit(0), ["k"], "v").count() == 0
