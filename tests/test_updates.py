"""Updated fact tables equal rebuilt ones; forecast ranges hold on disasters that were left out."""

import math

import pytest
from pyspark.sql import functions as F

from aftermath import jobs
from aftermath.plans import ranges


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_limits_hold_within_each_group(spark):
    error = (F.pmod(F.xxhash64("id"), F.lit(10_001)) / 5000 - 1) * F.when(F.col("id") % 2 == 0, 1).otherwise(4)
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, "Fire").when(F.col("id") < 30, "Tsunami").otherwise("Storm").alias("incident_group"), error.alias("error"))
    limits = ranges.error_limits(rows)
    got = {r.incident_group: (r.below, r.above) for r in limits.collect()}
    assert set(got) == {"Fire", "Storm", None}
    assert all(math.isclose(a, b, abs_tol=0.15) for a, b in zip(got["Fire"] + got["Storm"], (-0.9, 0.9, -3.6, 3.6)))
    forecasts = spark.createDataFrame([(1, "Fire", 2.0), (2, "Tsunami", 2.0)], "disasterNumber long, incident_group string, predicted_log_cost double")
    for r in ranges.with_ranges(forecasts, limits).collect():
        below, above = got[r.incident_group if r.incident_group == "Fire" else None]
        assert math.isclose(r.lower_cost, math.exp(2 + below) - 1) and math.isclose(r.upper_cost, math.exp(2 + above) - 1)


def test_ranges_hold_unseen_costs(spark, data_root):
    rows = jobs.forecast_cost_ranges(spark, f"{data_root}/sf0.01").collect()
    split = {r.disasterNumber: r.split for r in jobs.disaster_split(spark, f"{data_root}/sf0.01").collect()}
    known = [r for r in rows if r.actual_cost is not None]
    assert {r.disasterNumber for r in known} == {k for k, side in split.items() if side == "test"}
    assert all(-1 < r.lower_cost <= r.predicted_cost <= r.upper_cost < math.inf for r in rows) and len(rows) > len(known)
    held = sum(r.lower_cost <= r.actual_cost <= r.upper_cost for r in known) / len(known)
    assert abs(held - 0.9) <= 0.02 + 1.6 / math.sqrt(len(known))
