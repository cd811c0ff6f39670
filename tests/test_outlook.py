"""Refresh comparison, state history and forecasts against plain counts."""

import datetime as dt
import math

from pyspark.sql import functions as F

from aftermath import jobs
from aftermath.plans.outlook import declaration_changes

COLUMNS = "state string, incidentType string, declarationDate string, incidentBeginDate string, incidentEndDate string, declarationType string"


def test_changes_between_scans(spark):
    # Made-up declarations for the test.
    row = lambda n, state="TX", date="2020-01-02T00:00:00.000Z": (n, state, "Fire", date, None, "TBD", "DR")
    stored = spark.createDataFrame([row(1), row(1), row(2), row(3), row(4), row(4, "CA"), row(5, date="2009-01-01")], f"disasterNumber long, {COLUMNS}")
    scanned = [row("1", date="2020-01-02"), row("2", "tx"), row("4"), row("6"), row(None), row("no number")]
    got = {r.disasterNumber: tuple(r)[1:] for r in declaration_changes(spark.createDataFrame(scanned, f"disasterNumber string, {COLUMNS}"), stored).collect()}
    assert got == {1: (1, 1, 1, "unchanged"), 2: (1, 1, 0, "changed"), 3: (1, 0, 0, "removed"), 4: (2, 1, 1, "changed"), 6: (0, 1, 0, "added")}


def test_state_history_matches_a_plain_count(spark, data_root):
    tables = f"{data_root}/sf0.001"
    pairs = {}
    for r in jobs.fact_table(spark, tables).select("disasterNumber", "state", "declarationDate", "target_total_recovery_cost").collect():
        if r.state is not None and r.declarationDate is not None:
            date, _ = pairs.get(r[:2], (dt.datetime.max, None))
            pairs[r[:2]] = (min(date, r.declarationDate), r.target_total_recovery_cost)
    got = jobs.prior_state_exposure(spark, tables).collect()
    assert {(r.disasterNumber, r.state) for r in got} == set(pairs) and len(got) == len(pairs)
    for r in got:
        declared = pairs[r.disasterNumber, r.state][0]
        earlier = [(d, c) for (_, s), (d, c) in pairs.items() if s == r.state and d < declared]
        assert r.declared == declared and r.prior_disasters == len(earlier)
        assert r.prior_year_disasters == sum(declared - d <= dt.timedelta(days=365) for d, _ in earlier)
        assert r.days_since_last == (min((declared - d).days for d, _ in earlier) if earlier else None)
        assert (r.prior_mean_cost is None) if not earlier else math.isclose(r.prior_mean_cost, sum(c for _, c in earlier) / len(earlier), rel_tol=1e-9)


def test_every_unfunded_disaster_gets_a_forecast(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = jobs.forecast_unfunded_disasters(spark, tables)
    declared, funded = (spark.read.parquet(f"{tables}/{t}.parquet").select("disasterNumber").distinct() for t in ("declarations", "disaster_summaries"))
    want = declared.join(funded, "disasterNumber", "left_anti")
    assert sorted(r.disasterNumber for r in got.collect()) == sorted(r.disasterNumber for r in want.collect())
    low, high = jobs.feature_label_table(spark, tables).agg(F.min(F.coalesce("label", F.lit(0.0))), F.max(F.coalesce("label", F.lit(0.0)))).first()
    assert got.where(~F.col("predicted_log_cost").between(low, high) | (F.abs(F.exp("predicted_log_cost") - 1 - F.col("predicted_cost")) > 1e-9 * F.exp("predicted_log_cost"))).count() == 0
