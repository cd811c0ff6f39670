"""Costs by event, by mix of dimensions and by year, against plain counts."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from aftermath import jobs
from aftermath.functions.incidents import INCIDENT_GROUPS
from aftermath.plans.disaster_costs import INCIDENT_EPISODES_SQL, annual_cost_outlook, cost_cube, incident_episodes
from compare import compare

FACT = "disasterNumber long, state string, incidentType string, incidentBeginDate timestamp_ntz, incidentEndDate timestamp_ntz, target_total_recovery_cost double"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_episodes_match_a_statement(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    problems = compare(jobs.incident_episodes(spark, tables_dir), tables_dir, INCIDENT_EPISODES_SQL)
    assert not problems, problems


def test_episodes_follow_chains_and_leave_gaps(spark):
    # Made-up disasters for the test.
    day = lambda n: dt.datetime(2020, 1, n)
    row = lambda number, begin, end, cost, state="TX", kind="Fire": (number, state, kind, begin and day(begin), end and day(end), cost)
    rows = [
        row(1, 1, 9, 1.0), row(1, 1, 9, 1.0, "CA"), row(1, 1, 9, 1.0),  # mostly in TX
        row(2, 2, 3, 2.0),  # inside the first
        row(3, 9, 12, 4.0),  # touches the first on its last day
        row(4, 13, None, 8.0), row(5, 13, 10, 16.0),  # begin together; end unknown or before the begin
        row(6, 1, 9, 32.0, kind="Flood"), row(7, None, 9, 64.0), row(8, 1, 9, 128.0, state=None),
    ]
    got = {tuple(r) for r in incident_episodes(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {("TX", "Fire", day(1), day(12), 3, 7.0), ("TX", "Fire", day(13), day(13), 2, 24.0), ("TX", "Flood", day(1), day(9), 1, 32.0)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cube_counts_each_disaster_once(spark, data_root, tables):
    fact = jobs.fact_table(spark, f"{data_root}/{tables}")
    group = {kind: name for name, kinds in INCIDENT_GROUPS.items() for kind in kinds}
    cells = {}
    for r in fact.select("disasterNumber", "incidentType", "state", "declaration_year", "declarationType", "target_total_recovery_cost").distinct().collect():
        values = (group.get(r.incidentType, "Other"), *r[2:5])
        for used in itertools.product((False, True), repeat=4):
            if all(v is not None for v, u in zip(values, used) if u):
                cells.setdefault(tuple(v if u else None for v, u in zip(values, used)), {})[r.disasterNumber] = r[5]
    got = cost_cube(fact.unionByName(fact)).collect()
    assert len(got) == len(cells) and {tuple(r[:4]) for r in got} == set(cells)
    for r in got:
        costs = np.sort(list(cells[tuple(r[:4])].values()))
        assert r.disasters == len(costs) and math.isclose(r.total_cost, costs.sum(), rel_tol=1e-9, abs_tol=1e-4)
        for p, value in ((0.5, r.median_cost), (0.9, r.p90_cost)):
            assert np.abs(np.flatnonzero(costs == value) - p * (len(costs) - 1)).min() <= 1 + 0.01 * len(costs)


def test_outlook_matches_exact_probabilities(spark):
    # Made-up disasters: two a year on average in TX, which cost 1, 10 or 100; one in four years in CA.
    rows = [(k, "TX", 2000 + k % 4, 10.0 ** (k % 3)) for k in range(8)] + [(0, "CA", 2000, 1.0), (9, None, None, 5.0), (0, "TX", 2000, 1.0)]
    fact = spark.createDataFrame(rows, "disasterNumber long, state string, declaration_year long, target_total_recovery_cost double")
    got = {r.state: r for r in annual_cost_outlook(fact).collect()}
    assert set(got) == {"TX", "CA", None} and got["TX"].yearly_disasters == 2 and got[None].yearly_disasters == 2.25
    assert math.isclose(got["TX"].expected_cost, (3 * 1 + 3 * 10 + 2 * 100) / 4)
    own = {"TX": {1: 3, 10: 3, 100: 2}, "CA": {1: 1}, None: {1: 3, 10: 3, 100: 2, 5: 1}}
    for state, costs in own.items():
        # The chance of each yearly total by Panjer's recursion over whole amounts.
        chance = [math.exp(-sum(costs.values()) / 4)]
        for total in range(1, 2000):
            chance.append(sum(c * n / 4 * chance[total - c] for c, n in costs.items() if c <= total) / total)
        upto = np.cumsum(chance)
        for name, p, e in (("p50_cost", 0.5, 0.01), ("p90_cost", 0.9, 0.01), ("p99_cost", 0.99, 0.002)):
            value = round(got[state][name])
            assert got[state][name] == value and upto[value] >= p - e and (value == 0 or upto[value - 1] <= p + e)
    assert annual_cost_outlook(fact.where("declaration_year IS NULL")).count() == 0
