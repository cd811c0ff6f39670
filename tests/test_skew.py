"""Results stay exact when one disaster holds a third of all rows."""

import random
import tempfile

import pytest

from aftermath import jobs
from aftermath.plans import cleaning, exploration
from compare import compare

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed_tables(spark):
    # Made-up disaster tables for the test: disaster 1 holds a third of every table.
    rng = random.Random(11)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    decl, summ, proj = [], [], []
    for i in range(3000):
        number = 1 if i % 3 == 0 else rng.randint(2, 120)
        day = rng.randint(1, 28)
        decl.append((number, rng.choice(["TX", "CA", "FL", "tx", None]), rng.choice(["Flood", "Fire", "Hurricane"]),
                     f"2015-03-{day:02d}T00:00:00.000Z", f"2015-03-{max(1, day - 2):02d}T06:00:00Z",
                     None if i % 11 == 0 else f"2015-04-{day:02d}", rng.choice(["DR", "EM", "FM"])))
    for number in range(1, 121):
        summ.append((number, *[rng.choice([None, "oops", f"{rng.random() * 1e6:.2f}"]) for _ in range(5)]))
    for i in range(9000):
        number = 1 if i % 3 == 0 else rng.randint(2, 130)
        proj.append((None if i % 50 == 0 else i, number, 48, "Flood", rng.choice([None, "0", f"{rng.random() * 5e4:.2f}"]),
                     rng.choice(["Large", "Small", "small", None]), "2015-03-05T00:00:00.000Z"))
    spark.createDataFrame(decl, "disasterNumber long, state string, incidentType string, declarationDate string, "
                          "incidentBeginDate string, incidentEndDate string, declarationType string").coalesce(1).write.parquet(f"{out}/declarations.parquet")
    spark.createDataFrame(summ, "disasterNumber long, totalAmountIhpApproved string, totalAmountHaApproved string, "
                          "totalAmountOnaApproved string, totalObligatedAmountPa string, totalObligatedAmountHmgp string").coalesce(1).write.parquet(f"{out}/disaster_summaries.parquet")
    spark.createDataFrame(proj, "pwNumber long, disasterNumber long, stateNumberCode int, incidentType string, "
                          "totalObligated string, projectSize string, declarationDate string").coalesce(1).write.parquet(f"{out}/public_assistance.parquet")
    spark.createDataFrame([], "run_id long, dataset string, skip long, attempt int, status int, fetched_at timestamp, body string").write.parquet(f"{out}/api_pages.parquet")
    return out


@pytest.mark.parametrize("name, sql", [
    ("build_fact_table", cleaning.FACT_TABLE_SQL),
    ("project_rollup", cleaning.PROJECT_ROLLUP_SQL),
    ("median_cost_by_type", exploration.MEDIAN_COST_BY_TYPE_SQL),
    ("box_stats", exploration.BOX_STATS_SQL),
    ("costliest_disasters", exploration.COSTLIEST_DISASTERS_SQL),
])
def test_hot_disaster(spark, skewed_tables, name, sql):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        problems = compare(getattr(jobs, name)(spark, skewed_tables), skewed_tables, sql)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert not problems, problems


def executed(df):
    """The plan that ran, after adaptive changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@pytest.fixture()
def skew_conf(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_joins_with_the_busy_disaster_are_split(spark, skewed_tables, skew_conf):
    # A partition is split by the tasks that wrote it, so the small files are dealt out first.
    typed = [f(spark, skewed_tables).repartition(6) for f in (jobs.typed_declarations, jobs.typed_disaster_summaries, jobs.typed_public_assistance)]
    assert "skew=true" in executed(cleaning.build_fact_table(*typed))
    # An aggregation on the join's key follows here.
    assert "skew=true" in executed(cleaning.project_rollup(typed[2]))


def test_overall_quantiles_need_no_join_of_all_pairs(spark, skewed_tables, skew_conf):
    for job in (jobs.cost_p99, jobs.extreme_events):
        plan = executed(job(spark, skewed_tables))
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_rows_of_a_category_are_not_gathered(spark, skewed_tables, skew_conf):
    assert "SortMergeJoin" not in executed(jobs.box_stats(spark, skewed_tables))
    # The one join left is of one row a size class.
    assert executed(jobs.project_size_distribution(spark, skewed_tables)).count("SortMergeJoin") == 1
