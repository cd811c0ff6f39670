"""Per-disaster, per-state and per-category summaries of costs and projects."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.functions.incidents import incident_group, incident_group_sql
from aftermath.functions.numeric import ratio_or_zero
from aftermath.operators.quantiles import exact_median
from aftermath.operators.ranking import global_row_number
from aftermath.plans.cleaning import FACT_CTES, project_size_counts
from aftermath.plans.exploration import COST, p99_threshold
from aftermath.sources.typed import TYPED_CTES

DEFAULT_CUTOFF = datetime.datetime(2010, 1, 1)


def declarations_since(typed_declarations: DataFrame, cutoff: datetime.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Typed declaration rows declared at or after ``cutoff`` (UTC)."""
    bound = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return typed_declarations.where(F.col("declarationDate") >= bound)


def disaster_projects(projects: DataFrame, disaster_number: int | None = None) -> DataFrame:
    """Projects of one disaster as stored; by default the busiest disaster."""
    if disaster_number is None:
        busiest = (
            projects.groupBy("disasterNumber")
            .agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("disasterNumber").asc())
            .limit(1)
            .select("disasterNumber")
        )
        target = busiest.scalar()
    else:
        target = F.lit(disaster_number)
    return projects.where(F.col("disasterNumber") == target).select("pwNumber", "incidentType", "projectSize", "totalObligated")


def large_project_disasters(projects: DataFrame) -> DataFrame:
    """Disasters whose countable projects are mostly (strictly > 1/2) large."""
    return project_size_counts(projects).where(F.col("large_project_ratio") > 0.5)


def missing_label_rows(fact: DataFrame) -> DataFrame:
    """Fact rows whose log total-cost label is undefined."""
    return fact.where(F.col("log_target_total_cost").isNull()).select(
        "disasterNumber", "state", "incidentType", "declarationType", COST, "log_target_total_cost"
    )


def obligated_by_disaster(typed_projects: DataFrame) -> DataFrame:
    """Total obligated amount per disaster, ranked largest first."""
    totals = typed_projects.groupBy("disasterNumber").agg(
        F.coalesce(F.sum("totalObligated"), F.lit(0.0)).alias("total_obligated")
    )
    return global_row_number(totals, [F.col("total_obligated").desc(), F.col("disasterNumber").asc()])


def zero_obligation_count(typed_projects: DataFrame) -> DataFrame:
    """Project rows whose amount parses to exactly zero, and all project rows."""
    return typed_projects.agg(
        F.count_if(F.col("totalObligated") == 0.0).cast("bigint").alias("zero_projects"),
        F.count(F.lit(1)).alias("projects"),
    )


def disaster_cost_profile(fact: DataFrame) -> DataFrame:
    """One row per labelled disaster: areas, states, first declaration, costs, projects."""
    return fact.groupBy("disasterNumber").agg(
        F.count(F.lit(1)).alias("declaration_rows"),
        F.countDistinct("state").alias("states"),
        F.min("declarationDate").alias("first_declared"),
        F.max(COST).alias(COST),
        F.max("target_pa_cost").alias("target_pa_cost"),
        F.max("pa_project_count").alias("pa_project_count"),
        F.max("pa_total_obligated_sum").alias("pa_total_obligated_sum"),
        F.max("large_project_ratio").alias("large_project_ratio"),
    )


def incident_group_cost_summary(fact: DataFrame) -> DataFrame:
    """Rows, disasters, mean and median cost, and extreme rows per incident group."""
    threshold = p99_threshold(fact)
    grouped = fact.withColumn("incident_group", incident_group("incidentType")).withColumn(
        "_extreme", F.col(COST) > threshold
    )
    stats = grouped.groupBy("incident_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("disasterNumber").alias("disasters"),
        F.avg(COST).alias("mean_total_cost"),
        F.count_if(F.col("_extreme")).cast("bigint").alias("extreme_rows"),
    )
    median = exact_median(grouped, ["incident_group"], COST, "median_total_cost", few_groups=True)
    return stats.join(median, "incident_group", "left").select(
        "incident_group", "rows", "disasters", "mean_total_cost", "median_total_cost", "extreme_rows"
    )


def state_year_cost(fact: DataFrame) -> DataFrame:
    """Rows, disasters and mean cost per (state, declaration year)."""
    return (
        fact.where(F.col("state").isNotNull() & F.col("declaration_year").isNotNull())
        .groupBy("state", "declaration_year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("disasterNumber").alias("disasters"),
            F.avg(COST).alias("mean_total_cost"),
        )
    )


def declaration_type_cost_summary(fact: DataFrame) -> DataFrame:
    """Cost by declaration type: rows, mean, median and mean log cost."""
    typed = fact.where(F.col("declarationType").isNotNull())
    stats = typed.groupBy("declarationType").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(COST).alias("mean_total_cost"),
        F.avg("log_target_total_cost").alias("mean_log_total_cost"),
    )
    median = exact_median(typed, ["declarationType"], COST, "median_total_cost", few_groups=True)
    return stats.join(median, "declarationType", "left").select(
        "declarationType", "rows", "mean_total_cost", "median_total_cost", "mean_log_total_cost"
    )


def state_project_funding(typed_projects: DataFrame) -> DataFrame:
    """Projects, disasters and funding per state code."""
    return (
        typed_projects.where(F.col("stateNumberCode").isNotNull())
        .groupBy("stateNumberCode")
        .agg(
            F.count(F.lit(1)).alias("projects"),
            F.countDistinct("disasterNumber").alias("disasters"),
            F.coalesce(F.sum("totalObligated"), F.lit(0.0)).alias("total_obligated"),
            F.count_if(F.col("totalObligated") <= 0).cast("bigint").alias("zero_or_negative"),
        )
    )


def size_class(column: str = "projectSize"):
    lowered = F.lower(F.col(column))
    return (
        F.when(F.col(column).isNull(), F.lit("missing"))
        .when(lowered.isin("large", "small"), lowered)
        .otherwise(F.lit("other"))
    )


def project_size_distribution(typed_projects: DataFrame) -> DataFrame:
    """Obligated amounts by project size class."""
    classed = typed_projects.select(size_class().alias("size_class"), "totalObligated")
    stats = classed.groupBy("size_class").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count("totalObligated").alias("with_amount"),
        F.coalesce(F.sum("totalObligated"), F.lit(0.0)).alias("total"),
        F.min("totalObligated").alias("minimum"),
        F.max("totalObligated").alias("maximum"),
    )
    median = exact_median(classed, ["size_class"], "totalObligated", "median", few_groups=True)
    return stats.join(median, "size_class", "left").select(
        "size_class", "projects", "with_amount", "total", "minimum", "median", "maximum"
    )


def monthly_declarations(typed_declarations: DataFrame) -> DataFrame:
    """Declaration rows, disasters and open incidents per calendar month."""
    declared = typed_declarations.where(F.col("declarationDate").isNotNull())
    return declared.groupBy(
        F.year("declarationDate").cast("bigint").alias("declaration_year"),
        F.month("declarationDate").cast("bigint").alias("declaration_month"),
    ).agg(
        F.count(F.lit(1)).alias("declaration_rows"),
        F.countDistinct("disasterNumber").alias("disasters"),
        F.count_if(F.col("incidentEndDate").isNull()).cast("bigint").alias("open_incidents"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements.

DECLARATIONS_SINCE_CUTOFF_SQL = f"""
WITH {TYPED_CTES}
SELECT * FROM typed_declarations WHERE declarationDate >= TIMESTAMP '2010-01-01 00:00:00'
"""

DISASTER_PROJECTS_SQL = """
WITH busiest AS (SELECT disasterNumber FROM public_assistance GROUP BY disasterNumber
                 ORDER BY count(*) DESC, disasterNumber LIMIT 1)
SELECT pwNumber, incidentType, projectSize, totalObligated FROM public_assistance
WHERE disasterNumber = (SELECT disasterNumber FROM busiest)
"""

LARGE_PROJECT_DISASTERS_SQL = """
WITH c AS (SELECT disasterNumber,
                  count(CASE WHEN pwNumber IS NOT NULL AND lower(projectSize) = 'large' THEN 1 END) AS large,
                  count(CASE WHEN pwNumber IS NOT NULL AND lower(projectSize) = 'small' THEN 1 END) AS small
           FROM public_assistance GROUP BY disasterNumber)
SELECT disasterNumber, large, small, large / (large + small) AS large_project_ratio
FROM c WHERE large + small > 0 AND large / (large + small) > 0.5
"""

MISSING_LABEL_ROWS_SQL = f"""
WITH {FACT_CTES}
SELECT disasterNumber, state, incidentType, declarationType, {COST}, log_target_total_cost
FROM fact WHERE log_target_total_cost IS NULL
"""

OBLIGATED_BY_DISASTER_SQL = f"""
WITH {TYPED_CTES},
t AS (SELECT disasterNumber, coalesce(sum(totalObligated), 0) AS total_obligated FROM typed_public_assistance GROUP BY disasterNumber)
SELECT *, CAST(row_number() OVER (ORDER BY total_obligated DESC, disasterNumber) AS INTEGER) AS rank FROM t
"""

ZERO_OBLIGATION_COUNT_SQL = f"""
WITH {TYPED_CTES}
SELECT count(*) FILTER (WHERE totalObligated = 0) AS zero_projects, count(*) AS projects FROM typed_public_assistance
"""

DISASTER_COST_PROFILE_SQL = f"""
WITH {FACT_CTES}
SELECT disasterNumber, count(*) AS declaration_rows, count(DISTINCT state) AS states,
       min(declarationDate) AS first_declared, max({COST}) AS {COST}, max(target_pa_cost) AS target_pa_cost,
       max(pa_project_count) AS pa_project_count, max(pa_total_obligated_sum) AS pa_total_obligated_sum,
       max(large_project_ratio) AS large_project_ratio
FROM fact GROUP BY disasterNumber
"""

INCIDENT_GROUP_COST_SUMMARY_SQL = f"""
WITH {FACT_CTES},
p AS (SELECT quantile_cont({COST}, 0.99) AS t FROM fact),
g AS (SELECT {incident_group_sql('incidentType')} AS incident_group, disasterNumber, {COST} FROM fact)
SELECT incident_group, count(*) AS rows, count(DISTINCT disasterNumber) AS disasters, avg({COST}) AS mean_total_cost,
       quantile_cont({COST}, 0.5) AS median_total_cost,
       count(*) FILTER (WHERE {COST} > (SELECT t FROM p)) AS extreme_rows
FROM g GROUP BY incident_group
"""

STATE_YEAR_COST_SQL = f"""
WITH {FACT_CTES}
SELECT state, declaration_year, count(*) AS rows, count(DISTINCT disasterNumber) AS disasters, avg({COST}) AS mean_total_cost
FROM fact WHERE state IS NOT NULL AND declaration_year IS NOT NULL GROUP BY state, declaration_year
"""

DECLARATION_TYPE_COST_SUMMARY_SQL = f"""
WITH {FACT_CTES}
SELECT declarationType, count(*) AS rows, avg({COST}) AS mean_total_cost, quantile_cont({COST}, 0.5) AS median_total_cost,
       avg(log_target_total_cost) AS mean_log_total_cost
FROM fact WHERE declarationType IS NOT NULL GROUP BY declarationType
"""

STATE_PROJECT_FUNDING_SQL = f"""
WITH {TYPED_CTES}
SELECT stateNumberCode, count(*) AS projects, count(DISTINCT disasterNumber) AS disasters,
       coalesce(sum(totalObligated), 0) AS total_obligated, count(*) FILTER (WHERE totalObligated <= 0) AS zero_or_negative
FROM typed_public_assistance WHERE stateNumberCode IS NOT NULL GROUP BY stateNumberCode
"""

PROJECT_SIZE_DISTRIBUTION_SQL = f"""
WITH {TYPED_CTES},
c AS (SELECT CASE WHEN projectSize IS NULL THEN 'missing'
                  WHEN lower(projectSize) IN ('large', 'small') THEN lower(projectSize) ELSE 'other' END AS size_class,
             totalObligated FROM typed_public_assistance)
SELECT size_class, count(*) AS projects, count(totalObligated) AS with_amount, coalesce(sum(totalObligated), 0) AS total,
       min(totalObligated) AS minimum, quantile_cont(totalObligated, 0.5) AS median, max(totalObligated) AS maximum
FROM c GROUP BY size_class
"""

MONTHLY_DECLARATIONS_SQL = f"""
WITH {TYPED_CTES}
SELECT CAST(year(declarationDate) AS BIGINT) AS declaration_year, CAST(month(declarationDate) AS BIGINT) AS declaration_month,
       count(*) AS declaration_rows, count(DISTINCT disasterNumber) AS disasters,
       count(*) FILTER (WHERE incidentEndDate IS NULL) AS open_incidents
FROM typed_declarations WHERE declarationDate IS NOT NULL GROUP BY ALL
"""


def project_size_trend(typed_projects: DataFrame) -> DataFrame:
    """Per project declaration year: project counts by size, large share and amounts.

    Counts follow the size-count rule (a countable project has a worksheet
    number; sizes compare lower-cased); amounts sum the readable obligations.
    """
    sized = typed_projects.where(F.col("declarationDate").isNotNull()).select(
        F.year("declarationDate").cast("bigint").alias("declaration_year"),
        F.lower(F.col("projectSize")).alias("_size"),
        F.col("pwNumber").isNotNull().alias("_countable"),
        "totalObligated",
    )
    large = F.col("_countable") & (F.col("_size") == "large")
    small = F.col("_countable") & (F.col("_size") == "small")
    out = sized.groupBy("declaration_year").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(large).cast("bigint").alias("large"),
        F.count_if(small).cast("bigint").alias("small"),
        F.coalesce(F.sum(F.when(large, F.col("totalObligated"))), F.lit(0.0)).alias("large_obligated"),
        F.coalesce(F.sum(F.when(small, F.col("totalObligated"))), F.lit(0.0)).alias("small_obligated"),
    )
    return out.select(
        "declaration_year",
        "projects",
        "large",
        "small",
        ratio_or_zero(F.col("large"), F.col("large") + F.col("small")).alias("large_project_share"),
        "large_obligated",
        "small_obligated",
    )


PROJECT_SIZE_TREND_SQL = f"""
WITH {TYPED_CTES},
s AS (SELECT CAST(year(declarationDate) AS BIGINT) AS declaration_year,
             pwNumber IS NOT NULL AND lower(projectSize) = 'large' AS is_large,
             pwNumber IS NOT NULL AND lower(projectSize) = 'small' AS is_small, totalObligated
      FROM typed_public_assistance WHERE declarationDate IS NOT NULL)
SELECT declaration_year, count(*) AS projects, count(*) FILTER (WHERE is_large) AS large,
       count(*) FILTER (WHERE is_small) AS small,
       CASE WHEN count(*) FILTER (WHERE is_large OR is_small) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE is_large) / count(*) FILTER (WHERE is_large OR is_small) END AS large_project_share,
       coalesce(sum(totalObligated) FILTER (WHERE is_large), 0) AS large_obligated,
       coalesce(sum(totalObligated) FILTER (WHERE is_small), 0) AS small_obligated
FROM s GROUP BY declaration_year
"""


def state_cost_outliers(fact: DataFrame) -> DataFrame:
    """Each state's mean cost beside the mean its incident mix would predict.

    The expected mean weighs the national mean cost of each incident type by
    the state's fact rows of that type; ``cost_ratio`` is actual over expected
    (null when the expectation is 0).  Rows with a null state or incident type
    are left out.  Three small aggregations and two joins on their keys.
    """
    rows = fact.where(F.col("state").isNotNull() & F.col("incidentType").isNotNull())
    national = rows.groupBy("incidentType").agg(F.avg(COST).alias("_type_mean"))
    mix = rows.groupBy("state", "incidentType").agg(F.count(F.lit(1)).alias("_n"), F.sum(COST).alias("_cost"))
    per_state = mix.join(national, "incidentType").groupBy("state").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_cost") / F.sum("_n")).alias("mean_total_cost"),
        (F.sum(F.col("_n") * F.col("_type_mean")) / F.sum("_n")).alias("expected_mean_cost"),
    )
    return per_state.select(
        "state",
        "rows",
        "mean_total_cost",
        "expected_mean_cost",
        F.try_divide(F.col("mean_total_cost"), F.col("expected_mean_cost")).alias("cost_ratio"),
    )


STATE_COST_OUTLIERS_SQL = f"""
WITH {FACT_CTES},
r AS (SELECT * FROM fact WHERE state IS NOT NULL AND incidentType IS NOT NULL),
n AS (SELECT incidentType, avg({COST}) AS type_mean FROM r GROUP BY incidentType),
m AS (SELECT state, incidentType, count(*) AS c, sum({COST}) AS cost FROM r GROUP BY state, incidentType),
s AS (SELECT state, sum(c) AS rows, sum(cost) / sum(c) AS mean_total_cost, sum(c * type_mean) / sum(c) AS expected_mean_cost
      FROM m JOIN n USING (incidentType) GROUP BY state)
SELECT state, rows, mean_total_cost, expected_mean_cost,
       CASE WHEN expected_mean_cost = 0 THEN NULL ELSE mean_total_cost / expected_mean_cost END AS cost_ratio
FROM s
"""
