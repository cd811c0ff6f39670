"""Feature and target engineering, and the joined fact and model tables.

The fact table has one row per declaration row that has a funding summary.
Disaster-level values (costs, project aggregates) repeat on each declaration
row of a disaster, so later statistics weigh a disaster by its declared areas.

Plan shape: the project table is reduced to one row per disaster by a single
``groupBy`` (counts, sum, mean, max and size counts share one map-side partial
aggregation) plus the skew-safe exact median; the state frequency is a tiny
aggregate that adaptive execution broadcasts.  Both joins on
``disasterNumber`` share one hash partitioning of the declarations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.functions.calendar import FLOOR_DAYS_SQL, floor_days
from aftermath.functions.numeric import LOG1P_SQL, log1p_cost, ratio_or_zero
from aftermath.operators.quantiles import exact_median
from aftermath.sources.typed import SUMMARY_AMOUNTS, TYPED_CTES

FEATURE_COLUMNS = (
    "declaration_year",
    "declaration_month",
    "declaration_quarter",
    "incident_duration_days",
    "declaration_lag_days",
    "incident_open_flag",
)
TARGET_COLUMNS = ("target_pa_cost", "target_total_recovery_cost", "log_target_pa_cost", "log_target_total_cost")
MISSING_FLAGS = tuple(f"{c}_missing" for c in SUMMARY_AMOUNTS)
PROJECT_COLUMNS = (
    "pa_project_count",
    "pa_total_obligated_sum",
    "pa_total_obligated_mean",
    "pa_total_obligated_median",
    "pa_total_obligated_max",
    "large",
    "small",
    "large_project_ratio",
)
DECLARATION_COLUMNS = (
    "disasterNumber",
    "state",
    "incidentType",
    "declarationDate",
    "incidentBeginDate",
    "incidentEndDate",
    "declarationType",
)
FACT_COLUMNS = (
    *DECLARATION_COLUMNS,
    *FEATURE_COLUMNS,
    "state_disaster_frequency",
    *SUMMARY_AMOUNTS,
    *TARGET_COLUMNS,
    *PROJECT_COLUMNS,
    *MISSING_FLAGS,
)
# Columns removed before training: identifiers, raw dates, cost components and
# their flags, post-event project aggregates and the incident duration.
LEAKAGE_COLUMNS = (
    "disasterNumber",
    "declarationDate",
    "incidentBeginDate",
    "incidentEndDate",
    *SUMMARY_AMOUNTS,
    *MISSING_FLAGS,
    "pa_total_obligated_sum",
    "pa_total_obligated_mean",
    "pa_total_obligated_median",
    "pa_total_obligated_max",
    "pa_project_count",
    "large",
    "small",
    "large_project_ratio",
    "incident_duration_days",
)
MODEL_COLUMNS = tuple(c for c in FACT_COLUMNS if c not in LEAKAGE_COLUMNS)
PREDICTORS = (
    "state",
    "incidentType",
    "declarationType",
    "declaration_year",
    "declaration_month",
    "declaration_quarter",
    "declaration_lag_days",
    "incident_open_flag",
    "state_disaster_frequency",
)
LABEL = "log_target_total_cost"


def declaration_feature_columns():
    """Calendar parts, duration, lag and open flag as column expressions."""
    declared = F.col("declarationDate")
    return [
        F.year(declared).cast("bigint").alias("declaration_year"),
        F.month(declared).cast("bigint").alias("declaration_month"),
        F.quarter(declared).cast("bigint").alias("declaration_quarter"),
        floor_days(F.col("incidentBeginDate"), F.col("incidentEndDate")).alias("incident_duration_days"),
        floor_days(F.col("incidentBeginDate"), declared).alias("declaration_lag_days"),
        F.col("incidentEndDate").isNull().cast("int").alias("incident_open_flag"),
    ]


def declaration_features(typed_declarations: DataFrame) -> DataFrame:
    """One feature row per declaration row, repeats kept."""
    return typed_declarations.select("disasterNumber", *declaration_feature_columns())


def target_columns():
    """Targets, their logs and the five missing flags over typed summary amounts."""
    filled = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in SUMMARY_AMOUNTS}
    pa = filled["totalObligatedAmountPa"]
    total = filled["totalAmountIhpApproved"] + pa + filled["totalObligatedAmountHmgp"]
    return [
        pa.alias("target_pa_cost"),
        total.alias("target_total_recovery_cost"),
        log1p_cost(pa).alias("log_target_pa_cost"),
        log1p_cost(total).alias("log_target_total_cost"),
        *[F.col(c).isNull().cast("int").alias(f"{c}_missing") for c in SUMMARY_AMOUNTS],
    ]


def recovery_targets(typed_summaries: DataFrame) -> DataFrame:
    """Targets and missing flags for every funding summary row."""
    return typed_summaries.select("disasterNumber", *target_columns())


def state_frequency(declarations: DataFrame) -> DataFrame:
    """Declaration rows per non-null state value, compared exactly."""
    return (
        declarations.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("declaration_rows"))
    )


def _size_count(size: str):
    lowered = F.lower(F.col("projectSize"))
    return F.count(F.when(F.col("pwNumber").isNotNull() & (lowered == size), F.lit(1)))


def project_aggregates(typed_projects: DataFrame) -> DataFrame:
    """Per-disaster project count, amount statistics and size counts.

    One ``groupBy`` computes every additive statistic with map-side partial
    aggregation; the exact median comes from the skew-safe quantile operator.
    """
    base = typed_projects.select("disasterNumber", "pwNumber", "totalObligated", "projectSize")
    agg = base.groupBy("disasterNumber").agg(
        F.count("pwNumber").alias("pa_project_count"),
        F.coalesce(F.sum("totalObligated"), F.lit(0.0)).alias("pa_total_obligated_sum"),
        F.avg("totalObligated").alias("pa_total_obligated_mean"),
        F.max("totalObligated").alias("pa_total_obligated_max"),
        _size_count("large").alias("large"),
        _size_count("small").alias("small"),
    )
    median = exact_median(base, ["disasterNumber"], "totalObligated", "pa_total_obligated_median")
    return agg.join(median, "disasterNumber", "left").select(
        "disasterNumber",
        "pa_project_count",
        "pa_total_obligated_sum",
        "pa_total_obligated_mean",
        "pa_total_obligated_median",
        "pa_total_obligated_max",
        "large",
        "small",
        ratio_or_zero(F.col("large"), F.col("large") + F.col("small")).alias("large_project_ratio"),
    )


def project_rollup(typed_projects: DataFrame) -> DataFrame:
    """Per-disaster count, sum, mean, median and maximum of obligated amounts."""
    return project_aggregates(typed_projects).select(
        "disasterNumber",
        "pa_project_count",
        "pa_total_obligated_sum",
        "pa_total_obligated_mean",
        "pa_total_obligated_median",
        "pa_total_obligated_max",
    )


def project_size_counts(projects: DataFrame) -> DataFrame:
    """Per-disaster large and small project counts and the large share."""
    counts = projects.groupBy("disasterNumber").agg(
        _size_count("large").alias("large"), _size_count("small").alias("small")
    )
    return counts.select(
        "disasterNumber",
        "large",
        "small",
        ratio_or_zero(F.col("large"), F.col("large") + F.col("small")).alias("large_project_ratio"),
    )


def build_fact_table(
    typed_declarations: DataFrame,
    typed_summaries: DataFrame,
    typed_projects: DataFrame,
    raw_declarations: DataFrame | None = None,
) -> DataFrame:
    """The 36-column fact table.

    State frequency is counted over every declaration row before unlabelled
    rows are dropped; missing flags are taken before amounts are zero-filled.
    ``raw_declarations`` (default: the typed rows) supplies the state texts
    that are counted.
    """
    freq = state_frequency(raw_declarations if raw_declarations is not None else typed_declarations)
    freq = freq.select(F.col("state").alias("_freq_state"), F.col("declaration_rows").alias("state_disaster_frequency"))
    summaries = typed_summaries.select(
        "disasterNumber",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SUMMARY_AMOUNTS],
        *target_columns(),
    )
    declarations = typed_declarations.select(*DECLARATION_COLUMNS, *declaration_feature_columns())
    projects = project_aggregates(typed_projects)
    fact = (
        declarations.join(summaries, "disasterNumber", "inner")
        .join(projects, "disasterNumber", "left")
        .join(freq, F.col("state") == F.col("_freq_state"), "left")
    )
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast(_project_type(c)).alias(c) for c in PROJECT_COLUMNS}
    return fact.select(*[filled.get(c, F.col(c)) for c in FACT_COLUMNS])


def _project_type(column: str) -> str:
    return "bigint" if column in ("pa_project_count", "large", "small") else "double"


def model_data(fact: DataFrame) -> DataFrame:
    """The 13-column training table: predictors and the four targets."""
    return fact.select(*MODEL_COLUMNS)


def feature_label_table(fact: DataFrame) -> DataFrame:
    """The nine predictors and the log total-cost label, null kept."""
    return fact.select(*PREDICTORS, F.col(LABEL).alias("label"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same jobs, composed from the typed views.

def _log(c: str) -> str:
    return LOG1P_SQL.format(c=c)


_TOTAL = "(coalesce(totalAmountIhpApproved, 0) + coalesce(totalObligatedAmountPa, 0) + coalesce(totalObligatedAmountHmgp, 0))"

DECLARATION_FEATURES_SQL = f"""
WITH {TYPED_CTES}
SELECT disasterNumber,
       CAST(year(declarationDate) AS BIGINT) AS declaration_year,
       CAST(month(declarationDate) AS BIGINT) AS declaration_month,
       CAST(quarter(declarationDate) AS BIGINT) AS declaration_quarter,
       {FLOOR_DAYS_SQL.format(start='incidentBeginDate', end='incidentEndDate')} AS incident_duration_days,
       {FLOOR_DAYS_SQL.format(start='incidentBeginDate', end='declarationDate')} AS declaration_lag_days,
       CAST(incidentEndDate IS NULL AS INTEGER) AS incident_open_flag
FROM typed_declarations
"""

RECOVERY_TARGETS_SQL = f"""
WITH {TYPED_CTES}
SELECT disasterNumber,
       coalesce(totalObligatedAmountPa, 0) AS target_pa_cost,
       {_TOTAL} AS target_total_recovery_cost,
       {_log('coalesce(totalObligatedAmountPa, 0)')} AS log_target_pa_cost,
       {_log(_TOTAL)} AS log_target_total_cost,
       {", ".join(f"CAST({c} IS NULL AS INTEGER) AS {c}_missing" for c in SUMMARY_AMOUNTS)}
FROM typed_disaster_summaries
"""

STATE_FREQUENCY_SQL = """
SELECT state, count(*) AS declaration_rows FROM declarations WHERE state IS NOT NULL GROUP BY state
"""

_ROLLUP_CTE = """
rollup AS (
  SELECT disasterNumber,
         count(pwNumber) AS pa_project_count,
         coalesce(sum(totalObligated), 0) AS pa_total_obligated_sum,
         avg(totalObligated) AS pa_total_obligated_mean,
         quantile_cont(totalObligated, 0.5) AS pa_total_obligated_median,
         max(totalObligated) AS pa_total_obligated_max,
         count(CASE WHEN pwNumber IS NOT NULL AND lower(projectSize) = 'large' THEN 1 END) AS large,
         count(CASE WHEN pwNumber IS NOT NULL AND lower(projectSize) = 'small' THEN 1 END) AS small
  FROM typed_public_assistance GROUP BY disasterNumber)
"""

PROJECT_ROLLUP_SQL = f"""
WITH {TYPED_CTES}, {_ROLLUP_CTE}
SELECT disasterNumber, pa_project_count, pa_total_obligated_sum, pa_total_obligated_mean,
       pa_total_obligated_median, pa_total_obligated_max
FROM rollup
"""

PROJECT_SIZE_COUNTS_SQL = f"""
WITH {TYPED_CTES}, {_ROLLUP_CTE}
SELECT disasterNumber, large, small,
       CASE WHEN large + small = 0 THEN 0.0 ELSE large / (large + small) END AS large_project_ratio
FROM rollup
"""

# The fact table as common table expressions; later statements add their own.
FACT_CTES = f"""{TYPED_CTES}, {_ROLLUP_CTE},
freq AS ({STATE_FREQUENCY_SQL}),
fact AS (
  SELECT d.disasterNumber, d.state, d.incidentType, d.declarationDate, d.incidentBeginDate,
         d.incidentEndDate, d.declarationType,
         CAST(year(d.declarationDate) AS BIGINT) AS declaration_year,
         CAST(month(d.declarationDate) AS BIGINT) AS declaration_month,
         CAST(quarter(d.declarationDate) AS BIGINT) AS declaration_quarter,
         {FLOOR_DAYS_SQL.format(start='d.incidentBeginDate', end='d.incidentEndDate')} AS incident_duration_days,
         {FLOOR_DAYS_SQL.format(start='d.incidentBeginDate', end='d.declarationDate')} AS declaration_lag_days,
         CAST(d.incidentEndDate IS NULL AS INTEGER) AS incident_open_flag,
         f.declaration_rows AS state_disaster_frequency,
         {", ".join(f"coalesce(s.{c}, 0) AS {c}" for c in SUMMARY_AMOUNTS)},
         coalesce(s.totalObligatedAmountPa, 0) AS target_pa_cost,
         (coalesce(s.totalAmountIhpApproved, 0) + coalesce(s.totalObligatedAmountPa, 0) + coalesce(s.totalObligatedAmountHmgp, 0)) AS target_total_recovery_cost,
         {_log('coalesce(s.totalObligatedAmountPa, 0)')} AS log_target_pa_cost,
         {_log('(coalesce(s.totalAmountIhpApproved, 0) + coalesce(s.totalObligatedAmountPa, 0) + coalesce(s.totalObligatedAmountHmgp, 0))')} AS log_target_total_cost,
         coalesce(r.pa_project_count, 0) AS pa_project_count,
         coalesce(r.pa_total_obligated_sum, 0) AS pa_total_obligated_sum,
         coalesce(r.pa_total_obligated_mean, 0) AS pa_total_obligated_mean,
         coalesce(r.pa_total_obligated_median, 0) AS pa_total_obligated_median,
         coalesce(r.pa_total_obligated_max, 0) AS pa_total_obligated_max,
         coalesce(r.large, 0) AS large,
         coalesce(r.small, 0) AS small,
         CASE WHEN coalesce(r.large, 0) + coalesce(r.small, 0) = 0 THEN 0.0
              ELSE r.large / (r.large + r.small) END AS large_project_ratio,
         {", ".join(f"CAST(s.{c} IS NULL AS INTEGER) AS {c}_missing" for c in SUMMARY_AMOUNTS)}
  FROM typed_declarations d
  JOIN typed_disaster_summaries s ON s.disasterNumber = d.disasterNumber
  LEFT JOIN rollup r ON r.disasterNumber = d.disasterNumber
  LEFT JOIN freq f ON f.state = d.state)
"""

FACT_TABLE_SQL = f"WITH {FACT_CTES} SELECT * FROM fact"

MODEL_DATA_SQL = f"WITH {FACT_CTES} SELECT {', '.join(MODEL_COLUMNS)} FROM fact"

FEATURE_LABEL_TABLE_SQL = f"WITH {FACT_CTES} SELECT {', '.join(PREDICTORS)}, {LABEL} AS label FROM fact"


# Profiles of the fact and model tables.
_FACT_TYPES = {
    **{c: "bigint" for c in ("disasterNumber", "declaration_year", "declaration_month", "declaration_quarter",
                             "incident_duration_days", "declaration_lag_days", "state_disaster_frequency",
                             "pa_project_count", "large", "small")},
    **{c: "string" for c in ("state", "incidentType", "declarationType")},
    **{c: "timestamp_ntz" for c in ("declarationDate", "incidentBeginDate", "incidentEndDate")},
    **{c: "int" for c in ("incident_open_flag", *MISSING_FLAGS)},
}
FACT_COLUMN_TYPES = {c: _FACT_TYPES.get(c, "double") for c in FACT_COLUMNS}

NULL_COUNTS_SQL = f"WITH {FACT_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM fact" for c in FACT_COLUMNS
)

NULL_RATIOS_SQL = f"WITH {FACT_CTES}, r AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0), 0.0) AS null_ratio FROM fact"
    for c in MODEL_COLUMNS
) + ") SELECT column_name, null_ratio, CAST(row_number() OVER (ORDER BY null_ratio DESC, column_name) AS INTEGER) AS rank FROM r"

COLUMN_PROFILE_SQL = f"WITH {FACT_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, '{t}' AS data_type, count({c}) AS non_null, "
    f"{'true' if t in ('bigint', 'int', 'double') else 'false'} AS numeric FROM fact"
    for i, (c, t) in enumerate(FACT_COLUMN_TYPES.items(), start=1)
)

TABLE_SHAPE_SQL = f"""
WITH {FACT_CTES}
SELECT 'declarations' AS table_name, (SELECT count(*) FROM declarations) AS rows, CAST(7 AS INTEGER) AS columns
UNION ALL SELECT 'disaster_summaries', (SELECT count(*) FROM disaster_summaries), 6
UNION ALL SELECT 'public_assistance', (SELECT count(*) FROM public_assistance), 7
UNION ALL SELECT 'fact_table', (SELECT count(*) FROM fact), 36
UNION ALL SELECT 'model_data', (SELECT count(*) FROM fact), 13
"""

STREAM_PROJECT_ROLLUP_SQL = f"""
WITH {TYPED_CTES}, {_ROLLUP_CTE}
SELECT disasterNumber, pa_project_count, pa_total_obligated_sum, pa_total_obligated_mean, pa_total_obligated_median,
       pa_total_obligated_max, large, small,
       CASE WHEN large + small = 0 THEN 0.0 ELSE large / (large + small) END AS large_project_ratio
FROM rollup
"""
