"""Checks on the raw tables before and around cleaning.

Validation reports missing and unreadable values per column, splits rows with
unreadable values into a quarantine, measures exact duplicates and accounts
for rows the fact-table joins lose.  Every check is a single aggregation or
a join on ``disasterNumber`` (semi or anti), never a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.functions.parsing import (
    IS_MISSING_SQL,
    PARSE_AMOUNT_SQL,
    PARSE_INSTANT_SQL,
    is_missing_text,
    parse_amount,
    parse_instant,
    sql_rule,
)
from aftermath.plans.cleaning import FACT_CTES
from aftermath.session import written
from aftermath.sources.typed import (
    TYPED_CTES,
    typed_declarations,
    typed_disaster_summaries,
    typed_public_assistance,
)

RAW_COLUMNS = {
    "declarations": (
        "disasterNumber", "state", "incidentType", "declarationDate",
        "incidentBeginDate", "incidentEndDate", "declarationType",
    ),
    "disaster_summaries": (
        "disasterNumber", "totalAmountIhpApproved", "totalAmountHaApproved",
        "totalAmountOnaApproved", "totalObligatedAmountPa", "totalObligatedAmountHmgp",
    ),
    "public_assistance": (
        "pwNumber", "disasterNumber", "stateNumberCode", "incidentType",
        "totalObligated", "projectSize", "declarationDate",
    ),
}
DATE_COLUMNS = {
    "declarations": ("declarationDate", "incidentBeginDate", "incidentEndDate"),
    "public_assistance": ("declarationDate",),
}
AMOUNT_COLUMNS = {
    "disaster_summaries": (
        "totalAmountIhpApproved", "totalAmountHaApproved", "totalAmountOnaApproved",
        "totalObligatedAmountPa", "totalObligatedAmountHmgp",
    ),
    "public_assistance": ("totalObligated",),
}
TYPERS = {
    "declarations": typed_declarations,
    "disaster_summaries": typed_disaster_summaries,
    "public_assistance": typed_public_assistance,
}


def _readable(table: str, column: str):
    """The column's parse rule as a predicate, or None for free-form columns."""
    text = F.col(column).cast("string")
    if column in DATE_COLUMNS.get(table, ()):
        return parse_instant(text).isNotNull()
    if column in AMOUNT_COLUMNS.get(table, ()):
        return parse_amount(text).isNotNull()
    return None


def _bad(table: str, column: str):
    ok = _readable(table, column)
    if ok is None:
        return None
    return ~is_missing_text(F.col(column).cast("string")) & ~ok


def raw_validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing, invalid and valid counts per (table, column)."""
    parts = []
    for table, df in tables.items():
        fields = []
        for column in RAW_COLUMNS[table]:
            missing = F.count_if(is_missing_text(F.col(column).cast("string")))
            bad = _bad(table, column)
            invalid = F.count_if(bad) if bad is not None else F.lit(0).cast("bigint")
            fields.append(
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.count(F.lit(1)).alias("rows"),
                    missing.cast("bigint").alias("missing"),
                    invalid.cast("bigint").alias("invalid"),
                )
            )
        parts.append(df.agg(F.array(*fields).alias("_c")).select(F.explode("_c").alias("_c")).select("_c.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("valid", F.col("rows") - F.col("missing") - F.col("invalid"))


def _reasons(table: str):
    """Array of ``(column_name, raw_value)`` for the row's unreadable values."""
    checked = [c for c in RAW_COLUMNS[table] if _bad(table, c) is not None]
    reasons = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("raw_value"),
                _bad(table, c).alias("bad"),
            )
            for c in checked
        ]
    )
    return F.transform(F.filter(reasons, lambda r: r["bad"]), lambda r: F.struct(r["column_name"].alias("column_name"), r["raw_value"].alias("raw_value")))


def _explode_reasons(table: str, tagged: DataFrame) -> DataFrame:
    return tagged.select(F.col("disasterNumber").cast("bigint").alias("disasterNumber"), F.explode("_reasons").alias("_r")).select(
        F.lit(table).alias("table_name"), "disasterNumber", "_r.column_name", "_r.raw_value"
    )


def quarantine_reasons(tables: dict[str, DataFrame]) -> DataFrame:
    """Every unreadable date or amount, one row per bad value."""
    parts = [_explode_reasons(t, df.withColumn("_reasons", _reasons(t))) for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_clean_and_quarantined(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed clean rows, raw quarantined rows) of one raw table."""
    tagged = df.withColumn("_reasons", _reasons(table))
    clean = TYPERS[table](tagged.where(F.size("_reasons") == 0).drop("_reasons"))
    quarantined = tagged.where(F.size("_reasons") > 0).drop("_reasons")
    return clean, quarantined


def write_quarantine(tables: dict[str, DataFrame], output_dir: str) -> dict[str, int]:
    """Write clean typed rows, quarantined raw rows and the reasons table.

    Layout: ``<output_dir>/clean/<table>``, ``<output_dir>/quarantine/<table>``
    and ``<output_dir>/quarantine/reasons``, all Parquet, overwritten.  Each
    raw table is parsed once: the rows are tagged with their unreadable values
    and written once for the writes and counts that follow.  Returns row counts read
    back from the written tables, and checks that clean plus quarantined rows
    equal the input rows of each table.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = {}
    reason_parts = []
    for table, df in tables.items():
        tagged = written(df.withColumn("_reasons", _reasons(table)))
        TYPERS[table](tagged.where(F.size("_reasons") == 0).drop("_reasons")).write.mode("overwrite").parquet(
            f"{output_dir}/clean/{table}"
        )
        tagged.where(F.size("_reasons") > 0).drop("_reasons").write.mode("overwrite").parquet(
            f"{output_dir}/quarantine/{table}"
        )
        rows = (
            spark.read.parquet(f"{output_dir}/clean/{table}").count(),
            spark.read.parquet(f"{output_dir}/quarantine/{table}").count(),
        )
        total = tagged.count()
        if rows[0] + rows[1] != total:
            raise RuntimeError(f"{table}: {rows[0]} clean + {rows[1]} quarantined != {total} input rows")
        counts[f"clean/{table}"], counts[f"quarantine/{table}"] = rows
        reason_parts.append(_explode_reasons(table, tagged.where(F.size("_reasons") > 0)))
    reasons = reason_parts[0]
    for p in reason_parts[1:]:
        reasons = reasons.unionByName(p)
    reasons.write.mode("overwrite").parquet(f"{output_dir}/quarantine/reasons")
    return counts


def duplicate_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, duplicates and distinct keys per raw table.

    Exact copies collapse in a map-side partial aggregation, so a group of
    copies holding a third of the table costs one row per task.
    """
    parts = []
    for table, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.agg(
                F.sum("_copies").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.countDistinct("disasterNumber").alias("distinct_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
                F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_disasters(declarations: DataFrame) -> DataFrame:
    """Distinct disaster numbers of the declarations."""
    return declarations.select(F.col("disasterNumber").cast("bigint").alias("disasterNumber")).distinct()


def declared_disaster_summaries(summaries: DataFrame, declarations: DataFrame) -> DataFrame:
    """Summary rows whose disaster has a declaration row (semi join)."""
    return summaries.join(distinct_disasters(declarations), "disasterNumber", "left_semi")


def label_filter_losses(declarations: DataFrame, summaries: DataFrame, projects: DataFrame, fact: DataFrame) -> DataFrame:
    """One row counting rows the fact-table joins lose, as scalar subqueries."""
    declared = distinct_disasters(declarations)
    summarised = summaries.select("disasterNumber").distinct()
    spark = declarations.sparkSession
    return spark.range(1).select(
        _count(declarations).cast("bigint").alias("declaration_rows"),
        _count(declarations.join(summarised, "disasterNumber", "left_anti")).cast("bigint").alias("unlabelled_declaration_rows"),
        _count(summaries.join(declared, "disasterNumber", "left_anti")).cast("bigint").alias("orphan_summary_rows"),
        _count(projects.join(declared, "disasterNumber", "left_anti")).cast("bigint").alias("orphan_project_rows"),
        _count(fact).cast("bigint").alias("fact_rows"),
    )


def _count(df: DataFrame):
    return df.agg(F.count(F.lit(1))).scalar()


def ihp_components(typed_summaries: DataFrame) -> DataFrame:
    """IHP beside HA + ONA where IHP is present, with their difference."""
    return typed_summaries.where(F.col("totalAmountIhpApproved").isNotNull()).select(
        "disasterNumber",
        "totalAmountIhpApproved",
        "totalAmountHaApproved",
        "totalAmountOnaApproved",
        (F.col("totalAmountIhpApproved") - (F.col("totalAmountHaApproved") + F.col("totalAmountOnaApproved"))).alias(
            "difference"
        ),
    )


def pa_reconciliation(typed_summaries: DataFrame, typed_projects: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Summary PA amount beside the sum of project obligations, per disaster."""
    summary = typed_summaries.groupBy("disasterNumber").agg(F.max("totalObligatedAmountPa").alias("summary_pa"))
    projects = typed_projects.groupBy("disasterNumber").agg(F.sum("totalObligated").alias("project_sum"))
    joined = summary.join(projects, "disasterNumber", "left")
    s, p = F.col("summary_pa"), F.col("project_sum")
    diff = s - p
    mismatch = (
        F.when(s.isNull() & p.isNull(), F.lit(None))
        .when(s.isNull() | p.isNull(), F.lit(1))
        .when(F.abs(diff) > tolerance, F.lit(1))
        .otherwise(F.lit(0))
    )
    return joined.select("disasterNumber", "summary_pa", "project_sum", diff.alias("difference"), mismatch.cast("int").alias("mismatch"))


# ---------------------------------------------------------------------------
# DuckDB statements.

def _missing_sql(c: str) -> str:
    return sql_rule(IS_MISSING_SQL, f"CAST({c} AS VARCHAR)")


def _bad_sql(table: str, c: str) -> str | None:
    text = f"CAST({c} AS VARCHAR)"
    if c in DATE_COLUMNS.get(table, ()):
        return f"(NOT {_missing_sql(c)} AND {sql_rule(PARSE_INSTANT_SQL, text)} IS NULL)"
    if c in AMOUNT_COLUMNS.get(table, ()):
        return f"(NOT {_missing_sql(c)} AND {sql_rule(PARSE_AMOUNT_SQL, text)} IS NULL)"
    return None


def _report_sql() -> str:
    parts = []
    for table, cols in RAW_COLUMNS.items():
        for c in cols:
            bad = _bad_sql(table, c)
            invalid = f"count(*) FILTER (WHERE {bad})" if bad else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {_missing_sql(c)}) AS missing, CAST({invalid} AS BIGINT) AS invalid FROM {table}"
            )
    return "SELECT *, rows - missing - invalid AS valid FROM (" + " UNION ALL ".join(parts) + ")"


RAW_VALIDATION_REPORT_SQL = _report_sql()


def _quarantine_sql() -> str:
    parts = []
    for table, cols in RAW_COLUMNS.items():
        for c in cols:
            bad = _bad_sql(table, c)
            if bad:
                parts.append(
                    f"SELECT '{table}' AS table_name, CAST(disasterNumber AS BIGINT) AS disasterNumber, "
                    f"'{c}' AS column_name, CAST({c} AS VARCHAR) AS raw_value FROM {table} WHERE {bad}"
                )
    return " UNION ALL ".join(parts)


QUARANTINE_BAD_ROWS_SQL = _quarantine_sql()

DUPLICATE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, "
    f"(SELECT count(DISTINCT disasterNumber) FROM {t}) AS distinct_keys"
    for t in RAW_COLUMNS
)

DISTINCT_DISASTERS_SQL = "SELECT DISTINCT CAST(disasterNumber AS BIGINT) AS disasterNumber FROM declarations"

DECLARED_DISASTER_SUMMARIES_SQL = (
    "SELECT * FROM disaster_summaries s WHERE s.disasterNumber IN (SELECT disasterNumber FROM declarations)"
)

LABEL_FILTER_LOSSES_SQL = f"""
WITH {FACT_CTES}
SELECT (SELECT count(*) FROM declarations) AS declaration_rows,
       (SELECT count(*) FROM declarations d WHERE d.disasterNumber NOT IN (SELECT disasterNumber FROM disaster_summaries)) AS unlabelled_declaration_rows,
       (SELECT count(*) FROM disaster_summaries s WHERE s.disasterNumber NOT IN (SELECT disasterNumber FROM declarations)) AS orphan_summary_rows,
       (SELECT count(*) FROM public_assistance p WHERE p.disasterNumber NOT IN (SELECT disasterNumber FROM declarations)) AS orphan_project_rows,
       (SELECT count(*) FROM fact) AS fact_rows
"""

IHP_COMPONENTS_SQL = f"""
WITH {TYPED_CTES}
SELECT disasterNumber, totalAmountIhpApproved, totalAmountHaApproved, totalAmountOnaApproved,
       totalAmountIhpApproved - (totalAmountHaApproved + totalAmountOnaApproved) AS difference
FROM typed_disaster_summaries WHERE totalAmountIhpApproved IS NOT NULL
"""

PA_RECONCILIATION_SQL = f"""
WITH {TYPED_CTES},
s AS (SELECT disasterNumber, max(totalObligatedAmountPa) AS summary_pa FROM typed_disaster_summaries GROUP BY disasterNumber),
p AS (SELECT disasterNumber, sum(totalObligated) AS project_sum FROM typed_public_assistance GROUP BY disasterNumber)
SELECT s.disasterNumber, summary_pa, project_sum, summary_pa - project_sum AS difference,
       CAST(CASE WHEN summary_pa IS NULL AND project_sum IS NULL THEN NULL
                 WHEN summary_pa IS NULL OR project_sum IS NULL THEN 1
                 WHEN abs(summary_pa - project_sum) > 0.005 THEN 1 ELSE 0 END AS INTEGER) AS mismatch
FROM s LEFT JOIN p ON p.disasterNumber = s.disasterNumber
"""
