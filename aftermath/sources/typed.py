"""Typed views of the three raw disaster tables.

Each reader keeps every input row (repeats included), turns missing-value
tokens into nulls, parses the date texts to ``timestamp_ntz`` holding UTC and
the amount texts to doubles.  Unreadable values become nulls; nothing is
trimmed or recased.  All work is column expressions inside one projection,
so the typed view costs no extra stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.functions.parsing import (
    NULL_TOKENS_SQL,
    PARSE_AMOUNT_SQL,
    PARSE_INSTANT_SQL,
    null_tokens,
    parse_amount,
    parse_instant,
    sql_rule,
)

DECLARATION_DATES = ("declarationDate", "incidentBeginDate", "incidentEndDate")
SUMMARY_AMOUNTS = (
    "totalAmountIhpApproved",
    "totalAmountHaApproved",
    "totalAmountOnaApproved",
    "totalObligatedAmountPa",
    "totalObligatedAmountHmgp",
)


def _text(c: str):
    return null_tokens(F.col(c).cast("string")).alias(c)


def typed_declarations(raw: DataFrame) -> DataFrame:
    """Declarations with the three dates parsed and tokens nulled."""
    return raw.select(
        F.col("disasterNumber").cast("bigint").alias("disasterNumber"),
        _text("state"),
        _text("incidentType"),
        *[parse_instant(c).alias(c) for c in DECLARATION_DATES],
        _text("declarationType"),
    )


def typed_disaster_summaries(raw: DataFrame) -> DataFrame:
    """Funding summaries with the five amounts parsed to doubles."""
    return raw.select(
        F.col("disasterNumber").cast("bigint").alias("disasterNumber"),
        *[parse_amount(c).alias(c) for c in SUMMARY_AMOUNTS],
    )


def typed_public_assistance(raw: DataFrame) -> DataFrame:
    """Funded projects with the amount and declaration date parsed."""
    return raw.select(
        F.col("pwNumber").try_cast("bigint").alias("pwNumber"),
        F.col("disasterNumber").cast("bigint").alias("disasterNumber"),
        F.col("stateNumberCode").try_cast("int").alias("stateNumberCode"),
        _text("incidentType"),
        parse_amount("totalObligated").alias("totalObligated"),
        _text("projectSize"),
        parse_instant("declarationDate").alias("declarationDate"),
    )


def _tok(c: str) -> str:
    return sql_rule(NULL_TOKENS_SQL, c)


TYPED_DECLARATIONS_SQL = f"""
SELECT CAST(disasterNumber AS BIGINT) AS disasterNumber,
       {_tok('state')} AS state,
       {_tok('incidentType')} AS incidentType,
       {sql_rule(PARSE_INSTANT_SQL, 'declarationDate')} AS declarationDate,
       {sql_rule(PARSE_INSTANT_SQL, 'incidentBeginDate')} AS incidentBeginDate,
       {sql_rule(PARSE_INSTANT_SQL, 'incidentEndDate')} AS incidentEndDate,
       {_tok('declarationType')} AS declarationType
FROM declarations
"""

TYPED_DISASTER_SUMMARIES_SQL = (
    "SELECT CAST(disasterNumber AS BIGINT) AS disasterNumber, "
    + ", ".join(f"{sql_rule(PARSE_AMOUNT_SQL, c)} AS {c}" for c in SUMMARY_AMOUNTS)
    + " FROM disaster_summaries"
)

TYPED_PUBLIC_ASSISTANCE_SQL = f"""
SELECT TRY_CAST(pwNumber AS BIGINT) AS pwNumber,
       CAST(disasterNumber AS BIGINT) AS disasterNumber,
       TRY_CAST(stateNumberCode AS INTEGER) AS stateNumberCode,
       {_tok('incidentType')} AS incidentType,
       {sql_rule(PARSE_AMOUNT_SQL, 'totalObligated')} AS totalObligated,
       {_tok('projectSize')} AS projectSize,
       {sql_rule(PARSE_INSTANT_SQL, 'declarationDate')} AS declarationDate
FROM public_assistance
"""

# Common table expressions naming the typed views, for composing statements.
TYPED_CTES = (
    f"typed_declarations AS ({TYPED_DECLARATIONS_SQL}), "
    f"typed_disaster_summaries AS ({TYPED_DISASTER_SUMMARIES_SQL}), "
    f"typed_public_assistance AS ({TYPED_PUBLIC_ASSISTANCE_SQL})"
)
