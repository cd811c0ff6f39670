"""Parsing rules for the raw text columns, as native Spark column expressions.

The raw tables carry dates and amounts as text written by an open-data API and
by hand-edited exports.  These helpers decide, without any Python UDF, which
texts are missing, which are readable and what value a readable text holds.
Each helper has a DuckDB twin (``*_SQL`` templates) used by the tests as an
independent statement of the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value texts that mean "no value" in the raw exports.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A")

# An instant: YYYY-MM-DD, optionally THH:MM:SS with up to six fraction digits,
# optionally a trailing Z (matched after upper-casing, so a lower-case z is fine).
INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2}:\d{2})(\.\d{1,6})?)?Z?\z"

# Nothing but white space of any kind.
BLANK_PATTERN = r"(?U)^\s*\z"

# An amount: optional sign, digits with an optional fraction or a point and
# digits, optional exponent.  Matched after trimming spaces.
AMOUNT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column) -> Column:
    """The text, or null when it is one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_missing_text(c: str | Column) -> Column:
    """True for null, empty or blank text and for the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN) | c.isin(*MISSING_TOKENS)


def parse_instant(c: str | Column) -> Column:
    """Parse an API date text to ``timestamp_ntz`` holding UTC; null if unreadable.

    The text is upper-cased and must match ``INSTANT_PATTERN``; the ``T`` and
    ``Z`` are then dropped and calendar checks (month 13, February 30,
    hour 24) are left to the cast, which yields null.  Year 0000 is treated
    as unreadable: clients such as Python's ``datetime`` cannot hold it.  One regular-expression
    test per value; the rest is plain string replacement.
    """
    u = F.upper(_col(c))
    text = F.replace(F.replace(u, F.lit("T"), F.lit(" ")), F.lit("Z"), F.lit(""))
    readable = u.rlike(INSTANT_PATTERN) & ~u.startswith("0000")
    return F.when(readable, text.try_cast("timestamp_ntz")).cast("timestamp_ntz")


def is_instant(c: str | Column) -> Column:
    """True when the text is a readable instant."""
    return parse_instant(c).isNotNull()


def parse_amount(c: str | Column) -> Column:
    """Parse an amount text to double; null for junk, NaN, infinities and null."""
    t = F.trim(_col(c), F.lit(" "))
    v = t.try_cast("double")
    ok = t.rlike(AMOUNT_PATTERN) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, v).cast("double")


def is_amount(c: str | Column) -> Column:
    """True when the text is a readable amount."""
    return parse_amount(c).isNotNull()


# DuckDB statements of the same rules; ``{c}`` is a column expression.
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
NULL_TOKENS_SQL = "CASE WHEN {c} IN (" + _TOKENS_SQL + ") THEN NULL ELSE {c} END"
IS_MISSING_SQL = "({c} IS NULL OR regexp_full_match({c}, '[\\s\\x0B\\x{{85}}\\p{{Z}}]*') OR {c} IN (" + _TOKENS_SQL + "))"
PARSE_INSTANT_SQL = (
    "(CASE WHEN NOT starts_with(upper({c}), '0000') AND regexp_full_match(upper({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}(T([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d{{1,6}})?)?Z?') "
    "THEN TRY_CAST(replace(replace(upper({c}), 'Z', ''), 'T', ' ') AS TIMESTAMP) END)"
)
PARSE_AMOUNT_SQL = (
    "(CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
    "AND NOT isinf(TRY_CAST(trim({c}, ' ') AS DOUBLE)) THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END)"
)


def sql_rule(template: str, column: str) -> str:
    """Fill a DuckDB rule template with a column expression."""
    return template.format(c=column)
