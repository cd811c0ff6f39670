"""Null-safe numeric helpers for cost targets and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log1p_cost(c: Column) -> Column:
    """ln(1 + c), null when c is -1 or less (the log is undefined there)."""
    return F.when(c > F.lit(-1.0), F.log1p(c)).cast("double")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, and 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


LOG1P_SQL = "(CASE WHEN {c} > -1 THEN ln(1 + {c}) END)"


def pearson(x: str, y: str) -> Column:
    """Pearson correlation as an aggregate; null when either variance is 0.

    Written with ``covar_pop`` and ``var_pop`` and a guarded division, because
    ``corr`` raises on a zero variance when ANSI mode is on.
    """
    vx, vy = F.var_pop(x), F.var_pop(y)
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(vx * vy))
    return F.when((vx > 0) & (vy > 0), r)
