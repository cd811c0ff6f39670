"""Calendar arithmetic with the floor semantics the cost features need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def floor_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored: -1 hour gives -1.

    The microsecond difference is first rounded down to a whole number of days
    with ``pmod``, so the final division is exact; null when either side is null.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    whole = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return (whole / F.lit(MICROS_PER_DAY)).cast("bigint")


FLOOR_DAYS_SQL = "CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000.0) AS BIGINT)"
