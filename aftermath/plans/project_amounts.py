"""How large funded projects are, from sketches stored for each disaster and month.

The projects are by far the largest table.  They are read once, into sketches of their amounts; every report below, and
any other grouping by the same columns, works on those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.functions.incidents import incident_group
from aftermath.operators.sketches import merged, share_up_to, sketched, with_quantiles

KEYS = ("disasterNumber", "month", "incidentType", "stateNumberCode", "projectSize")
QUANTILES = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
LARGE = 1_000_000.0  # dollars
WINDOW = 12  # months


def amount_sketches(projects: DataFrame) -> DataFrame:
    """Sketches of the obligated amounts of typed ``projects`` by disaster, declaration month, type, state and size class."""
    month = F.trunc(F.col("declarationDate").cast("date"), "month")
    return sketched(projects.withColumn("month", month), KEYS, "totalObligated")


def updated_sketches(stored: DataFrame, projects: DataFrame, touched: DataFrame) -> DataFrame:
    """The sketches after a change of ``projects`` in the disasters that ``touched`` lists; only those are read again."""
    kept = stored.join(touched, "disasterNumber", "left_anti")
    return kept.select(*stored.columns).unionByName(amount_sketches(projects.join(touched, "disasterNumber", "left_semi")))


def project_amount_quantiles(sketches: DataFrame) -> DataFrame:
    """Project amounts overall and by incident type, incident group, state, size class and declaration year.

    ``dimension, level``, the number of projects with an amount, their total, smallest and largest amount, six quantiles and
    the share of projects above a million dollars.  Projects without a level are counted under a null one.
    """
    levels = {
        "all": F.lit("all"),
        "incident_type": F.col("incidentType"),
        "incident_group": incident_group("incidentType"),
        "state": F.col("stateNumberCode").cast("string"),
        "project_size": F.col("projectSize"),
        "year": F.year("month").cast("string"),
    }
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("dimension"), level.alias("level")) for name, level in levels.items()]))
    groups = merged(sketches.select("*", each), ["dimension", "level"]).withColumn("share_large", 1 - share_up_to("sketch", LARGE))
    return with_quantiles(groups.withColumnRenamed("values", "projects"), QUANTILES)


def trailing_amount_quantiles(sketches: DataFrame, months: int = WINDOW) -> DataFrame:
    """Project amounts of the last ``months`` months, for each month and incident group.

    Shows whether projects grow or shrink, without the jumps of single months.  Every month up to the last declared one is
    there if its window holds a project; projects without a date are left out.
    """
    monthly = merged(sketches.where("month is not null").withColumn("incident_group", incident_group("incidentType")), ["incident_group", "month"])
    last = sketches.agg(F.max("month").alias("last")).scalar()
    until = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month")))
    windows = monthly.withColumn("window_end", until).where(F.col("window_end") <= last)
    return with_quantiles(merged(windows, ["incident_group", "window_end"]).withColumnRenamed("values", "projects"), QUANTILES)
