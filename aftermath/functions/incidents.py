"""Incident-type groups used by the exploration jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Incident group -> the incident types it holds.  Matching is exact (case and
# white space matter); every other value, null included, is "Other".
INCIDENT_GROUPS = {
    "Storm": ("Severe Storm", "Hurricane", "Flood", "Coastal Storm", "Tropical Storm"),
    "Winter": ("Snowstorm", "Winter Storm", "Severe Ice Storm", "Freezing"),
    "Earthquake": ("Earthquake", "Mud/Landslide"),
    "Chemical": ("Chemical", "Toxic Substances"),
    "Fire": ("Fire",),
    "Biological": ("Biological",),
    "Tornado": ("Tornado",),
    "Tsunami": ("Tsunami",),
}
OTHER_GROUP = "Other"


def incident_group(c: str | Column) -> Column:
    """Map an incident type to its group with a native CASE expression."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for group, types in INCIDENT_GROUPS.items():
        cond = c.isin(*types)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(OTHER_GROUP))


def incident_group_sql(column: str) -> str:
    """DuckDB CASE expression for the same mapping."""
    parts = []
    for group, types in INCIDENT_GROUPS.items():
        listed = ", ".join("'" + t + "'" for t in types)
        parts.append(f"WHEN {column} IN ({listed}) THEN '{group}'")
    return "(CASE " + " ".join(parts) + f" ELSE '{OTHER_GROUP}' END)"
