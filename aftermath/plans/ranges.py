"""Ranges for cost forecasts that hold the actual cost nine times in ten, by conformal calibration.

Every training disaster is predicted by a forest that never saw it.  How far these predictions missed, within each group of
incidents, says how wide a range has to be for a new disaster of the group.  Nothing is assumed about the shape of the errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftermath.functions.incidents import incident_group
from aftermath.functions.numeric import log1p_cost
from aftermath.plans.cleaning import recovery_targets

COVERED = 0.9
ENOUGH = 60  # disasters that a group needs for limits of its own


def main_incident_group(declarations: DataFrame) -> DataFrame:
    """``disasterNumber, incident_group``: the group of most of a disaster's declaration rows, ties to the first by name."""
    counts = declarations.groupBy("disasterNumber", incident_group("incidentType").alias("incident_group")).count()
    order = Window.partitionBy("disasterNumber").orderBy(F.desc("count"), "incident_group")
    return counts.withColumn("place", F.row_number().over(order)).where("place = 1").select("disasterNumber", "incident_group")


def error_limits(errors: DataFrame, covered: float = COVERED, enough: int = ENOUGH) -> DataFrame:
    """``incident_group, below, above``: how far costs lie around their forecast, on the log scale.

    ``errors`` has ``incident_group`` and ``error`` (actual minus predicted) for each calibration disaster.  Small groups are left out; the row with a
    null group holds for them.
    """
    sides = F.percentile_approx("error", [(1 - covered) / 2, (1 + covered) / 2], 10_000)
    limits = errors.groupBy("incident_group").agg(sides.alias("sides"), F.count("*").alias("n")).where(F.col("n") >= enough)
    overall = errors.agg(sides.alias("sides")).where("sides IS NOT NULL").select(F.lit(None).cast("string").alias("incident_group"), "sides")
    both = limits.select("incident_group", "sides").unionByName(overall)
    return both.select("incident_group", F.least(F.col("sides")[0], F.lit(0.0)).alias("below"), F.greatest(F.col("sides")[1], F.lit(0.0)).alias("above"))


def with_ranges(forecasts: DataFrame, limits: DataFrame) -> DataFrame:
    """Forecasts (``incident_group``, ``predicted_log_cost``) in dollars with ``lower_cost`` and ``upper_cost``."""
    own = limits.where("incident_group IS NOT NULL")
    other = limits.where("incident_group IS NULL")
    side = lambda name: F.coalesce(F.col(name), other.select(name).scalar(), F.lit(0.0))
    dollars = lambda log: F.exp(log) - 1
    log = F.col("predicted_log_cost")
    return forecasts.join(own, "incident_group", "left").select(
        *forecasts.columns, dollars(log).alias("predicted_cost"), dollars(log + side("below")).alias("lower_cost"), dollars(log + side("above")).alias("upper_cost")
    )


def forecast_followup(forecasts: DataFrame, arrived: DataFrame) -> DataFrame:
    """Forecasts with ranges beside the actual cost of disasters whose funding summary has arrived since.

    ``arrived`` holds typed summaries, one a disaster.  A cost whose log is undefined counts as 0, as in training.
    """
    cost = F.col("target_total_recovery_cost")
    actual = recovery_targets(arrived).select("disasterNumber", F.when(F.col("log_target_total_cost").isNull(), 0.0).otherwise(cost).alias("actual_cost"))
    return forecasts.drop("actual_cost").join(actual, "disasterNumber").select(
        "disasterNumber",
        "actual_cost",
        "predicted_cost",
        (log1p_cost(F.col("actual_cost")) - log1p_cost(F.col("predicted_cost"))).alias("log_error"),
        F.col("actual_cost").between(F.col("lower_cost"), F.col("upper_cost")).alias("within_range"),
    )
