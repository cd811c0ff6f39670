"""What disasters cost: by event, by any mix of dimensions, and in the years to come.

Every job here counts a disaster once, however many areas were declared in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftermath.functions.incidents import incident_group
from aftermath.plans.cleaning import FACT_CTES
from aftermath.session import written

COST = "target_total_recovery_cost"
DIMENSIONS = ("incident_group", "state", "declaration_year", "declarationType")
SIMULATED_YEARS = 1 << 16  # a quantile's rank is then off by less than 0.002 at the 99th percentile and 0.01 at the median
DISASTERS_A_TASK = 20_000


def incident_episodes(fact: DataFrame) -> DataFrame:
    """Disasters of one state and incident type whose periods touch, directly or in a chain, as one event.

    A disaster has its most frequent state and type.  Disasters that begin at the same instant are added up first, so the
    running maximum goes over the calendar, which is bounded, and not over disasters.
    """
    disasters = fact.groupBy("disasterNumber").agg(
        F.mode("state", True).alias("state"),
        F.mode("incidentType", True).alias("incidentType"),
        F.min("incidentBeginDate").alias("begin"),
        F.max("incidentEndDate").alias("end"),
        F.max(COST).alias("cost"),
    )
    placed = disasters.dropna(subset=["state", "incidentType", "begin"]).withColumn("end", F.greatest("begin", "end"))
    instants = placed.groupBy("state", "incidentType", "begin").agg(F.max("end").alias("end"), F.count("*").alias("n"), F.sum("cost").alias("cost"))
    by_time = Window.partitionBy("state", "incidentType").orderBy("begin")
    reached = F.max("end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("begin") <= F.col("reached"), 0).otherwise(1)
    numbered = instants.withColumn("reached", reached).withColumn("episode", F.sum(opens).over(by_time))
    return numbered.groupBy("state", "incidentType", "episode").agg(
        F.min("begin").alias("episode_begin"), F.max("end").alias("episode_end"), F.sum("n").alias("disasters"), F.sum("cost").alias("total_cost")
    ).drop("episode")


def cost_cube(fact: DataFrame) -> DataFrame:
    """Disasters, total, median and 90th percentile of their costs for every mix of the four dimensions; null means all.

    Fact rows without a value are left out where their dimension counts.  Quantiles are within a rank error of 0.01 %.
    """
    rows = fact.select("disasterNumber", COST, incident_group("incidentType").alias("incident_group"), *DIMENSIONS[1:]).distinct()
    mixes = [[*mix, "disasterNumber"] for n in range(len(DIMENSIONS) + 1) for mix in combinations(DIMENSIONS, n)]
    members = rows.groupingSets(mixes, *DIMENSIONS, "disasterNumber").agg(
        F.max(COST).alias("cost"), *(F.grouping(d).alias(f"all_{d}") for d in DIMENSIONS)
    )
    for d in DIMENSIONS:
        members = members.where((F.col(f"all_{d}") == 1) | F.col(d).isNotNull())
    return members.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("disasters"),
        F.sum("cost").alias("total_cost"),
        F.percentile_approx("cost", 0.5, 10_000).alias("median_cost"),
        F.percentile_approx("cost", 0.9, 10_000).alias("p90_cost"),
    )


def _simulated(frames: Iterator[pd.DataFrame], chance: float, years: int) -> Iterator[pd.DataFrame]:
    """Cost of each simulated year, by state, from rows sorted by state; a disaster happens ``chance`` times a year on average.

    A disaster's own number seeds its draws, so they don't depend on how rows are spread.
    """
    total, current = None, None
    for frame in frames:
        for state, rows in frame.groupby(frame["state"].fillna(""), sort=False):
            if state != current:
                if total is not None:
                    yield pd.DataFrame({"state": [current], "costs": [total]})
                total, current = np.zeros(years), state
            for number, cost in zip(rows["disasterNumber"], rows["cost"]):
                draws = np.random.default_rng(int(number) & (1 << 64) - 1)
                np.add.at(total, draws.integers(years, size=draws.poisson(chance * years)), cost)
    if total is not None:
        yield pd.DataFrame({"state": [current], "costs": [total]})


def annual_cost_outlook(fact: DataFrame, simulated_years: int = SIMULATED_YEARS) -> DataFrame:
    """Expected yearly cost and its 50th, 90th and 99th percentile for each state and, with a null state, the country.

    A year's cost is the sum of a Poisson number of costs, drawn from the disasters on record.  That is the same as letting every disaster
    happen a Poisson number of times by itself, so tasks simulate their own disasters and the sums are added up.
    """
    spark = fact.sparkSession
    states = fact.where("state IS NOT NULL").groupBy("disasterNumber", "state").agg(F.max(COST).alias("cost"))
    country = fact.groupBy("disasterNumber").agg(F.lit(None).cast("string").alias("state"), F.max(COST).alias("cost"))
    disasters = written(states.unionByName(country))
    years = fact.agg(F.count_distinct("declaration_year")).first()[0]
    if not years:
        disasters, years = disasters.limit(0), 1

    # The whole country has a name that no state can have: states are marked by a letter.
    marked = disasters.withColumn("state", F.concat(F.lit("s"), "state"))
    tasks = disasters.count() // DISASTERS_A_TASK + spark.sparkContext.defaultParallelism
    spread = marked.repartitionByRange(tasks, "state", "disasterNumber").sortWithinPartitions("state", "disasterNumber")
    parts = spread.mapInPandas(lambda frames: _simulated(frames, 1 / years, simulated_years), "state string, costs array<double>")
    sums = parts.select("state", F.posexplode("costs").alias("year", "cost")).groupBy("state", "year").agg(F.round(F.sum("cost"), 4).alias("cost"))
    levels = sums.groupBy("state").agg(F.percentile_approx("cost", [0.5, 0.9, 0.99], 10_000).alias("level"))
    levels = levels.select(F.when(F.col("state") != "", F.substring("state", 2, 1 << 30)).alias("of"), "level")
    known = disasters.groupBy("state").agg((F.count("*") / years).alias("yearly_disasters"), (F.sum("cost") / years).alias("expected_cost"))
    return known.join(levels, F.col("state").eqNullSafe(F.col("of"))).select(
        *known.columns, *(F.col("level")[i].alias(f"{name}_cost") for i, name in enumerate(("p50", "p90", "p99")))
    )


INCIDENT_EPISODES_SQL = f"""
WITH {FACT_CTES},
states AS (SELECT disasterNumber, state FROM fact WHERE state IS NOT NULL GROUP BY disasterNumber, state
           QUALIFY row_number() OVER (PARTITION BY disasterNumber ORDER BY count(*) DESC, state) = 1),
types AS (SELECT disasterNumber, incidentType FROM fact WHERE incidentType IS NOT NULL GROUP BY disasterNumber, incidentType
          QUALIFY row_number() OVER (PARTITION BY disasterNumber ORDER BY count(*) DESC, incidentType) = 1),
spans AS (SELECT disasterNumber, min(incidentBeginDate) AS b, greatest(min(incidentBeginDate), max(incidentEndDate)) AS e,
                 max(target_total_recovery_cost) AS cost FROM fact GROUP BY disasterNumber HAVING b IS NOT NULL),
placed AS (SELECT * FROM spans JOIN states USING (disasterNumber) JOIN types USING (disasterNumber)),
marked AS (SELECT *, coalesce(b > max(e) OVER (PARTITION BY state, incidentType ORDER BY b, disasterNumber
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM placed),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY state, incidentType ORDER BY b, disasterNumber) AS episode FROM marked)
SELECT state, incidentType, min(b) AS episode_begin, max(e) AS episode_end, count(*) AS disasters, sum(cost) AS total_cost
FROM numbered GROUP BY state, incidentType, episode
"""
