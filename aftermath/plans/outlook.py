"""Jobs around a refresh of the tables: what changes, what history says, what new disasters may cost."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftermath.plans.cleaning import DECLARATION_COLUMNS, declaration_feature_columns, state_frequency
from aftermath.plans.ingestion import CUTOFF
from aftermath.sources.typed import typed_declarations

DAY = 86_400_000_000  # microseconds


def declaration_changes(scanned: DataFrame, stored: DataFrame, cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """What a refresh would add, change or lose, disaster by disaster.

    ``scanned`` holds freshly ingested declaration records as text, ``stored`` the declarations at hand, of which those
    declared since ``cutoff`` count.  Distinct typed rows are compared, so repeats and other spellings of an instant
    make no difference.  Both sides are counted in one pass: no join.
    """
    bound = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    fresh = typed_declarations(scanned.withColumn("disasterNumber", F.col("disasterNumber").try_cast("bigint"))).dropna(subset=["disasterNumber"])
    known = typed_declarations(stored).where(F.col("declarationDate") >= bound)
    both = known.withColumn("scan", F.lit(0)).unionByName(fresh.withColumn("scan", F.lit(1)))
    rows = both.groupBy(*known.columns).agg(F.min("scan").alias("first"), F.max("scan").alias("last"))
    count = lambda condition, name: F.count_if(condition).cast("bigint").alias(name)
    counted = rows.groupBy("disasterNumber").agg(
        count(F.col("first") == 0, "stored_rows"), count(F.col("last") == 1, "scanned_rows"), count(F.col("first") < F.col("last"), "common_rows")
    )
    status = (
        F.when(F.col("stored_rows") == 0, "added")
        .when(F.col("scanned_rows") == 0, "removed")
        .when((F.col("stored_rows") == F.col("common_rows")) & (F.col("scanned_rows") == F.col("common_rows")), "unchanged")
        .otherwise("changed")
    )
    return counted.withColumn("status", status)


def prior_state_exposure(fact: DataFrame) -> DataFrame:
    """How many disasters a state had before each of its disasters, and what they cost.

    Disasters are first summed per state and instant, so that the running sums go over the calendar, which is
    bounded, and not over disasters.
    """
    pairs = fact.where("state IS NOT NULL AND declarationDate IS NOT NULL").groupBy("disasterNumber", "state").agg(
        F.min("declarationDate").alias("declared"), F.max("target_total_recovery_cost").alias("cost")
    )
    micros = F.unix_micros(F.col("declared").cast("timestamp"))
    moments = pairs.groupBy("state", "declared").agg(F.count("*").alias("n"), F.sum("cost").alias("cost"), F.count("cost").alias("costed")).withColumn("at", micros)
    by_time = Window.partitionBy("state").orderBy("at")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    year = by_time.rangeBetween(-365 * DAY, 0)
    history = moments.select(
        "state",
        "declared",
        F.coalesce(F.sum("n").over(before), F.lit(0)).cast("bigint").alias("prior_disasters"),
        (F.sum("n").over(year) - F.col("n")).cast("bigint").alias("prior_year_disasters"),
        (F.sum("cost").over(before) / F.nullif(F.sum("costed").over(before), F.lit(0))).alias("prior_mean_cost"),
        F.floor((F.col("at") - F.lag("at").over(by_time)) / DAY).cast("bigint").alias("days_since_last"),
    )
    return pairs.drop("cost").join(history, ["state", "declared"]).select("disasterNumber", "state", *history.columns[1:])


def unfunded_rows(typed: DataFrame, summaries: DataFrame, raw_declarations: DataFrame) -> DataFrame:
    """Declaration rows of disasters without a funding summary, with the cost model's predictors."""
    frequency = state_frequency(raw_declarations).withColumnRenamed("declaration_rows", "state_disaster_frequency")
    waiting = typed.join(summaries.select("disasterNumber").distinct(), "disasterNumber", "left_anti")
    return waiting.select(*DECLARATION_COLUMNS, *declaration_feature_columns()).join(frequency, "state", "left").withColumn("label", F.lit(None).cast("double"))


def cost_forecast(predicted: DataFrame) -> DataFrame:
    """One forecast a disaster from the ``prediction`` of each of its declaration rows."""
    return predicted.groupBy("disasterNumber").agg(
        F.count("*").alias("declaration_rows"), F.min("declarationDate").alias("first_declared"), F.avg("prediction").alias("predicted_log_cost")
    ).withColumn("predicted_cost", F.exp("predicted_log_cost") - 1)
