"""What each category, and each combination of categories, adds to a disaster's cost.

A flood costs more in one state than in another, and no list of states or of incident types alone can say so.  The
model has a feature for every combination that occurs, which may be very many, most of them rare.  Effects are therefore
shrunk: each is estimated as if ``PRIOR`` further disasters of its level had shown none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.operators.level_encoding import level_places, with_levels
from aftermath.plans.modeling import regression_metrics

SINGLE = ("state", "incidentType", "declarationType", "year")
COMBINED = ("state_incidentType", "state_year", "incidentType_month")
PRIOR = 3.0


def funded_disasters(fact: DataFrame) -> DataFrame:
    """Each disaster once for every state and type it was declared with: its categories as text and ``y``, the log cost."""
    rows = fact.where("log_target_total_cost is not null").select(
        "disasterNumber", "state", "incidentType", "declarationType",
        F.col("declaration_year").cast("string").alias("year"), F.col("declaration_month").cast("string").alias("month"),
        F.col("log_target_total_cost").alias("y"),
    ).distinct()
    pair = lambda a, b: F.concat(a, F.lit(" / "), b)  # null if either is
    return rows.select("*", pair("state", "incidentType").alias(COMBINED[0]), pair("state", "year").alias(COMBINED[1]), pair("incidentType", "month").alias(COMBINED[2]))


def fit_effects(rows: DataFrame, prior: float = PRIOR) -> LinearRegressionModel:
    """Fit ``y`` on ``features`` with an intercept; every effect is held back by ``prior`` rows without one."""
    n, spread = rows.agg(F.count(F.lit(1)), F.coalesce(F.stddev("y"), F.lit(0.0))).first()
    # The estimator divides the penalty by the label's deviation.
    penalty = prior / max(n, 1) * (spread or 1.0)
    return LinearRegression(labelCol="y", solver="l-bfgs", regParam=penalty, standardization=False, maxIter=200, tol=1e-8).fit(rows)


def category_effects(rows: DataFrame, prior: float = PRIOR) -> DataFrame:
    """``source_column, level, rows, effect, cost_factor``: what the level adds to the log cost, and the factor that it multiplies the cost by.

    An effect of a combination comes on top of those of its parts.  Without a funded disaster the result is empty.
    """
    columns = [*SINGLE, *COMBINED]
    places = level_places(rows, columns)
    found = [] if places.isEmpty() else fit_effects(with_levels(rows, places, columns), prior).coefficients.toArray().tolist()
    effects = rows.sparkSession.createDataFrame(list(enumerate(found)), "place int, effect double")
    return places.join(effects, "place").select("source_column", "level", "rows", "effect", F.exp("effect").alias("cost_factor"))


def category_effects_test(rows: DataFrame, split: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Errors on disasters that the fit has not seen, with single categories and with their combinations.

    ``split`` says ``train`` or ``test`` for each ``disasterNumber``.  ``features, levels, split, n, rmse, r2``;
    empty without a category to learn from.
    """
    divided = rows.join(split, "disasterNumber")
    results = []
    for name, columns in {"single": SINGLE, "combined": (*SINGLE, *COMBINED)}.items():
        places = level_places(divided.where("split = 'train'"), columns)
        if places.isEmpty():
            return rows.sparkSession.createDataFrame([], "features string, levels int, split string, n long, rmse double, r2 double")
        encoded = with_levels(divided, places, columns)
        scored = fit_effects(encoded.where("split = 'train'"), prior).transform(encoded)
        results.append(regression_metrics(scored, by="split").select(F.lit(name).alias("features"), F.lit(places.count()).alias("levels"), "split", "n", "rmse", "r2"))
    return reduce(DataFrame.unionByName, results)
