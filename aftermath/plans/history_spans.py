"""How many past years a linear cost model should learn from.

One pass over the rows gives each year's sums of products.  Added up, these fit a model on any span of years without reading
rows again.  Two more passes measure the errors of all models at once; the first of them also corrects the rounding of the fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.plans.cleaning import PREDICTORS
from aftermath.plans.modeling import Design
from aftermath.plans.trials import rows_by_year
from aftermath.session import written

LOOKS_AHEAD = "state_disaster_frequency"
NO_ERROR = 1e-6
SLOTS = 32  # tasks that share the first step of adding up
DEPENDENT = 1e-11  # share of a column's variance below which the others are taken to explain it


def _yearly_sums(rows: DataFrame, products: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """``products(x, y, n)`` of the rows of each year, added up over all tasks in two steps."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for frame in frames:
            for year, part in frame.groupby("year"):
                sums[year] = sums.get(year, 0) + products(np.stack(part["x"]), part["y"].to_numpy(), part["n"].to_numpy(float))
        yield pd.DataFrame({"year": list(sums), "slot": 0, "sums": [s.ravel() for s in sums.values()]})

    def added(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.head(1).assign(sums=[np.sum(frame["sums"].to_list(), axis=0)])

    schema = "year long, slot long, sums array<double>"
    parts = rows.mapInPandas(partial, schema).withColumn("slot", (F.spark_partition_id() % SLOTS).cast("long"))
    parts = parts.groupBy("year", "slot").applyInPandas(added, schema).groupBy("year").applyInPandas(added, schema)
    return {r["year"]: np.array(r["sums"]) for r in parts.collect()}


class _Span:
    """Least squares over a span of years, from its sums of products of ``[1, x]``.

    Where several fits are best, ``solve`` gives the one with the smallest coefficients.
    """

    def __init__(self, gram: np.ndarray):
        self.n, self.mean = gram[0, 0], gram[0, 1:] / gram[0, 0]
        # Predictors are whole numbers: in this form dependent columns cancel without rounding.
        spread = (self.n * gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:])) / self.n
        variance = np.diag(spread)
        constant = variance <= 1e-13 * np.diag(gram)[1:]
        self.scale = np.sqrt(np.where(constant, 1.0, variance))
        spread = np.where(constant | constant[:, None], 0.0, spread) / np.outer(self.scale, self.scale)
        values, self.axes = np.linalg.eigh(spread)
        self.inverse = np.where(values > DEPENDENT, 1 / np.where(values > DEPENDENT, values, 1), 0)
        self.free, _ = np.linalg.qr(self.axes[:, values <= DEPENDENT] / self.scale[:, None])

    def solve(self, products: np.ndarray) -> np.ndarray:
        """Intercept and coefficients from the sums of ``[1, x] * y``."""
        target = (products[1:] - self.mean * products[0]) / self.scale
        slopes = self.axes @ (self.inverse * (self.axes.T @ target)) / self.scale
        slopes -= self.free @ (self.free.T @ slopes)
        return np.r_[products[0] / self.n - self.mean @ slopes, slopes]


def history_length_test(fact: DataFrame, design: Design) -> DataFrame:
    """For each pair of years a linear fit from the first up to the second, tested on the second year's disasters.

    The state frequency is left out, as it counts later declarations.  Errors are on the log scale.  What comes back to the driver are sums
    by year, whose size depends on the columns only.
    """
    spark = fact.sparkSession
    design = Design(design.indicators, tuple(c for c in design.numeric if c != LOOKS_AHEAD))
    used = [c for c in PREDICTORS if c != LOOKS_AHEAD]
    counted = rows_by_year(fact).groupBy(F.col("test_year").alias("year"), *used, F.coalesce("label", F.lit(0.0)).alias("y")).agg(F.count("*").alias("n"))
    rows = written(counted).select("year", F.array(*design.columns()).alias("x"), "y", "n")

    # Columns are moved close to zero first: sums of squares of calendar years would lose digits.
    middle = rows.agg(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(len(design.numeric)))).first()
    shift = np.r_[[v or 0.0 for v in middle], np.zeros(len(design.indicators))]
    widened = lambda x: np.column_stack([np.ones(len(x)), x - shift])

    def squares(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
        z = widened(x)
        return (z * n[:, None]).T @ np.column_stack([z, y])

    width = 1 + len(shift)
    by_year = {year: sums.reshape(width, width + 1) for year, sums in _yearly_sums(rows, squares).items()}
    years = sorted(by_year)
    spans = [(a, b) for i, a in enumerate(years) for b in years[i + 1 :]]
    schema = "first_year long, test_year long, n_train long, n_test long, train_rmse double, test_rmse double"
    if not spans:
        return spark.createDataFrame([], schema)

    def over(sums: dict[int, np.ndarray], span: tuple[int, int]) -> np.ndarray:
        return sum(sums[year] for year in years if span[0] <= year < span[1])

    totals = [over(by_year, span) for span in spans]
    fits = [_Span(total[:, :-1]) for total in totals]
    weights = np.column_stack([fit.solve(total[:, -1]) for fit, total in zip(fits, totals)])

    def missed(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Sums of ``[1, x] * error`` and, in the last line, of squared errors, for every model."""
        z = widened(x)
        error = y[:, None] - z @ weights
        return np.vstack([(z * n[:, None]).T @ error, n @ error**2])

    shape = (width + 1, len(spans))
    left = {year: sums.reshape(shape) for year, sums in _yearly_sums(rows, missed).items()}
    weights = weights + np.column_stack([fit.solve(over(left, span)[:-1, k]) for k, (fit, span) in enumerate(zip(fits, spans))])
    errors = {year: sums.reshape(shape)[-1] for year, sums in _yearly_sums(rows, missed).items()}

    lines = []
    for k, span in enumerate(spans):
        n_train, n_test = int(fits[k].n), int(by_year[span[1]][0, 0])
        rmse = np.sqrt([over(errors, span)[k] / n_train, errors[span[1]][k] / n_test])
        lines.append((*span, n_train, n_test, *np.where(rmse < NO_ERROR, 0.0, rmse).tolist()))
    return spark.createDataFrame(lines, schema)
