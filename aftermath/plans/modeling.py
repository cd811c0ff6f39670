"""Cost models: encoding, splits, linear and forest regression, metrics.

Categories are encoded as 0/1 indicators named ``<column>_<level>``, with the
first level of each column in code-point order dropped and a null encoding as
all zeros; the vocabulary is learned on all fact rows before any split.  Null
predictors and null labels are filled with zero.  Features are assembled into
one vector column from native expressions, so encoding is a single
projection.  Models are MLlib estimators trained on the cluster; a fitted
model is saved once per application so importance, ablation, residual and
attribution jobs reuse it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.operators.forest import fit_trees
from aftermath.operators.least_squares import fit_least_squares
from aftermath.operators.ranking import rank_within
from aftermath.operators.splitting import key_split, row_split
from aftermath.plans.cleaning import FACT_CTES, PREDICTORS
from aftermath.session import written

CATEGORICAL = ("state", "incidentType", "declarationType")
NUMERIC = tuple(c for c in PREDICTORS if c not in CATEGORICAL)
TEST_FRACTION = 0.2
SEED = 42
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 10, "seed": SEED, "featureSubsetStrategy": "all", "maxBins": 64}
FOREST_TASKS, TASK_ROWS = 24, 250_000  # fewest tasks of a large fit, and rows of one from which on there are more


def indicator_vocabulary(table: DataFrame) -> DataFrame:
    """``source_column, level, level_rank, indicator, kept`` for the three categories."""
    long = table.select(*CATEGORICAL).unpivot([], list(CATEGORICAL), "source_column", "level")
    levels = long.where(F.col("level").isNotNull()).distinct()
    ranked = rank_within(levels, ["source_column"], [F.col("level").asc()], "level_rank")
    return ranked.select(
        "source_column",
        "level",
        "level_rank",
        F.concat(F.col("source_column"), F.lit("_"), F.col("level")).alias("indicator"),
        (F.col("level_rank") > 1).alias("kept"),
    )


@dataclass(frozen=True)
class Design:
    """The design columns, in order: numeric predictors then kept indicators."""

    indicators: tuple[tuple[str, str, str], ...]  # (indicator name, source column, level)
    numeric: tuple[str, ...] = NUMERIC
    names: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "names", tuple(self.numeric) + tuple(i[0] for i in self.indicators))

    def without(self, substring: str) -> "Design":
        """The design minus every column whose name contains ``substring``."""
        kept_numeric = tuple(c for c in self.numeric if substring not in c)
        kept_ind = tuple(i for i in self.indicators if substring not in i[0])
        return Design(kept_ind, kept_numeric)

    def columns(self) -> list[Column]:
        numeric = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.numeric]
        ind = [F.when(F.col(src) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)) for _, src, level in self.indicators]
        return numeric + ind


def learn_design(table: DataFrame) -> Design:
    """Collect the kept indicator vocabulary (one row per category level)."""
    vocab = indicator_vocabulary(table).where("kept").orderBy("source_column", "level_rank")
    order = {c: i for i, c in enumerate(CATEGORICAL)}
    rows = sorted(vocab.collect(), key=lambda r: (order[r["source_column"]], r["level_rank"]))
    return Design(tuple((r["indicator"], r["source_column"], r["level"]) for r in rows))


def encode(table: DataFrame, design: Design, label: str = "label", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``features`` (vector) and ``y`` (label with null as 0)."""
    return table.select(
        *keep,
        *[c for c in table.columns if c not in keep],
        array_to_vector(F.array(*design.columns())).alias("features"),
        F.coalesce(F.col(label), F.lit(0.0)).alias("y"),
    )


def distinct_names(names: Sequence[str]) -> list[str]:
    """The names, with a number where one repeats an earlier one but for letter case."""
    taken, out = set(), []
    for name in names:
        fresh, k = name, 2
        while fresh.lower() in taken:
            fresh, k = f"{name}_{k}", k + 1
        taken.add(fresh.lower())
        out.append(fresh)
    return out


def design_matrix(table: DataFrame, design: Design) -> DataFrame:
    """The numeric design as named columns plus the zero-filled label.

    Dirty category spellings may differ in letter case only, which tables don't tell apart; such columns are numbered.
    """
    cols = [c.alias(n) for c, n in zip(design.columns(), distinct_names(design.names))]
    return table.select(*cols, F.coalesce(F.col("label"), F.lit(0.0)).alias("label"))


def train_test_split(table: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Seeded 80/20 row split, the same whatever the partitioning."""
    return row_split(table, test_fraction, seed)


def disaster_split(fact: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Seeded 80/20 split of disasters with their fact row counts."""
    per = fact.groupBy("disasterNumber").agg(F.count(F.lit(1)).alias("rows"))
    return key_split(per, "disasterNumber", test_fraction, seed).select("disasterNumber", "split", "rows")


def counted(train: DataFrame) -> DataFrame:
    """The distinct ``features, y`` and the number ``n`` of rows that have them; rows may be counted in ``n`` already."""
    rows = F.sum("n") if "n" in train.columns else F.count("*")
    distinct = train.groupBy(vector_to_array("features").alias("x"), "y").agg(rows.alias("n"))
    return distinct.select(array_to_vector("x").alias("features"), "y", "n")


def fit_linear(train: DataFrame):
    """Least squares with intercept and no penalty (minimum-norm when collinear)."""
    return fit_least_squares(counted(train), "features", "y", weight="n")


def spread(train: DataFrame) -> DataFrame:
    """Deal the training rows over tasks by their content.

    Bootstrap samples depend on where rows lie.  Dealt by hash and sorted, they lie alike for every layout of the input.
    Every task sends statistics of all nodes that its rows reach, so there are no more tasks than the rows need;
    ``spark.sql.shuffle.partitions`` is the most.
    """
    most = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = most if most <= FOREST_TASKS else min(most, max(FOREST_TASKS, train.count() // TASK_ROWS + 1))
    place = F.xxhash64(vector_to_array("features"), "y")
    return train.withColumn("place", place).repartition(parts, "place").sortWithinPartitions("place")


def fit_forest(train: DataFrame, **overrides):
    """Bagged regression trees considering every feature at each split."""
    forest = RandomForestRegressor(featuresCol="features", labelCol="y", **{**FOREST_PARAMS, **overrides})
    return fit_trees(spread(written(counted(train))), forest)


def regression_metrics(scored: DataFrame, label: str = "y", prediction: str = "prediction", by: str | None = None) -> DataFrame:
    """``n, rmse, r2`` in one aggregation (per ``by`` group when given).

    r2 is 1 for a perfect fit and 0 for a constant label that is not fitted.
    """
    err = F.col(label) - F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"), F.var_pop(label).alias("_var")]
    stats = scored.groupBy(by).agg(*aggs) if by else scored.agg(*aggs)
    sst = F.col("_var") * F.col("n")
    r2 = (
        F.when(F.col("n") == 0, F.lit(None))
        .when(F.col("_sse") == 0, F.lit(1.0))
        .when(sst == 0, F.lit(0.0))
        .otherwise(1 - F.col("_sse") / sst)
    )
    keep = [by] if by else []
    return stats.select(*keep, "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), r2.cast("double").alias("r2"))


def linear_prediction(intercept: float, weights: dict[str, float], design: Design) -> Column:
    """``intercept + sum(w * x)`` over design columns named in ``weights``."""
    expr = F.lit(float(intercept))
    for name, col in zip(design.names, design.columns()):
        w = weights.get(name)
        if w:
            expr = expr + F.lit(float(w)) * col
    return expr


def linear_scoring(table: DataFrame, design: Design, intercept: float, weights: dict[str, float]) -> DataFrame:
    """Predictors and label as given, plus the linear prediction."""
    return table.select(*table.columns, linear_prediction(intercept, weights, design).alias("prediction"))


def scoring_metrics(table: DataFrame, design: Design, intercept: float, weights: dict[str, float]) -> DataFrame:
    scored = linear_scoring(table, design, intercept, weights).withColumn("y", F.coalesce(F.col("label"), F.lit(0.0)))
    return regression_metrics(scored)


def importances(spark, model, design: Design) -> DataFrame:
    """Impurity importances by design column, ranked (model metadata, one row per feature)."""
    values = model.featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(design.names, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return rank_within(df.withColumn("_all", F.lit(1)), ["_all"], [F.col("importance").desc(), F.col("feature").asc()]).drop("_all")


INDICATOR_VOCABULARY_SQL = f"""
WITH {FACT_CTES},
long AS (SELECT 'state' AS source_column, state AS level FROM fact
         UNION SELECT 'incidentType', incidentType FROM fact
         UNION SELECT 'declarationType', declarationType FROM fact),
r AS (SELECT source_column, level,
             CAST(row_number() OVER (PARTITION BY source_column ORDER BY level) AS INTEGER) AS level_rank
      FROM long WHERE level IS NOT NULL)
SELECT source_column, level, level_rank, source_column || '_' || level AS indicator, level_rank > 1 AS kept FROM r
"""

DISASTER_SPLIT_COUNTS_SQL = f"WITH {FACT_CTES} SELECT disasterNumber, count(*) AS rows FROM fact GROUP BY disasterNumber"
