"""Exploration statistics over the fact table: counts, medians, trends, extremes.

Every statistic counts fact rows, so a disaster weighs by its declared areas.
Quantiles use the skew-safe exact operator; ranks over growing tables use the
distributed row number; thresholds are scalar subqueries, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.functions.incidents import incident_group, incident_group_sql
from aftermath.functions.numeric import pearson
from aftermath.operators.quantiles import approx_quantiles, exact_quantiles
from aftermath.operators.ranking import global_row_number, rank_within, top_n
from aftermath.plans.cleaning import FACT_CTES

COST = "target_total_recovery_cost"
CATEGORY_COLUMNS = ("incidentType", "incident_group", "state", "declarationType")


def with_incident_group(fact: DataFrame) -> DataFrame:
    return fact.withColumn("incident_group", incident_group("incidentType"))


def incident_group_map(declarations: DataFrame) -> DataFrame:
    """Each raw incident type (null included) with its group and row count."""
    counts = declarations.groupBy("incidentType").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("incidentType", incident_group("incidentType").alias("incident_group"), "rows")


def category_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per value of four categorical columns, ranked per column."""
    grouped = with_incident_group(fact).select(*CATEGORY_COLUMNS)
    long = grouped.unpivot([], list(CATEGORY_COLUMNS), "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return rank_within(counts, ["column_name"], [F.col("rows").desc(), F.col("value").asc()])


def median_cost_by_type(fact: DataFrame) -> DataFrame:
    """Median total recovery cost per incident type, highest first."""
    typed = fact.where(F.col("incidentType").isNotNull())
    med = exact_quantiles(typed, ["incidentType"], COST, [0.5], ["median_total_cost"], few_groups=True)
    rows = typed.groupBy("incidentType").agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(med.drop("n"), "incidentType", "left")
    ranked = rank_within(out.withColumn("_all", F.lit(1)), ["_all"], [F.col("median_total_cost").desc_nulls_last(), F.col("incidentType").asc()])
    return ranked.select("incidentType", "median_total_cost", "rows", "rank")


def approx_median_cost_by_type(fact: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate median per incident type within ``rank_error * n`` ranks."""
    typed = fact.where(F.col("incidentType").isNotNull())
    med = approx_quantiles(typed, ["incidentType"], COST, [0.5], rank_error, ["approx_median_total_cost"])
    return med.select("incidentType", "approx_median_total_cost", F.col("n").alias("rows"))


def top_states(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the most fact rows."""
    counts = fact.where(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("rows"))
    return top_n(counts, [F.col("rows").desc(), F.col("state").asc()], n)


def top_state_mean_cost(fact: DataFrame, n: int = 10) -> DataFrame:
    """Mean total cost of the most frequent states, with both rankings."""
    counts = fact.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(COST).alias("mean_total_cost")
    )
    top = top_n(counts, [F.col("rows").desc(), F.col("state").asc()], n, "frequency_rank")
    ranked = rank_within(top.withColumn("_all", F.lit(1)), ["_all"], [F.col("mean_total_cost").desc_nulls_last(), F.col("state").asc()], "cost_rank")
    return ranked.select("state", "rows", "mean_total_cost", "frequency_rank", "cost_rank")


def yearly_mean_cost(fact: DataFrame) -> DataFrame:
    """Fact rows and mean total cost per declaration year."""
    return (
        fact.where(F.col("declaration_year").isNotNull())
        .groupBy("declaration_year")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(COST).alias("mean_total_cost"))
    )


def year_range(fact: DataFrame) -> DataFrame:
    """First and last declaration year."""
    return fact.agg(F.min("declaration_year").alias("first_year"), F.max("declaration_year").alias("last_year"))


def latest_declarations(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently declared fact rows."""
    order = [
        F.col("declarationDate").desc_nulls_last(),
        F.col("disasterNumber").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("incidentType").asc_nulls_last(),
        F.col("declarationType").asc_nulls_last(),
    ]
    cols = fact.select("disasterNumber", "state", "incidentType", "declarationType", "declarationDate")
    return top_n(cols, order, n)


def costliest_disasters(fact: DataFrame) -> DataFrame:
    """Every disaster once, ranked by total recovery cost."""
    per = fact.groupBy("disasterNumber").agg(
        F.max(COST).alias("total_cost"),
        F.max("target_pa_cost").alias("pa_cost"),
        F.count(F.lit(1)).alias("declaration_rows"),
    )
    return global_row_number(per, [F.col("total_cost").desc_nulls_last(), F.col("disasterNumber").asc()])


def cost_p99(fact: DataFrame, p: float = 0.99) -> DataFrame:
    """Interpolated ``p`` quantile of total cost over fact rows, with n."""
    q = exact_quantiles(fact, [], COST, [p], ["p99_total_cost"])
    n = fact.agg(F.count(COST).alias("n"))
    return n.select(q.select("p99_total_cost").scalar().alias("p99_total_cost"), "n")


def cost_p99_approx(fact: DataFrame, p: float = 0.99, rank_error: float = 0.001) -> DataFrame:
    """Approximate ``p`` quantile of total cost within ``rank_error * n`` ranks."""
    q = approx_quantiles(fact, [], COST, [p], rank_error, ["approx_p99_total_cost"])
    n = fact.agg(F.count(COST).alias("n"))
    return n.select(q.select("approx_p99_total_cost").scalar().alias("approx_p99_total_cost"), "n")


def p99_threshold(fact: DataFrame):
    """The p99 threshold as a scalar-subquery column."""
    return exact_quantiles(fact, [], COST, [0.99], ["t"]).select("t").scalar()


def extreme_events(fact: DataFrame) -> DataFrame:
    """Fact rows strictly above the p99 total cost."""
    threshold = p99_threshold(fact)
    return with_incident_group(fact).where(F.col(COST) > threshold).select(
        "disasterNumber", "state", "incidentType", "incident_group", "declarationType", "declaration_year", COST
    )


def extremes_by_group(fact: DataFrame) -> DataFrame:
    return extreme_events(fact).groupBy("incident_group").agg(F.count(F.lit(1)).alias("extreme_rows"))


def extremes_by_year(fact: DataFrame) -> DataFrame:
    return (
        extreme_events(fact)
        .where(F.col("declaration_year").isNotNull())
        .groupBy("declaration_year")
        .agg(F.count(F.lit(1)).alias("extreme_rows"), F.countDistinct("disasterNumber").alias("extreme_disasters"))
    )


BOX_DIMENSIONS = ("incident_group", "declaration_month", "declarationType", "extreme_flag")


def _box_long(fact: DataFrame) -> DataFrame:
    threshold = p99_threshold(fact)
    base = with_incident_group(fact).where(F.col("log_target_total_cost").isNotNull()).select(
        F.col("incident_group"),
        F.col("declaration_month").cast("string").alias("declaration_month"),
        F.col("declarationType"),
        (F.col(COST) > threshold).cast("int").cast("string").alias("extreme_flag"),
        F.col("log_target_total_cost").alias("y"),
    )
    return base.unpivot(["y"], list(BOX_DIMENSIONS), "dimension", "value").where(F.col("value").isNotNull())


def _box_from_quartiles(long: DataFrame, quartiles: DataFrame) -> DataFrame:
    keys = ["dimension", "value"]
    q = quartiles.select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo_lim"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi_lim"),
    )
    joined = long.join(F.broadcast(q), keys, "inner")  # one row a category
    inside_lo = F.col("y") >= F.col("_lo_lim")
    inside_hi = F.col("y") <= F.col("_hi_lim")
    return joined.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside_lo, F.col("y"))).alias("lower_whisker"),
        F.max(F.when(inside_hi, F.col("y"))).alias("upper_whisker"),
        F.count(F.when(~(inside_lo & inside_hi), F.lit(1))).alias("outliers"),
    )


def box_stats(fact: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of log total cost per dimension value."""
    long = _box_long(fact)
    quartiles = exact_quantiles(long, ["dimension", "value"], "y", [0.25, 0.5, 0.75], ["q1", "median", "q3"], few_groups=True)
    return _box_from_quartiles(long, quartiles)


def approx_box_stats(fact: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Box figures from approximate quartiles; whiskers and outliers exact."""
    long = _box_long(fact)
    quartiles = approx_quantiles(long, ["dimension", "value"], "y", [0.25, 0.5, 0.75], rank_error, ["q1", "median", "q3"])
    return _box_from_quartiles(long, quartiles)


HISTOGRAM_TARGETS = ("target_pa_cost", "target_total_recovery_cost", "log_target_pa_cost", "log_target_total_cost")


def target_histograms(fact: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins of the four targets, empty bins included."""
    from aftermath.operators.histogram import equal_width_histogram

    long = fact.select(*HISTOGRAM_TARGETS).unpivot([], list(HISTOGRAM_TARGETS), "target", "v")
    return equal_width_histogram(long, "target", "v", bins)


def pair_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation of project count and duration with log total cost."""
    y = "log_target_total_cost"
    parts = []
    for x in ("pa_project_count", "incident_duration_days"):
        pairs = fact.select(F.col(x).cast("double").alias("x"), F.col(y).alias("y")).where(
            F.col("x").isNotNull() & F.col("y").isNotNull()
        )
        parts.append(
            pairs.agg(
                F.count(F.lit(1)).alias("n"),
                F.avg("x").alias("x_mean"),
                F.avg("y").alias("y_mean"),
                pearson("x", "y").alias("_r"),
                F.var_pop("x").alias("_vx"),
                F.var_pop("y").alias("_vy"),
            ).select(
                F.lit(x).alias("x_column"),
                F.lit(y).alias("y_column"),
                "n",
                "x_mean",
                "y_mean",
                F.when((F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r")).alias("correlation"),
            )
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# DuckDB statements of the same statistics.

_GROUP = incident_group_sql("incidentType")

INCIDENT_GROUP_MAP_SQL = f"SELECT incidentType, {_GROUP} AS incident_group, count(*) AS rows FROM declarations GROUP BY incidentType"

CATEGORY_COUNTS_SQL = f"""
WITH {FACT_CTES},
g AS (SELECT incidentType, {_GROUP} AS incident_group, state, declarationType FROM fact),
long AS (
  SELECT 'incidentType' AS column_name, incidentType AS value FROM g
  UNION ALL SELECT 'incident_group', incident_group FROM g
  UNION ALL SELECT 'state', state FROM g
  UNION ALL SELECT 'declarationType', declarationType FROM g),
c AS (SELECT column_name, value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM c
"""

MEDIAN_COST_BY_TYPE_SQL = f"""
WITH {FACT_CTES},
m AS (SELECT incidentType, quantile_cont({COST}, 0.5) AS median_total_cost, count(*) AS rows
      FROM fact WHERE incidentType IS NOT NULL GROUP BY incidentType)
SELECT incidentType, median_total_cost, rows,
       CAST(row_number() OVER (ORDER BY median_total_cost DESC NULLS LAST, incidentType) AS INTEGER) AS rank
FROM m
"""

TOP_STATES_SQL = f"""
WITH {FACT_CTES}
SELECT state, count(*) AS rows, CAST(row_number() OVER (ORDER BY count(*) DESC, state) AS INTEGER) AS rank
FROM fact WHERE state IS NOT NULL GROUP BY state ORDER BY rank LIMIT 10
"""

TOP_STATE_MEAN_COST_SQL = f"""
WITH {FACT_CTES},
t AS (SELECT state, count(*) AS rows, avg({COST}) AS mean_total_cost,
             CAST(row_number() OVER (ORDER BY count(*) DESC, state) AS INTEGER) AS frequency_rank
      FROM fact WHERE state IS NOT NULL GROUP BY state ORDER BY frequency_rank LIMIT 10)
SELECT state, rows, mean_total_cost, frequency_rank,
       CAST(row_number() OVER (ORDER BY mean_total_cost DESC NULLS LAST, state) AS INTEGER) AS cost_rank
FROM t
"""

YEARLY_MEAN_COST_SQL = f"""
WITH {FACT_CTES}
SELECT declaration_year, count(*) AS rows, avg({COST}) AS mean_total_cost
FROM fact WHERE declaration_year IS NOT NULL GROUP BY declaration_year
"""

YEAR_RANGE_SQL = f"WITH {FACT_CTES} SELECT min(declaration_year) AS first_year, max(declaration_year) AS last_year FROM fact"

LATEST_DECLARATIONS_SQL = f"""
WITH {FACT_CTES}
SELECT disasterNumber, state, incidentType, declarationType, declarationDate,
       CAST(row_number() OVER (ORDER BY declarationDate DESC NULLS LAST, disasterNumber NULLS LAST, state NULLS LAST,
                               incidentType NULLS LAST, declarationType NULLS LAST) AS INTEGER) AS rank
FROM fact QUALIFY rank <= 10
"""

COSTLIEST_DISASTERS_SQL = f"""
WITH {FACT_CTES},
d AS (SELECT disasterNumber, max({COST}) AS total_cost, max(target_pa_cost) AS pa_cost, count(*) AS declaration_rows
      FROM fact GROUP BY disasterNumber)
SELECT *, CAST(row_number() OVER (ORDER BY total_cost DESC NULLS LAST, disasterNumber) AS INTEGER) AS rank FROM d
"""

COST_P99_SQL = f"WITH {FACT_CTES} SELECT quantile_cont({COST}, 0.99) AS p99_total_cost, count({COST}) AS n FROM fact"

_EXTREME_CTES = f"""{FACT_CTES},
p AS (SELECT quantile_cont({COST}, 0.99) AS t FROM fact),
extreme AS (SELECT disasterNumber, state, incidentType, {_GROUP} AS incident_group, declarationType,
                   declaration_year, {COST} FROM fact, p WHERE {COST} > p.t)
"""

EXTREME_EVENTS_SQL = f"WITH {_EXTREME_CTES} SELECT * FROM extreme"

EXTREMES_BY_GROUP_SQL = f"WITH {_EXTREME_CTES} SELECT incident_group, count(*) AS extreme_rows FROM extreme GROUP BY incident_group"

EXTREMES_BY_YEAR_SQL = f"""
WITH {_EXTREME_CTES}
SELECT declaration_year, count(*) AS extreme_rows, count(DISTINCT disasterNumber) AS extreme_disasters
FROM extreme WHERE declaration_year IS NOT NULL GROUP BY declaration_year
"""

BOX_STATS_SQL = f"""
WITH {FACT_CTES},
p AS (SELECT quantile_cont({COST}, 0.99) AS t FROM fact),
base AS (SELECT {_GROUP} AS incident_group, CAST(declaration_month AS VARCHAR) AS declaration_month, declarationType,
                CAST(CAST({COST} > p.t AS INTEGER) AS VARCHAR) AS extreme_flag, log_target_total_cost AS y
         FROM fact, p WHERE log_target_total_cost IS NOT NULL),
long AS (
  SELECT 'incident_group' AS dimension, incident_group AS value, y FROM base
  UNION ALL SELECT 'declaration_month', declaration_month, y FROM base
  UNION ALL SELECT 'declarationType', declarationType, y FROM base
  UNION ALL SELECT 'extreme_flag', extreme_flag, y FROM base),
q AS (SELECT dimension, value, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
             quantile_cont(y, 0.75) AS q3 FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT q.dimension, q.value, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN y >= q1 - 1.5 * (q3 - q1) THEN y END) AS lower_whisker,
       max(CASE WHEN y <= q3 + 1.5 * (q3 - q1) THEN y END) AS upper_whisker,
       count(CASE WHEN y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM q JOIN long l ON l.dimension = q.dimension AND l.value = q.value
GROUP BY q.dimension, q.value, q.n, q.q1, q.median, q.q3
"""

TARGET_HISTOGRAMS_SQL = f"""
WITH {FACT_CTES},
long AS (
  SELECT 'target_pa_cost' AS target, target_pa_cost AS v FROM fact
  UNION ALL SELECT 'target_total_recovery_cost', target_total_recovery_cost FROM fact
  UNION ALL SELECT 'log_target_pa_cost', log_target_pa_cost FROM fact
  UNION ALL SELECT 'log_target_total_cost', log_target_total_cost FROM fact),
r AS (SELECT target, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM long WHERE v IS NOT NULL GROUP BY target),
b AS (SELECT r.target, CAST(least(50, 1 + floor((v - lo) / ((hi - lo) / 50))) AS INTEGER) AS bin
      FROM long JOIN r ON long.target = r.target WHERE v IS NOT NULL),
bins AS (SELECT target, lo, hi, CAST(i AS INTEGER) AS bin FROM r, range(1, 51) t(i))
SELECT bins.target, bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 50) AS lower, lo + bins.bin * ((hi - lo) / 50) AS upper,
       count(b.bin) AS rows
FROM bins LEFT JOIN b ON b.target = bins.target AND b.bin = bins.bin
GROUP BY bins.target, bins.bin, lo, hi
"""

PAIR_CORRELATION_SQL = f"""
WITH {FACT_CTES},
pairs AS (
  SELECT 'pa_project_count' AS x_column, CAST(pa_project_count AS DOUBLE) AS x, log_target_total_cost AS y FROM fact
  UNION ALL SELECT 'incident_duration_days', CAST(incident_duration_days AS DOUBLE), log_target_total_cost FROM fact)
SELECT x_column, 'log_target_total_cost' AS y_column, count(*) AS n, avg(x) AS x_mean, avg(y) AS y_mean,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x_column
"""


def exploration_report(fact: DataFrame) -> DataFrame:
    """The exploration figures as one long table: ``section, item, measure, value``.

    Sections: covered years, category counts, top states with their mean cost,
    yearly mean cost, the p99 threshold and extreme-event counts, box-plot
    quartiles, the four target histograms and the pair correlations.  Each
    section is a small aggregate of the fact table; the union stays small.
    """
    def long(df: DataFrame, section: str, item, measures: dict) -> DataFrame:
        rows = [F.struct(F.lit(name).alias("measure"), expr.cast("double").alias("value")) for name, expr in measures.items()]
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(F.array(*rows)))

    years = year_range(fact)
    counts = category_counts(fact)
    tops = top_state_mean_cost(fact)
    yearly = yearly_mean_cost(fact)
    p99 = cost_p99(fact)
    by_year = extremes_by_year(fact)
    by_group = extremes_by_group(fact)
    boxes = box_stats(fact)
    hist = target_histograms(fact)
    corr = pair_correlation(fact)
    sections = [
        long(years, "years", F.lit("declaration_year"), {"first": F.col("first_year"), "last": F.col("last_year")}),
        long(counts, "category_counts", F.concat_ws("=", "column_name", "value"), {"rows": F.col("rows"), "rank": F.col("rank")}),
        long(tops, "top_states", F.col("state"), {"rows": F.col("rows"), "mean_total_cost": F.col("mean_total_cost"),
                                                   "frequency_rank": F.col("frequency_rank"), "cost_rank": F.col("cost_rank")}),
        long(yearly, "yearly_mean_cost", F.col("declaration_year"), {"rows": F.col("rows"), "mean_total_cost": F.col("mean_total_cost")}),
        long(p99, "extreme_threshold", F.lit(COST), {"p99": F.col("p99_total_cost"), "n": F.col("n")}),
        long(by_year, "extremes_by_year", F.col("declaration_year"), {"rows": F.col("extreme_rows"), "disasters": F.col("extreme_disasters")}),
        long(by_group, "extremes_by_group", F.col("incident_group"), {"rows": F.col("extreme_rows")}),
        long(boxes, "box_stats", F.concat_ws("=", "dimension", "value"), {
            "n": F.col("n"), "q1": F.col("q1"), "median": F.col("median"), "q3": F.col("q3"),
            "lower_whisker": F.col("lower_whisker"), "upper_whisker": F.col("upper_whisker"), "outliers": F.col("outliers")}),
        long(hist, "histograms", F.concat_ws("#", F.col("target"), F.col("bin").cast("string")), {
            "lower": F.col("lower"), "upper": F.col("upper"), "rows": F.col("rows")}),
        long(corr, "pair_correlation", F.col("x_column"), {"n": F.col("n"), "correlation": F.col("correlation")}),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def pair_density(fact: DataFrame, bins: int = 20) -> DataFrame:
    """Scatter density of project count and incident duration against log total cost."""
    from aftermath.operators.histogram import pair_histogram

    y = "log_target_total_cost"
    long = fact.select(
        F.explode(
            F.array(
                F.struct(F.lit("pa_project_count").alias("x_column"), F.col("pa_project_count").cast("double").alias("x"), F.col(y).alias("y")),
                F.struct(F.lit("incident_duration_days").alias("x_column"), F.col("incident_duration_days").cast("double").alias("x"), F.col(y).alias("y")),
            )
        ).alias("_p")
    ).select("_p.*")
    return pair_histogram(long, "x_column", "x", "y", bins).withColumn("y_column", F.lit(y)).select(
        "x_column", "y_column", "x_bin", "y_bin", "x_lower", "x_upper", "y_lower", "y_upper", "rows"
    )


PAIR_DENSITY_SQL = f"""
WITH {FACT_CTES},
pairs AS (
  SELECT 'pa_project_count' AS x_column, CAST(pa_project_count AS DOUBLE) AS x, log_target_total_cost AS y FROM fact
  UNION ALL SELECT 'incident_duration_days', CAST(incident_duration_days AS DOUBLE), log_target_total_cost FROM fact),
c AS (SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL),
e AS (SELECT x_column,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo,
             CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi
      FROM c GROUP BY x_column),
b AS (SELECT c.x_column, xlo, (xhi - xlo) / 20 AS xw, ylo, (yhi - ylo) / 20 AS yw,
             CAST(least(20, 1 + floor((x - xlo) / ((xhi - xlo) / 20))) AS INTEGER) AS x_bin,
             CAST(least(20, 1 + floor((y - ylo) / ((yhi - ylo) / 20))) AS INTEGER) AS y_bin
      FROM c JOIN e ON c.x_column = e.x_column)
SELECT x_column, 'log_target_total_cost' AS y_column, x_bin, y_bin,
       xlo + (x_bin - 1) * xw AS x_lower, xlo + x_bin * xw AS x_upper,
       ylo + (y_bin - 1) * yw AS y_lower, ylo + y_bin * yw AS y_upper, count(*) AS rows
FROM b GROUP BY x_column, x_bin, y_bin, xlo, xw, ylo, yw
"""
