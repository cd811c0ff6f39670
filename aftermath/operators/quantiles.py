"""Exact and approximate quantiles that stay correct and balanced under skew.

Spark's ``percentile``/``median`` aggregates merge every distinct value of a
group inside one task, so a group holding a third of all rows would land on
one executor.  ``exact_quantiles`` brackets each quantile instead:

1. a mergeable sketch (``percentile_approx``) gives, for every group and
   quantile, two values between which the exact one lies, a thousandth of the
   group's rows apart;
2. one aggregation counts the values below and above the bracket and each value
   inside it, with map-side partial sums;
3. only the bracket's values are sorted, and the order statistics picked from
   their running counts.

Values that come with multiplicities (pre-aggregated counts) are ranked by a
distributed sort instead, see ``value_ranks``.  ``approx_quantiles`` is the cheap
alternative with a stated rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftermath.session import written


def _names(prefix: str, probs: Sequence[float]) -> list[str]:
    return [f"{prefix}{i}" for i in range(len(probs))]


def value_ranks(
    df: DataFrame, keys: Sequence[str], value: str, num_partitions: int | None = None, weight: str | None = None
) -> DataFrame:
    """Distinct ``(keys, value)`` pairs with their 0-based rank interval.

    Duplicates collapse first.  The pairs are then range-partitioned on ``(keys, value)``, so a hot group spans many
    partitions, and written once with their partition number: boundaries come from samples, and the running weights
    inside partitions and the weights of earlier ones have to see the same.

    ``weight`` names a column of row multiplicities (pre-aggregated counts);
    by default every row counts once.

    Returns ``keys, value, _w, _lo, _hi, _n``: the value occupies ranks
    ``_lo .. _hi`` (inclusive) among the group's ``_n`` non-null values.
    Rows with a null key are skipped, as grouped statistics skip null groups.
    """
    keys = list(keys)
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    present = F.col(value).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    pairs = written(
        df.where(present)
        .groupBy(*keys, value)
        .agg((F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))).alias("_w"))
        .repartitionByRange(parts, *[F.col(k).asc_nulls_first() for k in keys], F.col(value).asc())
        .withColumn("_pid", F.spark_partition_id())
    )
    slice_w = Window.partitionBy("_pid", *keys).orderBy(F.col(value).asc())
    ranked = pairs.withColumn(
        "_cum", F.sum("_w").over(slice_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    slices = pairs.groupBy("_pid", *keys).agg(F.sum("_w").alias("_slice_w"))
    group_w = Window.partitionBy(*keys).orderBy("_pid")
    offsets = slices.select(
        "_pid",
        *keys,
        F.coalesce(
            F.sum("_slice_w").over(group_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_slice_w").over(Window.partitionBy(*keys)).alias("_n"),
    )
    offsets = offsets.select(F.col("_pid").alias("_opid"), *[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)], "_before", "_n")
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(k).eqNullSafe(F.col(f"_ok{i}")) for i, k in enumerate(keys)]
    joined = ranked.join(offsets, on=cond, how="inner")
    return joined.select(
        *keys,
        value,
        "_w",
        (F.col("_before") + F.col("_cum") - F.col("_w")).alias("_lo"),
        (F.col("_before") + F.col("_cum") - 1).alias("_hi"),
        "_n",
    )


SKETCH = 10_000  # the sketch's rank error is one in so many rows
MARGIN = 4 / SKETCH


def _covers(idx: Column) -> Column:
    return (F.col("_lo") <= idx) & (idx <= F.col("_hi"))


def _bracketed_ranks(df: DataFrame, keys: list[str], value: str, probs: Sequence[float], few_groups: bool = False) -> DataFrame:
    """Values around each quantile with their rank interval: ``keys, _i, value, _lo, _hi, _n``."""
    present = F.col(value).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    rows = df.where(present).select(*keys, value, F.lit(0).alias("_all"))
    group = [*keys, "_all"]
    ends = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-MARGIN, MARGIN)]
    brackets = rows.groupBy(*group).agg(F.percentile_approx(value, ends, SKETCH).alias("_ends"), F.count(F.lit(1)).alias("_n"))
    each = F.inline(F.array(*[F.struct(F.lit(i).alias("_i"), F.col("_ends")[2 * i].alias("_from"), F.col("_ends")[2 * i + 1].alias("_to")) for i in range(len(probs))]))
    if keys:
        around = rows.join(F.broadcast(brackets) if few_groups else brackets, group)
    else:  # one bracket for all: a value, not a table to join
        around = rows.withColumns({c: brackets.select(c).scalar() for c in ("_ends", "_n")})
    placed = around.select(*keys, value, "_n", each)
    side = F.when(F.col(value) < F.col("_from"), -1).when(F.col(value) > F.col("_to"), 1).otherwise(0)
    counted = placed.withColumn("_side", side).groupBy(*keys, "_i", "_n", "_side", F.when(F.col("_side") == 0, F.col(value)).alias("_v")).agg(
        F.count(F.lit(1)).alias("_w"), F.min(value).alias("_least"), F.max(value).alias("_most")
    )
    upto = F.sum("_w").over(Window.partitionBy(*keys, "_i").orderBy("_side", "_v"))
    ranked = counted.withColumn("_hi", upto - 1).withColumn("_lo", upto - F.col("_w"))
    # Of the values outside, the nearest is known: a bracket may miss an order statistic by one place.
    return ranked.select(
        *keys, "_i", "_n",
        F.when(F.col("_side") > 0, F.col("_least")).otherwise(F.col("_most")).alias(value),
        F.when(F.col("_side") < 0, F.col("_hi")).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_side") > 0, F.col("_lo")).otherwise(F.col("_hi")).alias("_hi"),
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    num_partitions: int | None = None,
    weight: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group.

    For ``n`` sorted non-null values ``x0..x(n-1)`` and ``h = p * (n - 1)`` the
    quantile is ``x(floor h) + (h - floor h) * (x(ceil h) - x(floor h))``, the
    rule of ``percentile`` and of NumPy's default.  Groups without a non-null
    value are absent; join to the group list to keep them with nulls.
    ``few_groups`` says that the keys are categories: rows then stay where they are
    instead of meeting in one task for each category.
    Returns ``keys, <names...>, n``.
    """
    keys = list(keys)
    names = list(names or _names("q", probs))
    if weight:
        ranks = value_ranks(df, keys, value, num_partitions, weight).withColumn("_i", F.explode(F.array(*[F.lit(i) for i in range(len(probs))])))
    else:
        ranks = _bracketed_ranks(df, keys, value, probs, few_groups)
    place = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1) * (F.col("_n") - 1)
    picked = ranks.where(_covers(F.floor(place)) | _covers(F.ceil(place)))
    aggs = []
    for i, p in enumerate(probs):
        h, own = F.lit(float(p)) * (F.col("_n") - 1), F.col("_i") == i
        aggs.append(F.max(F.when(own & _covers(F.floor(h)), F.col(value))).alias(f"_a{i}"))
        aggs.append(F.max(F.when(own & _covers(F.ceil(h)), F.col(value))).alias(f"_b{i}"))
        aggs.append(F.max(h - F.floor(h)).alias(f"_f{i}"))
    out = picked.groupBy(*keys).agg(F.max("_n").alias("n"), *aggs)
    return out.select(
        *keys,
        *[
            (F.col(f"_a{i}") + F.col(f"_f{i}") * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(name)
            for i, name in enumerate(names)
        ],
        "n",
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    rank_error: float,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Quantiles whose 0-based rank is within ``rank_error * n`` of ``p * (n - 1)``.

    ``percentile_approx`` keeps a Greenwald-Khanna summary of ``1 / accuracy``
    relative rank error per group and merges summaries map-side, so memory per
    group is bounded whatever the group size.  The accuracy is set a factor
    four tighter than asked to cover the off-by-one of the rank conventions.
    Returns ``keys, <names...>, n``.
    """
    names = list(names or _names("q", probs))
    accuracy = int(math.ceil(4.0 / rank_error))
    q = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return out.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)], "n")


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "median", weight: str | None = None, few_groups: bool = False
) -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts)."""
    return exact_quantiles(df, keys, value, [0.5], [name], weight=weight, few_groups=few_groups).drop("n")


def quantile_column_sql(value: str, p: float) -> str:
    """DuckDB expression for the same interpolated quantile."""
    return f"quantile_cont({value}, {p})"


