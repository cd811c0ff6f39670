"""Stored quantile sketches: read the rows once, ask for quantiles of any grouping later.

A sketch (KLL) sums up the distribution of a group's values in a few kilobytes at most.  Sketches of small groups add up
to those of larger ones, so a table with one sketch for each of the finest groups answers questions about every
coarser group without another pass over the rows.  New rows add sketches; old ones stay as they are.

A quantile's rank is off by less than ``RANK_ERROR`` of the group's values, in 99 of 100 cases.  Groups of fewer values than
``SIZE`` are exact but for interpolation.  Sketches draw random numbers when they compact, so two runs may
differ within that error.  Counts, totals and extremes are kept beside the sketch and are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1600
RANK_ERROR = 0.003
FIGURES = ("sketch", "values", "total", "smallest", "largest")


def sketched(rows: DataFrame, keys: Sequence[str], value: str, size: int = SIZE) -> DataFrame:
    """One sketch of ``value`` for each group: ``keys``, then ``FIGURES``.

    Nulls and NaN are left out, and groups without another value with them.  A null key is a group of its own.  Every task
    sums up its own rows first, so a group that holds most rows costs no more than others.
    """
    amount = F.col(value).cast("double")
    return rows.where(amount.isNotNull() & ~F.isnan(amount)).groupBy(*keys).agg(
        F.kll_sketch_agg_double(amount, F.lit(size)).alias("sketch"),
        F.count(F.lit(1)).alias("values"),
        F.sum(amount).alias("total"),
        F.min(amount).alias("smallest"),
        F.max(amount).alias("largest"),
    )


def merged(sketches: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """The sketches of coarser groups: ``keys``, then ``FIGURES``."""
    return sketches.groupBy(*keys).agg(
        F.kll_merge_agg_double("sketch").alias("sketch"),
        F.sum("values").alias("values"),
        F.sum("total").alias("total"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
    )


def with_quantiles(sketches: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Replace the sketch by the named quantiles."""
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(float(p)) for p in quantiles.values()]))
    columns = [c for c in sketches.columns if c != "sketch"]
    return sketches.withColumn("_found", found).select(*columns, *[F.col("_found")[i].alias(name) for i, name in enumerate(quantiles)])


def share_up_to(sketch: str, limit: float) -> Column:
    """The share of a sketch's values that are ``limit`` or less."""
    return F.kll_sketch_get_rank_double(sketch, F.lit(float(limit)))
