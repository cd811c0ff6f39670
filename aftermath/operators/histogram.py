"""Equal-width histograms with empty bins kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(long: DataFrame, group: str, value: str, bins: int = 50) -> DataFrame:
    """Counts per equal-width bin of ``value`` within each ``group``.

    ``lo`` and ``hi`` are the group's minimum and maximum, widened by 0.5 each
    way when they are equal; the maximum falls in the last bin.  Bin rows come
    from ``sequence`` on the one-row-per-group range table, so no cross join is
    needed, and the value counts are a partial aggregation on (group, bin).
    Returns ``group, bin, lower, upper, rows``.
    """
    present = long.where(F.col(value).isNotNull())
    ranges = present.groupBy(group).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    ranges = ranges.select(
        group,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_width", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = present.join(ranges, group, "inner").select(
        group,
        F.least(F.lit(bins), F.lit(1) + F.floor((F.col(value) - F.col("_lo")) / F.col("_width"))).cast("int").alias("bin"),
    )
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.select(group, "_lo", "_width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [group, "bin"], "left").select(
        group,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_width")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_width")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def _edges(df: DataFrame, group: str, value: str, bins: int, prefix: str) -> DataFrame:
    r = df.groupBy(group).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    lo = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
    hi = F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
    return r.select(group, lo.alias(f"{prefix}lo"), ((hi - lo) / F.lit(float(bins))).alias(f"{prefix}w"))


def _bin(value: str, prefix: str, bins: int):
    return F.least(
        F.lit(bins), F.lit(1) + F.floor((F.col(value) - F.col(f"{prefix}lo")) / F.col(f"{prefix}w"))
    ).cast("int")


def pair_histogram(pairs: DataFrame, group: str, x: str, y: str, bins: int = 20) -> DataFrame:
    """Two-dimensional equal-width bin counts of complete ``(x, y)`` pairs per group.

    Edges follow :func:`equal_width_histogram` on each axis.  Only non-empty
    cells are returned, so the result has at most ``bins * bins`` rows per
    group.  Returns ``group, x_bin, y_bin, x_lower, x_upper, y_lower, y_upper, rows``.
    """
    complete = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    edges = _edges(complete, group, x, bins, "_x").join(_edges(complete, group, y, bins, "_y"), group)
    cells = (
        complete.join(edges, group)
        .select(group, _bin(x, "_x", bins).alias("x_bin"), _bin(y, "_y", bins).alias("y_bin"))
        .groupBy(group, "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return cells.join(edges, group).select(
        group,
        "x_bin",
        "y_bin",
        (F.col("_xlo") + (F.col("x_bin") - 1) * F.col("_xw")).alias("x_lower"),
        (F.col("_xlo") + F.col("x_bin") * F.col("_xw")).alias("x_upper"),
        (F.col("_ylo") + (F.col("y_bin") - 1) * F.col("_yw")).alias("y_lower"),
        (F.col("_ylo") + F.col("y_bin") * F.col("_yw")).alias("y_upper"),
        F.col("rows").cast("bigint").alias("rows"),
    )
