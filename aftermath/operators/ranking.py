"""Rank rows without pulling a growing table into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
partition.  ``global_row_number`` instead range-partitions on the sort order,
numbers rows inside each partition from ``monotonically_increasing_id`` (whose
low 33 bits are the row's position in its partition) and adds the row count of
all earlier partitions, taken from a table with one row per partition.  Range
boundaries come from samples, so the partitioned rows are written once and both
the counts and the ranks are taken from that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftermath.session import written


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``int`` position in the total order ``order``.

    ``order`` should be a total order (end it with a unique key) when ranks
    must be reproducible; equal rows otherwise share no guarantee of order.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = written(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        F.col("_pid").alias("_opid"),
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    joined = tagged.join(F.broadcast(offsets), F.col("_pid") == F.col("_opid"), "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int")).drop(
        "_pid", "_local", "_opid", "_offset"
    )


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number inside each partition group.

    For results that are already aggregated to a bounded number of rows per
    group (categories of a column, states, years).
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition, so only ``n`` rows are ever gathered.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
