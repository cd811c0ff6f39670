"""Seeded splits that do not depend on partitioning or row order.

A row's side is decided by a hash of the seed, the row's content and the
row's number among its exact copies, so identical rows may fall on either
side and the assignment is the same however the input is partitioned.
Identical rows are counted, and the numbered copies are made from the counts in
blocks, so that a row with very many copies is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30
_BLOCK = 4096  # copies made by one row of the block table


def unit_hash(seed: int, *cols: Column) -> Column:
    """A value in [0, 1) that is a deterministic function of the seed and columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_SCALE)) / F.lit(float(_SCALE))


def with_copy_index(df: DataFrame, cols: Sequence[str], name: str = "_copy", num_partitions: int | None = None) -> DataFrame:
    """The rows of ``df`` over ``cols``, each with its 0-based number among its exact copies."""
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / _BLOCK))))
    first = F.col("_block") * _BLOCK
    copies = F.explode(F.sequence(first, F.least(first + _BLOCK, F.col("_n")) - 1))
    return blocks.repartition(parts, "_block", *cols).select(*cols, copies.alias(name))


def row_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, name: str = "split") -> DataFrame:
    """Label every row 'train' or 'test'; about ``test_fraction`` are test."""
    indexed = with_copy_index(df, df.columns)
    u = unit_hash(seed, *[F.col(c) for c in df.columns], F.col("_copy"))
    return indexed.withColumn(name, F.when(u < test_fraction, "test").otherwise("train")).drop("_copy")


def key_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42, name: str = "split") -> DataFrame:
    """Label rows by a hash of one key, so all rows of a key share a side."""
    return df.withColumn(name, F.when(unit_hash(seed, F.col(key)) < test_fraction, "test").otherwise("train"))
