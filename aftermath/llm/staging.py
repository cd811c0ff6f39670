"""Intermediate tables on shared storage, and compact filters over their keys."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.session import shared_dir

BITMAP_BITS = 26  # a filter of 2**26 bits: 8 MB, whatever the number of keys


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs one
    step and nothing is computed twice.
    """
    root = shared_dir(df.sparkSession)
    if root is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the 64-bit ``column``: at most 2**20 words reach the driver.

    ``in_bitmap`` is true for every key in it and for few others, so that a large scan can drop
    most of the rows which a following join would drop.
    """
    at = F.col(column).bitwiseAND((1 << BITMAP_BITS) - 1)
    rows = (
        keys.select(F.shiftright(at, 6).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 AS INT))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words.view(np.uint64)


def in_bitmap(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the uint64 ``keys`` may be in the bitmap."""
    at = keys & np.uint64((1 << BITMAP_BITS) - 1)
    return (words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def fresh(df: DataFrame, name: str) -> str:
    """``name``, or a longer one when ``df`` has a column called so already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


