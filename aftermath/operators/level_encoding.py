"""Categories of any size as sparse 0/1 features.

The levels of all columns form a dictionary table with a place in the feature vector for each.  Rows find their places
by joining it, so neither the driver nor the plan grows with the number of levels, and a row holds
only the features that it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aftermath.operators.ranking import global_row_number
from aftermath.session import written


def level_places(rows: DataFrame, columns: Sequence[str], first: int = 0, drop_first: bool = False) -> DataFrame:
    """The dictionary ``source_column, level, rows, place`` of text ``columns``.

    Places count from ``first``, by column in the given order and level in code-point order.  ``drop_first`` leaves each
    column's first level out, as fits without a penalty need.  Nulls are no level; an empty text is one.
    """
    long = rows.select(*columns).unpivot([], list(columns), "source_column", "level").where("level is not null")
    levels = written(long.groupBy("source_column", "level").agg(F.count(F.lit(1)).alias("rows")))
    if drop_first:
        levels = levels.join(levels.groupBy("source_column").agg(F.min("level").alias("level")), ["source_column", "level"], "left_anti")
    column = F.array_position(F.array(*map(F.lit, columns)), F.col("source_column"))
    placed = global_row_number(levels, [column.asc(), F.col("level").asc()], "place")
    return written(placed.select("source_column", "level", "rows", (F.col("place") + (first - 1)).alias("place")))


def with_levels(rows: DataFrame, places: DataFrame, columns: Sequence[str], numeric: Sequence[str] = (), features: str = "features") -> DataFrame:
    """``rows`` with a sparse vector of ``numeric`` columns and, behind them, of the levels in ``places``.

    ``places`` comes from ``level_places`` with the same ``columns``, counted from ``len(numeric)``.  Null numbers are 0; levels
    that aren't in the dictionary, and nulls, have no feature.  The result is a stored table: fits read it many times.
    """
    size = len(numeric) + places.count()
    joined = rows
    for k, column in enumerate(columns):
        own = places.where(F.col("source_column") == column).select(F.col("level").alias(f"_level{k}"), F.col("place").alias(f"_place{k}"))
        joined = joined.join(own, joined[column] == own[f"_level{k}"], "left")
    entry = lambda place, value: F.struct(place.cast("int").alias("place"), value.cast("double").alias("value"))
    numbers = [entry(F.lit(k), F.coalesce(F.col(c).cast("double"), F.lit(0.0))) for k, c in enumerate(numeric)]
    levels = [entry(F.col(f"_place{k}"), F.lit(1.0)) for k in range(len(columns))]
    found = F.filter(F.array(*numbers, *levels), lambda e: e["place"].isNotNull() & (e["value"] != 0))
    # Stored as a sparse vector's own fields (type 0), the column is read back as one.
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"), F.col("_found")["place"].alias("indices"), F.col("_found")["value"].alias("values"))
    table = joined.withColumn("_found", found).select(*[rows[c] for c in rows.columns], vector.alias(features))
    return written(table, StructType([*rows.schema.fields, StructField(features, VectorUDT())]))
