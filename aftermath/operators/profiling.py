"""Column profiles computed in one pass: nulls, shares, types, non-null counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_TYPES = ("bigint", "int", "double", "smallint", "tinyint", "float")


def _per_column(df: DataFrame, fields) -> DataFrame:
    """One aggregation building an array of per-column structs, exploded."""
    return df.agg(F.array(*fields).alias("_c")).select(F.explode("_c").alias("_c")).select("_c.*")


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, nulls`` for every column, in one scan."""
    fields = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).cast("bigint").alias("nulls"))
        for c in df.columns
    ]
    return _per_column(df, fields)


def null_ratios(df: DataFrame) -> DataFrame:
    """``column_name, null_ratio, rank``: share of nulls, most missing first."""
    rows = F.count(F.lit(1))
    fields = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.try_divide(F.count_if(F.col(c).isNull()).cast("double"), rows.cast("double")), F.lit(0.0)).alias(
                "null_ratio"
            ),
        )
        for c in df.columns
    ]
    w = Window.orderBy(F.col("null_ratio").desc(), F.col("column_name").asc())
    # One row per column: the window sorts a handful of rows.
    return _per_column(df, fields).withColumn("rank", F.row_number().over(w).cast("int"))


def column_profile(df: DataFrame) -> DataFrame:
    """``column_name, position, data_type, non_null, numeric`` per column."""
    fields = []
    for i, field in enumerate(df.schema.fields, start=1):
        type_name = field.dataType.simpleString()
        fields.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(i).cast("int").alias("position"),
                F.lit(type_name).alias("data_type"),
                F.count(F.col(field.name)).cast("bigint").alias("non_null"),
                F.lit(type_name in NUMERIC_TYPES).alias("numeric"),
            )
        )
    return _per_column(df, fields)


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows, columns`` for named tables."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
