"""Access to the raw tables as landed Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("declarations", "disaster_summaries", "public_assistance", "api_pages")


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
