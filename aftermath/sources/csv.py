"""Headed CSV exchange that survives a round trip.

Text tables are read as strings and bound to columns by header name (not by
position); timestamps are written with microseconds; a null is written as an
empty field and an empty string as ``""`` so the two stay distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# The reader maps a quoted empty field to this marker (an unquoted empty field
# is null), and the marker is then turned back into an empty string.  Text that
# begins with the marker itself is written with one more, which reading drops.
_EMPTY_MARKER = "\u0000"
_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT + "XXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a folder of headed CSV part files."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    marked = df.select(*[F.when(F.col(f"`{c}`").startswith(_EMPTY_MARKER), F.concat(F.lit(_EMPTY_MARKER), f"`{c}`")).otherwise(F.col(f"`{c}`")).alias(c) if c in text else F.col(f"`{c}`") for c in df.columns])
    marked.write.mode("overwrite").options(**_OPTIONS).option("emptyValue", '""').csv(path)


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a headed CSV as text, keeping the named columns in the given order.

    Columns absent from the file become null text; extra columns are ignored.
    """
    df = (
        spark.read.options(**_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("emptyValue", _EMPTY_MARKER)
        .csv(path)
    )
    present = set(df.columns)
    return _restore_empty(
        df.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])
    )


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema, failing on malformed rows."""
    df = (
        spark.read.options(**_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("emptyValue", _EMPTY_MARKER)
        .schema(schema)
        .csv(path)
    )
    return _restore_empty(df)


def _restore_empty(df: DataFrame) -> DataFrame:
    """Turn the quoted-empty marker back into an empty string in text columns."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(
        *[F.when(F.col(c).startswith(_EMPTY_MARKER), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns]
    )
