"""Text tables that are replaced as a whole, without readers ever seeing half a change.

Each run writes headed CSV into new folders.  One small file, a manifest, then names the folder of every current table; manifests are
numbered and the last one counts.  A table that has become empty has no entry any more.  Nothing is overwritten or deleted,
so a reader that began before a change goes on with the folders it knows.  Old folders can be removed by age.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from aftermath.session import storage_of, written
from aftermath.sources.csv import read_text_csv, write_csv


def _manifests(spark: SparkSession, root: str) -> tuple[int, dict[str, dict]]:
    """The last manifest's number, 0 without one, and its entries."""
    storage, folder = storage_of(spark, f"{root.rstrip('/')}/current")
    if not storage.exists(folder):
        return 0, {}
    paths = {int(f.getPath().getName().split(".")[0]): f.getPath() for f in storage.listStatus(folder)}
    for number in sorted(paths, reverse=True):
        stream = storage.open(paths[number])
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if text.endswith("}"):  # else it is still being written
            return max(paths), json.loads(text)
    return max(paths, default=0), {}


def published(spark: SparkSession, root: str) -> dict[str, dict]:
    """``path`` and ``rows`` of each current table, by name."""
    return _manifests(spark, root)[1]


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Write the tables and make them current together; others stay as they are.  Returns the number of rows of each.

    Two runs may publish at once: the later one keeps what the earlier one changed, unless both wrote the same table.
    """
    entries: dict[str, dict | None] = {}
    for name, df in tables.items():
        rows = written(df)
        count, path = rows.count(), f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
        if count:
            write_csv(rows, path)
        entries[name] = {"path": path, "rows": count} if count else None
    while True:
        number, now = _manifests(spark, root)
        then = {k: v for k, v in {**now, **entries}.items() if v}
        if then == now or _created(spark, f"{root.rstrip('/')}/current/{number + 1:09d}.json", json.dumps(then)):
            return {name: entry["rows"] if entry else 0 for name, entry in entries.items()}


def _created(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file; false if it is there already."""
    storage, at = storage_of(spark, path)
    try:
        stream = storage.create(at, False)
    except Exception:
        if storage.exists(at):
            return False
        raise
    stream.write(bytearray(text.encode()))
    stream.close()
    return True


def read_published(spark: SparkSession, root: str, name: str, columns: Sequence[str]) -> DataFrame:
    """The current table as text, columns found by name; without an entry it is empty."""
    entry = published(spark, root).get(name)
    if entry is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    return read_text_csv(spark, entry["path"], columns)
