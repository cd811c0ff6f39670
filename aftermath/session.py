"""Session settings and the shared staging area for intermediate tables."""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job relies on: UTC wall clock for the API instants, adaptive
# execution for runtime join selection, partition coalescing and skew splits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Also where an aggregation on the same key follows: one disaster may hold a third of all rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Bytes that a task handles at once, where a session sets none.  A page of half a megabyte takes several times that
# in Python.
BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def build_session(master: str | None = None, app_name: str = "aftermath", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    apply_where_unset(spark, BATCH_CONF)


def apply_where_unset(spark: SparkSession, conf: dict[str, str]) -> None:
    """Apply settings that the session doesn't have yet."""
    for key, value in conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def prepare(spark: SparkSession) -> None:
    """Make a session ready for the jobs: settings, this package on the executors, a shared folder.

    The shared folder is the session's ``spark.checkpoint.dir``.  Where none is set, a local session gets a
    new temporary folder; a cluster has to name one that all executors reach.
    """
    apply_recommended_conf(spark)
    ship_package(spark)
    if shared_dir(spark) is None:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def required_shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; jobs that write tables need one."""
    root = shared_dir(spark)
    if root is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root


def written(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back, as ``schema`` if given.

    What is read twice is then the same both times, however Spark plans it, and a lost executor costs one step only.
    """
    path = f"{required_shared_dir(df.sparkSession)}/aftermath-{df.sparkSession.sparkContext.applicationId}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


_STAGED: set[str] = set()
_STAGE_LOCK = threading.Lock()


def stage(spark: SparkSession, df: DataFrame, name: str, key: str) -> DataFrame:
    """Write ``df`` once per application to the shared folder and read it back.

    Later jobs of the same application that ask for the same ``(name, key)``
    read the written Parquet table instead of recomputing its lineage, and a
    lost executor cannot lose it.
    """
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    path = f"{required_shared_dir(spark)}/aftermath-{spark.sparkContext.applicationId}/{name}-{digest}"
    with _STAGE_LOCK:
        if path not in _STAGED:
            df.write.mode("overwrite").parquet(path)
            _STAGED.add(path)
    return spark.read.schema(df.schema).parquet(path)


def storage_of(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    storage, at = storage_of(spark, path)
    return storage.exists(at)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A key that changes when the input files change (name, size, time), on any storage."""
    storage, at = storage_of(spark, path)
    parts = [path]
    if storage.exists(at):
        files = storage.listFiles(at, True)
        while files.hasNext():
            file = files.next()
            parts.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return "|".join(sorted(parts))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Jobs with vectorised Python steps (page unwrapping, tree attributions,
    streaming state) run code from this package on executors.  When the
    package is not installed there, this zips it once per application and
    adds it with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="run-")
    archive = shutil.make_archive(os.path.join(archive_dir, "aftermath"), "zip", os.path.dirname(package_dir), "aftermath")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
