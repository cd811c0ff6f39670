"""Streaming jobs: many micro-batches, a stop and a restart, same final result."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from aftermath import jobs
from aftermath.plans import cleaning
from aftermath.streaming import page_records as page_stream
from aftermath.streaming import project_rollup as rollup_stream
from compare import compare


def _split_by_arrival(spark, path, out, column, pieces):
    """Write the table as ``pieces`` files in arrival order, each its own file."""
    df = spark.read.parquet(path)
    ordered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(column, *df.columns)))
    for i in range(1, pieces + 1):
        ordered.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{out}/part{i:03d}")
    return out


def _feed(spark, source_dir, dest, names):
    for n in names:
        spark.read.parquet(f"{source_dir}/{n}").write.mode("overwrite").parquet(f"{dest}/{n}")


def test_page_stream_survives_restart(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    pieces = _split_by_arrival(spark, f"{tables}/api_pages.parquet", f"{scratch}/pieces", "fetched_at", 5)
    names = sorted(os.listdir(pieces))
    source, work, ckpt = f"{scratch}/arriving", f"{scratch}/work", f"{scratch}/ckpt"
    _feed(spark, pieces, source, names[:2])
    page_stream.start(spark, f"{source}/*", work, ckpt, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    early = page_stream.emitted_records(spark, work).count()
    _feed(spark, pieces, source, names[2:])
    page_stream.start(spark, f"{source}/*", work, ckpt, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    # Responses that come again after their run has ended: nothing is emitted twice.
    spark.read.parquet(f"{pieces}/{names[0]}").write.parquet(f"{source}/repeated")
    page_stream.start(spark, f"{source}/*", work, ckpt, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    snapshot = spark.read.parquet(f"{work}/ended_before/batch=4")
    assert snapshot.count() == spark.read.parquet(f"{work}/ended").where("batch < 4").count() > 0
    got = sorted(tuple(r) for r in page_stream.emitted_records(spark, work).collect())
    expected = sorted(tuple(r) for r in jobs.page_records(spark, tables).where("run_complete").drop("run_complete").collect())
    assert early <= len(got)
    assert got == expected


def test_rollup_stream_counts_each_row_once(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    pieces = _split_by_arrival(spark, f"{tables}/public_assistance.parquet", f"{scratch}/pieces", "disasterNumber", 4)
    names = sorted(os.listdir(pieces))
    source, state, ckpt = f"{scratch}/arriving", f"{scratch}/state", f"{scratch}/ckpt"
    _feed(spark, pieces, source, names[:1])
    rollup_stream.start(spark, f"{source}/*", state, ckpt, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    _feed(spark, pieces, source, names[1:])
    rollup_stream.start(spark, f"{source}/*", state, ckpt, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    rollup_stream.start(spark, f"{source}/*", state, ckpt, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    full = cleaning.PROJECT_ROLLUP_SQL.replace(
        "pa_total_obligated_median, pa_total_obligated_max\nFROM rollup",
        "pa_total_obligated_median, pa_total_obligated_max, large, small, "
        "CASE WHEN large + small = 0 THEN 0.0 ELSE large / (large + small) END AS large_project_ratio\nFROM rollup",
    )
    assert os.path.isdir(f"{state}/snapshots/partials/upto=1")
    problems = compare(rollup_stream.current_rollup(spark, state, snapshot_every=2), tables, full)
    assert not problems, problems
