"""Per-disaster project rollup kept current over a stream of project rows.

Each micro-batch is reduced, inside ``foreachBatch``, to two additive deltas
written under the batch id: per-disaster partial aggregates (counts, sum,
maximum, size counts) and per ``(disaster, amount)`` multiplicities for the
exact median.  Overwriting a batch's own folder makes a replayed batch
idempotent, and the query checkpoint makes each row land in exactly one
batch, so every row counts once across stops and restarts.  The current
rollup is a batch read of the deltas: additive parts are summed with a
partial aggregation, and the median is the weighted exact quantile, which
stays balanced when one disaster holds a large share of the projects.  Every
``SNAPSHOT_EVERY`` batches a compacted snapshot merges the previous snapshot
with the newer deltas, so readers touch one snapshot and a bounded number of
deltas however long the stream runs; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aftermath.functions.numeric import ratio_or_zero
from aftermath.operators.quantiles import exact_median
from aftermath.sources.typed import typed_public_assistance

ROLLUP_COLUMNS = (
    "disasterNumber",
    "pa_project_count",
    "pa_total_obligated_sum",
    "pa_total_obligated_mean",
    "pa_total_obligated_median",
    "pa_total_obligated_max",
    "large",
    "small",
    "large_project_ratio",
)


def _size(size: str):
    return F.count(F.when(F.col("pwNumber").isNotNull() & (F.lower(F.col("projectSize")) == size), F.lit(1)))


SNAPSHOT_EVERY = 16


def _merge_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("disasterNumber").agg(
        F.sum("rows").alias("rows"),
        F.sum("pa_project_count").alias("pa_project_count"),
        F.sum("amounts").alias("amounts"),
        F.sum("amount_sum").alias("amount_sum"),
        F.max("amount_max").alias("amount_max"),
        F.sum("large").alias("large"),
        F.sum("small").alias("small"),
    )


def _merge_values(values: DataFrame) -> DataFrame:
    return values.groupBy("disasterNumber", "totalObligated").agg(F.sum("copies").alias("copies"))


def _state(spark: SparkSession, state_dir: str, upto: int, every: int) -> tuple[DataFrame, DataFrame]:
    """Merged partials and values over batches ``0 .. upto``.

    Reads the newest snapshot at or before ``upto`` (snapshots are taken
    after batches ``every - 1, 2 * every - 1, ...``) plus the deltas after it.
    """
    snap = ((upto + 1) // every) * every - 1
    partials = spark.read.parquet(f"{state_dir}/partials").where((F.col("batch") > snap) & (F.col("batch") <= upto)).drop("batch")
    values = spark.read.parquet(f"{state_dir}/values").where((F.col("batch") > snap) & (F.col("batch") <= upto)).drop("batch")
    if snap >= 0:
        partials = spark.read.parquet(f"{state_dir}/snapshots/partials/upto={snap}").unionByName(partials)
        values = spark.read.parquet(f"{state_dir}/snapshots/values/upto={snap}").unionByName(values)
    return _merge_partials(partials), _merge_values(values)


def _write_deltas(state_dir: str, every: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = typed_public_assistance(batch)
        partial = typed.groupBy("disasterNumber").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("pwNumber").alias("pa_project_count"),
            F.count("totalObligated").alias("amounts"),
            F.sum("totalObligated").alias("amount_sum"),
            F.max("totalObligated").alias("amount_max"),
            _size("large").alias("large"),
            _size("small").alias("small"),
        )
        values = typed.where(F.col("totalObligated").isNotNull()).groupBy("disasterNumber", "totalObligated").agg(
            F.count(F.lit(1)).alias("copies")
        )
        partial.write.mode("overwrite").parquet(f"{state_dir}/partials/batch={batch_id}")
        values.write.mode("overwrite").parquet(f"{state_dir}/values/batch={batch_id}")
        if (batch_id + 1) % every == 0:
            # Compacted snapshot: the previous snapshot plus this window's deltas.
            merged_partials, merged_values = _state(batch.sparkSession, state_dir, batch_id - 1, every)
            spark = batch.sparkSession
            window_p = spark.read.parquet(f"{state_dir}/partials").where(F.col("batch") == batch_id).drop("batch")
            window_v = spark.read.parquet(f"{state_dir}/values").where(F.col("batch") == batch_id).drop("batch")
            _merge_partials(merged_partials.unionByName(window_p)).write.mode("overwrite").parquet(
                f"{state_dir}/snapshots/partials/upto={batch_id}"
            )
            _merge_values(merged_values.unionByName(window_v)).write.mode("overwrite").parquet(
                f"{state_dir}/snapshots/values/upto={batch_id}"
            )

    return handle


def start(
    spark: SparkSession,
    source: str,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start the stream over Parquet project files at ``source`` (a folder or glob)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(_write_deltas(state_dir, snapshot_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_rollup(spark: SparkSession, state_dir: str, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """The rollup over every row delivered so far (latest snapshot plus newer deltas)."""
    last = spark.read.parquet(f"{state_dir}/partials").agg(F.max("batch")).collect()[0][0]
    partials, values = _state(spark, state_dir, int(last), snapshot_every)
    agg = partials.select(
        "disasterNumber",
        "pa_project_count",
        F.col("amounts").alias("_amounts"),
        F.col("amount_sum").alias("_sum"),
        F.col("amount_max").alias("pa_total_obligated_max"),
        "large",
        "small",
    )
    median = exact_median(values, ["disasterNumber"], "totalObligated", "pa_total_obligated_median", weight="copies")
    out = agg.join(median, "disasterNumber", "left").select(
        "disasterNumber",
        F.col("pa_project_count").cast("bigint").alias("pa_project_count"),
        F.coalesce(F.col("_sum"), F.lit(0.0)).alias("pa_total_obligated_sum"),
        F.try_divide(F.col("_sum"), F.col("_amounts").cast("double")).alias("pa_total_obligated_mean"),
        "pa_total_obligated_median",
        "pa_total_obligated_max",
        F.col("large").cast("bigint").alias("large"),
        F.col("small").cast("bigint").alias("small"),
        ratio_or_zero(F.col("large"), F.col("large") + F.col("small")).alias("large_project_ratio"),
    )
    return out.select(*ROLLUP_COLUMNS)


def run_to_completion(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available at ``source`` and return the rollup."""
    query = start(spark, source, f"{work_dir}/state", f"{work_dir}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return current_rollup(spark, f"{work_dir}/state")
