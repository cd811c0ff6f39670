"""Records of completed API scan runs, emitted once each, from a stream of responses.

Responses arrive in ``fetched_at`` order.  Each micro-batch, inside
``foreachBatch``:

1. unwraps its 200 responses and writes them, with the request metadata, to
   ``requests/batch=<id>``;
2. adds the metadata to that of the runs still open, and finds the runs whose
   scan has ended now (``ended/batch=<id>``); the others stay open
   (``open/batch=<id>``);
3. writes the records of completely scanned runs to ``output/batch=<id>``.
   Earlier responses are read only for these runs, from the batches that hold them.

A run is held until its scan has ended: a page still being retried is
undecided and blocks the run.  Each batch writes only under its own id and
reads what earlier ones wrote, so a batch replayed after a restart rewrites the
same files, and the query checkpoint guarantees every response is in exactly
one batch.

Late responses of runs that have ended are dropped.  Every ``SNAPSHOT_EVERY`` batches the ended runs so far are
written together, sorted (``ended_before/batch=<id>``), so a batch reads one such table, of that only the part where
its own runs may lie, and a few newer lists.  Its work doesn't grow with the number of batches before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aftermath.plans.ingestion import page_outcome_details
from aftermath.sources.api_pages import page_record_list

SNAPSHOT_EVERY = 16
OUTPUT_COLUMNS = ("run_id", "dataset", "skip", "record_index", "disaster_number_text", "field_count")


def ended_runs(meta: DataFrame) -> DataFrame:
    """Runs whose scan has ended, with the skip of the ending page and completeness.

    ``meta`` has one row per request: run_id, dataset, skip, attempt, status,
    n_records (null when the body has no record list).
    """
    outcomes = page_outcome_details(meta)
    ok_counts = meta.select("run_id", "skip", F.col("attempt").alias("deciding_attempt"), "n_records")
    pages = outcomes.join(ok_counts, ["run_id", "skip", "deciding_attempt"], "left")
    usable = F.col("outcome") == "ok"
    ends = F.col("decided") & (~usable | F.col("n_records").isNull() | (F.col("n_records") == 0))
    blocking = ~F.col("decided") | ends
    first = pages.groupBy("run_id").agg(
        F.min(F.when(blocking, F.struct(F.col("skip"), F.col("decided"), ends.alias("ends"), usable.alias("usable")))).alias("_b")
    )
    return first.where(F.col("_b.ends")).select(
        "run_id", F.col("_b.skip").alias("end_skip"), F.col("_b.usable").alias("complete")
    )


def _ended_before(spark: SparkSession, work_dir: str, batch_id: int, every: int) -> DataFrame:
    """The runs that ended before the batch; writes the snapshot when it is due."""
    def since(start: int, end: int) -> DataFrame:
        lists = [f"{work_dir}/ended/batch={b}" for b in range(start, end)]
        snapshot = [f"{work_dir}/ended_before/batch={start}"] if start else []
        return spark.read.schema("run_id long").parquet(*snapshot, *lists)

    start = batch_id - batch_id % every
    if start == batch_id:
        since(start - every, start).sort("run_id").write.mode("overwrite").parquet(f"{work_dir}/ended_before/batch={start}")
    return since(start, batch_id)


def _handler(work_dir: str, snapshot_every: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = batch.select(
            "run_id",
            "dataset",
            "skip",
            "attempt",
            "status",
            F.when(F.col("status") == 200, page_record_list(F.col("body"))).alias("records"),
        ).withColumn("n_records", F.size("records")).withColumn(
            "n_records", F.when(F.col("records").isNotNull(), F.col("n_records"))
        )
        parsed.write.mode("overwrite").parquet(f"{work_dir}/requests/batch={batch_id}")
        meta = spark.read.parquet(f"{work_dir}/requests/batch={batch_id}").drop("records").withColumn("batch", F.lit(batch_id).cast("long"))
        if batch_id > 0:
            first, last = meta.agg(F.min("run_id"), F.max("run_id")).first()
            earlier = _ended_before(spark, work_dir, batch_id, snapshot_every).where(F.col("run_id").between(first, last))
            meta = meta.join(earlier, "run_id", "left_anti")
            meta = meta.unionByName(spark.read.parquet(f"{work_dir}/open/batch={batch_id - 1}"))
        ended_runs(meta.drop("batch")).write.mode("overwrite").parquet(f"{work_dir}/ended/batch={batch_id}")
        ended = spark.read.parquet(f"{work_dir}/ended/batch={batch_id}")
        meta.join(ended, "run_id", "left_anti").write.mode("overwrite").parquet(f"{work_dir}/open/batch={batch_id}")

        scanned = meta.join(ended.where("complete"), "run_id")
        batches = [r["batch"] for r in scanned.select("batch").distinct().collect()]  # those that these runs span
        outcomes = page_outcome_details(scanned).where(F.col("outcome") == "ok")
        requests = spark.read.parquet(*[f"{work_dir}/requests/batch={b}" for b in batches or [batch_id]])
        pages = requests.join(
            outcomes.select("run_id", "skip", F.col("deciding_attempt").alias("attempt")), ["run_id", "skip", "attempt"], "inner"
        ).join(ended, "run_id", "inner")
        kept = pages.where((F.col("skip") < F.col("end_skip")) & (F.col("n_records") > 0))
        records = kept.select("run_id", "dataset", "skip", F.posexplode("records").alias("record_index", "record")).select(
            "run_id",
            "dataset",
            "skip",
            F.col("record_index").cast("int").alias("record_index"),
            F.col("record.fields")["disasterNumber"].alias("disaster_number_text"),
            F.size("record.fields").cast("int").alias("field_count"),
        )
        records.write.mode("overwrite").parquet(f"{work_dir}/output/batch={batch_id}")

    return handle


def start(
    spark: SparkSession, source: str, work_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Start the stream over Parquet response files at ``source`` (a folder or glob).

    ``snapshot_every`` has to stay the same when a stream is started again.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    return (
        stream.writeStream.foreachBatch(_handler(work_dir, snapshot_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def emitted_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every record emitted so far."""
    return spark.read.parquet(f"{work_dir}/output").select(*OUTPUT_COLUMNS)


def run_to_completion(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    query = start(spark, source, f"{work_dir}/state", f"{work_dir}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return emitted_records(spark, f"{work_dir}/state")
