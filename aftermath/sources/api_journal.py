"""Scan a paged API so that every answer is kept and no request is made twice.

A journal is a folder on shared storage that holds one row per answered request (``run_id``, ``dataset``, ``skip``, ``attempt``,
``status``, ``fetched_at``, ``body``).  A scan asks for the request that comes next in each run, writes the answers as a new part of the journal and
looks again, until all runs have ended.  A scan that was stopped thus goes on after its last written part, and later jobs read the
journal.  Runs are scanned side by side, each by one task and in page order, because only a page says whether another follows.

What answers a request is up to the caller: ``live_answers`` asks a service, ``recorded_answers`` looks requests up in a table of earlier
responses.  Requests of a part that was being fetched when a job or an executor died aren't in the journal and are made again.
"""

from __future__ import annotations

import datetime
import json
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath.plans.ingestion import MAX_ATTEMPTS, RETRYABLE, page_fetch_outcomes, scanned_pages
from aftermath.session import path_exists, written
from aftermath.sources.api_pages import page_record_list, record_list_text

COLUMNS = {"run_id": "long", "dataset": "string", "skip": "long", "attempt": "int", "status": "int", "fetched_at": "timestamp", "body": "string"}
SCHEMA = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())
PAGE_SIZE = 1000
Answers = Callable[[DataFrame], DataFrame]

_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


def stored_answers(spark: SparkSession, journal: str) -> DataFrame:
    """Every answered request in the journal."""
    if not path_exists(spark, journal):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(journal)


def next_requests(runs: DataFrame, answered: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """``run_id, dataset, skip, attempt`` of the next request of each run that hasn't ended.

    A page is requested again after a status that may pass, up to five times.  A run ends with the first page that fails or has no records.
    """
    place = F.struct("skip", "attempt")
    last = answered.groupBy("run_id").agg(F.max_by(F.struct("skip", "attempt", "status", "body"), place).alias("last")).select("run_id", "last.*")
    last = last.withColumn("records", F.size(page_record_list(F.col("body")))).drop("body")
    again = F.col("status").isin(*RETRYABLE) & (F.col("attempt") < MAX_ATTEMPTS)
    more = (F.col("status") == 200) & (F.col("records") > 0)
    return runs.select("run_id", "dataset").join(last, "run_id", "left").where(F.col("attempt").isNull() | again | more).select(
        "run_id",
        "dataset",
        F.when(F.col("attempt").isNull(), 0).when(again, F.col("skip")).otherwise(F.col("skip") + page_size).cast("long").alias("skip"),
        F.when(again, F.col("attempt") + 1).otherwise(1).cast("int").alias("attempt"),
    )


def scan(runs: DataFrame, journal: str, answers: Answers, page_size: int = PAGE_SIZE) -> DataFrame:
    """Bring the journal to the end of all ``runs`` (``run_id`` and ``dataset``) and return all its answers.

    Jobs of one application that share a journal wait for one another; a run without any answer is left as it is.
    """
    spark = runs.sparkSession
    with _LOCKS[journal]:
        while True:
            answered = stored_answers(spark, journal)
            todo = written(next_requests(runs, answered, page_size))
            if todo.isEmpty():
                return answered
            part = f"{journal.rstrip('/')}/part-{uuid.uuid4().hex}"
            answers(todo).select(*(F.col(c).cast(kind).alias(c) for c, kind in COLUMNS.items())).write.parquet(part)
            if spark.read.schema(SCHEMA).parquet(part).isEmpty():
                return answered


def recorded_answers(recorded: DataFrame) -> Answers:
    """Answer requests from a table of responses: each run goes on, request by request, to where it ends there."""

    def answers(todo: DataFrame) -> DataFrame:
        pages = recorded.join(todo.select("run_id"), "run_id", "left_semi")
        reached = scanned_pages(pages).where("scanned").select("run_id", "skip")
        made = page_fetch_outcomes(pages).join(reached, ["run_id", "skip"]).select("run_id", "skip", "deciding_attempt")
        first = todo.select("run_id", F.struct("skip", "attempt").alias("first"))
        asked = pages.join(made, ["run_id", "skip"]).where("attempt <= deciding_attempt").join(first, "run_id")
        return asked.where(F.struct("skip", "attempt") >= F.col("first")).select(*COLUMNS).dropDuplicates(["run_id", "skip", "attempt"])

    return answers


def live_answers(fetch: Callable[[str, int], tuple[int, str | None]], tasks: int = 4, pages: int = 100, page_size: int = PAGE_SIZE, pause: float = 1.0) -> Answers:
    """Ask a service: ``fetch(dataset, skip)`` returns a status and a body.

    ``tasks`` scan runs side by side.  Each waits ``pause`` seconds between pages and 2, 4, 8 and 16 times as long before it repeats a
    request.  After ``pages`` pages of every run the answers are written, so that a stopped scan repeats no more than these.
    """

    def requested(run: int, dataset: str, skip: int, attempt: int) -> Iterator[pa.RecordBatch]:
        for _ in range(pages):
            while True:
                status, body = fetch(dataset, skip)
                now = pa.array([datetime.datetime.now(datetime.timezone.utc)], pa.timestamp("us", tz="UTC"))
                row = [pa.array([run], pa.int64()), pa.array([dataset]), pa.array([skip], pa.int64()), pa.array([attempt], pa.int32()), pa.array([status], pa.int32())]
                yield pa.record_batch([*row, now, pa.array([body], pa.string())], names=list(COLUMNS))
                if status not in RETRYABLE or attempt >= MAX_ATTEMPTS:
                    break
                time.sleep(pause * 2**attempt)
                attempt += 1
            if status != 200 or not json.loads(record_list_text(body) or "[]"):
                return
            skip, attempt = skip + page_size, 1
            time.sleep(pause)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from requested(row["run_id"], row["dataset"], row["skip"], row["attempt"])

    return lambda todo: todo.repartition(tasks, "run_id").mapInArrow(run, SCHEMA)
