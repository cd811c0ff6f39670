"""From the API to the model table in one run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.operators.profiling import null_ratios
from aftermath.plans.cleaning import model_data
from aftermath.plans.ingestion import DATASET_FIELDS, ingest_declarations, ingest_disaster_summaries, ingest_public_assistance, unwrap_pages
from aftermath.plans.pipeline import empty_as_missing, fact_table_from_text
from aftermath.plans.validation import RAW_COLUMNS
from aftermath.session import written
from aftermath.sources.published import publish, read_published

LOG = logging.getLogger(__name__)


def landed_tables(spark, root: str) -> dict[str, DataFrame]:
    """The three landed tables as text; rows whose disaster number isn't a whole number are left out."""
    numbered = lambda df: df.withColumn("disasterNumber", F.col("disasterNumber").try_cast("bigint")).dropna(subset=["disasterNumber"])
    return {name: numbered(empty_as_missing(read_published(spark, root, name, RAW_COLUMNS[name]))) for name in DATASET_FIELDS}


def refresh_model_data(pages: DataFrame, root: str) -> DataFrame:
    """Land the three datasets from API responses, build the model table from what was landed, and publish it.

    ``pages`` are answered requests, such as a scan's journal.  Declarations come first: summaries are kept for the
    disasters just landed, of several for one disaster the last in the scan.  Landed tables and the model table (``model_data``)
    lie in new folders under ``root``, which ``read_published`` finds; readers see the old tables until each step is complete.  Without
    landed declarations or summaries the model table is empty.  The null share of every column is logged.
    """
    spark = pages.sparkSession
    unwrapped = pages if "records_text" in pages.columns else written(unwrap_pages(pages))
    publish(spark, root, {"declarations": ingest_declarations(unwrapped)})
    summaries = ingest_disaster_summaries(unwrapped, landed_tables(spark, root)["declarations"], latest=True)
    publish(spark, root, {"public_assistance": ingest_public_assistance(unwrapped), "disaster_summaries": summaries})
    model = written(model_data(fact_table_from_text(landed_tables(spark, root))))
    rows = publish(spark, root, {"model_data": model})["model_data"]
    for row in null_ratios(model).collect() if rows else []:
        LOG.info("null share %-28s %.4f", row["column_name"], row["null_ratio"])
    return model
