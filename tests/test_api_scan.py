"""Scans that keep every answer: each request once, and tables that follow from the kept copy."""

import json
import os
from collections import Counter

import pytest
from aftermath.plans.refresh import refresh_model_data
from aftermath.sources.published import publish, published, read_published

# Made-up answers for the test: statuses of each page's attempts, and how many records it has.
SCRIPT = {
    "declarations": {0: ([200], 2), 1000: ([503, 429, 200], 2), 2000: ([200], 0), 3000: ([200], 5)},
    "public_assistance": {0: ([200], 1), 1000: ([503] * 6, 0)},
    "disaster_summaries": {0: ([404, 200], 3)},
}


def service(folder):
    """A made-up service that logs every request in a folder and may break down after some."""

    def fetch(dataset, skip):
        log = os.path.join(folder, f"{dataset}-{skip}")
        with open(log, "a") as file:
            file.write("x")
        statuses, records = SCRIPT[dataset][skip]
        status = statuses[os.path.getsize(log) - 1]
        return status, json.dumps({"metadata": {}, "Rows": [{"n": k} for k in range(records)]}) if status == 200 else None

    return fetch


def requests_of(folder):
    return Counter({name: os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder)})


EXPECTED = {"declarations-0": 1, "declarations-1000": 3, "declarations-2000": 1, "public_assistance-0": 1, "public_assistance-1000": 5, "disaster_summaries-0": 1}


def test_model_data_follow_from_the_scan(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    pages = spark.read.parquet(f"{tables}/api_pages.parquet")
    model = refresh_model_data(pages, scratch)
    again = refresh_model_data(pages, scratch)
    assert model.count() == again.count() > 0 and model.exceptAll(again).isEmpty()
    assert read_published(spark, scratch, "model_data", model.columns).count() == model.count()
    # One row per landed declaration with a landed summary, which no disaster has twice.
    landed = {name: read_published(spark, scratch, name, ["disasterNumber"]) for name in ("declarations", "disaster_summaries")}
    assert landed["disaster_summaries"].distinct().count() == landed["disaster_summaries"].count()
    assert landed["declarations"].join(landed["disaster_summaries"], "disasterNumber").count() == model.count()
    # A refresh without summaries leaves no model table.
    assert refresh_model_data(pages.where("dataset <> 'disaster_summaries'"), scratch).count() == 0
    assert sorted(published(spark, scratch)) == ["declarations", "public_assistance"]
    assert refresh_model_data(pages.limit(0), f"{scratch}/new").count() == 0 and not os.path.exists(f"{scratch}/new")


def test_tables_are_published_together(spark, scratch):
    table = lambda *values: spark.createDataFrame([(v,) for v in values], "a string")
    assert publish(spark, scratch, {"x": table("1", ""), "y": table("2")}) == {"x": 2, "y": 1}
    before = published(spark, scratch)
    assert publish(spark, scratch, {"x": table()}) == {"x": 0}
    assert published(spark, scratch) == {"y": before["y"]}
    assert os.path.exists(before["x"]["path"])  # for readers that have begun
