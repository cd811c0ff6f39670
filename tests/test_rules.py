"""Parsing and arithmetic rules on hand-made values, including odd ones."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from aftermath.functions.calendar import floor_days
from aftermath.functions.incidents import incident_group
from aftermath.functions.numeric import log1p_cost, ratio_or_zero
from aftermath.functions.parsing import is_missing_text, null_tokens, parse_amount, parse_instant
from aftermath.session import prepare

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _one(spark, values, expr, ddl="x string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_instants(spark):
    values = [
        "2017-08-25T00:00:00.000Z", "2017-08-25", "2017-08-25T01:02:03", "2017-08-25t01:02:03.123456z",
        "2019-02-30T00:00:00.000Z", "2017-08-25T24:00:00", "TBD", "", "N/A", "08/25/2017", None, " 2017-08-25",
        "2017-08-25T00:00:00Z\n", "2017-08-25\n",
    ]
    got = _one(spark, values, parse_instant)
    assert got[:4] == [
        dt.datetime(2017, 8, 25), dt.datetime(2017, 8, 25), dt.datetime(2017, 8, 25, 1, 2, 3),
        dt.datetime(2017, 8, 25, 1, 2, 3, 123456),
    ]
    assert got[4:] == [None] * 10


def test_amounts(spark):
    values = ["323705.3", "1.234567E+06", " 12 ", "-0", "+5", ".5", "oops", "NaN", "N/A", "12d", "1,250.00", "-", "", None, "1e400", "inf", "12.5\n", "12.5\r"]
    got = _one(spark, values, parse_amount)
    assert got[:6] == [323705.3, 1234567.0, 12.0, 0.0, 5.0, 0.5]
    assert got[6:] == [None] * 12


def test_tokens_and_missing(spark):
    values = ["NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A", "TX", " ", "", None, "\x0b\x0c\n", "\u00a0\u3000"]
    assert _one(spark, values, null_tokens)[:14] == [None] * 10 + ["TX", " ", "", None]
    assert _one(spark, values, is_missing_text) == [True] * 10 + [False] + [True] * 5


def test_floor_days(spark):
    rows = [("2020-03-13T12:00:00", "2020-03-13T11:00:00"), ("2020-03-13T23:00:00", "2020-03-14T01:00:00"),
            ("2017-08-23T00:00:00", "2017-09-15T00:00:00"), (None, "2017-09-15T00:00:00")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(floor_days(parse_instant("a"), parse_instant("b"))).collect()]
    assert got == [-1, 0, 23, None]


def test_log_and_ratio(spark):
    df = spark.createDataFrame([(-5.0, 0, 0), (-1.0, 1, 2), (0.0, 1, 0), (899.0, None, 3)], "c double, a long, b long")
    got = df.select(log1p_cost(F.col("c")), ratio_or_zero(F.col("a"), F.col("a") + F.col("b"))).collect()
    assert got[0][0] is None and got[1][0] is None and got[2][0] == 0.0
    assert math.isclose(got[3][0], math.log(900.0))
    assert [r[1] for r in got] == [0.0, 1 / 3, 1.0, 0.0]


def test_incident_groups(spark):
    values = ["Hurricane", "Freezing", "Mud/Landslide", "Toxic Substances", "Tsunami", "hurricane", "Typhoon", None]
    assert _one(spark, values, incident_group) == ["Storm", "Winter", "Earthquake", "Chemical", "Tsunami", "Other", "Other", "Other"]


def test_pages_reach_python_in_small_batches(spark):
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.unset(BATCH_BYTES)
    try:
        prepare(spark)
        bodies = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("body"))
        sizes = bodies.mapInPandas(lambda frames: (pd.DataFrame({"n": [len(f)]}) for f in frames), "n long").collect()
        assert sum(r.n for r in sizes) == 40 and max(r.n for r in sizes) <= 10
        spark.conf.set(BATCH_BYTES, "3m")
        prepare(spark)
        assert spark.conf.get(BATCH_BYTES) == "3m"
    finally:
        spark.conf.unset(BATCH_BYTES) if before is None else spark.conf.set(BATCH_BYTES, before)
