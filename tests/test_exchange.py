"""CSV exchange and the model-data job's input handling."""

import datetime as dt

import pytest
from aftermath.sources.csv import read_typed_csv, write_csv


def test_csv_round_trip_keeps_nulls_blanks_and_precision(spark, scratch):
    # Made-up values for the test, chosen to stress quoting and whitespace.
    rows = [
        ("a", "", 0.1 + 0.2, dt.datetime(2020, 1, 2, 3, 4, 5, 123456), 1),
        (None, 'say "hi"', -0.0, None, None),
        ("\x00", "\x00\x00 b", 1.5, None, 3),
        ("NV ", "line\nbreak, comma", 1e300, dt.datetime(1999, 12, 31), 2),
    ]
    schema = "s string, t string, d double, ts timestamp_ntz, n bigint"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch}/out")
    back = read_typed_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
