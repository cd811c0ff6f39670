"""API page jobs against a plain-Python reading of the same responses."""

import datetime
import json
import os
import re

import pytest

from aftermath import jobs


class Lit(str):
    pass


class IntLit(Lit):
    pass


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    return json.dumps(v)


_INSTANT = re.compile(r"(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2}:\d{2})(\.\d{1,6})?)?Z?")


def parse_instant(text):
    if not isinstance(text, str):
        return None
    m = _INSTANT.fullmatch(text.upper())
    if not m:
        return None
    frac = (m.group(4) or ".")[1:].ljust(6, "0")
    try:
        return datetime.datetime.fromisoformat(f"{m.group(1)} {m.group(3) or '00:00:00'}.{frac}")
    except ValueError:
        return None


def brute_force(rows):
    """Outcomes, scans and records by the retry and end-of-scan rules, row by row."""
    pages = {}
    for r in rows:
        pages.setdefault((r["run_id"], r["skip"]), []).append(r)
    outcome = {}
    for key, attempts in pages.items():
        attempts.sort(key=lambda r: r["attempt"])
        retry = 0
        res = None
        for a in attempts[:5]:
            if a["status"] == 200:
                res = ("ok", a)
                break
            if a["status"] in (429, 503):
                retry += 1
                if retry == 5:
                    res = ("exhausted", a)
                    break
            else:
                res = ("failed", a)
                break
        outcome[key] = res or ("failed", attempts[-1])
    records, complete = [], {}
    runs = {}
    for (run, skip) in pages:
        runs.setdefault(run, []).append(skip)
    for run, skips in runs.items():
        ended_usable = False
        for skip in sorted(skips):
            kind, a = outcome[(run, skip)]
            lst = None
            if kind == "ok" and a["body"] is not None:
                try:
                    doc = json.loads(a["body"], parse_float=Lit, parse_int=IntLit)
                except ValueError:
                    doc = None
                if isinstance(doc, dict):
                    for k, v in doc.items():
                        if k != "metadata" and isinstance(v, list):
                            lst = v
                            break
            if kind != "ok" or not lst:
                ended_usable = kind == "ok"
                break
            for i, rec in enumerate(lst):
                records.append((run, a["dataset"], skip, i, _text(rec.get("disasterNumber")), len(rec), rec))
        complete[run] = ended_usable
    return outcome, records, complete


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_page_records_match_brute_force(spark, tables):
    rows = [r.asDict() for r in spark.read.parquet(f"{tables}/api_pages.parquet").collect()]
    _, records, complete = brute_force(rows)
    expected = sorted((r[0], r[1], r[2], r[3], r[4], r[5], complete[r[0]]) for r in records)
    got = sorted(tuple(r) for r in jobs.page_records(spark, tables).collect())
    assert got == expected


def test_run_summary_matches_brute_force(spark, tables):
    rows = [r.asDict() for r in spark.read.parquet(f"{tables}/api_pages.parquet").collect()]
    outcome, records, complete = brute_force(rows)
    got = {r["run_id"]: r for r in jobs.run_summary(spark, tables).collect()}
    for run in {r["run_id"] for r in rows}:
        mine = got[run]
        assert mine["requests"] == sum(1 for r in rows if r["run_id"] == run)
        assert mine["records"] == sum(1 for r in records if r[0] == run)
        assert mine["complete"] == complete[run]
        assert (mine["stop_skip"] is None) == complete[run]
