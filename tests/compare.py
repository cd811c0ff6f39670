"""Compare a Spark result with a DuckDB reference statement as multisets."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("declarations", "disaster_summaries", "public_assistance", "api_pages")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6) if abs(v) < 1e12 else float(f"{v:.9e}")))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, tables_dir: str, sql: str, rel: float = 1e-9):
    """Return a list of problems (empty when the results agree)."""
    names, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} vs sql {names}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(expected):
        problems.append(f"row count differs: spark {len(got)} vs sql {len(expected)}")
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            problems.append(f"row differs: spark {g} vs sql {e}")
            if len(problems) > 5:
                break
    return problems
