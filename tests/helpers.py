"""Result comparison between a Spark DataFrame and a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "dataset_rows", "landing_lines", "datasources", "analyses", "analysis_datasources", "engine_runs", "healthchecks",
    "healthcheck_results", "snapshot_log", "snapshot_rows", "udfs",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", float(v))
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, dt.datetime):
        return ("4ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("5date", v.isoformat())
    if isinstance(v, dt.timedelta):
        return ("6dur", v.total_seconds())
    if isinstance(v, (list, tuple)):
        return ("7list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return ("8str", str(v))


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "7list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "2num":
            out.append((v[0], round(v[1], 4)))
        else:
            out.append(v)
    return tuple(repr(x) for x in out)


def spark_rows(df):
    return [tuple(r) for r in df.collect()], list(df.columns)


def compare(df, con, sql: str, ordered: bool = False, rel: float = 1e-6):
    """Assert the Spark result equals the SQL result as a multiset (or as a sequence when ``ordered``)."""
    got, cols = spark_rows(df)
    res = con.execute(sql)
    want = res.fetchall()
    want_cols = [d[0] for d in res.description]
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g = [tuple(_norm(v) for v in r) for r in got]
    w = [tuple(_norm(v) for v in r) for r in want]
    if not ordered:
        g.sort(key=_sort_key)
        w.sort(key=_sort_key)
    bad = [(i, a, b) for i, (a, b) in enumerate(zip(g, w)) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
