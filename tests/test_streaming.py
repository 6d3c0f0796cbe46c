"""Streams: NDJSON ingest survives a restart and a re-delivered file; run-log totals count each run once."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from stepframe.streaming import landing_ingest, run_log


def _write(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_ndjson_ingest_exactly_once_across_restart(spark):
    work = tempfile.mkdtemp(prefix="ingest-", dir=os.environ.get("TMPDIR", "/tmp"))
    src, table, ckpt = f"{work}/in", f"{work}/table", f"{work}/ckpt"
    os.makedirs(src)
    # made-up records for the test, with one broken line
    a = [json.dumps({"user_id": i, "username": f"u{i}"}) for i in range(3)] + ['{"user_id": "x"}']
    b = [json.dumps({"user_id": 10 + i, "tags": ["t"]}) for i in range(2)]
    _write(src, "a.ndjson", a, 1_700_000_000)
    checks = [{"check_id": "rows", "check_type": "row_count", "config": {"max_rows": 1000}, "critical": True}]
    landing_ingest.start(spark, f"{src}/*.ndjson", table, ckpt, checks=checks, file_name=lambda p: F.element_at(F.split(p, "/"), -1)).awaitTermination()
    _write(src, "b.ndjson", b, 1_700_000_010)
    _write(src, "a-again.ndjson", a, 1_700_000_020)  # the same file delivered a second time under another name

    def name(p):
        return F.regexp_replace(F.element_at(F.split(p, "/"), -1), "-again", "")

    landing_ingest.start(spark, f"{src}/*.ndjson", table, ckpt, checks=checks, file_name=name).awaitTermination()
    got = sorted((r["file_name"], r["line_no"], r["user_id"]) for r in landing_ingest.read_table(spark, table).collect())
    assert got == [("a.ndjson", 1, 0), ("a.ndjson", 2, 1), ("a.ndjson", 3, 2), ("b.ndjson", 1, 10), ("b.ndjson", 2, 11)]
    quarantined = spark.read.parquet(f"{table}/quarantine").select("line_no").collect()
    assert [r[0] for r in quarantined] == [4, 4]  # the broken line, once per delivery


def test_run_log_totals_count_runs_once(spark):
    work = tempfile.mkdtemp(prefix="runs-", dir=os.environ.get("TMPDIR", "/tmp"))
    src, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    schema = run_log.RUN_SCHEMA
    t = dt.datetime(2024, 1, 1, 10)
    rows = [
        ("r1", "a", "d", "preview", "success", "{}", None, None, t, None, 10, "{}", None, 1.0, None, "user"),
        ("r2", "a", "d", "preview", "success", "{}", None, None, t, None, None, "{}", None, 1.0, None, "user"),
        ("r3", "a", "d", "preview", "failed", "{}", None, None, t + dt.timedelta(days=1), None, None, "{}", None, 0.0, None, "user"),
    ]
    first = spark.createDataFrame(rows[:2], schema)
    late = spark.createDataFrame([rows[0], rows[2]], schema)  # a copy of r1 arrives late beside r3
    first.coalesce(1).write.parquet(f"{src}/p=1")
    late.coalesce(1).write.parquet(f"{src}/p=2")
    run_log.start(spark, f"{src}/p=*/*.parquet", out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in run_log.read_result(spark, out).collect())
    assert got == [(dt.date(2024, 1, 1), "preview", "success", 2, 10, 10), (dt.date(2024, 1, 2), "preview", "failed", 1, 0, None)]
