"""Step lists, lineage, versioned tables, landing readers, checks, declared functions and model calls."""

import csv
import datetime as dt
import io
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from stepframe.functions import udfs
from stepframe.jobs import runs_lineage
from stepframe.operators import checks
from stepframe.plans import lineage
from stepframe.tables.upsert import CurrentStateTable


def step(sid, typ, config, deps=(), applied=True):
    return {"id": sid, "type": typ, "config": config, "depends_on": list(deps), "is_applied": applied}


# --- step lists -------------------------------------------------------------------------------


# --- lineage ----------------------------------------------------------------------------------

def test_lineage_reach_hides_internal_nodes(spark):
    ds = spark.createDataFrame(
        [("s1", None), ("s2", None), ("mid", "a1"), ("out1", "a1"), ("out2", "a2")], "datasource_id string, created_by_analysis_id string"
    )
    an = spark.createDataFrame([("a1",), ("a2",)], "analysis_id string")
    uses = spark.createDataFrame([("a1", "s1"), ("a1", "mid"), ("a2", "out1"), ("a2", "s2")], "analysis_id string, datasource_id string")
    kinds = dict((r[0], r[1]) for r in lineage.classify(ds, uses).select("datasource_id", "node_kind").collect())
    assert kinds == {"s1": "source", "s2": "source", "mid": "internal", "out1": "output", "out2": "output"}
    nodes, edges = lineage.edges(ds, an, uses)
    starts = spark.createDataFrame([("out2",)], "start_id string")
    got = {r["node_id"]: r["hops"] for r in lineage.reach(starts, edges, "upstream").collect()}
    assert got == {"out2": 0, "a2": 1, "out1": 2, "s2": 2, "a1": 3, "s1": 4}
    down = {r["node_id"]: r["hops"] for r in lineage.reach(spark.createDataFrame([("s1",)], "start_id string"), edges, "downstream").collect()}
    assert down == {"s1": 0, "a1": 1, "out1": 2, "a2": 3, "out2": 4}


# --- versioned tables -------------------------------------------------------------------------


def test_current_state_table_restart(spark):
    folder = tempfile.mkdtemp(prefix="state-", dir=os.environ.get("TMPDIR", "/tmp"))
    rows = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 5), 1.0), (1, dt.datetime(2024, 1, 2, 5), 2.0), (2, dt.datetime(2024, 1, 1, 6), 3.0),
         (1, dt.datetime(2024, 1, 2, 5), 0.5), (2, dt.datetime(2024, 1, 3, 1), None)],
        "row_id long, ingested_at timestamp_ntz, value double",
    )
    day = F.date_format("ingested_at", "yyyy-MM-dd")
    t = CurrentStateTable(spark, folder, ["row_id"], ["ingested_at", "value"])
    first = t.merge(rows.where(F.col("ingested_at") < F.lit("2024-01-02").cast("timestamp_ntz")), day)
    again = CurrentStateTable(spark, folder, ["row_id"], ["ingested_at", "value"])
    rest = again.merge(rows, day)  # a restart re-reads everything; committed days are skipped
    assert first == ["2024-01-01"] and rest == ["2024-01-02", "2024-01-03"]
    assert sorted(tuple(r) for r in again.read().collect()) == [(1, dt.datetime(2024, 1, 2, 5), 2.0), (2, dt.datetime(2024, 1, 3, 1), None)]


# --- landing readers --------------------------------------------------------------------------

def _python_csv(lines, opts):
    out = []
    for no, line in lines:
        if no <= opts.skip_rows + (1 if opts.has_header else 0) or line == "":
            continue
        fields = next(csv.reader(io.StringIO(line), delimiter=opts.delimiter, quotechar=opts.quote_char, strict=True))
        out.append((no, fields))
    return out


# --- checks, functions, model calls and delivery ----------------------------------------------

def test_checks_in_one_pass(spark):
    df = spark.createDataFrame([(1, "a", 10.0), (2, None, 20.0), (3, "c", 30.0), (4, "d", 40.0), (5, "e", 50.0)], "id long, name string, value double")
    defs = [
        {"check_id": "rc", "check_type": "row_count", "config": {"min_rows": 1, "max_rows": 4}, "critical": True},
        {"check_id": "cn", "check_type": "column_null", "config": {"column": "name", "threshold": 20}, "critical": False},
        {"check_id": "cu", "check_type": "column_unique", "config": {"column": "name"}, "critical": False},
        {"check_id": "cr", "check_type": "column_range", "config": {"column": "value", "min": 10, "max": 45}, "critical": False},
        {"check_id": "np", "check_type": "null_percentage", "config": {"threshold": -1}, "critical": False},
        {"check_id": "dp", "check_type": "duplicate_percentage", "config": {"columns": ["id", "id"]}, "critical": False},
        {"check_id": "mc", "check_type": "column_null", "config": {"column": "nope"}, "critical": False},
        {"check_id": "uk", "check_type": "mystery", "config": {}, "critical": False},
    ]
    res = {r[0]: r for r in checks.evaluate_checks(df, defs)}
    assert res["rc"][3] is False and res["cn"][3] is True and res["cn"][4] == 20.0
    assert res["cu"][3] is True and res["cu"][4] == 5.0 and res["cr"][3] is False and res["cr"][4] == 10.0
    assert res["np"][3] is False and res["dp"][3] is True and res["mc"][3] is False and res["uk"][3] is False
    s = checks.gate_summary(list(res.values()))
    assert s["status"] == "aborted" and s["summary"] == "5/8 failed" and s["critical_failed"] == 1


def test_declared_functions_and_forbidden_code(spark):
    fn = udfs.declared_udf("def f(s):\n    return len((s or '').split())", "Int64", 1)
    df = spark.createDataFrame([("a b  c",), (None,)], "s string")
    assert [r[0] for r in df.select(fn(F.col("s"))).collect()] == [3, 0]
    # made-up catalog entries that must be refused
    for code in ["import os\ndef f(s):\n    return os.getcwd()", "def f(s):\n    return open('x').read()", "def f(s):\n    return s.__class__"]:
        with pytest.raises(udfs.ForbiddenCode):
            udfs.compile_function(code)
    assert udfs.compile_function("import re\ndef f(s):\n    return re.sub('a', 'b', s)")("aa") == "bb"


def test_jobs_run_on_smallest_tables(spark):
    from stepframe.jobs import charts_profiles, dataset_steps

    base = data_dir("sf0.001")
    assert dataset_steps.run_step_list(spark, base).count() > 0
    prof = charts_profiles.profile_numeric(spark, base).collect()
    assert [r["column_name"] for r in prof] == charts_profiles.NUMERIC_COLUMNS
    assert all(len(r["histogram"]) in (0, 1, 20) for r in prof)


def test_current_state_compaction_keeps_the_state(spark):
    folder = tempfile.mkdtemp(prefix="state-", dir=os.environ.get("TMPDIR", "/tmp"))
    rows = spark.createDataFrame(
        [(k % 7, dt.datetime(2024, 1, 1 + k % 5, k % 3), float(k)) for k in range(60)],
        "row_id long, ingested_at timestamp_ntz, value double",
    )
    day = F.date_format("ingested_at", "yyyy-MM-dd")
    t = CurrentStateTable(spark, folder, ["row_id"], ["ingested_at", "value"])
    t.merge(rows.where(F.col("ingested_at") < F.lit("2024-01-03").cast("timestamp_ntz")), day)
    before = sorted(tuple(r) for r in t.read().collect())
    t.compact()
    assert sorted(tuple(r) for r in t.read().collect()) == before
    t.merge(rows, day)
    fresh = CurrentStateTable(spark, tempfile.mkdtemp(prefix="state-", dir=os.environ.get("TMPDIR", "/tmp")), ["row_id"], ["ingested_at", "value"])
    fresh.merge(rows, day)
    assert sorted(tuple(r) for r in t.read().collect()) == sorted(tuple(r) for r in fresh.read().collect())


def test_file_uris_map_to_local_paths():
    from stepframe.session import local_path

    assert local_path("file:/tmp/a") == "/tmp/a" and local_path("file:///tmp/a") == "/tmp/a"
    assert local_path("/tmp/a") == "/tmp/a" and local_path("hdfs://nn/a") is None


def saved_tables(spark, folder, copies):
    """Tables of ``copies`` times three sources, a CSV file, a record file and a stored table, each read by an analysis of two tabs."""
    sources, files, log, rows, saved = [], [], [], [], []
    for k in range(copies):
        files += [(f"{k}.csv", "csv", n, line) for n, line in enumerate(["# made", "Town;n;N", f"Oslo;{k};2024-01-02", '"a;b";;'], 1) for _ in range(2)]
        files += [(f"{k}.nd", "ndjson", n, line) for n, line in enumerate([f'{{"n": {k}, "on": "2024-01-02"}}', '{"N": [1], "on": null}', "{} {}"], 1)]
        log += [(f"t{k}", 10 * k + 1, None, "append", "main"), (f"t{k}", 10 * k + 2, 10 * k + 1, "append", "main"), (f"t{k}", 10 * k + 3, None, "append", "dev")]
        rows += [(f"t{k}", 10 * k + n, n, "x", n) for n in (1, 2, 3)]
        sources += [
            (f"c{k}", "file", {"file_type": "csv", "file_path": f"{k}.csv", "delimiter": ";", "skip_rows": 1}),
            (f"r{k}", "file", {"file_type": "ndjson", "file_path": f"{k}.nd"}),
            (f"t{k}", "iceberg", {"branch": "main"}),
        ]
    sources.append(("bad", "file", {"file_type": "csv", "file_path": "0.csv", "delimiter": "::"}))
    for name, _, _ in sources:
        tabs = [{"id": "all", "datasource": {"datasource_id": name}, "steps": []}, {"id": "fails", "datasource": {"datasource_id": name}, "steps": [{"id": "s", "type": "none"}]}]
        saved.append((f"of {name}", json.dumps({"tabs": tabs})))
    schema = json.dumps(dict.fromkeys(("name", "value"), "x"))
    for name, data, types in (
        ("datasources", [(i, kind, json.dumps(config)) for i, kind, config in sources], "datasource_id string, source_type string, config string"),
        ("analyses", saved, "analysis_id string, pipeline_definition string"),
        ("landing_lines", files, "file_name string, file_format string, line_no long, line string"),
        ("snapshot_log", [(*r, schema, dt.datetime(2024, 1, 1)) for r in log], "datasource_id string, snapshot_id long, parent_snapshot_id long, operation string, branch string, schema_json string, committed_at timestamp_ntz"),
        ("snapshot_rows", [(*r, None) for r in rows], "datasource_id string, snapshot_id long, row_id long, name string, value long, extra string"),
        ("dataset_rows", [(1,)], "row_id long"),
    ):
        spark.createDataFrame(data, types).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder, {i: config for i, _, config in sources}


def test_saved_analyses_read_their_sources_in_common_jobs(spark, tmp_path):
    jobs = lambda: set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    ran = []
    for copies in (1, 12):
        folder, configs = saved_tables(spark, str(tmp_path / str(copies)), copies)
        before = jobs()
        found = runs_lineage.run_saved_analysis(spark, folder)
        ran.append(len(jobs() - before))
        got = {(r.analysis_id, r.tab_id): (r.status, r.row_count, r.columns) for r in found.collect()}
        for k in range(copies):
            assert got[f"of c{k}", "all"] == ("success", 2, ["Town", "n", "N_1"])
            assert got[f"of r{k}", "all"] == ("success", 2, ["N", "n_1", "on"])
            assert got[f"of t{k}", "all"] == ("success", 2, ["row_id", "name", "value", "extra"])
            assert got[f"of c{k}", "fails"][0] == "failed"
        assert got["of bad", "all"][0] == "failed" and len(got) == 6 * copies + 2
        pages = {(r.analysis_id, r.tab_id): r for r in runs_lineage.preview_analysis_step(spark, folder).collect()}
        assert sorted(map(json.loads, pages[f"of t{copies - 1}", "all"].page_rows), key=str) == [{"row_id": n, "name": "x", "value": n} for n in (1, 2)]
    # a few jobs for each result, none to find out about each source
    assert ran[1] - ran[0] < 2 * 33
    resolve = runs_lineage.source_resolver(spark, folder, set(configs))
    for name in ("c3", "r3"):
        alone = runs_lineage.file_source(spark, folder, configs[name])
        assert resolve(name).dtypes == alone.dtypes and sorted(resolve(name).collect(), key=str) == sorted(alone.collect(), key=str)
    before = jobs()
    assert len(resolve("c5").columns) == 3 and len(resolve("r5").columns) == 3 and len(resolve("t5").columns) == 4
    assert jobs() == before
