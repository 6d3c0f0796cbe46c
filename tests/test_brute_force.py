"""Jobs without a SQL statement of their result, checked against direct Python computations on the same tables."""

import bisect
import csv
import io
import json
import math
import zoneinfo
from collections import Counter, defaultdict, deque

import duckdb
import pytest

from conftest import data_dir
from stepframe.jobs import charts_profiles, dataset_steps, runs_lineage, snapshot_jobs

SF = "sf0.01"


def table(name, sf=SF):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"SELECT * FROM read_parquet('{data_dir(sf)}/{name}.parquet')").fetchdf()


def records(name, sf=SF):
    """Rows as dicts of Python values (null stays None, NaN stays NaN)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    res = con.execute(f"SELECT * FROM read_parquet('{data_dir(sf)}/{name}.parquet')")
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def pyval(v):
    if v is None:
        return None
    try:
        if v != v:
            return "NaN"
    except Exception:
        pass
    return v


# --- lineage ----------------------------------------------------------------------------------

def _graph():
    ds = table("datasources")
    an = set(table("analyses")["analysis_id"])
    uses = {(a, d) for a, d in table("analysis_datasources")[["analysis_id", "datasource_id"]].itertuples(index=False)}
    producer = {r.datasource_id: r.created_by_analysis_id for r in ds.itertuples() if r.created_by_analysis_id is not None}
    internal = {d for d, a in producer.items() if (a, d) in uses}
    nodes = {d: "datasource" for d in ds["datasource_id"]} | {a: "analysis" for a in an}
    visible = {n for n in nodes if n not in internal}
    edges = {(a, d) for d, a in producer.items() if d not in internal} | {(d, a) for a, d in uses}
    edges = {(s, t) for s, t in edges if s in visible and t in visible}
    return nodes, internal, edges


def _bfs(start, adj):
    dist = {start: 0}
    q = deque([start])
    while q:
        x = q.popleft()
        for y in adj.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return dist


def test_lineage_reach_and_downstream(spark):
    nodes, internal, edges = _graph()
    back, fwd = defaultdict(list), defaultdict(list)
    for s, t in edges:
        back[t].append(s)
        fwd[s].append(t)
    want = set()
    for t, kind in nodes.items():
        if kind == "datasource" and t not in internal:
            want |= {(t, n, nodes[n], h) for n, h in _bfs(t, back).items()}
    got = {tuple(r) for r in runs_lineage.lineage_reach(spark, data_dir(SF)).collect()}
    assert got == want
    above = {(t, n, nodes[n], h) for t, kind in nodes.items() if kind == "analysis" for n, h in _bfs(t, back).items()}
    assert {tuple(r) for r in runs_lineage.lineage_upstream_of_analysis(spark, data_dir(SF)).collect()} == above
    main = "00000000-0000-4000-8000-000000000001"
    want_down = {(n, nodes[n], h) for n, h in _bfs(main, fwd).items()}
    assert {tuple(r) for r in runs_lineage.lineage_downstream(spark, data_dir(SF)).collect()} == want_down


# --- saved analyses ---------------------------------------------------------------------------

def test_resolve_disabled_steps_and_tab_graph(spark):
    want, want_graph = set(), set()
    for aid, pdef in table("analyses")[["analysis_id", "pipeline_definition"]].itertuples(index=False):
        tabs = json.loads(pdef)["tabs"]
        for tab in tabs:
            steps = {s["id"]: s for s in tab["steps"]}
            pos = 0
            for s in tab["steps"]:
                if s.get("is_applied") is False:
                    continue
                deps = s.get("depends_on") or []
                p = deps[0] if deps else None
                while p in steps and steps[p].get("is_applied") is False:
                    d = steps[p].get("depends_on") or []
                    p = d[0] if d else None
                valid = len(deps) <= 1 and (not deps or deps[0] in steps)
                want.add((aid, tab["id"], s["id"], p, pos, valid))
                pos += 1
        src = {t["id"]: (t.get("datasource") or {}).get("analysis_tab_id") for t in tabs}
        for t in src:
            seen, cur, cyc = set(), src[t], False
            while cur is not None and cur in src:
                if cur == t:
                    cyc = True
                    break
                if cur in seen:
                    break
                seen.add(cur)
                cur = src[cur]
            want_graph.add((aid, t, len(seen), cyc))
    assert {tuple(r) for r in runs_lineage.resolve_disabled_steps(spark, data_dir(SF)).collect()} == want
    assert {tuple(r) for r in runs_lineage.build_multi_tab(spark, data_dir(SF)).collect()} == want_graph


# --- landing files ----------------------------------------------------------------------------

def _csv_options():
    opts = {}
    for ds_id, st, cfg in sorted(table("datasources")[["datasource_id", "source_type", "config"]].itertuples(index=False)):
        c = json.loads(cfg)
        if st == "file" and c.get("file_type") == "csv":
            opts.setdefault(c["file_path"], c)
    return opts


def _files(fmt, sf=SF):
    lines = table("landing_lines", sf)
    lines = lines[lines.file_format == fmt].drop_duplicates(["file_name", "line_no"])
    out = defaultdict(list)
    for r in lines.sort_values("line_no").itertuples():
        out[r.file_name].append((r.line_no, r.line))
    return out


def _parse_csv_line(line, c):
    rows = list(csv.reader(io.StringIO(line), delimiter=c["delimiter"], quotechar=c.get("quote_char") or '"', strict=True))
    return rows[0] if rows else []


def _record(obj):
    import datetime as dt

    extra = obj.get("extra")
    return (
        obj.get("user_id"), obj.get("username"), obj.get("email"),
        None if obj.get("score") is None else float(obj["score"]),
        None if obj.get("signup_at") is None else dt.datetime.fromisoformat(obj["signup_at"]),
        obj.get("tags"), None if extra is None else json.dumps(extra, separators=(",", ":"), ensure_ascii=False),
    )


# --- snapshots --------------------------------------------------------------------------------

def test_snapshot_compare(spark):
    log = records("snapshot_log")
    rows = records("snapshot_rows")
    by_id = {e["snapshot_id"]: e for e in log}

    def visible(sid):
        out, cur = [], sid
        while cur is not None and cur in by_id:
            out.append(cur)
            e = by_id[cur]
            cur = e["parent_snapshot_id"] if e["operation"] == "append" else None
        return out

    want = set()
    heads = {}
    for e in sorted((e for e in log if e["branch"] == "main"), key=lambda e: (e["committed_at"], e["snapshot_id"])):
        heads[e["datasource_id"]] = e
    for ds, cur in heads.items():
        parent = cur["parent_snapshot_id"]
        if parent is None or parent not in by_id:
            continue
        sides = {}
        for tag, sid in (("old", parent), ("new", cur["snapshot_id"])):
            members = set(visible(sid))
            sides[tag] = (json.loads(by_id[sid]["schema_json"]), [r for r in rows if r["snapshot_id"] in members and r["datasource_id"] == ds])
        for c in ["row_id", "name", "value", "extra"]:
            if c not in sides["old"][0] and c not in sides["new"][0]:
                continue
            rec = [ds, c, c in sides["old"][0], c in sides["new"][0], len(sides["old"][1]), len(sides["new"][1]), len(sides["new"][1]) - len(sides["old"][1])]
            stats = {}
            for tag in ("old", "new"):
                schema, vis = sides[tag]
                if c not in schema:
                    stats[tag] = (None, None, None, None)
                    continue
                nn = [r[c] for r in vis if r[c] is not None]
                stats[tag] = (len(vis) - len(nn), len(set(nn)), None if not nn else str(min(nn)), None if not nn else str(max(nn)))
            rec += [stats["old"][0], stats["new"][0], stats["old"][1], stats["new"][1], stats["old"][2], stats["new"][2], stats["old"][3], stats["new"][3]]
            want.add(tuple(rec))
    got = {tuple(r) for r in snapshot_jobs.snapshot_compare(spark, data_dir(SF)).collect()}
    assert got == want and len(want) > 0


# --- profiles, approximations and samples ------------------------------------------------------

def _nearest(vals, q):
    return vals[int(math.floor((len(vals) - 1) * q + 0.5))]


def test_profile_numeric_and_string(spark):
    recs = records("dataset_rows")
    got = {r["column_name"]: r for r in charts_profiles.profile_numeric(spark, data_dir(SF)).collect()}
    for c in charts_profiles.NUMERIC_COLUMNS:
        col = [r[c] for r in recs]
        vals = [float(v) for v in col if v is not None and not (isinstance(v, float) and math.isnan(v))]
        nans = sum(1 for v in col if isinstance(v, float) and math.isnan(v))
        allv = sorted(vals) + [float("nan")] * nans
        r = got[c]
        assert r["count"] == len(recs) and r["null_count"] == len(recs) - len(allv)
        if not allv:
            continue
        assert r["min"] == min(vals) and r["max"] == max(vals)
        for k, q in (("q25", 0.25), ("q75", 0.75)):
            assert pyval(r[k]) == pyval(_nearest(allv, q))
        lo, hi = min(vals), max(vals)
        if lo < hi:
            w = (hi - lo) / 20
            edges = [lo + i * w for i in range(1, 20)]
            h = Counter(bisect.bisect_right(edges, v) for v in vals)
            assert r["histogram"] == [h.get(i, 0) for i in range(20)]
    sgot = {r["column_name"]: r for r in charts_profiles.profile_string(spark, data_dir(SF)).collect()}
    for c in charts_profiles.STRING_COLUMNS:
        vals = [r[c] for r in recs]
        nn = [v for v in vals if v is not None]
        cnt = Counter(nn)
        top = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:5]
        r = sgot[c]
        assert r["null_count"] == len(vals) - len(nn) and r["unique"] == len(cnt) + (1 if len(nn) < len(vals) else 0)
        assert r["top_values"] == [k for k, _ in top] and r["top_counts"] == [v for _, v in top]
        assert r["max_len"] == max(len(v) for v in nn) and math.isclose(r["avg_len"], sum(len(v) for v in nn) / len(nn))


def test_approximate_jobs_within_bounds(spark):
    df = table("dataset_rows")
    for r in dataset_steps.approx_unique_counts(spark, data_dir(SF)).collect():
        sub = df[df.category.isna()] if r["category"] is None else df[df.category == r["category"]]
        for col, out in (("email", "email_unique_approx"), ("account_id", "account_unique_approx")):
            exact = sub[col].dropna().nunique()
            assert abs(r[out] - exact) <= 0.05 * exact
    for r in charts_profiles.approx_boxplot(spark, data_dir(SF)).collect():
        sub = df[df.grp.isna()] if r["group"] is None else df[df.grp == r["group"]]
        vals = sorted(sub["price"].dropna().tolist())
        n = len(vals)
        for k, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            pos = [i for i, v in enumerate(vals) if v == r[k]]
            target = int(math.floor((n - 1) * q + 0.5))
            assert min(abs(p - target) for p in pos) <= max(1, 0.01 * n)
    runs = table("engine_runs").drop_duplicates("run_id")
    timings = defaultdict(list)
    for t in runs["step_timings"]:
        for k, v in json.loads(t).items():
            timings[k].append(float(v))
    for r in runs_lineage.step_timing_stats(spark, data_dir(SF)).collect():
        vals = sorted(timings[r["step_id"]])
        assert r["runs"] == len(vals) and math.isclose(r["mean_ms"], sum(vals) / len(vals), rel_tol=1e-9)
        for k, q in (("p50_ms", 0.5), ("p95_ms", 0.95)):
            target = round((len(vals) - 1) * q)
            pos = [i for i, v in enumerate(vals) if v == r[k]]
            assert min(abs(p - target) for p in pos) <= max(1, 0.01 * len(vals))


def test_samples_and_caps(spark):
    base = data_dir(SF)
    n = len(table("dataset_rows"))
    a = dataset_steps.sample_fraction(spark, base)
    k = a.count()
    assert abs(k - 0.25 * n) <= 3 * math.sqrt(0.1875 * n) + 0.01 * n
    assert sorted(map(repr, a.collect())) == sorted(map(repr, dataset_steps.sample_fraction(spark, base).collect()))
    src = dataset_steps._rows(spark, base).select("row_id", "account_id", "value", "ingested_at")
    assert a.exceptAll(src).count() == 0
    pts = charts_profiles.chart_scatter_capped(spark, base)
    rows = dataset_steps._rows(spark, base).selectExpr("price as x", "value as y", "category as group")
    assert pts.count() == min(5000, n) and pts.exceptAll(rows).count() == 0
    prof = {r["column_name"]: r for r in charts_profiles.profile_sampled(spark, data_dir("sf0.1")).collect()}
    big = table("dataset_rows", "sf0.1")
    for c in ("price", "age"):
        vals = big[c].dropna().astype(float)
        assert 8000 <= prof[c]["sampled_rows"] <= 12000
        assert abs(prof[c]["null_pct"] - big[c].isna().mean() * 100) <= 1.5
        span = vals.max() - vals.min()
        assert abs(prof[c]["mean"] - vals.mean()) <= 0.05 * abs(vals.mean()) + 0.01 * span
        assert abs(prof[c]["median"] - vals.median()) <= 0.05 * abs(vals.median()) + 0.01 * span
    d = dataset_steps.dedup_any(spark, base)
    keys = table("dataset_rows")[["row_id", "account_id"]].drop_duplicates()
    assert d.count() == len(keys) and d.select("row_id", "account_id").distinct().count() == len(keys)


# --- strings, zones, schema -------------------------------------------------------------------

def _title(s):
    out, prev_word = [], False
    for ch in s.lower():
        import unicodedata

        word = ch.isalnum() or unicodedata.category(ch).startswith("M") or unicodedata.category(ch).startswith("N")
        out.append(ch.upper() if word and not prev_word else ch)
        prev_word = word
    return "".join(out)


def test_title_case_and_zones(spark):
    df = table("dataset_rows")
    names = dict(zip(df.row_id, df.name))
    for r in dataset_steps.str_title_case(spark, data_dir(SF)).collect():
        n = names[r["row_id"]]
        assert r["name_title"] == (None if n is None else _title(n))
    berlin, ny, utc = zoneinfo.ZoneInfo("Europe/Berlin"), zoneinfo.ZoneInfo("America/New_York"), zoneinfo.ZoneInfo("UTC")
    events = dict(zip(df.row_id, df.event_at))
    for r in dataset_steps.tz_normalize(spark, data_dir(SF)).collect():
        e = events[r["row_id"]]
        if e is None or e != e:
            assert r["event_utc"] is None
            continue
        local = e.to_pydatetime().replace(tzinfo=berlin, fold=0)
        from datetime import datetime, timezone

        inst = datetime.fromtimestamp(local.timestamp(), timezone.utc)
        assert r["event_utc"] == inst.astimezone(utc).replace(tzinfo=None)
        assert r["event_ny"] == inst.astimezone(ny).replace(tzinfo=None)


def test_schema_info(spark):
    got = charts_profiles.schema_info(spark, data_dir(SF)).orderBy("position").collect()
    assert [r["column_name"] for r in got] == charts_profiles.DATASET_COLUMNS
    assert all(r["nullable"] and r["row_count"] == len(table("dataset_rows")) for r in got)
    assert got[0]["dtype"] == "bigint" and got[14]["dtype"] == "array<string>" and got[0]["sample_value"] is not None


@pytest.mark.parametrize("job", ["run_saved_analysis", "preview_analysis_step", "plan_text"])
def test_open_output_jobs_run(spark, job):
    rows = getattr(runs_lineage, job)(spark, data_dir(SF)).collect()
    assert rows
