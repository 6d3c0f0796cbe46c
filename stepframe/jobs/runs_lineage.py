"""Run-log analysis, lineage and saved-analysis jobs.

``*_SQL`` constants state the expected results in SQL over the same tables.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins, ordering
from ..operators.ordered import ordered_index
from ..plans import analyses as an
from ..plans import lineage
from ..plans.pipeline import plan_text as explain_plans
from ..session import load, parted, workspace_dir
from ..sources import discovery, landing
from ..sources.sqlview import run_query
from ..tables import snapshots as snap

MAIN_DATASOURCE = "00000000-0000-4000-8000-000000000001"
RESULT_TYPE = "struct<row_count:bigint,schema:map<string,string>>"
#: Saved analyses whose tabs run as one job, and jobs of this kind at the same time.
AT_ONCE, JOBS = 8, 8


def _runs(spark: SparkSession, base: str) -> DataFrame:
    """The run log with re-delivered copies removed (copies are identical rows)."""
    return load(spark, base, "engine_runs").dropDuplicates(["run_id"])


# --- run log ----------------------------------------------------------------------------------

def run_log_query(spark: SparkSession, base: str) -> DataFrame:
    """Failed previews of the main dataset, newest first, first page of 50, with the total."""
    # copies of a run are equal, so the filter may come first and reach the scan
    runs = load(spark, base, "engine_runs").where(
        (F.col("kind") == "preview") & (F.col("status") == "failed") & (F.col("datasource_id") == MAIN_DATASOURCE)
    ).dropDuplicates(["run_id"])
    page = ordering.preview_page(runs, [("created_at", "desc"), "run_id"], offset=0, limit=50, position="position", total="total")
    return page.select(F.col("position").cast("int").alias("position"), "run_id", "analysis_id", "created_at", "error_message", "current_step", "total")


RUN_LOG_QUERY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM engine_runs WHERE kind = 'preview' AND status = 'failed' AND datasource_id = '{MAIN_DATASOURCE}')
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY created_at DESC, run_id) - 1 AS INTEGER) AS position, run_id, analysis_id,
  created_at, error_message, current_step, count(*) OVER () AS total FROM r) WHERE position < 50
"""


def _consecutive_runs(spark: SparkSession, base: str) -> DataFrame:
    """Each successful analysis run beside the previous run of the same analysis and kind.

    Positions come from the distributed ordered index, so a hot analysis is not
    ranked in a single task; pairs are then an equi-join on (analysis, kind, position).
    """
    runs = _runs(spark, base).where((F.col("status") == "success") & F.col("analysis_id").isNotNull())
    runs = runs.select(
        "run_id", "analysis_id", "kind", "created_at", "duration_ms", "step_timings",
        F.from_json("result_json", RESULT_TYPE).alias("result"),
    )
    idx = ordered_index(runs, ["created_at", "run_id"], partition_by=["analysis_id", "kind"], out="pos")
    prev = idx.select(
        "analysis_id", "kind", (F.col("pos") + 1).alias("pos"), F.col("run_id").alias("previous_run_id"),
        F.col("result").alias("prev_result"), F.col("duration_ms").alias("prev_duration_ms"), F.col("step_timings").alias("prev_step_timings"),
    )
    return idx.join(prev, ["analysis_id", "kind", "pos"])


def run_schema_diff(spark: SparkSession, base: str) -> DataFrame:
    """Columns added, removed or retyped between consecutive successful runs of an analysis and kind."""
    pairs = _consecutive_runs(spark, base)
    old, new = F.col("prev_result.schema"), F.col("result.schema")
    cols = F.array_distinct(F.concat(F.coalesce(F.map_keys(new), F.array()), F.coalesce(F.map_keys(old), F.array())))
    ex = pairs.select("run_id", "previous_run_id", old.alias("o"), new.alias("n"), F.explode(cols).alias("column_name"))
    o, n = F.col("o")[F.col("column_name")], F.col("n")[F.col("column_name")]
    change = F.when(o.isNull(), "added").when(n.isNull(), "removed").when(o != n, "type_changed")
    return ex.select("run_id", "previous_run_id", "column_name", change.alias("change"), o.alias("old_type"), n.alias("new_type")).where(
        F.col("change").isNotNull()
    )


_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT * FROM engine_runs WHERE status = 'success' AND analysis_id IS NOT NULL),
o AS (SELECT *, lag(run_id) OVER w AS previous_run_id, lag(result_json) OVER w AS prev_result, lag(duration_ms) OVER w AS prev_duration,
        lag(step_timings) OVER w AS prev_timings
      FROM r WINDOW w AS (PARTITION BY analysis_id, kind ORDER BY created_at, run_id)),
p AS (SELECT * FROM o WHERE previous_run_id IS NOT NULL)
"""

RUN_SCHEMA_DIFF_SQL = _PAIRS_SQL + """,
k AS (SELECT run_id, previous_run_id, CAST(result_json AS JSON) -> 'schema' AS nj, CAST(prev_result AS JSON) -> 'schema' AS oj FROM p),
c AS (SELECT run_id, previous_run_id, nj, oj, unnest(list_distinct(list_concat(coalesce(json_keys(nj), []), coalesce(json_keys(oj), []))))
        AS column_name FROM k),
d AS (SELECT run_id, previous_run_id, column_name, json_extract_string(oj, '$."' || column_name || '"') AS old_type,
        json_extract_string(nj, '$."' || column_name || '"') AS new_type FROM c)
SELECT run_id, previous_run_id, column_name,
  CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'type_changed' END AS change, old_type, new_type
FROM d WHERE old_type IS DISTINCT FROM new_type
"""


TIMINGS_TYPE = "map<string,double>"


def run_compare(spark: SparkSession, base: str) -> DataFrame:
    """Per pair of consecutive runs and step: timings, delta in ms and percent, row and duration deltas."""
    pairs = _consecutive_runs(spark, base)
    nt, ot = F.from_json("step_timings", TIMINGS_TYPE), F.from_json("prev_step_timings", TIMINGS_TYPE)
    p = pairs.select(
        "run_id", nt.alias("nt"), ot.alias("ot"),
        (F.col("result.row_count") - F.col("prev_result.row_count")).alias("row_delta"),
        (F.col("duration_ms") - F.col("prev_duration_ms")).alias("duration_delta"),
    )
    keys = F.array_distinct(F.concat(F.coalesce(F.map_keys("nt"), F.array()), F.coalesce(F.map_keys("ot"), F.array())))
    ex = p.select("run_id", "nt", "ot", "row_delta", "duration_delta", F.explode(keys).alias("step_id"))
    b, n = F.col("ot")[F.col("step_id")], F.col("nt")[F.col("step_id")]
    delta = n - b
    pct = F.when((b > 0) & delta.isNotNull(), F.bround(delta / b * 100, 1))
    return ex.select("run_id", "step_id", b.alias("base_ms"), n.alias("new_ms"), delta.alias("delta_ms"), pct.alias("delta_pct"), "row_delta", "duration_delta")


RUN_COMPARE_SQL = _PAIRS_SQL + """,
k AS (SELECT run_id, CAST(step_timings AS JSON) AS nt, CAST(prev_timings AS JSON) AS ot,
        CAST(json_extract(result_json, '$.row_count') AS BIGINT) - CAST(json_extract(prev_result, '$.row_count') AS BIGINT) AS row_delta,
        duration_ms - prev_duration AS duration_delta FROM p),
s AS (SELECT run_id, nt, ot, row_delta, duration_delta,
        unnest(list_distinct(list_concat(coalesce(json_keys(nt), []), coalesce(json_keys(ot), [])))) AS step_id FROM k),
v AS (SELECT run_id, step_id, CAST(json_extract(ot, '$."' || step_id || '"') AS DOUBLE) AS base_ms,
        CAST(json_extract(nt, '$."' || step_id || '"') AS DOUBLE) AS new_ms, row_delta, duration_delta FROM s)
SELECT run_id, step_id, base_ms, new_ms, new_ms - base_ms AS delta_ms,
  CASE WHEN base_ms > 0 AND new_ms IS NOT NULL THEN round_even((new_ms - base_ms) / base_ms * 100, 1) END AS delta_pct,
  row_delta, duration_delta FROM v
"""


def step_timing_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per step: run count, exact mean and approximate median and 95th percentile (rank error 1e-4 of n)."""
    runs = _runs(spark, base)
    t = runs.select(F.explode(F.from_json("step_timings", TIMINGS_TYPE)).alias("step_id", "ms"))
    out = t.groupBy("step_id").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("ms").alias("mean_ms"), F.percentile_approx("ms", [0.5, 0.95], 10000).alias("_p")
    )
    return out.select("step_id", "runs", "mean_ms", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"))


def join_runs_analyses(spark: SparkSession, base: str) -> DataFrame:
    """Run rows with their analysis (left join; clashing names suffixed; null keys never match)."""
    out = joins.join(load(spark, base, "engine_runs"), load(spark, base, "analyses"), ["analysis_id"], ["analysis_id"], "left")
    return out.select("run_id", "analysis_id", "status", "name", "status_right", "created_at_right")


JOIN_RUNS_ANALYSES_SQL = """
SELECT r.run_id, r.analysis_id, r.status, a.name, a.status AS status_right, a.created_at AS created_at_right
FROM engine_runs r LEFT JOIN analyses a ON r.analysis_id = a.analysis_id
"""


def join_full_checks_results(spark: SparkSession, base: str) -> DataFrame:
    """Checks beside their results; checks without results and results of unknown checks both kept."""
    out = joins.join(load(spark, base, "healthchecks"), load(spark, base, "healthcheck_results"), ["check_id"], ["healthcheck_id"], "full")
    return out.select("check_id", "healthcheck_id", "check_type", "passed", "checked_at")


JOIN_FULL_CHECKS_RESULTS_SQL = """
SELECT c.check_id, r.healthcheck_id, c.check_type, r.passed, r.checked_at
FROM healthchecks c FULL OUTER JOIN healthcheck_results r ON c.check_id = r.healthcheck_id
"""


def join_semi_anti(spark: SparkSession, base: str) -> DataFrame:
    """Datasources some analysis uses (semi join) and those none uses (anti join), flagged."""
    ds = load(spark, base, "datasources").select("datasource_id", "name")
    uses = load(spark, base, "analysis_datasources")
    used = joins.join(ds, uses, ["datasource_id"], ["datasource_id"], "semi").withColumn("used", F.lit(True))
    unused = joins.join(ds, uses, ["datasource_id"], ["datasource_id"], "anti").withColumn("used", F.lit(False))
    return used.unionByName(unused)


JOIN_SEMI_ANTI_SQL = """
SELECT datasource_id, name, datasource_id IN (SELECT datasource_id FROM analysis_datasources) AS used FROM datasources
"""


# --- lineage ----------------------------------------------------------------------------------

def lineage_classify(spark: SparkSession, base: str) -> DataFrame:
    """Every datasource as source, output or internal intermediate, with producer and consumer count."""
    return lineage.classify(load(spark, base, "datasources"), load(spark, base, "analysis_datasources"))


LINEAGE_CLASSIFY_SQL = """
SELECT d.datasource_id,
  CASE WHEN d.created_by_analysis_id IS NOT NULL AND EXISTS (SELECT 1 FROM analysis_datasources u
         WHERE u.datasource_id = d.datasource_id AND u.analysis_id = d.created_by_analysis_id) THEN 'internal'
       WHEN d.created_by_analysis_id IS NOT NULL THEN 'output' ELSE 'source' END AS node_kind,
  d.created_by_analysis_id AS producer,
  (SELECT count(DISTINCT u.analysis_id) FROM analysis_datasources u WHERE u.datasource_id = d.datasource_id) AS consumers
FROM datasources d
"""


def _graph(spark, base):
    return lineage.edges(load(spark, base, "datasources"), load(spark, base, "analyses"), load(spark, base, "analysis_datasources"))


def lineage_reach(spark: SparkSession, base: str) -> DataFrame:
    """For every non-internal datasource: every node upstream of it with the shortest hop count."""
    nodes, e = _graph(spark, base)
    starts = nodes.where((F.col("node_type") == "datasource") & ~F.col("internal")).select(F.col("node_id").alias("start_id"))
    found = lineage.reach(starts, e, "upstream")
    out = found.join(nodes.select("node_id", "node_type"), "node_id")
    return out.select(F.col("start_id").alias("target_id"), "node_id", "node_type", F.col("hops").cast("int").alias("hops"))


def lineage_downstream(spark: SparkSession, base: str) -> DataFrame:
    """Everything downstream of the main dataset with the shortest hop count."""
    nodes, e = _graph(spark, base)
    starts = spark.createDataFrame([(MAIN_DATASOURCE,)], "start_id string").join(
        nodes.where(~F.col("internal")).select(F.col("node_id").alias("start_id")), "start_id", "left_semi"
    )
    found = lineage.search(starts, e)
    out = found.join(nodes.select("node_id", "node_type"), "node_id")
    return out.select("node_id", "node_type", F.col("hops").cast("int").alias("hops"))


def lineage_upstream_of_analysis(spark: SparkSession, base: str) -> DataFrame:
    """For every analysis: every node that its results depend on with the shortest hop count, itself included."""
    nodes, e = _graph(spark, base)
    found = lineage.reach(load(spark, base, "analyses").select(F.col("analysis_id").alias("start_id")), e, "upstream")
    out = found.join(nodes.select("node_id", "node_type"), "node_id")
    return out.select(F.col("start_id").alias("target_id"), "node_id", "node_type", F.col("hops").cast("int").alias("hops"))


def build_order(spark: SparkSession, base: str) -> DataFrame:
    """For every analysis: how many analyses' outputs it reads, and the wave in which a rebuild of all can build it.

    Analyses of one wave can be built at the same time. Those on a dependency cycle, or behind one, have no wave.
    """
    known = load(spark, base, "analyses").select("analysis_id")
    makers = load(spark, base, "datasources").select("datasource_id", F.col("created_by_analysis_id").alias("needed"))
    uses = load(spark, base, "analysis_datasources").join(known, "analysis_id", "left_semi")
    needs = uses.join(makers, "datasource_id").select(F.col("analysis_id").alias("node"), "needed").distinct()
    needs = needs.join(known, F.col("needed") == F.col("analysis_id"), "left_semi")
    counts = needs.groupBy(F.col("node").alias("analysis_id")).agg(F.count(F.lit(1)).alias("depends_on"))
    placed = lineage.waves(needs).withColumnRenamed("node", "analysis_id")
    return known.join(counts, "analysis_id", "left").join(placed, "analysis_id", "left").select(
        "analysis_id", F.coalesce("depends_on", F.lit(0)).alias("depends_on"), F.when(F.col("depends_on").isNull(), 0).otherwise(F.col("wave")).alias("wave")
    )


def stale_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Every output table with its last build and the last refresh of its analysis's other sources; stale if that is later.

    An analysis's latest refresh and the latest of any other source are enough for all its outputs, so outputs are never
    paired with sources.
    """
    refreshed = load(spark, base, "engine_runs").where(
        (F.col("status") == "success") & F.col("kind").isin("datasource_create", "datasource_update")
    ).groupBy("datasource_id").agg(F.max("created_at").alias("at"))
    inputs = load(spark, base, "analysis_datasources").join(refreshed, "datasource_id")
    newest = inputs.groupBy("analysis_id").agg(F.max(F.struct("at", "datasource_id")).alias("newest"))
    others = inputs.join(newest, "analysis_id").where(F.col("datasource_id") != F.col("newest.datasource_id"))
    second = others.groupBy("analysis_id").agg(F.max("at").alias("second"))
    built = load(spark, base, "snapshot_log").where("branch = 'main'").groupBy("datasource_id").agg(F.max("committed_at").alias("last_built"))
    outputs = load(spark, base, "datasources").where("created_by_analysis_id is not null").select("datasource_id", F.col("created_by_analysis_id").alias("analysis_id"))
    found = outputs.join(newest, "analysis_id", "left").join(second, "analysis_id", "left").join(built, "datasource_id", "left")
    update = F.when(F.col("newest.datasource_id") == F.col("datasource_id"), F.col("second")).otherwise(F.col("newest.at"))
    late = update.isNotNull() & (F.col("last_built").isNull() | (F.col("last_built") < update))
    return found.select("datasource_id", "last_built", update.alias("last_input_update"), late.alias("stale"))


STALE_OUTPUTS_SQL = """
WITH r AS (SELECT datasource_id, max(created_at) AS at FROM engine_runs
  WHERE status = 'success' AND kind IN ('datasource_create', 'datasource_update') GROUP BY datasource_id),
o AS (SELECT d.datasource_id,
  (SELECT max(committed_at) FROM snapshot_log s WHERE s.datasource_id = d.datasource_id AND s.branch = 'main') AS last_built,
  (SELECT max(r.at) FROM analysis_datasources u JOIN r ON r.datasource_id = u.datasource_id
   WHERE u.analysis_id = d.created_by_analysis_id AND u.datasource_id <> d.datasource_id) AS last_input_update
  FROM datasources d WHERE d.created_by_analysis_id IS NOT NULL)
SELECT *, last_input_update IS NOT NULL AND (last_built IS NULL OR last_built < last_input_update) AS stale FROM o
"""


# --- saved analyses ---------------------------------------------------------------------------

def resolve_disabled_steps(spark: SparkSession, base: str) -> DataFrame:
    """Every applied step of every saved tab with its resolved parent, position and validity."""
    return an.resolve_tabs(load(spark, base, "analyses"))


def build_multi_tab(spark: SparkSession, base: str) -> DataFrame:
    """Per tab: how many tabs it reads transitively and whether it reads itself (build order inputs)."""
    return an.tab_dependencies(load(spark, base, "analyses"))


def plan_text(spark: SparkSession, base: str) -> DataFrame:
    """Unoptimized, optimized and physical plan text at every step of the fixed step list over the main dataset."""
    from ..plans.pipeline import run_steps
    from .dataset_steps import STEP_LIST

    src = load(spark, base, "dataset_rows")
    rows = []
    for step in STEP_LIST:
        if step.get("is_applied") is False:
            continue
        df = run_steps(src, STEP_LIST, target=step["id"])
        p = explain_plans(df)
        rows.append((step["id"], p["unoptimized"], p["optimized"], p["physical"]))
    return spark.createDataFrame(rows, "step_id string, unoptimized string, optimized string, physical string")


def _definitions(spark: SparkSession, base: str) -> list[tuple[str, dict]]:
    """Saved analysis definitions (metadata: one small document per analysis)."""
    return [(r["analysis_id"], json.loads(r["pipeline_definition"])) for r in load(spark, base, "analyses").select("analysis_id", "pipeline_definition").collect()]


def _names_read(definitions: list[tuple[str, dict]]) -> set[str]:
    """The sources and tabs that the tabs of saved analyses name."""
    tabs = [tab for _, definition in definitions for tab in definition.get("tabs") or []]
    return {name for tab in tabs for name in [(tab.get("datasource") or {}).get("datasource_id"), *an.tabs_read(tab)] if name}


def file_source(spark: SparkSession, base: str, config: dict) -> DataFrame:
    """The records of a file source with the columns and types found in its files: uploaded CSV, NDJSON or JSON files,
    or a Parquet file of the folder.

    Without ``file_path``, all uploaded files of the type.
    """
    kind, path = config.get("file_type"), config.get("file_path")
    if kind == "parquet":
        return spark.read.parquet(f"{base}/{path}")
    lines = load(spark, base, "landing_lines").where(F.col("file_format") == kind)
    if path:
        lines = lines.where(F.col("file_name") == path)
    if kind == "csv":
        options = landing.CsvOptions.from_config(config)
        names = [path] if path else [r.file_name for r in lines.select("file_name").distinct().collect()]
        return discovery.read_csv_columns(lines, landing.options_frame(spark, dict.fromkeys(names, options)))
    if kind == "ndjson":
        return discovery.read_records(lines.dropDuplicates(["file_name", "line_no"]).select(F.col("line").alias("record")))
    if kind == "json":
        return discovery.read_records(landing.array_elements(lines).select("record"))
    raise ValueError(f"unknown file type {kind!r}")


def _file_readers(spark: SparkSession, base: str, configs: list[dict]) -> dict[str, Callable[[], DataFrame]]:
    """Config as JSON text -> reader, for the sources of one uploaded file each. All files of a type are looked at together.

    Configs that no reader takes are absent.
    """
    ways: dict[str, dict[str, dict]] = {"csv": {}, "ndjson": {}, "json": {}}
    for config in configs:
        if config.get("file_path") and config.get("file_type") in ways:
            ways[config["file_type"]][json.dumps(config)] = config
    options = {}
    for text, config in list(ways["csv"].items()):
        try:
            options[text] = landing.CsvOptions.from_config(config)
            landing.field_patterns(options[text].delimiter, options[text].quote_char)
        except ValueError:
            del ways["csv"][text]
    readers = {}
    for kind, found in ways.items():
        if not found:
            continue
        names = {text: str(k) for k, text in enumerate(found)}
        named = spark.createDataFrame([(config["file_path"], names[text]) for text, config in found.items()], "file_name string, source string")
        lines = load(spark, base, "landing_lines").where(F.col("file_format") == kind).join(named, "file_name")
        lines = lines.select(F.col("source").alias("file_name"), "line_no", "line")
        if kind == "csv":
            read = discovery.read_each_csv_file(lines, landing.options_frame(spark, {names[text]: options[text] for text in found}))
        else:
            records = landing.array_elements(lines) if kind == "json" else lines.dropDuplicates(["file_name", "line_no"]).withColumnRenamed("line", "record")
            read = discovery.read_each_record_file(records.withColumnRenamed("file_name", "source"))
        readers |= {text: partial(read, name) for text, name in names.items()}
    return readers


def _current_tables(spark: SparkSession, base: str, branches: dict[str, str]) -> Callable[[str], DataFrame]:
    """Datasource id -> the current rows of its stored table on the given branch. The rows of all tables are found together."""
    log = load(spark, base, "snapshot_log")
    names = {datasource_id: str(k) for k, datasource_id in enumerate(branches)}
    wanted = spark.createDataFrame([(d, branch, names[d]) for d, branch in branches.items()], "datasource_id string, branch string, source string")
    current = snap.latest_per_datasource(log.join(wanted, ["datasource_id", "branch"], "left_semi"), None)
    rows = snap.visible_rows(load(spark, base, "snapshot_rows"), log, snap.resolve_members(log, current), current)
    rows = parted(rows.join(wanted.select("datasource_id", "source"), "datasource_id").select("source", *snap.ROW_COLUMNS), "source")
    return lambda datasource_id: rows(names[datasource_id])


def source_resolver(spark: SparkSession, base: str, used: set[str]) -> Callable[[str], DataFrame]:
    """Datasource id -> DataFrame for the sources a folder of tables can supply.

    The uploaded files and stored tables among the ``used`` sources are prepared together, so each of them then costs no
    more than a plan over its own rows.
    """
    main = load(spark, base, "dataset_rows")
    ds = {r["datasource_id"]: (r["source_type"], json.loads(r["config"])) for r in load(spark, base, "datasources").collect()}
    named = {i: ds[i] for i in sorted(used & ds.keys() - {MAIN_DATASOURCE})}
    files = _file_readers(spark, base, [cfg for kind, cfg in named.values() if kind == "file"])
    branches, tables, trouble = {i: cfg.get("branch", "main") for i, (kind, cfg) in named.items() if kind == "iceberg"}, None, None
    try:
        tables = _current_tables(spark, base, branches) if branches else None
    except ValueError as exc:  # a broken history fails the tabs that read stored tables, not the others
        trouble = exc

    def resolve(datasource_id: str) -> DataFrame:
        if datasource_id == MAIN_DATASOURCE:
            return main
        if datasource_id not in ds:
            raise ValueError(f"unknown datasource {datasource_id!r}")
        kind, cfg = ds[datasource_id]
        if kind == "iceberg":
            if trouble:
                raise trouble
            return tables(datasource_id)
        if kind == "duckdb":
            return run_query(spark, cfg["query"], {"main": main})
        if kind == "file":
            read = files.get(json.dumps(cfg))
            return read() if read else file_source(spark, base, cfg)
        raise ValueError(f"datasource {datasource_id!r} ({kind}) is not available here")

    return resolve


def _each_tab(spark: SparkSession, base: str, build: Callable, about: str, figures: str) -> DataFrame:
    """One row per saved tab: what is known without running it (``about``), and ``figures`` from its rows.

    ``build(analysis_id, definition, resolve)`` yields a tuple of the former and a one-row frame of the latter, or None for
    a tab that fails. Some analyses at a time are planned and run as one job, and several such jobs at once, so no
    plan grows with the number of analyses.
    """
    definitions = _definitions(spark, base)
    resolve, folder, types = source_resolver(spark, base, _names_read(definitions)), workspace_dir(spark, "tabs"), f"analysis_id string, tab_id string, {figures}"
    spark.createDataFrame([], types).write.parquet(f"{folder}/none")  # so that there is a table even if no tab runs

    def run(first: int) -> list[tuple]:
        tabs = [tab for analysis_id, definition in definitions[first:first + AT_ONCE] for tab in build(analysis_id, definition, resolve)]
        frames = [frame.select(F.lit(row[0]).alias("analysis_id"), F.lit(row[1]).alias("tab_id"), "*") for row, frame in tabs if frame is not None]
        if frames:
            reduce(DataFrame.unionByName, frames).write.parquet(f"{folder}/{first}")
        return [row for row, _ in tabs]

    with ThreadPoolExecutor(JOBS) as pool:
        rows = [row for part in pool.map(run, range(0, len(definitions), AT_ONCE)) for row in part]
    found = spark.read.schema(types).option("recursiveFileLookup", True).parquet(folder)
    return spark.createDataFrame(rows, f"analysis_id string, tab_id string, {about}").join(found, ["analysis_id", "tab_id"], "left")


def run_saved_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Run every saved analysis's tabs over their sources; one row per tab with status, error, row count and columns."""

    def build(analysis_id: str, definition: dict, resolve: Callable) -> Iterator[tuple]:
        for tab_id, (df, error) in an.build_tabs(definition, resolve).items():
            row = (analysis_id, tab_id, "failed" if df is None else "success", error, None if df is None else df.columns)
            yield row, None if df is None else df.agg(F.count(F.lit(1)).alias("row_count"))

    result = _each_tab(spark, base, build, "status string, error string, columns array<string>", "row_count bigint")
    return result.select("analysis_id", "tab_id", "status", "error", "row_count", "columns")


def preview_analysis_step(spark: SparkSession, base: str, page_size: int = 100, step_id: str | None = None) -> DataFrame:
    """For every saved tab, or the one with ``step_id``: the result cut at that step (default: the last applied one), a
    first page (as JSON rows), schema and row count.
    """

    def build(analysis_id: str, definition: dict, resolve: Callable) -> Iterator[tuple]:
        for tab in definition.get("tabs") or []:
            applied = [s for s in tab.get("steps") or [] if s.get("is_applied") is not False]
            if step_id is not None and step_id not in {s["id"] for s in applied}:
                continue
            target = step_id or (applied[-1]["id"] if applied else None)
            built = an.build_tabs(definition, resolve, target_tab=tab["id"], target_step=target)
            df, error = built.get(tab["id"], (None, "not built"))
            if df is None:
                yield (analysis_id, tab["id"], target, error, None), None
                continue
            schema = json.dumps({f.name: f.dataType.simpleString() for f in df.schema.fields})
            page = df.limit(page_size).select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"))
            stats = page.agg(F.collect_list("row").alias("page_rows")).crossJoin(df.agg(F.count(F.lit(1)).alias("row_count")))
            yield (analysis_id, tab["id"], target, error, schema), stats

    return _each_tab(spark, base, build, "target_step_id string, error string, schema_json string", "page_rows array<string>, row_count bigint")


#: File sources of the monthly report: all uploaded record files, and the main dataset.
REPORT_FILES = {
    "ndjson uploads": {"file_type": "ndjson"},
    "json uploads": {"file_type": "json"},
    "dataset": {"file_type": "parquet", "file_path": "dataset_rows.parquet"},
}


def _by_month(column: str, measures: list[dict]) -> list[dict]:
    return [
        {"id": "month", "type": "timeseries", "config": {"column": column, "operation_type": "truncate", "unit": "month", "new_column": "month"}},
        {"id": "dated", "type": "fill_null", "config": {"strategy": "drop", "columns": ["month"]}},
        {"id": "months", "type": "groupby", "config": {"group_by": ["month"], "aggregations": measures}},
    ]


def _chained(steps: list[dict]) -> list[dict]:
    return [{**s, "depends_on": [before["id"]] if before else []} for before, s in zip([None, *steps], steps)]


MONTHLY_REPORT = {
    "tabs": [
        {"id": "signups", "datasource": {"datasource_id": "ndjson uploads"}, "steps": _chained([
            {"id": "all", "type": "union_by_name", "config": {"sources": ["json uploads"]}},
            *_by_month("signup_at", [{"function": "rows", "alias": "signups"}, {"column": "score", "function": "mean", "alias": "mean_score"}]),
        ])},
        {"id": "uploads", "datasource": {"datasource_id": "dataset"}, "steps": _chained(_by_month("event_at", [{"function": "rows", "alias": "uploads"}]))},
        {"id": "report", "datasource": {"analysis_tab_id": "signups"}, "steps": _chained([
            {"id": "both", "type": "join", "config": {"right_source": "uploads", "left_on": ["month"], "right_on": ["month"], "how": "full"}},
            {"id": "either", "type": "expression", "config": {"column_name": "month", "expression": "coalesce(month, month_right)"}},
            {"id": "shown", "type": "select", "config": {"columns": ["month", "signups", "mean_score", "uploads"]}},
        ])},
    ]
}


def monthly_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Signups in uploaded record files beside rows of the main dataset, per month: a saved analysis of three tabs."""
    tabs = an.build_tabs(json.loads(json.dumps(MONTHLY_REPORT)), lambda name: file_source(spark, base, REPORT_FILES[name]), target_tab="report")
    for _, error in tabs.values():
        if error:
            raise RuntimeError(error)
    return tabs["report"][0]


def pivot_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (kind, status) cell of the run log, statuses spread into columns (0 for empty cells)."""
    from ..operators import reshape

    return reshape.pivot(load(spark, base, "engine_runs"), ["kind"], "status", "duration_ms", "count")


PIVOT_COUNT_SQL = """
SELECT kind, count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'success') AS success
FROM engine_runs GROUP BY kind
"""


def limit_first_n(spark: SparkSession, base: str) -> DataFrame:
    """The first 10 runs by creation time then run id, repeats kept."""
    runs = load(spark, base, "engine_runs").select("run_id", "created_at")
    return ordering.limit_rows(runs, 10, ["created_at", "run_id"], position="pos").select("pos", "run_id", "created_at")


LIMIT_FIRST_N_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY created_at, run_id) AS INTEGER) AS pos, run_id, created_at FROM engine_runs)
WHERE pos <= 10
"""


def run_failure_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per analysis and run kind: runs, failures, failure rate, last successful run and mean successful duration."""
    runs = _runs(spark, base).where(F.col("analysis_id").isNotNull())
    ok = F.col("status") == "success"
    out = runs.groupBy("analysis_id", "kind").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.max(F.when(ok, F.col("created_at"))).alias("last_success_at"),
        F.avg(F.when(ok, F.col("duration_ms"))).alias("mean_success_ms"),
    )
    return out.select("analysis_id", "kind", "runs", "failed", (F.col("failed") / F.col("runs")).alias("failure_rate"), "last_success_at", "mean_success_ms")


RUN_FAILURE_RATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM engine_runs WHERE analysis_id IS NOT NULL)
SELECT analysis_id, kind, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'failed') / count(*) AS failure_rate,
  max(created_at) FILTER (WHERE status = 'success') AS last_success_at, avg(duration_ms) FILTER (WHERE status = 'success') AS mean_success_ms
FROM r GROUP BY analysis_id, kind
"""
