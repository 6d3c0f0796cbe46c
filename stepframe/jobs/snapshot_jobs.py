"""Versioned output jobs: builds, reads at a snapshot or branch, history, expiry and comparison.

The given ``snapshot_log`` / ``snapshot_rows`` tables describe existing output
tables.  Jobs resolve visibility with :mod:`stepframe.tables.snapshots` and,
where a job changes a table, commit the result into a
:class:`~stepframe.tables.versioned.SnapshotStore` in the session's working folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import checks, joins
from ..session import checkpoint_dir, load, workspace_dir
from ..tables import snapshots as snap
from ..tables import versioned

OUT_COLS = ["datasource_id", "snapshot_id", "row_id", "name", "value", "extra"]


def _log(spark, base):
    return load(spark, base, "snapshot_log")


def _rows(spark, base):
    return load(spark, base, "snapshot_rows")


def _latest_rows(spark, base) -> tuple[DataFrame, DataFrame]:
    log = _log(spark, base)
    cur = snap.latest_per_datasource(log, "main")
    members = snap.resolve_members(log, cur)
    rows = snap.visible_rows(_rows(spark, base), log, members, cur)
    return rows.select(*OUT_COLS), cur


_VISIBLE_CTE = """
WITH RECURSIVE mem(view_id, member_id, op, parent) AS (
  SELECT snapshot_id, snapshot_id, operation, parent_snapshot_id FROM snapshot_log
  UNION ALL
  SELECT m.view_id, l.snapshot_id, l.operation, l.parent_snapshot_id FROM mem m JOIN snapshot_log l ON l.snapshot_id = m.parent
  WHERE m.op = 'append'),
cur AS (SELECT datasource_id, snapshot_id, schema_json FROM (
  SELECT *, row_number() OVER (PARTITION BY datasource_id ORDER BY committed_at DESC, snapshot_id DESC) AS rn
  FROM snapshot_log WHERE branch = 'main') WHERE rn = 1)
"""

_VISIBLE_SELECT = """
SELECT c.datasource_id, c.snapshot_id, r.row_id, r.name,
  CASE WHEN contains(c.schema_json, '"value":') THEN r.value END AS value,
  CASE WHEN contains(c.schema_json, '"extra":') THEN r.extra END AS extra
FROM cur c JOIN mem m ON m.view_id = c.snapshot_id
JOIN snapshot_rows r ON r.snapshot_id = m.member_id
"""


def _outputs_store(spark: SparkSession, base: str, purpose: str, store: versioned.SnapshotStore | None) -> versioned.SnapshotStore:
    """``store``, or a new one, holding the given output tables with their whole history (loaded once)."""
    store = store or versioned.SnapshotStore(spark, workspace_dir(spark, purpose))
    if store.log().isEmpty():
        log = _log(spark, base).withColumnRenamed("datasource_id", "table_id")
        rows = _rows(spark, base).drop("datasource_id").join(log.select("table_id", "snapshot_id"), "snapshot_id")  # a row belongs to its snapshot
        # all columns are kept: a later snapshot may show one that the schema of the snapshot that wrote it lacks
        store.commit(rows, log, one_pass=True)
    return store


def _stored(store: versioned.SnapshotStore) -> tuple[DataFrame, DataFrame]:
    """The log of a store and the current snapshot of each of its tables, named as in the given tables."""
    return tuple(df.withColumnRenamed("table_id", "datasource_id") for df in (store.log(), store.current()))


def _new_snapshots(cur: DataFrame, log: DataFrame, operation: str, schema_col: str = "schema_json") -> DataFrame:
    """One new snapshot entry per datasource: ids continue after the largest id in the log."""
    base_id = log.agg(F.max("snapshot_id").alias("_b"))
    w = Window.orderBy("datasource_id")  # one row per output table: metadata-sized
    schemas = log.select(F.col("snapshot_id").alias("_cur"), F.col("schema_json").alias("_schema"))
    return (
        cur.crossJoin(F.broadcast(base_id))  # one-row maximum
        .join(schemas, cur["snapshot_id"] == schemas["_cur"])
        .select(
            F.col("datasource_id").alias("table_id"),
            (F.col("_b") + F.row_number().over(w)).cast("bigint").alias("snapshot_id"),
            F.col("snapshot_id").alias("parent_snapshot_id"),
            F.lit(operation).alias("operation"),
            F.col("_schema").alias("schema_json"),
            F.lit("main").alias("branch"),
        )
    )


def build_output_full(spark: SparkSession, base: str, store: versioned.SnapshotStore | None = None) -> DataFrame:
    """Every output at its latest main snapshot, rewritten as one overwrite snapshot with that schema."""
    rows, _ = _latest_rows(spark, base)
    store = _outputs_store(spark, base, "build-full", store)
    log, cur = _stored(store)
    entries = _new_snapshots(cur, log, "overwrite")
    ids = entries.select(F.col("table_id").alias("datasource_id"), F.col("snapshot_id").alias("_new"))
    data = rows.join(ids, "datasource_id").select(
        F.col("datasource_id").alias("table_id"), F.col("_new").alias("snapshot_id"), "row_id", "name", "value", "extra"
    )
    store.commit(data, entries)
    return rows


BUILD_OUTPUT_FULL_SQL = _VISIBLE_CTE + _VISIBLE_SELECT


def _batch_rows(spark, base) -> DataFrame:
    """The incremental batch: active dataset rows as (row_id, name, value truncated to a whole number)."""
    d = load(spark, base, "dataset_rows").where(F.col("is_active"))
    return d.select("row_id", "name", F.col("value").try_cast("bigint").alias("value"))


def build_output_incremental(spark: SparkSession, base: str, store: versioned.SnapshotStore | None = None) -> DataFrame:
    """Append the batch to every output whose latest schema holds value; earlier rows stay visible.

    Every call on the same ``store`` appends to what the calls before it left there.
    """
    store = _outputs_store(spark, base, "build-incremental", store)
    log, cur = _stored(store)
    schemas = snap.with_schema_map(log).select(F.col("snapshot_id").alias("_s"), "schema_map")
    targets = cur.join(schemas, cur["snapshot_id"] == schemas["_s"]).where(F.map_contains_key("schema_map", "value"))
    kept = store.read(targets.withColumnRenamed("datasource_id", "table_id")).withColumnRenamed("table_id", "datasource_id").select(*OUT_COLS)
    batch = _batch_rows(spark, base)
    # every batch row goes to every target table (one row per table: metadata)
    named = F.map_contains_key("schema_map", "name").alias("named")
    new_rows = batch.crossJoin(F.broadcast(targets.select("datasource_id", "snapshot_id", named))).select(
        "datasource_id", "snapshot_id", "row_id", F.when(F.col("named"), F.col("name")).alias("name"),
        "value", F.lit(None).cast("string").alias("extra"),
    )
    state = kept.unionByName(new_rows)
    entries = _new_snapshots(targets.select("datasource_id", "snapshot_id"), log, "append")
    store.commit(batch.withColumn("extra", F.lit(None).cast("string")), entries, shared=True)
    return state.select(*OUT_COLS)


BUILD_OUTPUT_INCREMENTAL_SQL = _VISIBLE_CTE + """,
t AS (SELECT datasource_id, snapshot_id, schema_json FROM cur WHERE contains(schema_json, '"value":')),
b AS (SELECT row_id, name, CASE WHEN isnan(value) THEN NULL ELSE TRY_CAST(trunc(value) AS BIGINT) END AS value
      FROM dataset_rows WHERE is_active)
SELECT * FROM (""" + _VISIBLE_SELECT + """) v WHERE v.datasource_id IN (SELECT datasource_id FROM t)
UNION ALL
SELECT t.datasource_id, t.snapshot_id, b.row_id, CASE WHEN contains(t.schema_json, '"name":') THEN b.name END, b.value,
  CAST(NULL AS VARCHAR) FROM t, b
"""


def build_output_recreate(spark: SparkSession, base: str, store: versioned.SnapshotStore | None = None) -> DataFrame:
    """Recreate every output from its latest rows with a history of exactly one snapshot."""
    log = _log(spark, base)
    rows, cur = _latest_rows(spark, base)
    store = _outputs_store(spark, base, "build-recreate", store)
    entries = _new_snapshots(cur, log, "overwrite").withColumn("parent_snapshot_id", F.lit(None).cast("bigint"))
    ids = entries.select(F.col("table_id").alias("datasource_id"), F.col("snapshot_id").alias("_new"))
    data = rows.join(ids, "datasource_id").select(
        F.col("datasource_id").alias("table_id"), F.col("_new").alias("snapshot_id"), "row_id", "name", "value", "extra"
    )
    store.reset(entries.select("table_id"))
    store.commit(data, entries)
    history = store.log().groupBy(F.col("table_id").alias("datasource_id")).agg(F.count(F.lit(1)).alias("snapshot_count"))
    counts = rows.groupBy("datasource_id").agg(F.count(F.lit(1)).alias("row_count"))
    ncols = cur.join(snap.schema_column_count(log), "snapshot_id").select("datasource_id", "column_count")
    out = ncols.join(history, "datasource_id", "left").join(counts, "datasource_id", "left")
    return out.select(
        "datasource_id", F.coalesce("snapshot_count", F.lit(0)).alias("snapshot_count"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"), "column_count",
    )


BUILD_OUTPUT_RECREATE_SQL = _VISIBLE_CTE + """,
v AS (""" + _VISIBLE_SELECT + """)
SELECT c.datasource_id, CAST(1 AS BIGINT) AS snapshot_count, (SELECT count(*) FROM v WHERE v.datasource_id = c.datasource_id) AS row_count,
  CAST(len(json_keys(c.schema_json)) AS INTEGER) AS column_count FROM cur c
"""


def sync_output_schema(spark: SparkSession, base: str) -> DataFrame:
    """Columns to add, drop or retype between each snapshot and its parent."""
    log = snap.with_schema_map(_log(spark, base))
    new = log.select("snapshot_id", "parent_snapshot_id", F.col("schema_map").alias("new_map"))
    old = log.select(F.col("snapshot_id").alias("parent_snapshot_id"), F.col("schema_map").alias("old_map"))
    return _sync(new, old)


def _sync(new: DataFrame, old: DataFrame) -> DataFrame:
    both = new.join(old, "parent_snapshot_id")
    cols = F.array_distinct(F.concat(F.map_keys("new_map"), F.map_keys("old_map")))
    ex = both.select("snapshot_id", "old_map", "new_map", F.explode(cols).alias("column_name"))
    o, n = F.col("old_map")[F.col("column_name")], F.col("new_map")[F.col("column_name")]
    change = F.when(o.isNull(), "added").when(n.isNull(), "removed").when(o != n, "type_changed")
    return ex.select("snapshot_id", "column_name", change.alias("change"), o.alias("old_type"), n.alias("new_type")).where(F.col("change").isNotNull())


SYNC_OUTPUT_SCHEMA_SQL = """
WITH s AS (SELECT snapshot_id, parent_snapshot_id, CAST(schema_json AS JSON) AS j FROM snapshot_log),
p AS (SELECT c.snapshot_id, c.j AS nj, o.j AS oj FROM s c JOIN s o ON c.parent_snapshot_id = o.snapshot_id),
k AS (SELECT snapshot_id, nj, oj, unnest(list_distinct(list_concat(json_keys(nj), json_keys(oj)))) AS column_name FROM p),
d AS (SELECT snapshot_id, column_name, json_extract_string(oj, '$."' || column_name || '"') AS old_type,
        json_extract_string(nj, '$."' || column_name || '"') AS new_type FROM k)
SELECT snapshot_id, column_name,
  CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'type_changed' END AS change, old_type, new_type
FROM d WHERE old_type IS DISTINCT FROM new_type
"""


def snapshot_read(spark: SparkSession, base: str) -> DataFrame:
    """Every output as of 2024-07-01 00:00:00 on main, aligned to that snapshot's schema."""
    log = _log(spark, base)
    found = snap.as_of(log, "2024-07-01 00:00:00", "main")
    members = snap.resolve_members(log, found)
    chosen = found.withColumnRenamed("snapshot_id", "as_of_snapshot_id")
    rows = snap.visible_rows(_rows(spark, base), log, members, chosen, view_col="as_of_snapshot_id")
    return rows.select("datasource_id", "as_of_snapshot_id", "row_id", "name", "value", "extra")


SNAPSHOT_READ_SQL = _VISIBLE_CTE.replace(
    "FROM snapshot_log WHERE branch = 'main'", "FROM snapshot_log WHERE branch = 'main' AND committed_at <= TIMESTAMP '2024-07-01 00:00:00'"
) + _VISIBLE_SELECT.replace("c.snapshot_id, r.row_id", "c.snapshot_id AS as_of_snapshot_id, r.row_id")


def branch_read(spark: SparkSession, base: str) -> DataFrame:
    """Current rows of branch 'dev' where it has snapshots, else of main."""
    log = _log(spark, base)
    dev = snap.latest_per_datasource(log, "dev").withColumn("branch_used", F.lit("dev"))
    main = snap.latest_per_datasource(log, "main").join(dev.select("datasource_id"), "datasource_id", "left_anti").withColumn("branch_used", F.lit("main"))
    chosen = dev.unionByName(main)
    members = snap.resolve_members(log, chosen)
    rows = snap.visible_rows(_rows(spark, base), log, members, chosen)
    return rows.join(chosen.select("datasource_id", "branch_used"), "datasource_id").select(
        "datasource_id", "branch_used", "snapshot_id", "row_id", "name", "value", "extra"
    )


BRANCH_READ_SQL = _VISIBLE_CTE.replace(
    "cur AS (SELECT datasource_id, snapshot_id, schema_json FROM (",
    "cur AS (SELECT datasource_id, snapshot_id, schema_json, branch FROM (",
).replace(
    "PARTITION BY datasource_id ORDER BY committed_at DESC, snapshot_id DESC) AS rn\n  FROM snapshot_log WHERE branch = 'main')",
    "PARTITION BY datasource_id ORDER BY (branch = 'dev') DESC, committed_at DESC, snapshot_id DESC) AS rn\n  FROM snapshot_log WHERE branch IN ('main', 'dev'))",
) + _VISIBLE_SELECT.replace("SELECT c.datasource_id, c.snapshot_id,", "SELECT c.datasource_id, c.branch AS branch_used, c.snapshot_id,")


def snapshot_list(spark: SparkSession, base: str) -> DataFrame:
    """Each table's snapshots newest first, flagging the current main snapshot."""
    log = _log(spark, base)
    cur = snap.latest_per_datasource(log, "main").select(F.col("snapshot_id").alias("_cur"))
    out = snap.snapshot_positions(log).join(cur, F.col("snapshot_id") == F.col("_cur"), "left")
    return out.select(
        "datasource_id", "snapshot_id", "committed_at", "parent_snapshot_id", "operation",
        F.col("_cur").isNotNull().alias("is_current"), "position",
    )


SNAPSHOT_LIST_SQL = """
WITH cur AS (SELECT snapshot_id FROM (SELECT *, row_number() OVER (PARTITION BY datasource_id ORDER BY committed_at DESC, snapshot_id DESC) AS rn
  FROM snapshot_log WHERE branch = 'main') WHERE rn = 1)
SELECT datasource_id, snapshot_id, committed_at, parent_snapshot_id, operation, snapshot_id IN (SELECT snapshot_id FROM cur) AS is_current,
  CAST(row_number() OVER (PARTITION BY datasource_id ORDER BY committed_at DESC, snapshot_id DESC) AS INTEGER) AS position
FROM snapshot_log
"""


def snapshot_expire(spark: SparkSession, base: str, store: versioned.SnapshotStore | None = None) -> DataFrame:
    """Expires each table's oldest snapshot unless it is the current one; returns the log that remains.

    The remaining snapshots show the same rows as before; files that none of them shows are deleted.
    """
    log = _log(spark, base)
    cur = snap.latest_per_datasource(log, "main").select(F.col("snapshot_id").alias("_cur"))
    oldest = log.groupBy("datasource_id").agg(F.min_by("snapshot_id", F.struct("committed_at", "snapshot_id")).alias("_old"))
    expired = oldest.join(cur, oldest["_old"] == cur["_cur"], "left_anti")
    store = _outputs_store(spark, base, "expire", store)
    store.expire_all(tuple(r) for r in expired.collect())  # at most one row per table
    return store.log().select(F.col("table_id").alias("datasource_id"), "snapshot_id", "parent_snapshot_id", "operation")


SNAPSHOT_EXPIRE_SQL = """
WITH cur AS (SELECT snapshot_id FROM (SELECT *, row_number() OVER (PARTITION BY datasource_id ORDER BY committed_at DESC, snapshot_id DESC) AS rn
  FROM snapshot_log WHERE branch = 'main') WHERE rn = 1),
old AS (SELECT snapshot_id FROM (SELECT *, row_number() OVER (PARTITION BY datasource_id ORDER BY committed_at, snapshot_id) AS rn
  FROM snapshot_log) WHERE rn = 1 AND snapshot_id NOT IN (SELECT snapshot_id FROM cur))
SELECT datasource_id, snapshot_id, parent_snapshot_id, operation FROM snapshot_log WHERE snapshot_id NOT IN (SELECT snapshot_id FROM old)
"""


def snapshot_cleanup(spark: SparkSession, base: str, store: versioned.SnapshotStore | None = None, before: str = "2024-04-01 00:00:00") -> DataFrame:
    """Expires every snapshot older than ``before`` but the latest of each table and branch; one row per expired snapshot.

    Data that no remaining snapshot shows is deleted. Run again on the same store, the job finds nothing more to expire.
    """
    store = _outputs_store(spark, base, "cleanup", store)
    log = store.log()
    latest = log.groupBy("table_id", "branch").agg(F.max_by("snapshot_id", F.struct("committed_at", "snapshot_id")).alias("snapshot_id"))
    old = log.where(F.col("committed_at") < F.lit(before).cast("timestamp_ntz")).join(latest, ["table_id", "snapshot_id"], "left_anti")
    checkpoint_dir(spark)
    expired = old.select("table_id", "snapshot_id").join(store.written_rows(), ["table_id", "snapshot_id"], "left").checkpoint(eager=True)
    removed = store.expire_all((r["table_id"], r["snapshot_id"]) for r in expired.collect())  # metadata: one row per snapshot
    gone = spark.createDataFrame(removed, "table_id string, snapshot_id bigint").withColumn("gone", F.lit(True))
    return expired.join(gone, ["table_id", "snapshot_id"], "left").select(
        F.col("table_id").alias("datasource_id"), "snapshot_id", F.coalesce("own_rows", F.lit(0)).alias("own_rows"), F.col("gone").isNotNull().alias("data_removed")
    )


SNAPSHOT_CLEANUP_SQL = _VISIBLE_CTE + """,
x AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY datasource_id, branch ORDER BY committed_at DESC, snapshot_id DESC) AS rn
  FROM snapshot_log) WHERE rn > 1 AND committed_at < TIMESTAMP '2024-04-01 00:00:00')
SELECT x.datasource_id, x.snapshot_id, (SELECT count(*) FROM snapshot_rows r WHERE r.snapshot_id = x.snapshot_id) AS own_rows,
  x.snapshot_id NOT IN (SELECT member_id FROM mem WHERE view_id NOT IN (SELECT snapshot_id FROM x)) AS data_removed FROM x
"""


def snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    """The distinct rows of which each table's latest main snapshot holds more or fewer copies than its parent.

    Data that both snapshots show with the same columns cancels out and is not read, so an append costs what it added.
    """
    log = _log(spark, base)
    pairs = snap.latest_per_datasource(log, "main").join(log.select("snapshot_id", F.col("parent_snapshot_id").alias("old")), "snapshot_id")
    pairs = pairs.join(log.select(F.col("snapshot_id").alias("old")), "old", "left_semi")
    views = pairs.select("datasource_id", "snapshot_id", F.lit(1).alias("weight")).unionByName(
        pairs.select("datasource_id", F.col("old").alias("snapshot_id"), F.lit(-1).alias("weight"))
    )
    has = [F.map_contains_key("schema_map", c).alias(f"has_{c}") for c in ("value", "extra")]
    shown = views.join(snap.with_schema_map(log).select("snapshot_id", *has), "snapshot_id").join(snap.resolve_members(log, views), "snapshot_id")
    shown = shown.groupBy("datasource_id", F.col("member_id").alias("snapshot_id"), "has_value", "has_extra").agg(F.sum("weight").alias("weight"))
    rows = _rows(spark, base).drop("datasource_id").join(shown.where("weight <> 0"), "snapshot_id")
    kept = [F.when(F.col(f"has_{c}"), F.col(c)).alias(c) for c in ("value", "extra")]
    found = rows.groupBy("datasource_id", "row_id", "name", *kept).agg(F.sum("weight").alias("more")).where("more <> 0")
    return found.select(
        "datasource_id", "row_id", "name", "value", "extra", F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"), F.abs("more").alias("copies")
    )


SNAPSHOT_CHANGES_SQL = _VISIBLE_CTE + """,
p AS (SELECT c.datasource_id, c.snapshot_id, l.parent_snapshot_id AS old FROM cur c JOIN snapshot_log l ON l.snapshot_id = c.snapshot_id
  WHERE l.parent_snapshot_id IN (SELECT snapshot_id FROM snapshot_log)),
v AS (SELECT datasource_id, snapshot_id, 1 AS weight FROM p UNION ALL SELECT datasource_id, old, -1 FROM p),
s AS (SELECT v.datasource_id, r.row_id, r.name, CASE WHEN contains(l.schema_json, '"value":') THEN r.value END AS value,
  CASE WHEN contains(l.schema_json, '"extra":') THEN r.extra END AS extra, weight
  FROM v JOIN snapshot_log l ON l.snapshot_id = v.snapshot_id JOIN mem m ON m.view_id = v.snapshot_id
  JOIN snapshot_rows r ON r.snapshot_id = m.member_id)
SELECT datasource_id, row_id, name, value, extra, CASE WHEN sum(weight) > 0 THEN 'added' ELSE 'removed' END AS change,
  CAST(abs(sum(weight)) AS BIGINT) AS copies FROM s GROUP BY datasource_id, row_id, name, value, extra HAVING sum(weight) <> 0
"""


def _checks_of_tables(spark: SparkSession, base: str) -> dict[str, list[dict]]:
    """The enabled checks of every datasource (definitions are metadata)."""
    found: dict[str, list[dict]] = {}
    for r in load(spark, base, "healthchecks").where("enabled").orderBy("check_id").collect():
        found.setdefault(r["datasource_id"], []).extend(checks.parse_checks([r.asDict()]))
    return found


def snapshot_rollback(spark: SparkSession, base: str, store: versioned.SnapshotStore | None = None) -> DataFrame:
    """Makes the last but one main snapshot of every table current again, as a new snapshot; returns the current rows.

    The restored rows first pass the table's enabled checks; a failed critical check leaves the table as it is. The
    store also gets the check results (``check_results``) and a record of every rollback (``rollbacks``).
    """
    log = _log(spark, base)
    newest = snap.snapshot_positions(log.where("branch = 'main'")).where("position <= 2")
    pairs = newest.groupBy("datasource_id").agg(
        F.max(F.when(F.col("position") == 1, F.col("snapshot_id"))).alias("from_snapshot_id"),
        F.max(F.when(F.col("position") == 2, F.col("snapshot_id"))).alias("to_snapshot_id"),
    ).where("to_snapshot_id is not null")
    members = snap.resolve_members(log, pairs.select(F.col("to_snapshot_id").alias("snapshot_id")))
    restored = snap.visible_rows(_rows(spark, base), log, members, pairs, view_col="to_snapshot_id")

    schemas = log.select(F.col("snapshot_id").alias("to_snapshot_id"), "schema_json")
    columns = {r["datasource_id"]: list(json.loads(r["schema_json"])) for r in pairs.join(schemas, "to_snapshot_id").collect()}  # metadata
    defined = {t: own for t, own in _checks_of_tables(spark, base).items() if t in columns}
    results = checks.evaluate_table_checks(restored, "datasource_id", defined, columns)
    blocked = [t for t, own in results.items() if not checks.gate_summary(own)["committed"]]
    allowed = pairs.join(F.broadcast(spark.createDataFrame([(t,) for t in blocked], "datasource_id string")), "datasource_id", "left_anti")

    store = _outputs_store(spark, base, "rollback", store)
    entries = _new_snapshots(allowed.select("datasource_id", F.col("to_snapshot_id").alias("snapshot_id")), log, "overwrite")
    sources = allowed.select(F.col("datasource_id").alias("table_id"), F.col("from_snapshot_id").alias("parent_snapshot_id"), "to_snapshot_id")
    entries = entries.drop("parent_snapshot_id").join(sources, "table_id")
    data = restored.withColumnRenamed("datasource_id", "table_id").drop("to_snapshot_id").join(entries.select("table_id", "snapshot_id"), "table_id")
    store.commit(data, entries.drop("to_snapshot_id"))
    at = F.current_timestamp().cast("timestamp_ntz")
    entries.select("table_id", "snapshot_id", F.col("parent_snapshot_id").alias("from_snapshot_id"), "to_snapshot_id", at.alias("rolled_back_at")).write.mode(
        "append"
    ).parquet(f"{store.path}/rollbacks")
    rows = [(t, *r) for t, own in results.items() for r in own]
    spark.createDataFrame(rows, "table_id string, " + checks.RESULT_SCHEMA).withColumn("checked_at", at).write.mode("append").parquet(f"{store.path}/check_results")
    return restored.join(allowed, ["datasource_id", "to_snapshot_id"]).select(
        "datasource_id", "from_snapshot_id", "to_snapshot_id", "row_id", "name", "value", "extra"
    )


def snapshot_compare(spark: SparkSession, base: str) -> DataFrame:
    """Current snapshot vs its parent per table: row counts and per-column nulls, distinct values and extremes."""
    log = _log(spark, base)
    cur = snap.latest_per_datasource(log, "main")
    pairs = cur.join(log.select("snapshot_id", "parent_snapshot_id"), "snapshot_id").where(F.col("parent_snapshot_id").isNotNull())
    pairs = pairs.join(log.select(F.col("snapshot_id").alias("parent_snapshot_id")), "parent_snapshot_id", "left_semi")
    members = snap.resolve_members(log, pairs.select("snapshot_id").union(pairs.select("parent_snapshot_id")))
    rows = _rows(spark, base)
    new_rows = snap.visible_rows(rows, log, members, pairs.select("datasource_id", "snapshot_id"))
    old_rows = snap.visible_rows(rows, log, members, pairs.select("datasource_id", F.col("parent_snapshot_id").alias("snapshot_id")))

    def side(df: DataFrame) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in snap.ROW_COLUMNS:
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                F.count_distinct(F.col(c)).alias(f"{c}__unique"),
                F.min(c).cast("string").alias(f"{c}__min"),
                F.max(c).cast("string").alias(f"{c}__max"),
            ]
        return df.groupBy("datasource_id").agg(*aggs)

    def long(df: DataFrame, tag: str, ids: DataFrame) -> DataFrame:
        stats = ids.join(side(df), "datasource_id", "left")
        sch = snap.with_schema_map(log).select(F.col("snapshot_id").alias("_sid"), "schema_map")
        stats = stats.join(sch, stats["snapshot_id"] == sch["_sid"])
        items = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.map_contains_key("schema_map", c).alias("present"),
                F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__unique").alias("unique"),
                F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
            )
            for c in snap.ROW_COLUMNS
        ])
        ex = stats.select("datasource_id", F.coalesce("rows", F.lit(0)).alias("rows"), F.inline(items))
        p = F.col("present")
        return ex.select(
            "datasource_id", "column_name", p.alias(f"in_{tag}"), F.col("rows").alias(f"{tag}_rows"),
            F.when(p, F.coalesce("nulls", F.lit(0))).alias(f"{tag}_nulls"), F.when(p, F.coalesce("unique", F.lit(0))).alias(f"{tag}_unique"),
            F.when(p, F.col("min")).alias(f"{tag}_min"), F.when(p, F.col("max")).alias(f"{tag}_max"),
        )

    o = long(old_rows, "old", pairs.select("datasource_id", F.col("parent_snapshot_id").alias("snapshot_id")))
    n = long(new_rows, "new", pairs.select("datasource_id", "snapshot_id"))
    both = o.join(n, ["datasource_id", "column_name"]).where(F.col("in_old") | F.col("in_new"))
    return both.select(
        "datasource_id", "column_name", "in_old", "in_new", "old_rows", "new_rows", (F.col("new_rows") - F.col("old_rows")).alias("row_delta"),
        "old_nulls", "new_nulls", "old_unique", "new_unique", "old_min", "new_min", "old_max", "new_max",
    )


def join_inner_keep_right(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot rows joined to their log entry; only the listed suffixed right column survives."""
    return joins.join(_rows(spark, base), _log(spark, base), ["snapshot_id"], ["snapshot_id"], "inner", "_right", right_columns=["branch"])


JOIN_INNER_KEEP_RIGHT_SQL = """
SELECT r.snapshot_id, r.datasource_id, r.row_id, r.name, r.value, r.extra, l.parent_snapshot_id, l.committed_at, l.operation,
  l.schema_json, l.branch FROM snapshot_rows r JOIN snapshot_log l ON r.snapshot_id = l.snapshot_id
"""


def join_right_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Every snapshot with its datasource's attributes (right join, right keys kept)."""
    out = joins.join(load(spark, base, "datasources"), _log(spark, base), ["datasource_id"], ["datasource_id"], "right")
    return out.select("snapshot_id", "datasource_id", "name", "source_type", "created_by_analysis_id", "committed_at")


JOIN_RIGHT_OUTPUTS_SQL = """
SELECT l.snapshot_id, l.datasource_id, d.name, d.source_type, d.created_by_analysis_id, l.committed_at
FROM datasources d RIGHT JOIN snapshot_log l ON d.datasource_id = l.datasource_id
"""


def ingest_parquet_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Load the main Parquet dataset as the first (overwrite) version of a versioned table; cache its schema."""
    df = load(spark, base, "dataset_rows")
    store = versioned.SnapshotStore(spark, workspace_dir(spark, "ingest-parquet"))
    sid = versioned.single_commit(store, "00000000-0000-4000-8000-000000000001", df, "overwrite")
    from ..operators import profile

    info = profile.schema_info(df).select("column_name", "dtype", "sample_value")
    info.coalesce(1).write.mode("overwrite").parquet(f"{store.path}/schema_cache")
    return store.read_aligned("00000000-0000-4000-8000-000000000001", sid)


def schema_json(df: DataFrame) -> str:
    return json.dumps({f.name: f.dataType.simpleString() for f in df.schema.fields})


def output_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per output table: its current main snapshot, when it was committed, how many snapshots exist and the visible row count."""
    log = _log(spark, base)
    rows, cur = _latest_rows(spark, base)
    counts = rows.groupBy("datasource_id").agg(F.count(F.lit(1)).alias("visible_rows"))
    history = log.groupBy("datasource_id").agg(F.count(F.lit(1)).alias("snapshots"))
    at = cur.join(log.select("snapshot_id", "committed_at", "operation"), "snapshot_id")
    out = at.join(history, "datasource_id").join(counts, "datasource_id", "left")
    return out.select(
        "datasource_id", F.col("snapshot_id").alias("current_snapshot_id"), "committed_at", "operation", "snapshots",
        F.coalesce("visible_rows", F.lit(0)).alias("visible_rows"),
    )


OUTPUT_FRESHNESS_SQL = _VISIBLE_CTE + """,
v AS (""" + _VISIBLE_SELECT + """)
SELECT c.datasource_id, c.snapshot_id AS current_snapshot_id, l.committed_at, l.operation,
  (SELECT count(*) FROM snapshot_log h WHERE h.datasource_id = c.datasource_id) AS snapshots,
  (SELECT count(*) FROM v WHERE v.datasource_id = c.datasource_id) AS visible_rows
FROM cur c JOIN snapshot_log l ON l.snapshot_id = c.snapshot_id
"""
