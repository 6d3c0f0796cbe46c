"""Chart tables, column profiles and health checks over the main dataset.

``*_SQL`` constants state the expected results in SQL over the same tables.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import charts, checks, profile
from ..session import load, workspace_dir, workspace_root
from ..tables import versioned

MAIN_DATASOURCE = "00000000-0000-4000-8000-000000000001"


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "dataset_rows")


# --- charts -----------------------------------------------------------------------------------

def chart_bar(spark: SparkSession, base: str) -> DataFrame:
    """Sum of price per (category, grp), sorted by category then grp."""
    return charts.bar(_rows(spark, base), "category", "price", "sum", group="grp").select("category", "grp", "y")


CHART_BAR_SQL = """
SELECT category, grp, coalesce(sum(price), 0) AS y FROM dataset_rows GROUP BY category, grp
ORDER BY category NULLS FIRST, grp NULLS FIRST
"""


def chart_pie(spark: SparkSession, base: str) -> DataFrame:
    """Non-null value count per city label, largest first."""
    return charts.pie(_rows(spark, base), "city", "value", "count")


CHART_PIE_SQL = "SELECT city AS label, count(value) AS y FROM dataset_rows GROUP BY city"


def chart_heatgrid(spark: SparkSession, base: str) -> DataFrame:
    """Count of non-null grp per (category, grp) cell: the y column aggregated itself."""
    return charts.heatgrid(_rows(spark, base), "category", "grp")


CHART_HEATGRID_SQL = "SELECT category AS x, grp AS y, count(grp) AS value FROM dataset_rows GROUP BY category, grp"


def chart_histogram(spark: SparkSession, base: str) -> DataFrame:
    """20 equal-width bins of price with empty bins kept."""
    return charts.histogram(_rows(spark, base), "price", 20)


CHART_HISTOGRAM_SQL = """
WITH b AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 20 AS w FROM dataset_rows WHERE NOT isnan(price)),
v AS (SELECT (SELECT count(*) FROM range(1, 20) e(i) WHERE d.price >= b.lo + e.i * b.w) AS bin
      FROM dataset_rows d, b WHERE d.price IS NOT NULL AND NOT isnan(d.price))
SELECT CAST(r.i AS INTEGER) AS bin, b.lo + r.i * b.w AS bin_start, b.lo + (r.i + 1) * b.w AS bin_end,
  (SELECT count(*) FROM v WHERE v.bin = r.i) AS count
FROM range(0, 20) r(i), b ORDER BY bin
"""


def chart_scatter_capped(spark: SparkSession, base: str) -> DataFrame:
    """At most 5,000 (price, value, category) points, the same ones on every run."""
    return charts.scatter(_rows(spark, base), "price", "value", "category")


def chart_boxplot(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank box statistics of price per grp."""
    return charts.boxplot(_rows(spark, base), "price", "grp")


CHART_BOXPLOT_SQL = """
WITH v AS (SELECT grp, price, row_number() OVER (PARTITION BY grp ORDER BY price) - 1 AS pos,
                  count(*) OVER (PARTITION BY grp) AS n FROM dataset_rows WHERE price IS NOT NULL),
g AS (SELECT DISTINCT grp FROM dataset_rows)
SELECT g.grp AS "group", min(v.price) AS min,
  max(v.price) FILTER (WHERE v.pos = floor((v.n - 1) * 0.25 + 0.5)) AS q1,
  (max(v.price) FILTER (WHERE v.pos = floor((v.n - 1) / 2)) + max(v.price) FILTER (WHERE v.pos = ceil((v.n - 1) / 2))) / 2 AS median,
  max(v.price) FILTER (WHERE v.pos = floor((v.n - 1) * 0.75 + 0.5)) AS q3, max(v.price) AS max
FROM g LEFT JOIN v ON g.grp IS NOT DISTINCT FROM v.grp GROUP BY g.grp ORDER BY g.grp NULLS FIRST
"""


def approx_boxplot(spark: SparkSession, base: str) -> DataFrame:
    """Box statistics of price per grp with approximate quartiles for very large groups."""
    return charts.boxplot_approx(_rows(spark, base), "price", "grp")


def chart_line_by_date_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Mean price per month of the leniently parsed date_text."""
    df = _rows(spark, base)
    bucket = charts.date_bucket(charts.lenient_timestamp(F.col("date_text")), "month")
    out = df.groupBy(bucket.alias("bucket")).agg(F.avg("price").alias("y"), F.count(F.lit(1)).alias("rows"))
    return out.orderBy(F.col("bucket").asc_nulls_first())


CHART_LINE_BY_DATE_BUCKET_SQL = r"""
WITH t AS (SELECT price, regexp_replace(trim(date_text, ' ' || chr(9) || chr(10) || chr(13)), 'Z$', '') AS s FROM dataset_rows),
p AS (SELECT price, CASE
    WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$') THEN try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')
    WHEN regexp_matches(s, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y') END AS ts FROM t)
SELECT CAST(date_trunc('month', ts) AS TIMESTAMP) AS bucket, avg(price) AS y, count(*) AS rows
FROM p GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def chart_date_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Sum of price per weekday of event_at, Monday 0."""
    df = _rows(spark, base)
    out = df.groupBy(charts.date_ordinal(F.col("event_at"), "day_of_week").cast("int").alias("ordinal")).agg(
        charts.y_aggregate("price", "sum").alias("y")
    )
    return out.orderBy(F.col("ordinal").asc_nulls_first())


CHART_DATE_ORDINAL_SQL = """
SELECT CAST(isodow(event_at) - 1 AS INTEGER) AS ordinal, coalesce(sum(price), 0) AS y FROM dataset_rows GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def chart_group_sort(spark: SparkSession, base: str) -> DataFrame:
    """Bar rows ordered by each grp's y at its first category; null grp rows removed."""
    bars = charts.bar(_rows(spark, base), "category", "price", "sum", group="grp")
    return charts.group_sort_by_first(bars, "category", "grp")


CHART_GROUP_SORT_SQL = """
WITH b AS (SELECT category, grp, coalesce(sum(price), 0) AS y FROM dataset_rows WHERE grp IS NOT NULL GROUP BY category, grp),
f AS (SELECT grp, y AS fy FROM (SELECT grp, y, row_number() OVER (PARTITION BY grp ORDER BY category NULLS FIRST) AS rn FROM b) WHERE rn = 1),
r AS (SELECT grp, CAST(row_number() OVER (ORDER BY fy, grp) AS INTEGER) AS group_rank FROM f)
SELECT b.category, b.grp, b.y, r.group_rank FROM b JOIN r USING (grp) ORDER BY group_rank, category NULLS FIRST
"""


def chart_overlay(spark: SparkSession, base: str) -> DataFrame:
    """Per month of event_at: sum of price, mean of value and max of stock in one aggregation."""
    df = _rows(spark, base)
    x = charts.date_bucket(F.col("event_at"), "month")
    return charts.overlay(df, x, [("main", "price", "sum"), ("overlay_mean", "value", "mean"), ("overlay_max", "stock", "max")])


CHART_OVERLAY_SQL = """
SELECT CAST(date_trunc('month', event_at) AS TIMESTAMP) AS x, coalesce(sum(price), 0) AS main, avg(value) AS overlay_mean,
  max(stock) AS overlay_max FROM dataset_rows GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


# --- profiles ---------------------------------------------------------------------------------

NUMERIC_COLUMNS = ["row_id", "account_id", "age", "value", "price", "stock"]
STRING_COLUMNS = ["name", "email", "city", "category", "grp", "date_text", "notes"]


def profile_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Counts, nulls, moments, extremes, exact quartiles and a 20-bin histogram per numeric column."""
    return profile.profile_numeric(_rows(spark, base), NUMERIC_COLUMNS)


def profile_string(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, distinct values, length statistics and the five commonest values per text column."""
    return profile.profile_string(_rows(spark, base), STRING_COLUMNS)


def profile_datetime_boolean(spark: SparkSession, base: str) -> DataFrame:
    """Null counts and extremes of the timestamp columns, true/false counts of is_active."""
    return profile.profile_datetime_boolean(_rows(spark, base), ["event_at", "closed_at", "ingested_at"], ["is_active"])


PROFILE_DATETIME_BOOLEAN_SQL = """
SELECT 'event_at' AS column_name, count(*) - count(event_at) AS null_count, min(event_at) AS min_ts, max(event_at) AS max_ts,
  CAST(NULL AS BIGINT) AS true_count, CAST(NULL AS BIGINT) AS false_count FROM dataset_rows
UNION ALL SELECT 'closed_at', count(*) - count(closed_at), min(closed_at), max(closed_at), NULL, NULL FROM dataset_rows
UNION ALL SELECT 'ingested_at', count(*) - count(ingested_at), min(ingested_at), max(ingested_at), NULL, NULL FROM dataset_rows
UNION ALL SELECT 'is_active', count(*) - count(is_active), NULL, NULL, count(*) FILTER (WHERE is_active),
  count(*) FILTER (WHERE NOT is_active) FROM dataset_rows
"""


def profile_sampled(spark: SparkSession, base: str) -> DataFrame:
    """Profile of price and age from a repeatable sample of about 10,000 rows."""
    return profile.profile_sampled(_rows(spark, base), ["price", "age"])


def schema_info(spark: SparkSession, base: str) -> DataFrame:
    """Name, type, nullability, row count and a sample value of every column."""
    out = profile.schema_info(_rows(spark, base))
    return out.select(F.col("position").cast("int").alias("position"), "column_name", "dtype", "nullable", "row_count", "sample_value")


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per city value, most frequent first."""
    return profile.value_counts(_rows(spark, base), "city")


VALUE_COUNTS_SQL = "SELECT city, count(*) AS count FROM dataset_rows GROUP BY city"


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Null count of every column of the main dataset, in one pass."""
    return profile.null_counts(_rows(spark, base))


DATASET_COLUMNS = [
    "row_id", "account_id", "name", "email", "age", "city", "category", "grp", "value", "price", "stock", "event_at",
    "closed_at", "date_text", "tags", "weights", "notes", "is_active", "ingested_at",
]
NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM dataset_rows" for c in DATASET_COLUMNS
)


# --- health checks ----------------------------------------------------------------------------

def _main_checks(spark: SparkSession, base: str) -> list[dict]:
    """Enabled checks defined on the main dataset (check definitions are metadata)."""
    rows = (
        load(spark, base, "healthchecks")
        .where((F.col("datasource_id") == MAIN_DATASOURCE) & F.col("enabled"))
        .orderBy("check_id")
        .collect()
    )
    return checks.parse_checks([r.asDict() for r in rows])


def run_health_checks(spark: SparkSession, base: str, history: str | None = None) -> DataFrame:
    """All enabled checks of the main dataset in one pass.

    The results are appended to the table ``history``, by default ``healthcheck_results`` in the working folder.
    """
    results = checks.run_checks(spark, _rows(spark, base), _main_checks(spark, base))
    checks.append_results(results, history or f"{workspace_root(spark)}/healthcheck_results")
    return results.select("check_id", "check_type", "critical", "passed", "observed")


def build_gate(spark: SparkSession, base: str) -> DataFrame:
    """Gate a build of the main dataset on its checks: write results, commit only without critical failures, log the run."""
    df = _rows(spark, base)
    store = versioned.SnapshotStore(spark, workspace_dir(spark, "gated-build"))
    summary = versioned.gated_build(spark, df, store, _main_checks(spark, base), table_id=MAIN_DATASOURCE)
    cols = ["total", "failed", "critical_failed", "committed", "status", "summary"]
    return spark.createDataFrame([tuple(summary[c] for c in cols)], "total bigint, failed bigint, critical_failed bigint, committed boolean, status string, summary string")


def check_history_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily runs, failures and pass rate per check, re-delivered results counted once."""
    results = load(spark, base, "healthcheck_results").dropDuplicates(["result_id"])
    defs = load(spark, base, "healthchecks").select("check_id", "critical")
    joined = results.join(defs, results["healthcheck_id"] == defs["check_id"])
    out = joined.groupBy("check_id", F.to_date("checked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("passed")).alias("failures"), F.first("critical").alias("critical")
    )
    return out.select("check_id", "day", "runs", "failures", ((F.col("runs") - F.col("failures")) / F.col("runs")).alias("pass_rate"), "critical")


CHECK_HISTORY_DAILY_SQL = """
WITH r AS (SELECT DISTINCT * FROM healthcheck_results)
SELECT c.check_id, CAST(r.checked_at AS DATE) AS day, count(*) AS runs, count(*) FILTER (WHERE NOT r.passed) AS failures,
  (count(*) - count(*) FILTER (WHERE NOT r.passed)) / count(*) AS pass_rate, any_value(c.critical) AS critical
FROM r JOIN healthchecks c ON r.healthcheck_id = c.check_id GROUP BY c.check_id, CAST(r.checked_at AS DATE)
"""


def check_failure_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Per check: results, the longest run of consecutive failed results, and the failed run still open at the end.

    Results are de-duplicated by result_id and ordered by checked_at, then result_id.  Positions come from
    the distributed ordered index (a check with most of the history is not ranked in one task); runs of
    failures are islands of equal ``position - position among failures``.
    """
    from ..operators.ordered import ordered_index

    res = load(spark, base, "healthcheck_results").dropDuplicates(["result_id"]).select("healthcheck_id", "result_id", "checked_at", "passed")
    order = ["checked_at", "result_id"]
    pos = ordered_index(res, order, partition_by=["healthcheck_id"], out="pos")
    totals = pos.groupBy("healthcheck_id").agg(F.count(F.lit(1)).alias("results"), F.max("pos").alias("_last"))
    failed = ordered_index(pos.where(~F.col("passed")), order, partition_by=["healthcheck_id"], out="fpos")
    islands = failed.groupBy("healthcheck_id", (F.col("pos") - F.col("fpos")).alias("_island")).agg(
        F.count(F.lit(1)).alias("_len"), F.max("pos").alias("_end")
    )
    streaks = islands.join(totals.select("healthcheck_id", "_last"), "healthcheck_id").groupBy("healthcheck_id").agg(
        F.max("_len").alias("longest_failed_run"),
        F.coalesce(F.max(F.when(F.col("_end") == F.col("_last"), F.col("_len"))), F.lit(0)).alias("open_failed_run"),
    )
    out = totals.join(streaks, "healthcheck_id", "left")
    return out.select(
        F.col("healthcheck_id").alias("check_id"), "results",
        F.coalesce("longest_failed_run", F.lit(0)).cast("bigint").alias("longest_failed_run"),
        F.coalesce("open_failed_run", F.lit(0)).cast("bigint").alias("open_failed_run"),
    )


CHECK_FAILURE_STREAKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM healthcheck_results),
p AS (SELECT healthcheck_id, passed, row_number() OVER (PARTITION BY healthcheck_id ORDER BY checked_at, result_id) AS pos,
        count(*) OVER (PARTITION BY healthcheck_id) AS n FROM r),
f AS (SELECT healthcheck_id, pos, n, pos - row_number() OVER (PARTITION BY healthcheck_id ORDER BY pos) AS island FROM p WHERE NOT passed),
i AS (SELECT healthcheck_id, island, count(*) AS len, max(pos) AS last_pos, max(n) AS n FROM f GROUP BY healthcheck_id, island),
t AS (SELECT healthcheck_id, count(*) AS results FROM r GROUP BY healthcheck_id)
SELECT t.healthcheck_id AS check_id, t.results, coalesce(max(i.len), 0) AS longest_failed_run,
  coalesce(max(CASE WHEN i.last_pos = i.n THEN i.len END), 0) AS open_failed_run
FROM t LEFT JOIN i ON t.healthcheck_id = i.healthcheck_id GROUP BY t.healthcheck_id, t.results
"""
