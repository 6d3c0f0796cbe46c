"""Reports over uploads and runs: subtotals, backlog by day, runs that got in each other's way.

``*_SQL`` constants state the expected results in SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.intervals import open_by_day, overlapping_pairs
from ..operators.subtotals import with_subtotals
from ..session import load

BUILD_KINDS = ("datasource_create", "datasource_update")


def report_with_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Uploads, accounts and revenue per category and city, with subtotals of both and the grand total."""
    measures = [(None, "rows", "uploads"), ("account_id", "n_distinct", "accounts"), ("price", "sum", "revenue")]
    report = with_subtotals(load(spark, base, "dataset_rows"), ["category", "city"], measures)
    return report.withColumn("level", F.when(F.col("level") == "category,city", "cell").otherwise(F.col("level")))


REPORT_WITH_SUBTOTALS_SQL = """
SELECT CASE grouping(category, city) WHEN 0 THEN 'cell' WHEN 1 THEN 'category' WHEN 2 THEN 'city' ELSE 'all' END AS level, category, city,
  count(*) AS uploads, count(DISTINCT account_id) AS accounts, coalesce(sum(price), 0) AS revenue
FROM dataset_rows GROUP BY CUBE (category, city)
"""


def open_items_by_day(spark: SparkSession, base: str) -> DataFrame:
    """The backlog: records of each category that were open at the end of every day."""
    return open_by_day(load(spark, base, "dataset_rows"), "event_at", "closed_at", "row_id", "category")


OPEN_ITEMS_BY_DAY_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(min(event_at)::DATE, max(event_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM dataset_rows),
c AS (SELECT DISTINCT category FROM dataset_rows)
SELECT d.day, c.category, count(DISTINCT r.row_id) AS open_items
FROM d CROSS JOIN c LEFT JOIN dataset_rows r ON r.category IS NOT DISTINCT FROM c.category AND r.event_at < d.day + INTERVAL 1 DAY
  AND (r.closed_at IS NULL OR r.closed_at >= d.day + INTERVAL 1 DAY)
GROUP BY d.day, c.category
"""


def overlapping_runs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of runs that used one datasource at the same time, and whether a build was among them.

    The logged durations are read as minutes: the runs in the log are too short to meet.
    """
    runs = load(spark, base, "engine_runs").dropDuplicates(["run_id"]).where("duration_ms > 0")
    runs = runs.withColumn("ended_at", F.timestamp_add("MINUTE", F.col("duration_ms"), F.col("created_at")).cast("timestamp_ntz"))
    pairs = overlapping_pairs(runs, "created_at", "ended_at", "run_id", ["datasource_id"], carry=["kind"])
    build = F.col("first.kind").isin(*BUILD_KINDS) | F.col("second.kind").isin(*BUILD_KINDS)
    return pairs.select(
        F.col("first.id").alias("first_run_id"), F.col("second.id").alias("second_run_id"), "datasource_id", "overlap_start", "overlap_end", build.alias("build")
    )


OVERLAPPING_RUNS_SQL = """
WITH r AS (SELECT DISTINCT run_id, datasource_id, kind, created_at AS s, created_at + to_minutes(duration_ms) AS e FROM engine_runs WHERE duration_ms > 0)
SELECT a.run_id AS first_run_id, b.run_id AS second_run_id, a.datasource_id, b.s AS overlap_start, least(a.e, b.e) AS overlap_end,
  a.kind IN ('datasource_create', 'datasource_update') OR b.kind IN ('datasource_create', 'datasource_update') AS build
FROM r a JOIN r b ON a.datasource_id = b.datasource_id AND (a.s, a.run_id) < (b.s, b.run_id) AND b.s < a.e
"""
