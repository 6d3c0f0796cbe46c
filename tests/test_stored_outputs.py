"""Jobs that write output tables leave tables that hold the rows they return."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from stepframe.jobs.charts_profiles import run_health_checks
from stepframe.session import load


def contents(rows, table="datasource_id"):
    return Counter(tuple(r) for r in rows.select(table, "row_id", "name", "value", "extra").collect())


def test_check_results_join_the_history(spark, tmp_path):
    path = f"{tmp_path}/history"
    found = [run_health_checks(spark, data_dir("sf0.001"), path).collect() for _ in range(2)]
    history = spark.read.parquet(path)
    assert history.columns == load(spark, data_dir("sf0.001"), "healthcheck_results").columns
    rows = history.collect()
    assert len({r.result_id for r in rows}) == len(rows) == 2 * len(found[0])
    assert {(r.healthcheck_id, r.passed) for r in rows} == {(r.check_id, r.passed) for r in found[0]}
