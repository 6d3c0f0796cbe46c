"""Histories, pages and inputs of any size: nothing is cut off, refused or counted twice."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from stepframe.operators.ordering import preview_page
from stepframe.operators.profile import profile_sampled
from stepframe.plans.lineage import closure
from stepframe.streaming.landing_ingest import commit_batch, read_table
from stepframe.tables.upsert import CurrentStateTable


def test_sampled_profile_chooses_rows_not_values(spark):
    rows = spark.range(40_000).select("id", (F.col("id") % 2).cast("double").alias("v"))
    found = profile_sampled(rows, ["v"], rows=2000).first()
    assert 1500 < found.sampled_rows < 2500 and 0.4 < found["mean"] < 0.6


def test_page_size_is_a_parameter(spark):
    rows = spark.range(3000)
    assert preview_page(rows, ["id"], limit=2500, most=5000).count() == 2500
    with pytest.raises(ValueError):
        preview_page(rows, ["id"], limit=2500)


def test_closure_of_a_long_path(spark):
    edges = spark.range(70).select(F.col("id").cast("string").alias("src"), (F.col("id") + 1).cast("string").alias("dst"))
    assert closure(edges).where("src = '0' and dst = '70'").first().hops == 70


def test_replayed_first_batch_leaves_the_table_unchanged(spark):
    store = tempfile.mkdtemp(prefix="landing-")
    lines = spark.createDataFrame([("f", 1, '{"user_id": 1}'), ("f", 2, '{"user_id": 2}')], "file_name string, line_no long, line string")
    for _ in range(2):
        commit_batch(spark, lines, 0, store)
        assert read_table(spark, store).count() == 2


LOG = "datasource_id string, snapshot_id long, parent_snapshot_id long, operation string"


def test_late_rows_of_a_merged_batch_count(spark):
    table = CurrentStateTable(spark, tempfile.mkdtemp(prefix="state-"), ["id"], ["at"])
    first = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], "id long, at long, v string")
    late = spark.createDataFrame([(1, 12, "c"), (2, 9, "old"), (3, 11, "d")], "id long, at long, v string")
    assert table.merge(first, F.lit("day")) == ["day"]
    assert table.merge(first, F.lit("day")) == []
    assert table.merge(late, F.lit("day")) == ["day"]
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 12, "c"), (2, 10, "b"), (3, 11, "d")]
