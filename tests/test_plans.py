"""Physical plans: pushdown, pruning, no Python in native jobs, no single-task windows over the data."""

import contextlib
import io
import re

import pytest

from conftest import data_dir
from stepframe.jobs import charts_profiles, dataset_steps, runs_lineage


def explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_calendar_day_filters_reach_the_scan(spark):
    text = explain(dataset_steps.filter_typed_date(spark, data_dir("sf0.01")))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert pushed and "event_at" in pushed[0] and "closed_at" in pushed[0] and "ingested_at" in pushed[0]


def test_projection_is_pruned(spark):
    text = explain(dataset_steps.run_step_list(spark, data_dir("sf0.01")))
    schema = re.findall(r"ReadSchema: struct<(.*)>", text)[0]
    assert set(re.findall(r"(\w+):", schema)) == {"row_id", "category", "grp", "value", "price", "event_at"}


@pytest.mark.parametrize("job", ["group_aggregate", "str_title_case", "str_strip_whitespace", "ts_truncate_round", "filter_conditions", "dedup_keep_latest"])
def test_native_jobs_run_no_python(spark, job):
    text = explain(getattr(dataset_steps, job)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "MapInPandas" not in text


def test_keep_latest_is_an_aggregation_with_partial_step(spark):
    text = explain(dataset_steps.dedup_keep_latest(spark, data_dir("sf0.01")))
    assert "Window" not in text and text.count("HashAggregate") + text.count("ObjectHashAggregate") + text.count("SortAggregate") >= 2


def test_ordered_fill_windows_are_sliced(spark):
    text = explain(dataset_steps.fill_forward_global(spark, data_dir("sf0.01")))
    windows = [line for line in text.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    big = [w for w in windows if "last(city" in w]
    assert big and all("_sf_bkt" in w for w in big)


def test_no_fill_reads_the_rest_of_a_slice_for_every_row(spark):
    text = explain(dataset_steps.fill_backward_by_key(spark, data_dir("sf0.01")))
    assert "unboundedpreceding$(), currentrow$()" in text
    assert "currentrow$(), unboundedfollowing$()" not in text and "1, unboundedfollowing$()" not in text


def test_chart_and_profile_plans_build(spark):
    for df in (charts_profiles.chart_boxplot(spark, data_dir("sf0.01")), runs_lineage.run_compare(spark, data_dir("sf0.01"))):
        assert "== Physical Plan ==" in explain(df)
