"""Planning of rebuilds, and upkeep of stored outputs: waves, clean-up, rollback and checks of many tables at once."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import duck
from stepframe.jobs import runs_lineage
from stepframe.operators import checks
from stepframe.operators.checks import _plan, distinct_counts, evaluate_checks, evaluate_table_checks
from stepframe.plans import lineage


def test_waves_of_chains_forks_and_cycles(spark):
    needs = [("b", "a"), ("c", "b"), ("c", "a"), ("d", "c"), ("x", "y"), ("y", "x"), ("z", "x"), ("s", "s"), ("b", "a")]
    found = dict(tuple(r) for r in lineage.waves(spark.createDataFrame(needs, "node string, needed string")).collect())
    assert found == {"b": 1, "c": 2, "d": 3, "x": None, "y": None, "z": None, "s": None}
    assert lineage.waves(spark.createDataFrame([], "node string, needed string")).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_build_order_matches_a_direct_computation(spark, sf):
    con = duck(data_dir(sf))
    known = {r[0] for r in con.execute("SELECT analysis_id FROM analyses").fetchall()}
    pairs = con.execute("SELECT u.analysis_id, d.created_by_analysis_id FROM analysis_datasources u JOIN datasources d USING (datasource_id)").fetchall()
    needs = {a: {b for x, b in pairs if x == a and b in known} for a in known}
    waves: dict[str, int] = {}
    while ready := {a for a in known - set(waves) if needs[a] <= set(waves)}:
        waves |= {a: 1 + max((waves[b] for b in needs[a]), default=-1) for a in ready}
    found = {tuple(r) for r in runs_lineage.build_order(spark, data_dir(sf)).collect()}
    assert found == {(a, len(needs[a]), waves.get(a)) for a in known}


def test_checks_of_many_tables_equal_those_of_each_alone(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, None), ("b", 5, "y"), ("b", 7, "y"), (None, 1, "z")], "t string, n long, s string")
    kinds = [
        ("row_count", {"min_rows": 1}), ("column_count", {"max_columns": 1}), ("column_null", {"column": "s"}), ("null_percentage", {"threshold": 30}),
        ("column_unique", {"column": "s", "expected_unique": 1}), ("column_range", {"column": "n", "min": 2}), ("column_range", {"column": "s", "min": 2}),
        ("duplicate_percentage", {"columns": ["n"]}), ("duplicate_percentage", {}), ("column_null", {"column": "gone"}), ("unheard of", {}),
    ]
    checks = [{"check_id": json.dumps(k), "check_type": k[0], "config": k[1], "critical": False} for k in kinds]
    columns = {"a": ["n", "s"], "b": ["n"], "empty": ["n", "s"]}
    found = evaluate_table_checks(rows, "t", {t: checks for t in columns}, columns)
    assert found == {t: evaluate_checks(rows.where(F.col("t") == t).select(*own), checks) for t, own in columns.items()}
    assert evaluate_table_checks(rows, "t", {}, {}) == {}


def test_distinct_rows_of_many_column_sets(spark):
    data = [(1, "a", 0.0, ["x", None]), (1, "a", -0.0, ["x"]), (None, "a", float("nan"), None), (None, None, float("nan"), []), (2, "", None, [None, "x"])]
    rows = spark.createDataFrame(data, "n long, s string, d double, l array<string>")
    sets = [["n"], ["s"], ["d"], ["l"], ["n", "s"], ["d", "n"], ["d", "l", "n", "s"]]
    assert distinct_counts(rows, sets) == [rows.select(*columns).distinct().count() for columns in sets]
    assert distinct_counts(rows.limit(0), sets) == [0] * len(sets)


def test_checks_of_the_same_columns_share_one_count(spark):
    rows = spark.createDataFrame([(1, 2)], "a long, b long")
    kinds = [{"columns": ["a", "b"]}, {"columns": ["b", "a", "b"]}, {}]
    assert len({name for config in kinds for name in _plan(rows, {"check_type": "duplicate_percentage", "config": config})[0]}) == 1


def test_distinct_counts_move_packs_of_digests(spark):
    rows = spark.range(1000, numPartitions=2).select("id", (F.col("id") % 7).alias("day"), F.when(F.col("id") > 4, F.lit("x")).alias("note"))
    rows = rows.unionAll(rows)
    assert distinct_counts(rows, [["id"], ["day"], ["note"], ["day", "note"], ["id", "note"]]) == [1000, 7, 2, 12, 1000]
    assert distinct_counts(rows.limit(0), [["id"]]) == [0]
    coded = rows.select(F.xxhash64("id").alias("h"), F.hash("id").alias("g")).coalesce(1)
    packs = coded.mapInArrow(checks._packed, "set int, part int, digests binary").agg(F.sum(F.length("digests"))).first()[0]
    assert packs == 10 * 1000  # one digest of ten bytes for each value


def test_checks_make_each_aggregate_once(spark, monkeypatch):
    made = []
    count_if = F.count_if
    monkeypatch.setattr(checks.F, "count_if", lambda c: made.append(c) or count_if(c))
    own = [{"check_id": str(i), "check_type": "null_percentage", "config": {"threshold": i}, "critical": True} for i in range(30)]
    results = evaluate_checks(spark.range(4).withColumn("none", F.lit(None).cast("int")), own)
    assert [r[4] for r in results] == [50.0] * 30 and len(made) == 2


def test_tables_with_the_same_columns_are_planned_on_one_frame(spark, monkeypatch):
    frames, plan = [], checks._plan
    monkeypatch.setattr(checks, "_plan", lambda df, check: frames.append(df) or plan(df, check))
    rows = spark.range(40).select(F.col("id").cast("string").alias("t"), F.when(F.col("id") > 9, F.col("id")).alias("v"))
    own = [{"check_id": "v", "check_type": "column_null", "config": {"column": "v"}, "critical": True}]
    found = evaluate_table_checks(rows, "t", {str(t): own for t in range(41)}, {str(t): ["v"] for t in range(41)})
    assert [found[str(t)][0][3] for t in range(41)] == [False] * 10 + [True] * 31
    assert len({id(df) for df in frames}) == 1
