"""Operator behaviour on small literal frames, including nulls, NaN, ties, empty input and repeated keys."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stepframe.functions import strings as S
from stepframe.operators import aggregate, charts, ordering
from stepframe.operators.ordered import group_quantiles, ordered_fill, ordered_index

NAN = float("nan")


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


# --- projection -------------------------------------------------------------------------------


# --- filters ----------------------------------------------------------------------------------


# --- joins ------------------------------------------------------------------------------------


# --- aggregation ------------------------------------------------------------------------------

def test_group_by_null_and_nan_rules(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1), ("a", 3.0, 2), ("a", None, 3), ("b", None, 4), ("c", NAN, 5), ("c", 2.0, 6), (None, 4.0, 7), ("d", NAN, 8)],
        "g string, v double, o long",
    )
    aggs = [("v", f) for f in ("sum", "mean", "min", "max", "median", "count", "std", "n_unique")] + [(None, "rows", "rows")]
    out = {r["g"]: r for r in aggregate.group_by(df, ["g"], aggs).collect()}
    assert out["a"]["v_sum"] == 4.0 and out["a"]["v_median"] == 2.0 and out["a"]["v_count"] == 2 and out["a"]["rows"] == 3
    assert out["b"]["v_sum"] == 0 and out["b"]["v_mean"] is None and out["b"]["v_std"] is None and out["b"]["v_median"] is None
    assert math.isnan(out["c"]["v_sum"]) and out["c"]["v_min"] == 2.0 and out["c"]["v_max"] == 2.0
    assert math.isnan(out["c"]["v_median"])  # midpoint of 2.0 and NaN (NaN ranks highest)
    assert math.isnan(out["d"]["v_max"])  # every value NaN
    assert out[None]["v_sum"] == 4.0
    assert out["a"]["v_n_unique"] == 3  # 1.0, 3.0 and null


def test_first_last_and_lists(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", "x", 2), ("k", "y", 3), ("k", None, 4), ("j", "b", 1), ("j", None, 1)], "g string, v string, o long")
    out = {r["g"]: r for r in aggregate.group_by(df, ["g"], [("v", "first", "f"), ("v", "last", "l")], order_by=["o"]).collect()}
    assert out["k"]["f"] is None and out["k"]["l"] is None
    with pytest.raises(ValueError):
        aggregate.group_by(df, ["g"], [("v", "first")])
    lists = {r["g"]: r for r in aggregate.group_by(df, ["g"], [("v", "collect_list", "l"), ("v", "collect_set", "s")]).collect()}
    assert lists["k"]["l"] == [None, None, "x", "y"] and lists["k"]["s"] == [None, "x", "y"]


def test_exact_quantiles_nearest_rank(spark):
    df = spark.createDataFrame([("a", float(i)) for i in range(1, 5)] + [("b", 5.0)] * 3 + [("c", None)], "g string, v double")
    out = {r["g"]: r for r in group_quantiles(df, "v", ["g"], {"q1": 0.25, "q3": 0.75}).collect()}
    # 1..4: positions round(0.75)=1 and round(2.25)=2 -> 2.0 and 3.0; median 2.5
    assert (out["a"]["q1"], out["a"]["median"], out["a"]["q3"]) == (2.0, 2.5, 3.0)
    assert (out["b"]["q1"], out["b"]["median"], out["b"]["q3"]) == (5.0, 5.0, 5.0)
    assert "c" not in out


# --- reshape ----------------------------------------------------------------------------------


# --- ordering ---------------------------------------------------------------------------------

def test_sort_nulls_first_both_ways(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, NAN), (4, 1.0)], "id long, v double")
    asc = [r[0] for r in rows(ordering.sort_rows(df, ["v"]), "id")]
    desc = [r[0] for r in rows(ordering.sort_rows(df, ["v"], True), "id")]
    assert asc == [1, 4, 2, 3] and desc == [1, 3, 2, 4]


def test_limit_topk_page_and_position(spark):
    df = spark.range(50).selectExpr("id", "cast(id % 7 as double) as v")
    top = ordering.top_k(df, "v", 3, tie_breakers=["id"], rank="rank")
    assert rows(top, "rank", "id") == [(1, 0), (2, 7), (3, 14)]
    page = ordering.preview_page(df, ["id"], offset=45, limit=10)
    assert rows(page, "position", "id", "total_rows") == [(i, i, 50) for i in range(45, 50)]
    assert ordering.preview_page(df, ["id"], offset=60, limit=10).count() == 0
    with pytest.raises(ValueError):
        ordering.limit_rows(df, 3)
    pos = ordering.with_position(df, [("v", "desc"), "id"], out="p", base=1)
    expected = sorted(range(50), key=lambda i: (-(i % 7), i))
    assert [r[0] for r in pos.orderBy("p").select("id").collect()] == expected


def test_sample_fraction(spark):
    df = spark.range(20000).selectExpr("id", "id % 3 as k")
    a = ordering.sample_fraction(df, 0.3, seed=5)
    n = a.count()
    assert abs(n - 6000) < 3 * math.sqrt(20000 * 0.21) + 200
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in ordering.sample_fraction(df, 0.3, seed=5).collect())
    assert ordering.sample_fraction(df, 1.0).count() == 20000
    for bad in (0, -0.1, 1.5):
        with pytest.raises(ValueError):
            ordering.sample_fraction(df, bad)


def test_dedup_variants(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, "c"), (3, None, "d"), (3, 5, "e")], "k long, o long, v string")
    first = dict(rows(ordering.dedup_keep(df, ["k"], ["o"], "first"), "k", "v"))
    last = dict(rows(ordering.dedup_keep(df, ["k"], ["o"], "last"), "k", "v"))
    assert first == {1: "a", 2: "c", 3: "d"} and last == {1: "b", 2: "c", 3: "e"}
    assert sorted(r[0] for r in rows(ordering.dedup_drop_repeated(df, ["k"]), "k")) == [2]
    assert ordering.dedup_any(df).count() == 5 and ordering.dedup_any(df, ["k"]).count() == 3


# --- null handling ----------------------------------------------------------------------------


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_ordered_fill_matches_brute_force(spark, buckets):
    import random

    rnd = random.Random(buckets)
    data = [(i, rnd.choice(["p", "q", None]), rnd.randint(0, 30), rnd.choice([None, None, "a", "b", "c"])) for i in range(400)]
    df = spark.createDataFrame(data, "id long, part string, t long, v string")
    fwd = dict(rows(ordered_fill(df, "v", ["t", "id"], out="f", buckets=buckets), "id", "f"))
    bwd = dict(rows(ordered_fill(df, "v", ["t", "id"], partition_by=["part"], direction="backward", out="b", buckets=buckets), "id", "b"))
    ordered = sorted(data, key=lambda r: (r[2], r[0]))
    last = None
    for r in ordered:
        last = r[3] if r[3] is not None else last
        assert fwd[r[0]] == last
    for p in ("p", "q", None):
        nxt = None
        for r in reversed([r for r in ordered if r[1] == p]):
            nxt = r[3] if r[3] is not None else nxt
            assert bwd[r[0]] == nxt


def test_ordered_index_with_hot_key(spark):
    data = [(i, "hot" if i % 3 else f"k{i % 5}", i % 4) for i in range(600)]
    df = spark.createDataFrame(data, "id long, g string, o long")
    idx = rows(ordered_index(df, ["o", "id"], partition_by=["g"], out="p", buckets=6), "id", "g", "p")
    by_g = {}
    for i, g, p in idx:
        by_g.setdefault(g, []).append((p, i))
    for g, items in by_g.items():
        items.sort()
        assert [p for p, _ in items] == list(range(len(items)))
        assert [i for _, i in items] == sorted((r[0] for r in data if r[1] == g), key=lambda i: (i % 4, i))


# --- strings and time -------------------------------------------------------------------------

def test_string_functions(spark):
    df = spark.createDataFrame([("JOHN o-DOE,x",), (" \t ab c  ",), ("abc",), (None,), ("ab",)], "s string")
    got = [r[0] for r in df.select(S.title(F.col("s"))).collect()]
    assert got[0] == "John O-Doe,X" and got[3] is None
    assert [r[0] for r in df.select(S.strip(F.col("s"))).collect()][1] == "ab c"
    assert [r[0] for r in df.select(S.lstrip(F.col("s"))).collect()][1] == "ab c  "
    tails = [r[0] for r in df.select(S.slice_text(F.col("s"), -3, 3)).collect()]
    assert tails[2] == "abc" and tails[4] == "ab" and tails[3] is None
    assert [r[0] for r in df.select(S.slice_text(F.col("s"), -5, 2)).collect()][2] == "ab"
    e = spark.createDataFrame([("x ref 12345 REF-67890",), ("none",)], "s string")
    assert [r[0] for r in e.select(S.extract(F.col("s"), r"(?i)ref[- ](\d{5})", 1)).collect()] == ["12345", None]
    sp = spark.createDataFrame([("a, b, , c",), ("a.b",)], "s string").select(S.split_literal(F.col("s"), ", ").alias("p"))
    assert sp.first()["p"] == ["a", "b", "", "c"]
    assert [r[0] for r in spark.createDataFrame([("a.b",)], "s string").select(S.split_literal(F.col("s"), ".")).collect()] == [["a", "b"]]
    taken = sp.select(S.take(F.col("p"), -1), S.take(F.col("p"), 5)).collect()
    assert tuple(taken[0]) == ("c", None)


# --- charts -----------------------------------------------------------------------------------

def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(i),) for i in range(100)] + [(None,)], "v double")
    h = charts.histogram(df, "v", 10)
    assert [r["count"] for r in h.collect()] == [10] * 10
    const = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    assert rows(charts.histogram(const, "v", 20)) == [(0, 5.0, 5.0, 3)]
    assert charts.histogram(spark.createDataFrame([(None,)], "v double"), "v", 20).count() == 0


def test_boxplot_and_scatter(spark):
    df = spark.createDataFrame([("A", float(i)) for i in range(100)] + [("B", float(i)) for i in range(50, 150)] + [(None, None)], "g string, v double")
    out = {r["group"]: r for r in charts.boxplot(df, "v", "g").collect()}
    assert (out["A"]["min"], out["A"]["max"], out["B"]["min"], out["B"]["max"]) == (0.0, 99.0, 50.0, 149.0)
    assert out[None]["median"] is None
    assert rows(charts.boxplot(df, "v"), "group") == [("all",)]
    big = spark.range(10000).selectExpr("id as x", "id * 2 as y")
    s1, s2 = charts.scatter(big, "x", "y"), charts.scatter(big, "x", "y")
    assert s1.count() == 5000 and sorted(rows(s1)) == sorted(rows(s2))


def test_lenient_timestamp(spark):
    df = spark.createDataFrame([(" 2024-02-03 ",), ("2024-02-03T04:05:06Z",), ("02/30/2024",), ("n/a",), ("03/04/2024",)], "s string")
    got = [r[0] for r in df.select(charts.lenient_timestamp(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 2, 3), dt.datetime(2024, 2, 3, 4, 5, 6), None, None, dt.datetime(2024, 3, 4)]


def test_chart_sort_options_and_group_modes(spark):
    # the chart frame: sums per category A 30, B 70, C 50
    df = spark.createDataFrame(
        [("A", 10.0, "x", "b"), ("A", 20.0, "y", "a"), ("B", 30.0, "x", "b"), ("B", 40.0, "y", "a"), ("C", 50.0, "x", "b")],
        "category string, value double, grp string, grp_rank string",
    )
    assert [r[0] for r in charts.bar(df, "category", "value").collect()] == ["A", "B", "C"]
    by_y = charts.aggregate_table(df, "category", "value", sort_by="y", descending=True)
    assert [tuple(r) for r in by_y.collect()] == [("B", 70.0), ("C", 50.0), ("A", 30.0)]
    custom = charts.aggregate_table(df, "category", "value", sort_by="custom", custom="grp_rank", descending=True)
    assert [r[0] for r in custom.collect()] == ["C", "A", "B"]
    bars = charts.bar(df, "category", "value", group="grp")
    by_name = charts.group_sort_by_first(bars, "category", "grp", by="name")
    assert [(r["grp"], r["group_rank"]) for r in by_name.collect()][:2] == [("x", 1), ("x", 1)]
    by_custom = charts.group_sort_by_first(bars.join(df.select("grp", "grp_rank").distinct(), "grp"), "category", "grp", by="first_custom", custom="grp_rank")
    assert by_custom.first()["grp"] == "y"
    pie = charts.pie(df, "category", "value")
    assert [r[0] for r in pie.collect()] == ["B", "C", "A"]
    heat = {(r["x"], r["y"]): r["value"] for r in charts.heatgrid(df, "category", "grp").collect()}
    assert heat[("A", "x")] == 1 and heat[("C", "x")] == 1


def test_exact_copies_spread_over_slices(spark):
    from stepframe.operators.ordered import BUCKET_COL, range_buckets

    copies = spark.range(3000).selectExpr("'same' as k", "1 as o")
    sliced = range_buckets(copies, ["o"], ["k"], buckets=6)
    sizes = [r[1] for r in sliced.groupBy(BUCKET_COL).count().collect()]
    assert len(sizes) == 6 and max(sizes) < 1000
    idx = ordered_index(copies, ["o"], partition_by=["k"], out="p", buckets=6)
    assert sorted(r[0] for r in idx.select("p").collect()) == list(range(3000))
