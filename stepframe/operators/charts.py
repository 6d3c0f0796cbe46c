"""Chart tables: the small aggregated result a chart draws, computed distributed.

Charts do not draw; each function returns the table behind one chart type.
``y`` aggregations: sum (0 when all null), mean, count (non-null), min, max,
median, std, variance, unique_count (null counts as a value); no ``y`` means a
row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import strings as S
from ..functions.timeseries import truncate
from .aggregate import first_value
from .common import max_ignoring_nan, min_ignoring_nan, n_unique_with_null, order_exprs, require_columns, sum_or_zero
from .ordered import group_quantiles

SCATTER_POINT_LIMIT = 5000  # most points a scatter table returns
BOX_QUANTILES = {"q1": 0.25, "q3": 0.75}


def y_aggregate(y: str | None, agg: str = "sum", df: DataFrame | None = None) -> Column:
    """The aggregate of column ``y``, or the number of rows without one. Given ``df``, extremes ignore its NaN values."""
    if y is None:
        return F.count(F.lit(1))
    c = F.col(y)
    if agg in ("min", "max") and df is not None and dict(df.dtypes).get(y) in ("double", "float"):
        return min_ignoring_nan(c) if agg == "min" else max_ignoring_nan(c)
    return {
        "sum": lambda: sum_or_zero(c),
        "mean": lambda: F.avg(c),
        "count": lambda: F.count(c),
        "min": lambda: F.min(c),
        "max": lambda: F.max(c),
        "median": lambda: F.median(c),
        "std": lambda: F.stddev_samp(c),
        "variance": lambda: F.var_samp(c),
        "unique_count": lambda: n_unique_with_null(c),
    }[agg]()


def aggregate_table(
    df: DataFrame,
    x: str | Column,
    y: str | None = None,
    agg: str = "sum",
    group: str | None = None,
    x_name: str | None = None,
    sort_by: str = "x",
    descending: bool = False,
    custom: str | None = None,
) -> DataFrame:
    """One row per x (and group) with the y aggregate (bar, line, area).

    ``sort_by``: ``x`` (default), ``y``, or ``custom`` (the first value of column
    ``custom`` within the row's x, carried through the aggregation); then group;
    nulls first.
    """
    xc = F.col(x) if isinstance(x, str) else x
    xn = x_name or (x if isinstance(x, str) else "x")
    keys = [xc.alias(xn)] + ([F.col(group)] if group else [])
    aggs = [y_aggregate(y, agg, df).alias("y")]
    if sort_by == "custom":
        if not custom:
            raise ValueError("sort_by='custom' needs a custom column")
        aggs.append(F.min(F.col(custom)).alias("_sf_sort"))
    out = df.groupBy(*keys).agg(*aggs)
    lead = {"x": xn, "y": "y", "custom": "_sf_sort"}.get(sort_by)
    if lead is None:
        raise ValueError("sort_by must be x, y or custom")
    ordered = out.orderBy(*order_exprs([(lead, descending)] + ([xn] if lead != xn else []) + ([group] if group else [])))
    return ordered.drop("_sf_sort") if sort_by == "custom" else ordered


def bar(df: DataFrame, x: str, y: str | None = None, agg: str = "sum", group: str | None = None) -> DataFrame:
    require_columns(df, [x] + ([y] if y else []) + ([group] if group else []))
    return aggregate_table(df, x, y, agg, group)


def pie(df: DataFrame, label: str, y: str | None = None, agg: str = "sum") -> DataFrame:
    """Value per label, largest first."""
    out = df.groupBy(F.col(label).alias("label")).agg(y_aggregate(y, agg, df).alias("y"))
    return out.orderBy(F.col("y").desc_nulls_last(), F.col("label").asc_nulls_first())


def heatgrid(df: DataFrame, x: str, y: str, value: str | None = None, agg: str = "count") -> DataFrame:
    """One cell per (x, y) pair; by default the y column itself is aggregated."""
    out = df.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(y_aggregate(value or y, agg, df).alias("value"))
    return out


def overlay(df: DataFrame, x: Column, series: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Several series on the same x in one aggregation: ``(name, column, aggregate)`` items."""
    aggs = [y_aggregate(col, agg, df).alias(name) for name, col, agg in series]
    return df.groupBy(x.alias("x")).agg(*aggs).orderBy(F.col("x").asc_nulls_first())


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between the non-null min and max; the last bin is closed; empty bins kept.

    When min = max there is one bin (min, min) counting every row, nulls included;
    without any non-null value there are no rows.  NaN falls in no bin.  One
    aggregation finds the bounds; the binning is a second, map-side-combined count.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    c = F.col(column).cast("double")
    stats = df.agg(min_ignoring_nan(c).alias("lo"), max_ignoring_nan(c).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    spark = df.sparkSession
    schema = "bin int, bin_start double, bin_end double, count bigint"
    if lo is None or (isinstance(lo, float) and lo != lo):
        return spark.createDataFrame([], schema)
    if lo == hi:
        return spark.createDataFrame([(0, float(lo), float(lo), int(n))], schema)
    w = (hi - lo) / bins
    b = bin_index(c, lo, w, bins)
    counts = df.where(c.isNotNull() & ~F.isnan(c)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(w)).alias("bin_start"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(w)).alias("bin_end"),
    )
    out = edges.join(F.broadcast(counts), "bin", "left")  # at most `bins` rows
    return out.select("bin", "bin_start", "bin_end", F.coalesce(F.col("count"), F.lit(0)).alias("count")).orderBy("bin")


def bin_index(c: Column, lo: float, w: float, bins: int) -> Column:
    """Bin of ``c`` for edges ``lo + i*w``: the number of inner edges at or below the value."""
    guess = F.least(F.greatest(F.floor((c - F.lit(lo)) / F.lit(w)), F.lit(0)), F.lit(bins - 1)).cast("int")
    start = F.lit(lo) + guess * F.lit(w)
    nxt = F.lit(lo) + (guess + 1) * F.lit(w)
    return (
        F.when((c < start) & (guess > 0), guess - 1)
        .when((guess < bins - 1) & (c >= nxt), guess + 1)
        .otherwise(guess)
    )


def scatter(df: DataFrame, x: str, y: str | None = None, group: str | None = None, limit: int = SCATTER_POINT_LIMIT) -> DataFrame:
    """At most ``limit`` points; which rows is fixed by a hash of the row, so reruns agree.

    The selection is Spark's ordered take: each partition keeps its ``limit``
    smallest hashes, only those move.
    """
    cols = [F.col(x).alias("x"), (F.col(y) if y else F.lit(None).cast("double")).alias("y"), (F.col(group) if group else F.lit(None).cast("string")).alias("group")]
    pts = df.select(*cols)
    h = F.xxhash64("x", "y", "group")
    return pts.orderBy(h, F.col("x").asc_nulls_first(), F.col("y").asc_nulls_first(), F.col("group").asc_nulls_first()).limit(limit)


def boxplot(df: DataFrame, y: str, group: str | None = None) -> DataFrame:
    """min, q1, median, q3, max of ``y`` per group (nearest-rank quartiles, exact); 'all' when ungrouped."""
    src = df.select((F.col(group) if group else F.lit("all")).alias("group"), F.col(y).cast("double").alias("_y"))
    q = group_quantiles(src, "_y", ["group"], BOX_QUANTILES, median="median")
    ext = src.groupBy("group").agg(F.min("_y").alias("min"), F.max("_y").alias("max"))
    out = ext.join(q, ext["group"].eqNullSafe(q["group"]), "left").select(ext["group"], "min", "q1", "median", "q3", "max")
    return out.orderBy(F.col("group").asc_nulls_first())


def boxplot_approx(df: DataFrame, y: str, group: str | None = None, accuracy: int = 10000) -> DataFrame:
    """Box plot with quartiles from ``percentile_approx`` (rank error about 1/accuracy of n); min and max exact."""
    g = (F.col(group) if group else F.lit("all")).alias("group")
    c = F.col(y).cast("double")
    out = df.groupBy(g).agg(
        F.min(c).alias("min"),
        F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(c).alias("max"),
    )
    return out.select("group", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max").orderBy(
        F.col("group").asc_nulls_first()
    )


def lenient_timestamp(c: Column) -> Column:
    """Text read as a timestamp: 'yyyy-mm-dd', 'yyyy-mm-dd hh:mm:ss', 'yyyy-mm-ddThh:mm:ss[Z]' or 'mm/dd/yyyy'.

    Surrounding white space is ignored; anything else, or an impossible date, is null.
    """
    t = F.regexp_replace(S.strip(c), "Z$", "")
    iso_dt = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"), F.regexp_replace(t, "T", " "))
    iso_d = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(t, F.lit(" 00:00:00")))
    us = F.when(
        t.rlike(r"^\d{2}/\d{2}/\d{4}$"),
        F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2), F.lit(" 00:00:00")),
    )
    text = F.coalesce(iso_dt, iso_d, us)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return parsed.cast("timestamp_ntz")


def date_bucket(c: Column, unit: str) -> Column:
    """Bucket a timestamp (or lenient text) to year, quarter, month, week, day or hour; 'exact' keeps it."""
    if unit == "exact":
        return c
    return truncate(c, unit)


def date_ordinal(c: Column, kind: str) -> Column:
    """day_of_week (Monday 0), month or quarter of a timestamp."""
    if kind == "day_of_week":
        return F.weekday(c)
    if kind == "month":
        return F.month(c)
    if kind == "quarter":
        return F.quarter(c)
    raise ValueError(f"unknown ordinal {kind!r}")


def group_sort_by_first(bars: DataFrame, x: str, group: str, y: str = "y", by: str = "first_y", custom: str | None = None) -> DataFrame:
    """Rank non-null groups and order rows by (group rank, x); rows with a null group drop out.

    ``by``: ``first_y`` (the group's y at its first row in x order), ``name`` (the
    group value) or ``first_custom`` (the group's value of ``custom`` at its first
    row); ties by group name.  The rank table has one row per group, so its
    window is bounded by the group count.
    """
    kept = bars.where(F.col(group).isNotNull())
    if by == "name":
        key = F.first(F.col(group))
    elif by == "first_custom":
        if not custom:
            raise ValueError("by='first_custom' needs a custom column")
        key = first_value(kept, custom, [x])
    elif by == "first_y":
        key = first_value(kept, y, [x])
    else:
        raise ValueError("by must be first_y, name or first_custom")
    firsts = kept.groupBy(group).agg(key.alias("_sf_first"))
    ranks = firsts.select(group, F.row_number().over(Window.orderBy(F.col("_sf_first").asc_nulls_first(), F.col(group))).cast(T.IntegerType()).alias("group_rank"))
    out = kept.join(ranks, group)
    return out.select(x, group, y, "group_rank").orderBy("group_rank", F.col(x).asc_nulls_first())
