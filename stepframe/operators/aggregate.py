"""Group-by aggregation with the library's null and NaN rules.

Aggregates: sum (0 when all values are null), mean, count (non-null), min, max
(NaN ignored unless every value is NaN), median (midpoint rule, exact), first
and last (by an explicit order, nulls included), std and var (sample),
collect_list and collect_set (nulls kept, sorted nulls first), n_unique (null
counts as a value) and rows (all rows).  Null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import max_ignoring_nan, min_ignoring_nan, n_unique_with_null, require_columns, sum_or_zero
from .ordered import group_quantiles

SIMPLE = {"sum", "mean", "count", "min", "max", "std", "var", "n_unique", "rows", "len"}
ORDERED = {"first", "last"}
SPECIAL = {"median", "collect_list", "collect_set"}


def order_struct(df: DataFrame, order_by: Sequence) -> Column:
    """A struct whose natural ascending order equals ``order_by`` with nulls first.

    Descending numeric keys are encoded as (null first, NaN next, then negated
    value); descending text keys are not supported here.
    """
    fields = []
    for i, item in enumerate(order_by):
        name, desc = (item[0], item[1]) if isinstance(item, (tuple, list)) else (item, False)
        desc = desc is True or (isinstance(desc, str) and desc.lower().startswith("desc"))
        c = F.col(name)
        if not desc:
            fields.append(c.alias(f"k{i}"))
            continue
        from .common import is_numeric

        if not is_numeric(df, name):
            raise ValueError(f"descending order on non-numeric column {name!r} is not supported for first/last")
        rank = F.when(c.isNull(), 0).when(F.isnan(c.cast("double")), 1).otherwise(2)
        fields.append(rank.alias(f"r{i}"))
        fields.append((-c).alias(f"k{i}"))
    return F.struct(*fields)


def first_value(df: DataFrame, column: str, order_by: Sequence) -> Column:
    """Value of ``column`` at the first row by ``order_by`` (a null value is returned as null)."""
    return F.min_by(F.col(column), order_struct(df, order_by))


def last_value(df: DataFrame, column: str, order_by: Sequence) -> Column:
    return F.max_by(F.col(column), order_struct(df, order_by))


def _simple(df: DataFrame, column: str | None, fn: str, order_by) -> Column:
    if fn in ("rows", "len"):
        return F.count(F.lit(1))
    c = F.col(column)
    if fn == "sum":
        return sum_or_zero(c)
    if fn == "mean":
        return F.avg(c)
    if fn == "count":
        return F.count(c)
    if fn in ("min", "max"):
        from .common import is_floating

        if is_floating(df, column):
            return min_ignoring_nan(c) if fn == "min" else max_ignoring_nan(c)
        return F.min(c) if fn == "min" else F.max(c)
    if fn == "std":
        return F.stddev_samp(c)
    if fn == "var":
        return F.var_samp(c)
    if fn == "n_unique":
        return n_unique_with_null(c)
    if fn == "first":
        return first_value(df, column, order_by)
    if fn == "last":
        return last_value(df, column, order_by)
    raise ValueError(f"unknown aggregate {fn!r}")


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(F.broadcast(right))  # both sides hold exactly one row
    ren = {k: f"_sf_j_{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(c).alias(ren.get(c, c)) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(ren[k]))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*ren.values())


def sorted_list(df: DataFrame, keys: Sequence[str], column: str, distinct: bool) -> DataFrame:
    """Per group, the values of ``column`` sorted ascending with nulls first (repeats kept unless ``distinct``).

    Repeats are counted before the shuffle, so only (group, value, count) rows move.
    """
    counted = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_sf_cnt"))
    packed = counted.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(column).alias("v"), F.col("_sf_cnt").alias("n")))).alias("_sf_items")
    )
    if distinct:
        values = F.transform(F.col("_sf_items"), lambda s: s["v"])
    else:
        values = F.flatten(F.transform(F.col("_sf_items"), lambda s: F.array_repeat(s["v"], s["n"].cast("int"))))
    return packed.select(*keys, values.alias(column))


def group_by(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Sequence[tuple],
    order_by: Sequence | None = None,
    median_mode: str = "exact",
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregations``: ``(column, function[, alias])`` items.

    The default alias is ``{column}_{function}``.  ``first``/``last`` need
    ``order_by``.  Medians are exact (sort based, scales past memory) unless
    ``median_mode='approx'``.
    """
    require_columns(df, keys)
    simple, extra = [], []
    for item in aggregations:
        column, fn = item[0], item[1]
        alias = item[2] if len(item) > 2 and item[2] else f"{column}_{fn}"
        if column is not None and fn not in ("rows", "len"):
            require_columns(df, [column])
        if fn in ORDERED and not order_by:
            raise ValueError(f"aggregate {fn!r} depends on row order: pass order_by")
        if fn == "median" and median_mode == "approx":
            simple.append(F.percentile_approx(F.col(column), 0.5, 10000).cast("double").alias(alias))
        elif fn in SIMPLE or fn in ORDERED:
            simple.append(_simple(df, column, fn, order_by).alias(alias))
        elif fn in SPECIAL:
            extra.append((column, fn, alias))
        else:
            raise ValueError(f"unknown aggregate {fn!r}")
    if simple:
        result = df.groupBy(*keys).agg(*simple)
    else:
        result = df.select(*keys).distinct() if keys else df.agg(F.count(F.lit(1)).alias("_sf_x")).drop("_sf_x")
    for column, fn, alias in extra:
        if fn == "median":
            med = group_quantiles(df, column, keys, median=alias).drop("_n")
            result = _join_on_keys(result, med, keys)
        else:
            lst = sorted_list(df, keys, column, distinct=(fn == "collect_set")).withColumnRenamed(column, alias)
            result = _join_on_keys(result, lst, keys)
    names = [item[2] if len(item) > 2 and item[2] else f"{item[0]}_{item[1]}" for item in aggregations]
    return result.select(*keys, *names)
