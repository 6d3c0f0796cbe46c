"""Column profiling: numeric, text, timestamp and boolean statistics, schema info and counts.

Profiles stack the profiled columns into a long ``(column_name, value)`` frame
so every column is handled by the same aggregation and shuffle, instead of one
job per column.  Quartiles are exact nearest-rank values (sort based); the
most frequent values use a two-level top-k so no column's distinct values meet
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import NUMERIC_TYPES
from .ordered import group_quantiles

HISTOGRAM_BINS = 20
TOP_VALUES = 5
TOP_SALT = 64  # sub-groups for the first level of the top-k
PROFILE_SAMPLE_ROWS = 10_000


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _long(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(dtype).alias("v")) for c in columns])
    return df.select(F.inline(items))


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """One row per numeric column: count, null_count, null_pct, mean, std, min, max, median, q25, q75, histogram.

    NaN: mean and std are NaN when any value is NaN; min and max ignore NaN unless
    every value is NaN; quartiles rank NaN above all numbers; NaN falls in no bin.
    The histogram has ``bins`` equal-width counts (one count of all rows when min = max,
    empty without values).
    """
    columns = list(columns) if columns else numeric_columns(df)
    long = _long(df, columns, "double")
    v = F.col("v")
    finite = F.when(~F.isnan(v), v)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.count(v).alias("_nn"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.coalesce(F.min(finite), F.min(v)).alias("min"),
        F.coalesce(F.max(finite), F.max(v)).alias("max"),
        F.min(finite).alias("_lo"),
        F.max(finite).alias("_hi"),
    )
    stats = stats.withColumn("null_count", F.col("count") - F.col("_nn")).withColumn(
        "null_pct", F.when(F.col("count") > 0, F.col("null_count") / F.col("count") * 100)
    )
    quart = group_quantiles(long, "v", ["column_name"], {"q25": 0.25, "q75": 0.75}, median="median").drop("_n")
    bounds = stats.select("column_name", "_lo", "_hi")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    guess = F.least(F.greatest(F.floor((v - F.col("_lo")) / w), F.lit(0)), F.lit(bins - 1)).cast("int")
    start = F.col("_lo") + guess * w
    nxt = F.col("_lo") + (guess + 1) * w
    b = F.when((v < start) & (guess > 0), guess - 1).when((guess < bins - 1) & (v >= nxt), guess + 1).otherwise(guess)
    binned = (
        long.join(F.broadcast(bounds), "column_name")  # one row per profiled column
        .where(v.isNotNull() & ~F.isnan(v) & (F.col("_hi") > F.col("_lo")))
        .groupBy("column_name", b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hist = binned.groupBy("column_name").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_h"))
    out = stats.join(quart, "column_name", "left").join(hist, "column_name", "left")
    dense = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: F.coalesce(F.col("_h")[i], F.lit(0).cast("bigint")))
    histogram = (
        F.when(F.col("_lo").isNull(), F.array().cast("array<bigint>"))
        .when(F.col("_lo") == F.col("_hi"), F.array(F.col("count")))
        .otherwise(dense)
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return out.select(
        "column_name", "count", "null_count", "null_pct", "mean", "std", "min", "max", "median", "q25", "q75",
        histogram.alias("histogram"),
    ).orderBy(order)


def _top_k(counts: DataFrame, k: int) -> DataFrame:
    """Per column the k values with the highest count (ties: smaller value first), exact, in two levels."""
    non_null = counts.where(F.col("v").isNotNull())
    salt = F.pmod(F.xxhash64("v"), F.lit(TOP_SALT))
    o = [F.col("n").desc(), F.col("v").asc()]
    w1 = Window.partitionBy("column_name", salt).orderBy(*o)
    first = non_null.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("column_name").orderBy(*o)  # at most TOP_SALT * k rows per column
    second = first.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
    return second.groupBy("column_name").agg(F.array_sort(F.collect_list(F.struct("_r", "v", "n"))).alias("_top")).select(
        "column_name", F.transform("_top", lambda s: s["v"]).alias("top_values"), F.transform("_top", lambda s: s["n"]).alias("top_counts")
    )


def profile_string(df: DataFrame, columns: Sequence[str] | None = None, k: int = TOP_VALUES) -> DataFrame:
    """One row per text column: null_count, unique (null counts one), min/max/avg length, top values and counts."""
    columns = list(columns) if columns else string_columns(df)
    long = _long(df, columns, "string")
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    length = F.char_length("v")
    stats = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"),
        (F.sum(F.when(F.col("v").isNotNull(), length * F.col("n"))) / F.sum(F.when(F.col("v").isNotNull(), F.col("n")))).alias("avg_len"),
    )
    top = _top_k(counts, k)
    out = stats.join(top, "column_name", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return out.select(
        "column_name", "null_count", "unique", "min_len", "max_len", "avg_len",
        F.coalesce("top_values", F.array().cast("array<string>")).alias("top_values"),
        F.coalesce("top_counts", F.array().cast("array<bigint>")).alias("top_counts"),
    ).orderBy(order)


def _stack(one_row: DataFrame, rows: Sequence[Sequence], schema_cols: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into several rows of the named columns."""
    structs = [F.struct(*[(e if not isinstance(e, str) else F.lit(e)).alias(n) for e, n in zip(r, schema_cols)]) for r in rows]
    return one_row.select(F.inline(F.array(*structs)))


def profile_datetime_boolean(df: DataFrame, timestamps: Sequence[str], booleans: Sequence[str]) -> DataFrame:
    """Null counts, extremes of timestamp columns and true/false counts of boolean columns, in one pass."""
    aggs = []
    for c in timestamps:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    for c in booleans:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n"), F.count_if(F.col(c)).alias(f"{c}__t"), F.count_if(~F.col(c)).alias(f"{c}__f")]
    one = df.agg(*aggs)
    null_ts = F.lit(None).cast("timestamp_ntz")
    null_n = F.lit(None).cast("bigint")
    rows = [(c, F.col(f"{c}__n"), F.col(f"{c}__min"), F.col(f"{c}__max"), null_n, null_n) for c in timestamps]
    rows += [(c, F.col(f"{c}__n"), null_ts, null_ts, F.col(f"{c}__t"), F.col(f"{c}__f")) for c in booleans]
    return _stack(one, rows, ["column_name", "null_count", "min_ts", "max_ts", "true_count", "false_count"])


def sample_for_profile(df: DataFrame, rows: int = PROFILE_SAMPLE_ROWS, seed: int = 0) -> DataFrame:
    """About ``rows`` rows chosen by a hash of the row content (same rows on reruns); all rows when fewer."""
    from .ordering import sample_fraction

    total = df.count()
    if total <= rows:
        return df
    return sample_fraction(df, rows / total, seed)


def profile_sampled(df: DataFrame, columns: Sequence[str], rows: int = PROFILE_SAMPLE_ROWS) -> DataFrame:
    """column_name, sampled_rows, null_pct, mean, median of numeric columns over a deterministic sample."""
    # chosen by the whole row: rows that only agree in the profiled columns are chosen one by one
    sample = sample_for_profile(df, rows).select(*columns)
    long = _long(sample, columns, "double")
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.count_if(F.col("v").isNull()) / F.count(F.lit(1)) * 100).alias("null_pct"),
        F.avg("v").alias("mean"),
    )
    med = group_quantiles(long, "v", ["column_name"], median="median").drop("_n")
    return stats.join(med, "column_name", "left").select("column_name", "sampled_rows", "null_pct", "mean", "median")


def schema_info(df: DataFrame) -> DataFrame:
    """position, column_name, dtype, nullable, row_count and a sample non-null value per column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.first(F.col(f"`{c}`").cast("string"), ignorenulls=True).alias(f"__s{i}"))
    one = df.agg(*aggs)
    rows = [
        (F.lit(i), F.lit(f.name), F.lit(f.dataType.simpleString()), F.lit(True), F.col("__rows"), F.col(f"__s{i}"))
        for i, f in enumerate(df.schema.fields)
    ]
    return _stack(one, rows, ["position", "column_name", "dtype", "nullable", "row_count", "sample_value"])


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value (null is a value), most frequent first, ties by value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc(), F.col(column).asc_nulls_first())


def null_counts(df: DataFrame) -> DataFrame:
    """Null count of every column, one pass; NaN, empty text and empty lists are not null."""
    one = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    rows = [(F.lit(c), F.col(f"__n{i}")) for i, c in enumerate(df.columns)]
    return _stack(one, rows, ["column_name", "null_count"])
