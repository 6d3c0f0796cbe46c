"""Order-dependent building blocks that scale: row positions, fills and exact quantiles.

A Spark DataFrame has no row order, and a window without ``partitionBy`` pulls
every row into one task.  These helpers instead *range-partition* the rows on
(partition keys, order keys, row hash) into ``buckets`` ordered slices, work
inside each slice with an ordinary window, and stitch the slices together with
a small per-slice summary table (at most ``buckets`` rows per partition key).
Exact quantiles need no order of all rows: a sketch tells between which two values
each one lies, and only the values in between are ranked.
The row hash and a row id as the last range keys split even a single hot key,
a run of rows tied on every order key, or many exact copies of one row over
many slices, so no task holds more than about ``rows / buckets`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import order_exprs

#: The quantile sketch errs by at most one in this many of a group's values; groups of up to four times as many are ranked whole.
QUANTILE_ACCURACY = 20_000
#: Parts that the rows of a large group are split into where they meet the group's sketch.
GROUP_PARTS = 32

BUCKET_COL = "_sf_bkt"
HASH_COL = "_sf_tb"
ROW_COL = "_sf_row"


def default_buckets(df: DataFrame) -> int:
    """Slices for range bucketing: the shuffle partition count, at least the cluster's task slots."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, n, df.sparkSession.sparkContext.defaultParallelism)


def _hashable(df: DataFrame) -> list[Column]:
    cols = []
    for f in df.schema.fields:
        if "map<" in f.dataType.simpleString():
            # hashes over maps are not stable in Spark: hash their JSON text instead
            cols.append(F.to_json(F.col(f"`{f.name}`")))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return cols


def range_buckets(df: DataFrame, order_by: Sequence, partition_by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Add ``_sf_bkt`` (slice number), ``_sf_tb`` (row hash) and ``_sf_row`` (row id) tie-breakers.

    Slice numbers follow the order: every row of slice i sorts before every row
    of slice i+1 within the same partition key.  The number of slices is fixed,
    so adaptive execution does not merge them.  Range bounds come from a sample,
    so the assignment is written once to the checkpoint folder: every later use
    (positions, per-slice summaries) sees the same slices, also after a lost
    executor forces a recomputation.
    """
    n = buckets or default_buckets(df)
    # the row hash spreads ties over slices; the row id separates exact copies, which hash alike
    keyed = df.withColumn(HASH_COL, F.xxhash64(*_hashable(df))).withColumn(ROW_COL, F.monotonically_increasing_id())
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + order_exprs(order_by) + [F.col(HASH_COL).asc(), F.col(ROW_COL).asc()]
    sliced = keyed.repartitionByRange(n, *keys).withColumn(BUCKET_COL, F.spark_partition_id())
    from ..session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return sliced.checkpoint(eager=True)


def _attach(r: DataFrame, summary: DataFrame, partition_by: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Join a per-(partition key, slice) summary back onto the rows."""
    ren = {c: f"_sf_s_{i}" for i, c in enumerate([BUCKET_COL, *partition_by])}
    s = summary.select(*[F.col(c).alias(ren.get(c, c)) for c in summary.columns])
    if not partition_by:
        # one row per slice: the size is bounded by the slice count
        s = F.broadcast(s)
    cond = F.col(BUCKET_COL) == F.col(ren[BUCKET_COL])
    for k in partition_by:
        cond = cond & F.col(k).eqNullSafe(F.col(ren[k]))
    joined = r.join(s, cond, "left")
    return joined.select(*[F.col(c) for c in r.columns], *[F.col(c) for c in value_cols])


def ordered_index(df: DataFrame, order_by: Sequence, partition_by: Sequence[str] = (), out: str = "_pos", buckets: int | None = None) -> DataFrame:
    """Add a 0-based position of every row in ``order_by`` order within ``partition_by``.

    Rows tied on every order key get distinct positions in an arbitrary but
    repeatable order.
    """
    n = buckets or default_buckets(df)
    r = range_buckets(df, order_by, partition_by, n)
    w = Window.partitionBy(BUCKET_COL, *partition_by).orderBy(*order_exprs(order_by), F.col(HASH_COL), F.col(ROW_COL))
    local = r.withColumn("_sf_local", F.row_number().over(w) - 1)
    counts = r.groupBy(*partition_by, BUCKET_COL).agg(F.count(F.lit(1)).alias("_sf_n"))
    wo = Window.partitionBy(*partition_by).orderBy(BUCKET_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition_by, BUCKET_COL, F.coalesce(F.sum("_sf_n").over(wo), F.lit(0)).alias("_sf_off"))
    joined = _attach(local, offsets, partition_by, ["_sf_off"])
    return joined.withColumn(out, (F.col("_sf_local") + F.col("_sf_off")).cast(T.LongType())).drop(
        "_sf_local", "_sf_off", BUCKET_COL, HASH_COL, ROW_COL
    )


def ordered_fill(
    df: DataFrame,
    column: str,
    order_by: Sequence,
    partition_by: Sequence[str] = (),
    direction: str = "forward",
    out: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Fill nulls of ``column`` with the nearest earlier (forward) or later (backward) non-null value.

    Works over the whole frame (``partition_by`` empty) or within each partition key,
    without ever placing one partition key or the whole frame in a single task.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    out = out or column
    n = buckets or default_buckets(df)
    r = range_buckets(df, order_by, partition_by, n)
    base = Window.partitionBy(BUCKET_COL, *partition_by).orderBy(*order_exprs(order_by), F.col(HASH_COL), F.col(ROW_COL))
    whole = base.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    c = F.col(column)
    if direction == "forward":
        local = F.last(c, ignorenulls=True).over(base.rowsBetween(Window.unboundedPreceding, 0))
        edge = F.last(c, ignorenulls=True).over(whole)
    else:
        # a frame that ends at the last row is read again for every row, so the rows are gone through from the last one
        r = r.withColumn("_sf_at", F.row_number().over(base))
        upwards = Window.partitionBy(BUCKET_COL, *partition_by).orderBy(F.col("_sf_at").desc())
        local = F.last(c, ignorenulls=True).over(upwards.rowsBetween(Window.unboundedPreceding, 0))
        edge = F.first(c, ignorenulls=True).over(whole)
    filled = r.withColumn("_sf_edge", edge).withColumn("_sf_local", local).drop("_sf_at")
    per_slice = filled.groupBy(*partition_by, BUCKET_COL).agg(F.max("_sf_edge").alias("_sf_edge"))
    if direction == "forward":
        ws = Window.partitionBy(*partition_by).orderBy(BUCKET_COL)
        carry = F.last("_sf_edge", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1))
    else:
        ws = Window.partitionBy(*partition_by).orderBy(F.col(BUCKET_COL).desc())
        carry = F.last("_sf_edge", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1))
    carries = per_slice.select(*partition_by, BUCKET_COL, carry.alias("_sf_carry"))
    joined = _attach(filled, carries, partition_by, ["_sf_carry"])
    return joined.withColumn(out, F.coalesce(F.col("_sf_local"), F.col("_sf_carry"))).drop(
        "_sf_local", "_sf_edge", "_sf_carry", BUCKET_COL, HASH_COL, ROW_COL
    )


def nearest_rank(n: Column, q: float) -> Column:
    """0-based position round((n - 1) * q), halves rounded up."""
    return F.floor((n - 1) * F.lit(q) + F.lit(0.5)).cast(T.LongType())


def group_quantiles(
    df: DataFrame,
    value: str,
    group_by: Sequence[str] = (),
    quantiles: dict[str, float] | None = None,
    median: str | None = "median",
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact quantiles per group over the non-null values of ``value``.

    ``quantiles`` maps an output name to q: the value at 0-based position
    round((n-1)q) (nearest rank).  ``median`` is the midpoint of the two middle
    values for an even count.  NaN sorts above every number.  Also returns
    ``_n`` (non-null count).  Groups whose values are all null are absent; without
    groups there always is one row.

    A first pass sketches every group and takes a lower and an upper bound for each
    quantile.  A second pass counts the values outside the bounds and keeps those
    within, equal ones as one row, so about 6/``accuracy`` of a large group's values
    are sorted for each quantile, and never a whole one.
    """
    quantiles = quantiles or {}
    keys = [f"_sf_g{i}" for i in range(len(group_by))]
    vals = df.where(F.col(value).isNotNull()).select(*[F.col(g).alias(k) for g, k in zip(group_by, keys)], F.col(value).alias("_sf_v"))
    v = F.col("_sf_v")
    dtype = vals.schema["_sf_v"].dataType
    # the sketch knows no NaN: it takes the place of the largest value, which it is ranked with
    size = F.nanvl(v, F.lit(float("inf")).cast(dtype)) if isinstance(dtype, (T.FloatType, T.DoubleType)) else v
    margin = 2 / accuracy
    levels = sorted({*quantiles.values(), *([0.5] if median else [])})
    shares = [min(1.0, max(0.0, q + side)) for q in levels for side in (-margin, margin)]
    bounds = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sf_all"), F.percentile_approx(size, shares, accuracy).alias("_sf_b"))
    bounds = bounds.where(F.col("_sf_all") > 4 * accuracy).select(*[F.col(k).alias(f"{k}b") for k in keys], "_sf_b")
    if keys:
        # a group with most of the rows meets its bounds in many tasks
        bounds = bounds.withColumn("_sf_pb", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))
        vals = vals.withColumn("_sf_p", F.pmod(F.hash(v), F.lit(GROUP_PARTS)))
        meet = F.col("_sf_p") == F.col("_sf_pb")
        for k in keys:
            meet = meet & F.col(k).eqNullSafe(F.col(f"{k}b"))
    else:
        bounds, meet = F.broadcast(bounds), F.lit(True)  # at most one row
    b = [F.col("_sf_b")[i] for i in range(len(shares))]
    # 0 below all bounds; a value equal to a bound has a place of its own, between those on both sides
    place = sum(((size > x).cast("int") + (size >= x).cast("int") for x in b), F.lit(0))
    within = F.lit(False)
    for low, high in zip(b[::2], b[1::2]):
        within = within | size.between(low, high)
    whole = F.col("_sf_b").isNull()
    placed = vals.join(bounds, meet, "left").select(
        *keys, F.when(whole, 0).otherwise(place).alias("_sf_place"), F.when(whole | within, v).alias("_sf_v")
    )
    counted = placed.groupBy(*keys, "_sf_place", "_sf_v").agg(F.count(F.lit(1)).alias("_sf_c"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_sf_place", "_sf_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.select(*keys, "_sf_v", "_sf_c", F.sum("_sf_c").over(upto).alias("_sf_end"), F.sum("_sf_c").over(group).alias("_n"))
    n = F.col("_n")
    wanted = {name: nearest_rank(n, q) for name, q in quantiles.items()}
    if median:
        wanted["_sf_mlo"], wanted["_sf_mhi"] = F.floor((n - 1) / 2), F.ceil((n - 1) / 2)
    known = F.coalesce(v, F.raise_error(F.lit("a quantile lies outside the bounds of its sketch")).cast(dtype))
    at = lambda t: (t >= F.col("_sf_end") - F.col("_sf_c")) & (t < F.col("_sf_end"))
    found = ranked.groupBy(*keys).agg(F.max("_n").alias("_n"), *[F.max(F.when(at(t), known)).alias(k) for k, t in wanted.items()])
    middle = [((F.col("_sf_mlo") + F.col("_sf_mhi")) / 2).alias(median)] if median else []
    return found.select(*[F.col(k).alias(g) for k, g in zip(keys, group_by)], *quantiles, "_n", *middle)
