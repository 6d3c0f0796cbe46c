"""Rows that last for a time: pairs that overlap, and how many were open at the end of every day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeseries import epoch
from .common import require_columns

#: The shortest slot of time in which overlaps are looked for, in microseconds, and how much longer the next size is.
SHORTEST_SLOT = 60_000_000
SLOT_GROWTH = 4


def overlapping_pairs(df: DataFrame, start: str, end: str, id_col: str, by: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """All pairs of rows with equal ``by`` columns that overlap in time, each pair once.

    Two rows overlap if each starts before the other ends; rows that only touch do not. Returns the ``by`` columns,
    ``first`` and ``second`` (structs of id, start, end and the ``carry`` columns; ``first`` started earlier, or has the
    smaller id) and ``overlap_start``, ``overlap_end``. Rows without a positive duration, with a null time or with a null
    in ``by`` are in no pair, nor are two rows with the same id.

    The later row of a pair starts while the first one lasts. So every row is entered in the slots of time that it lasts
    through, which are about as long as itself and therefore few, and looks up the one slot of each size that it starts
    in. A row of years costs no more than one of seconds, and the rows of a busy key are spread over time.
    """
    require_columns(df, [start, end, id_col, *by, *carry])
    keys = [f"k{i}" for i in range(len(by))]
    what = F.struct(F.col(id_col).alias("id"), F.col(start).alias("start"), F.col(end).alias("end"), *[F.col(c) for c in carry])
    rows = df.where((F.col(start) < F.col(end)) & F.col(id_col).isNotNull()).select(*[F.col(c).alias(k) for c, k in zip(by, keys)], what.alias("row"))
    begin, stop = epoch(F.col("row.start")), epoch(F.col("row.end"))
    growth = F.log(F.lit(float(SLOT_GROWTH)))
    rows = rows.withColumn("size", F.greatest(F.ceil(F.log((stop - begin) / SHORTEST_SLOT) / growth), F.lit(0)).cast("int"))
    slot = lambda time: F.floor(time / (F.pow(F.lit(float(SLOT_GROWTH)), F.col("size")) * SHORTEST_SLOT))
    sizes = sorted(r[0] for r in rows.select("size").distinct().collect())  # under thirty, however long the rows last
    lasting = rows.withColumn("slot", F.explode(F.sequence(slot(begin), slot(stop)))).withColumnRenamed("row", "first")
    starting = rows.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>"))).withColumn("slot", slot(begin)).withColumnRenamed("row", "second")
    a, b = F.col("first"), F.col("second")
    later = (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["id"] < b["id"]))
    pairs = lasting.join(starting, [*keys, "size", "slot"]).where(later & (b["start"] < a["end"]) & (a["id"] != b["id"]))
    ends = F.least(a["end"], b["end"]).alias("overlap_end")
    return pairs.select(*[F.col(k).alias(c) for k, c in zip(keys, by)], "first", "second", b["start"].alias("overlap_start"), ends)


def open_by_day(df: DataFrame, start: str, end: str, id_col: str, by: str) -> DataFrame:
    """day, ``by`` and open_items: how many different ids were open at the end of every day, for every value of ``by``.

    A row is open from ``start`` up to, but not at, ``end`` (null: for ever); a row with a null start never is. The end of
    a day is the midnight after it. Days run without gaps from the earliest to the latest start, and every value of
    ``by``, null included, has a row for each. Rows of one id that overlap count once. Without any start there are no rows.

    An id adds one on the day it opens and takes one off on the day it closes, so rows are never repeated for the days
    they last; the counts are running totals of these changes.
    """
    require_columns(df, [start, end, id_col, by])
    until = F.coalesce(F.to_date(F.col(end)), F.lit("9999-12-31").cast("date"))
    rows = df.select(F.col(by).alias("k"), F.col(id_col).alias("id"), F.to_date(F.col(start)).alias("day"), until.alias("until"))
    spans = rows.where("day < until").groupBy("k", "id", "day").agg(F.max("until").alias("until"))
    before = Window.partitionBy("k", "id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("day", F.greatest("day", F.max("until").over(before))).where("day < until")
    change = lambda day, n: F.struct(F.col(day).alias("day"), F.lit(n).cast("long").alias("n"))
    changes = spans.select("k", F.inline(F.array(change("day", 1), change("until", -1))))
    reach = rows.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low is not null")
    values = rows.select("k").distinct().join(F.broadcast(reach))  # one row
    days = values.select("k", F.explode(F.sequence("low", "high")).alias("day"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("shown"))
    sums = changes.withColumn("shown", F.lit(False)).unionByName(days).groupBy("k", "day").agg(F.sum("n").alias("n"), F.max("shown").alias("shown"))
    total = F.sum("n").over(Window.partitionBy("k").orderBy("day"))  # one row per day
    return sums.select("day", F.col("k").alias(by), total.alias("open_items"), "shown").where("shown").drop("shown")
