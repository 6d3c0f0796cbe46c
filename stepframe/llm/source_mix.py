"""Mixing of sources to target weights by systematic sampling.

Every source gets a target in words. The documents of a source, ordered by size, carry equal expected copies; their
running sum plus one random offset per source crosses whole numbers, and a document is taken once per crossing. The
order by size spreads long and short documents evenly over the crossings, so the words taken stay near the target.
A few offsets are drawn for each source, and the one that comes nearest to the target is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordered import ordered_index
from .common import new_name, numbered, row_key, saved, text_of

#: Random offsets drawn for each source.
OFFSETS = 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: float = 2.0) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    The sources in code point order, null last, take the ``weights`` in turn and divide ``share`` times all words by
    them. No target exceeds ``max_copies`` times its source; the excess goes to the others by weight until none does.
    A source is at its limit if it would be even when all sources with a lower limit per weight are at theirs. There is
    one row per source here, so the windows over all of them stay small.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int") + 1))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(max_copies))).withColumn("ratio", F.col("most") / F.col("weight"))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    level = F.first(F.when(F.col("level") < F.col("ratio"), F.col("level")), True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("own", F.coalesce(level, F.col("ratio"))).select(
        "source", "source_size", F.least(F.col("most"), F.col("own") * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: float = 2.0, seed: int = 17,
) -> DataFrame:
    """One row (id, source, size, source_size, target, copies) per row of ``docs``: how often the mix takes it.

    Sizes count words between ASCII white space; a null text has none. A null source is a source of its own. Repeated
    rows are documents of their own. Documents without words are taken like others of their source. The same rows give
    the same mix. An empty table gives no rows; other columns are ignored.
    """
    if share > max_copies:
        raise ValueError("share must not exceed max_copies")
    sizes = saved(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size"))
    )
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_copies)
    placed = ordered_index(sizes, ["size", "id"], ["source"], out="place").withColumnRenamed("source", "own")
    rows = placed.join(targets, F.col("own").eqNullSafe(F.col("source")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = saved(rows.select("id", "source", "size", "source_size", "target", "place", rate.alias("rate")))

    def copies(offset: Column) -> Column:
        crossed = F.floor((F.col("place") + 1) * F.col("rate") + offset) - F.floor(F.col("place") * F.col("rate") + offset)
        return F.least(crossed, F.ceil("rate")).cast("long")

    draws = [F.pmod(F.xxhash64("source", F.lit(seed + k)), F.lit(1 << 20)) / F.lit(float(1 << 20)) for k in range(OFFSETS)]
    missed = [F.struct(F.abs(F.sum(F.col("size") * copies(x)) - F.first("target")).alias("miss"), F.first(x).alias("offset")) for x in draws]
    best = rows.groupBy("source").agg(F.array_min(F.array(*missed))["offset"].alias("offset")).withColumnRenamed("source", "own")
    return rows.join(best, F.col("source").eqNullSafe(F.col("own"))).select(
        "id", "source", "size", "source_size", "target", copies(F.col("offset")).alias("copies")
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", row: Column | None = None, **settings) -> DataFrame:
    """The mix itself: every row as many times as the mix takes it. Rows with a null or repeated id are rows of their own.

    ``row`` may tell the rows apart (see ``common.numbered``); else ``docs`` is written once.
    """
    rows, name = numbered(docs, row)
    key, times = new_name("_key", rows), new_name("_times", rows)
    copies = mix_sources(rows.withColumn(key, row_key(id_col, text_col, name)), key, text_col, source_col, **settings).where("copies > 0")
    copies = copies.select(F.col("id.row").alias(name), F.col("copies").alias(times))
    taken = rows.join(copies, name).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
    return taken.select(*docs.columns)
