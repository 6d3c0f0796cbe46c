"""Grouped measures together with all their subtotals and the grand total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import require_columns

MEASURES = ("rows", "sum", "n_distinct")


def with_subtotals(df: DataFrame, by: Sequence[str], measures: Sequence[tuple[str | None, str, str]], level: str = "level") -> DataFrame:
    """``level``, the ``by`` columns and the measures, for every combination of the ``by`` columns and for the whole table.

    ``measures`` are (column, ``rows`` | ``sum`` | ``n_distinct``, name); nulls are skipped, and a sum without values is 0.
    ``level`` lists the columns that a row does not sum over, joined by a comma, or is ``all`` for the grand total. It alone
    tells a total from a null in the data, which has rows of its own. The grand total has its row even for an empty table.

    Rows are first added up per cell and per value that is counted once, so the levels repeat these sums and not the rows,
    and a cell with most of the rows is shared among tasks.
    """
    require_columns(df, [*by, *[c for c, _, _ in measures if c is not None]])
    unknown = [fn for _, fn, _ in measures if fn not in MEASURES]
    if unknown or not by:
        raise ValueError(f"unknown measure {unknown[0]!r}" if unknown else "at least one column to group by is needed")
    keys = [f"k{i}" for i in range(len(by))]
    once = {f"v{i}": c for i, (c, fn, _) in enumerate(measures) if fn == "n_distinct"}
    added = {f"v{i}": c for i, (c, fn, _) in enumerate(measures) if fn == "sum"}
    rows = df.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], *[F.col(c).alias(v) for v, c in {**once, **added}.items()])
    cells = rows.groupBy(*keys, *once).agg(F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(v) for v in added])
    # a row that counts nothing stands for the empty table
    cells = cells.unionByName(df.sparkSession.range(1).select(F.lit(0).cast("long").alias("n")), allowMissingColumns=True)
    results = {"rows": lambda v: F.sum("n"), "sum": lambda v: F.coalesce(F.sum(v), F.lit(0)), "n_distinct": lambda v: F.count_distinct(F.col(v))}
    found = cells.cube(*keys).agg(
        F.grouping_id().alias("over"), F.sum("n").alias("n"), *[results[fn](f"v{i}").alias(f"m{i}") for i, (_, fn, _) in enumerate(measures)]
    )
    kept = [F.when(F.col("over").bitwiseAND(F.lit(1 << (len(by) - 1 - i))) == 0, F.lit(c)) for i, c in enumerate(by)]
    everything = F.col("over") == (1 << len(by)) - 1
    return found.where((F.col("n") > 0) | everything).select(
        F.when(everything, "all").otherwise(F.concat_ws(",", *kept)).alias(level),
        *[F.col(k).alias(c) for k, c in zip(keys, by)], *[F.col(f"m{i}").alias(name) for i, (_, _, name) in enumerate(measures)],
    )
