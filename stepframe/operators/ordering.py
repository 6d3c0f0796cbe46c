"""Sort, limit, top-k, paging, sampling and de-duplication.

Every operator whose answer depends on row order takes an explicit
``order_by``.  Limits and pages use Spark's ordered take (a per-partition top-n
followed by a merge), never a global single-partition sort.  Keep-first/last
de-duplication is an aggregation (``min_by``/``max_by`` of the row by its order
key) so a hot key is reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .aggregate import order_struct
from .common import order_exprs, require_columns
from .ordered import ordered_index

PREVIEW_PAGE_MAX = 1000  # largest page a preview returns


def sort_rows(df: DataFrame, columns: Sequence[str], descending: bool | Sequence[bool] = False) -> DataFrame:
    """Sort by ``columns``; ``descending`` is one flag or one per column; nulls first both ways."""
    require_columns(df, columns)
    flags = [descending] * len(columns) if isinstance(descending, bool) else list(descending)
    if len(flags) != len(columns):
        raise ValueError("descending needs one flag per sort column")
    return df.orderBy(*order_exprs([(c, d) for c, d in zip(columns, flags)]))


def with_position(df: DataFrame, order_by: Sequence, out: str = "position", base: int = 0) -> DataFrame:
    """Add the row's position in ``order_by`` order over the whole frame (distributed, no single task)."""
    idx = ordered_index(df, order_by, out="_sf_pos")
    return idx.withColumn(out, F.col("_sf_pos") + F.lit(base)).drop("_sf_pos")


def limit_rows(df: DataFrame, n: int = 10, order_by: Sequence | None = None, position: str | None = None) -> DataFrame:
    """First ``n`` rows by ``order_by``; with ``position`` a 1-based position column is added."""
    if n < 0:
        raise ValueError("n must not be negative")
    if not order_by:
        raise ValueError("limit depends on row order: pass order_by")
    head = df.orderBy(*order_exprs(order_by)).limit(int(n))
    if position:
        # at most n rows: a window over them is bounded by n
        head = head.withColumn(position, F.row_number().over(Window.orderBy(*order_exprs(order_by))).cast(T.IntegerType()))
    return head


def top_k(df: DataFrame, column: str, k: int = 10, descending: bool = False, tie_breakers: Sequence = (), rank: str | None = None) -> DataFrame:
    """The ``k`` rows with the smallest (default) or largest values of ``column``."""
    require_columns(df, [column])
    order = [(column, descending), *tie_breakers]
    return limit_rows(df, k, order, position=rank)


def preview_page(df: DataFrame, order_by: Sequence, offset: int = 0, limit: int = 100, position: str = "position", total: str | None = "total_rows", most: int = PREVIEW_PAGE_MAX) -> DataFrame:
    """Rows at 0-based positions ``offset .. offset+limit-1`` by ``order_by``, plus the total row count.

    A page holds at most ``most`` rows.
    """
    if limit <= 0 or limit > most:
        raise ValueError(f"page limit must be within 1..{most}")
    if offset < 0:
        raise ValueError("offset must not be negative")
    ordered = order_exprs(order_by)
    page = df.orderBy(*ordered).offset(int(offset)).limit(int(limit))
    page = page.withColumn(position, (F.row_number().over(Window.orderBy(*ordered)) - 1 + F.lit(offset)).cast(T.LongType()))
    if total:
        count = df.agg(F.count(F.lit(1)).alias(total))
        page = page.crossJoin(F.broadcast(count))  # one-row count
    return page


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def sample_fraction(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Keep about ``fraction`` of the rows, chosen by a hash of the row content and ``seed``.

    Repeatable: the same input and seed keep the same rows.  ``fraction`` must be
    in (0, 1]; 1 keeps every row.
    """
    if not (0 < fraction <= 1):
        raise ValueError("fraction must be in (0, 1]")
    if fraction == 1:
        return df
    cols = [F.to_json(F.col(f"`{f.name}`")) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in df.schema.fields]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    bucket = F.pmod(h, F.lit(1 << 31))
    return df.where(bucket < F.lit(int(fraction * (1 << 31))))


def dedup_any(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``subset`` (default: whole rows); the representative is arbitrary."""
    if subset:
        require_columns(df, subset)
        return df.dropDuplicates(list(subset))
    return df.dropDuplicates()


def dedup_keep(df: DataFrame, subset: Sequence[str], order_by: Sequence, keep: str = "first") -> DataFrame:
    """Per ``subset`` key, the first (``keep='first'``) or last row by ``order_by``.

    Runs as an aggregation, so partial aggregation shrinks hot keys before the shuffle.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    require_columns(df, subset)
    others = [c for c in df.columns if c not in subset]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    key = order_struct(df, order_by)
    pick = F.min_by(row, key) if keep == "first" else F.max_by(row, key)
    agg = df.groupBy(*subset).agg(pick.alias("_sf_row"))
    return agg.select(*subset, *[F.col("_sf_row")[c].alias(c) for c in others]).select(*df.columns)


def dedup_drop_repeated(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Keep only rows whose ``subset`` key occurs exactly once (exact repeats count twice)."""
    require_columns(df, subset)
    others = [c for c in df.columns if c not in subset]
    agg = df.groupBy(*subset).agg(F.count(F.lit(1)).alias("_sf_n"), F.any_value(F.struct(*[F.col(f"`{c}`") for c in others])).alias("_sf_row"))
    single = agg.where(F.col("_sf_n") == 1)
    return single.select(*subset, *[F.col("_sf_row")[c].alias(c) for c in others]).select(*df.columns)
