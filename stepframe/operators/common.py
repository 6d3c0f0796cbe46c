"""Expression helpers shared by the operators.

Conventions:
* an *order spec* is a list whose items are a column name (ascending), a
  ``(name, "desc")`` / ``(name, True)`` pair (descending) or a ready ``Column``
  sort expression.  Nulls sort first in both directions, NaN above all numbers.
* grouping treats null as a group of its own (Spark's default).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def order_exprs(order_by: Sequence) -> list[Column]:
    """Sort expressions for an order spec, nulls first in both directions."""
    if not order_by:
        raise ValueError("an explicit order_by is required for an order-dependent operator")
    out = []
    for item in order_by:
        if isinstance(item, Column):
            out.append(item)
            continue
        if isinstance(item, (tuple, list)):
            name, desc = item[0], item[1]
            desc = desc is True or (isinstance(desc, str) and desc.lower() in ("desc", "descending"))
        else:
            name, desc = item, False
        c = F.col(name)
        out.append(c.desc_nulls_first() if desc else c.asc_nulls_first())
    return out


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NUMERIC_TYPES)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def require_columns(df: DataFrame, names: Iterable[str], what: str = "column") -> None:
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{what} not found: {', '.join(missing)}; available: {', '.join(df.columns)}")


def any_of(conds: Sequence[Column], empty: bool = False) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(empty)


def all_of(conds: Sequence[Column], empty: bool = True) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(empty)


# --- aggregates with the library's null/NaN rules --------------------------------------------

def sum_or_zero(c: Column) -> Column:
    """Sum skipping nulls; 0 when every value is null; NaN when any value is NaN."""
    return F.coalesce(F.sum(c), F.lit(0))


def max_ignoring_nan(c: Column) -> Column:
    """Max of non-NaN values; NaN only when every non-null value is NaN."""
    return F.coalesce(F.max(F.when(~F.isnan(c), c)), F.max(c))


def min_ignoring_nan(c: Column) -> Column:
    return F.coalesce(F.min(F.when(~F.isnan(c), c)), F.min(c))


def n_unique_with_null(c: Column) -> Column:
    """Distinct count where null counts as one more value (struct wrapping keeps it)."""
    return F.count_distinct(F.struct(c.alias("v")))
