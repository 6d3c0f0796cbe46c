"""Data health checks, evaluated together over the data, however many there are.

A check is ``{check_id, check_type, config (dict), critical}``.  Types:

* ``row_count``            rows within ``min_rows`` .. ``max_rows`` (absent bounds ignored)
* ``column_count``         columns within ``min_columns`` .. ``max_columns``
* ``column_null``          null % of ``column`` <= ``threshold`` (default 0)
* ``null_percentage``      nulls over all cells, % <= ``threshold`` (negative fails)
* ``column_unique``        distinct values of ``column`` (null counts one) = ``expected_unique`` (passes when absent)
* ``column_range``         non-null min >= ``min`` and max <= ``max`` (NaN ignored; all-null fails); on dates and times the bounds
                           are such texts, or seconds since 1970
* ``duplicate_percentage`` 100 * (1 - distinct rows / rows) <= ``threshold`` over ``columns`` (default all)

A missing column or an unknown type fails without measuring.  ``observed`` is
the measured number.  The check list is metadata; checks that need the same
measure share it.  Counts and extremes of all checks come from a single ``agg``
over the data, and all distinct counts from one more read, which moves short digests
of the rows, packed by many.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .filters import parse_datetime

CHECK_TYPES = {"row_count", "column_count", "column_null", "null_percentage", "column_unique", "column_range", "duplicate_percentage"}
#: Rows whose digests are sorted and packed together, and the bits that deal the digests of a set out to tasks.
PACKED_ROWS = 200_000
PART_BITS = 7
TIMES = (T.DateType, T.TimestampType, T.TimestampNTZType)
RESULT_SCHEMA = "check_id string, check_type string, critical boolean, passed boolean, observed double, message string"


def _num(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _nulls(name: str) -> Column:
    return F.count_if(F.col(f"`{name}`").isNull())


def _extreme(function: Callable[[Column], Column], name: str, kind: T.DataType) -> Column:
    """The least or greatest value of a column as a number, without NaN; times count in seconds since 1970."""
    c = F.col(f"`{name}`")
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        c = F.when(~F.isnan(c), c)
    return F.unix_micros(function(c).cast("timestamp")) / 1e6 if isinstance(kind, TIMES) else function(c).try_cast("double")


def _distinct_name(columns: Sequence[str]) -> str:
    return f"distinct rows of {json.dumps(columns)}"


def _count_distinct(columns: Sequence[str]) -> Column:
    return F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in columns]))


def _digests(df: DataFrame, name: str) -> list[Column]:
    """Two hashes that tell the values of a column apart; null is a value too."""
    c, kind = F.col(f"`{name}`"), df.schema[name].dataType
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.FloatType, T.DoubleType)):
        c = F.transform(c, lambda x: x + F.lit(0.0))  # -0.0 equals 0.0
    if isinstance(kind, (T.ArrayType, T.StructType, T.MapType)):
        c = F.to_json(c)  # a hash passes over nulls within
    return [F.xxhash64(c), F.hash(c)]


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set, part, digests): the different digests of each set of columns among ``PACKED_ROWS`` rows at a time.

    The batches hold two columns of digests for each set. Sorted digests share their first bytes, which are laid side by
    side, so compression leaves little of them.
    """
    held, rows = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            rows += batch.num_rows
        if rows and (batch is None or rows >= PACKED_ROWS):
            table = pa.Table.from_batches(held)
            found = []
            for i in range(table.num_columns // 2):
                first, second = _sorted_unique(table.column(2 * i).to_numpy().view("u8"), table.column(2 * i + 1).to_numpy().astype("u2"))
                ends = np.searchsorted(first >> np.uint64(64 - PART_BITS), np.arange(1 << PART_BITS, dtype="u8"), "right")
                for part, (start, end) in enumerate(pairwise([0, *ends.tolist()])):
                    if end > start:
                        planes = first[start:end].astype(">u8").view("u1").reshape(-1, 8).T
                        found.append((i, part, planes.tobytes() + second[start:end].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.binary()))], ["set", "part", "digests"])
            held, rows = [], 0


def _sorted_unique(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return first[new], second[new]


def _counted(packs: pa.Table) -> pa.Table:
    """How many different digests the packs of one part of a set hold."""
    first, second = [], []
    for pack in packs.column("digests").to_pylist():
        n = len(pack) // 10
        first.append(np.frombuffer(pack, "u1", 8 * n).reshape(8, n).T.copy().view(">u8").ravel().astype("u8"))
        second.append(np.frombuffer(pack, "u2", n, 8 * n))
    found = len(_sorted_unique(np.concatenate(first), np.concatenate(second))[0])
    return pa.table({"set": packs.column("set").slice(0, 1), "n": pa.array([found], pa.int64())})


def distinct_counts(df: DataFrame, sets: Sequence[Sequence[str]]) -> list[int]:
    """How many different rows ``df`` has in each set of columns, from one read.

    Rows are told apart by digests of 80 bits, so what is moved for a set does not depend on the width of its columns.
    """
    names = list(dict.fromkeys(c for columns in sets for c in columns))
    at = {c: [F.col(f"_h{i}"), F.col(f"_g{i}")] for i, c in enumerate(names)}
    coded = df.select(*[d.alias(a) for i, c in enumerate(names) for d, a in zip(_digests(df, c), (f"_h{i}", f"_g{i}"))])
    rows = []
    for i, columns in enumerate(sets):
        own = [d for c in columns for d in at[c]]
        h, g = own if len(columns) == 1 else (F.xxhash64(*own), F.hash(*own))
        rows += [h.alias(f"h{i}"), g.alias(f"g{i}")]
    packs = coded.select(*rows).mapInArrow(_packed, "set int, part int, digests binary")
    counts = packs.groupBy("set", "part").applyInArrow(_counted, "set int, n bigint")
    found = dict(counts.groupBy("set").agg(F.sum("n")).collect())
    return [found.get(i, 0) for i in range(len(sets))]


def _plan(df: DataFrame, check: Mapping) -> tuple[dict, callable]:
    """The measures a check needs, by name, and a function turning their values into (passed, observed, message).

    A measure is a function that makes an aggregate, or a list of columns whose distinct rows are counted. Checks that
    need the same measure name it alike, so its aggregate is made and computed once.
    """
    ctype = check["check_type"]
    cfg = check.get("config") or {}
    cols = set(df.columns)
    if ctype not in CHECK_TYPES:
        return {}, lambda r: (False, None, f"unknown check type {ctype!r}")
    if ctype in ("column_null", "column_unique", "column_range"):
        col = cfg.get("column")
        if col not in cols:
            return {}, lambda r: (False, None, f"column {col!r} not found")
    if ctype == "duplicate_percentage":
        listed = [c for c in dict.fromkeys(cfg.get("columns") or [])]
        missing = [c for c in listed if c not in cols]
        if missing:
            return {}, lambda r: (False, None, f"columns not found: {missing}")

    if ctype == "row_count":
        def assess(r):
            n = r["__rows"]
            lo, hi = _num(cfg.get("min_rows")), _num(cfg.get("max_rows"))
            ok = (lo is None or n >= lo) and (hi is None or n <= hi)
            return ok, float(n), f"{n} rows"
        return {}, assess
    if ctype == "column_count":
        def assess(r):
            n = len(df.columns)
            lo, hi = _num(cfg.get("min_columns")), _num(cfg.get("max_columns"))
            ok = (lo is None or n >= lo) and (hi is None or n <= hi)
            return ok, float(n), f"{n} columns"
        return {}, assess
    if ctype == "column_null":
        col = cfg["column"]
        k = f"nulls {col}"

        def assess(r):
            n = r["__rows"]
            pct = (r[k] / n * 100) if n else 0.0
            thr = _num(cfg.get("threshold"))
            thr = 0.0 if thr is None else thr
            return pct <= thr, pct, f"null percentage {pct:.2f}%"
        return {k: partial(_nulls, col)}, assess
    if ctype == "null_percentage":
        exprs = {f"nulls {c}": partial(_nulls, c) for c in df.columns}

        def assess(r):
            n = r["__rows"]
            cells = n * len(df.columns)
            nulls = sum(r[k] for k in exprs)
            pct = (nulls / cells * 100) if cells else 0.0
            thr = _num(cfg.get("threshold"))
            thr = 0.0 if thr is None else thr
            return (thr >= 0 and pct <= thr), pct, f"null percentage {pct:.2f}%"
        return exprs, assess
    if ctype == "column_unique":
        col = cfg["column"]
        k = _distinct_name([col])

        def assess(r):
            d = r[k]
            exp = _num(cfg.get("expected_unique"))
            return (exp is None or d == exp), float(d), f"{d} distinct values"
        return {k: [col]}, assess
    if ctype == "column_range":
        col = cfg["column"]
        kind = df.schema[col].dataType
        timed = isinstance(kind, TIMES)
        if not timed and not isinstance(kind, (T.NumericType, T.StringType, T.BooleanType)):
            return {}, lambda r: (False, None, f"a range cannot be checked on {kind.simpleString()}")
        limit = (lambda v: parse_datetime(v).replace(tzinfo=dt.timezone.utc).timestamp() if isinstance(v, str) else _num(v)) if timed else _num
        exprs = {f"min {col}": partial(_extreme, F.min, col, kind), f"max {col}": partial(_extreme, F.max, col, kind)}

        def assess(r):
            mn, mx = r[f"min {col}"], r[f"max {col}"]
            if mn is None:
                return False, None, "column has no values"
            lo, hi = limit(cfg.get("min")), limit(cfg.get("max"))
            ok = (lo is None or mn >= lo) and (hi is None or mx <= hi)
            return ok, float(mn), f"range {mn}..{mx}"
        return exprs, assess
    # duplicate_percentage
    listed = sorted(set(cfg.get("columns") or df.columns))
    k = _distinct_name(listed)

    def assess(r):
        n = r["__rows"]
        pct = (1 - r[k] / n) * 100 if n else 0.0
        thr = _num(cfg.get("threshold"))
        thr = 0.0 if thr is None else thr
        return pct <= thr, pct, f"duplicate percentage {pct:.2f}%"
    return {k: listed}, assess


def parse_checks(rows: Sequence[Mapping]) -> list[dict]:
    """Check dicts from check table rows (``config`` JSON text is parsed)."""
    out = []
    for r in rows:
        cfg = r["config"]
        if isinstance(cfg, str):
            try:
                cfg = json.loads(cfg)
            except ValueError:
                cfg = {}
        out.append({"check_id": r["check_id"], "check_type": r["check_type"], "config": cfg or {}, "critical": bool(r["critical"])})
    return out


def _assessed(plans: Sequence[tuple], measured: Mapping) -> list[tuple]:
    return [(c["check_id"], c["check_type"], bool(c.get("critical")), bool(passed), observed, message)
            for c, _, assess in plans for passed, observed, message in [assess(measured)]]


def evaluate_checks(df: DataFrame, checks: Sequence[Mapping]) -> list[tuple]:
    """(check_id, check_type, critical, passed, observed, message) per check."""
    plans = [(c, *_plan(df, c)) for c in checks]
    measures = {k: e for _, own, _ in plans for k, e in own.items()}
    sets = {k: e for k, e in measures.items() if isinstance(e, list)}
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[make().alias(k) for k, make in measures.items() if k not in sets]).first()
    distinct = dict(zip(sets, distinct_counts(df, list(sets.values())))) if sets else {}
    return _assessed(plans, {**row.asDict(), **distinct})


def evaluate_table_checks(
    rows: DataFrame, key: str, checks: Mapping[str, Sequence[Mapping]], columns: Mapping[str, Sequence[str]]
) -> dict[str, list[tuple]]:
    """Results of the checks of many tables whose rows lie in one frame, from one aggregation over them.

    ``key`` names the column that tells the tables apart; ``checks`` and ``columns`` hold each table's checks and the
    columns it has. A table without rows is measured as empty.
    """
    frames = {names: rows.select(*names) for names in {tuple(columns[t]) for t in checks}}
    plans = {t: [(c, *_plan(frames[tuple(columns[t])], c)) for c in own] for t, own in checks.items()}
    measures = {k: e for own in plans.values() for _, needed, _ in own for k, e in needed.items()}
    named = rows.sparkSession.createDataFrame([(t,) for t in plans], T.StructType([T.StructField(key, rows.schema[key].dataType)]))
    wanted = rows.join(F.broadcast(named), key, "left_semi")  # one row per table: metadata
    exprs = [(_count_distinct(e) if isinstance(e, list) else e()).alias(k) for k, e in measures.items()]
    found = wanted.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"), *exprs)
    measured = {r[key]: r.asDict() for r in found.collect()}  # one row per table
    empty = {"__rows": 0, **{k: None if k.startswith(("min ", "max ")) else 0 for k in measures}}
    return {t: _assessed(own, measured.get(t, empty)) for t, own in plans.items()}


def run_checks(spark: SparkSession, df: DataFrame, checks: Sequence[Mapping], critical_only: bool = False) -> DataFrame:
    """Check results as a DataFrame (one row per check)."""
    if critical_only:
        checks = [c for c in checks if c.get("critical")]
    return spark.createDataFrame(evaluate_checks(df, checks), RESULT_SCHEMA)


def append_results(results: DataFrame, path: str) -> None:
    """Append one row per check result to the result history at ``path``; all rows of a call share a run id."""
    details = F.to_json(F.struct("observed", F.lit(uuid.uuid4().hex).alias("run_id")))
    results.select(
        F.uuid().alias("result_id"), F.col("check_id").alias("healthcheck_id"), "passed", "message", details.alias("details"),
        F.current_timestamp().cast("timestamp_ntz").alias("checked_at"),
    ).write.mode("append").parquet(path)


def gate_summary(results: Sequence[tuple]) -> dict:
    """total, failed, critical_failed, committed, status and summary for a gated build."""
    total = len(results)
    failed = sum(1 for r in results if not r[3])
    critical_failed = sum(1 for r in results if not r[3] and r[2])
    committed = critical_failed == 0
    status = "aborted" if not committed else ("success" if failed == 0 else "warning")
    summary = None if total == 0 else (f"{total}/{total} passed" if failed == 0 else f"{failed}/{total} failed")
    return {"total": total, "failed": failed, "critical_failed": critical_failed, "committed": committed, "status": status, "summary": summary}
