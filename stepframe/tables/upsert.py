"""A current-state table keyed by record id, merged batch by batch (merge on read).

Each batch of incoming rows is reduced to one row per key (the latest by the
order columns).  One merge call writes the reduced rows of all its pending
batches as one delta folder (a ``batch`` column tells them apart), then the
batch log records one snapshot per batch, in batch order, pointing at that
folder.  Reading the table takes, per key, the latest row over the logged
batches, later batches winning ties.  Re-running after a stop writes only rows
that the log does not cover yet, so no batch is applied twice and rows arriving
late for a merged batch still count; a folder written by a call that stopped
before logging is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregate import order_struct


LOG_SCHEMA = "batch string, snapshot_id bigint, folder string, committed_at timestamp_ntz, rows bigint"
BASE = "base"  # log entries of compactions: their folder holds the whole state up to that snapshot


class CurrentStateTable:
    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], order_by: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.order_by = list(order_by)

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.path}/log")
        except Exception as exc:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def committed(self) -> list[Row]:
        """(batch, snapshot_id, folder) of every committed batch, in batch order (one row per batch)."""
        return self._log().select("batch", "snapshot_id", "folder").orderBy("batch").collect()

    def merge(self, rows: DataFrame, batch: F.Column) -> list[str]:
        """Merge the rows not covered by committed batches; returns the batches applied, in order."""
        done = [r for r in self.committed() if not r["batch"].startswith(BASE)]
        staged = rows.withColumn("batch", batch.cast("string"))
        others = [c for c in rows.columns if c not in self.key]
        latest = staged.groupBy("batch", *self.key).agg(
            F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), order_struct(rows, self.order_by)).alias("_row")
        )
        deltas = latest.select("batch", *self.key, *[F.col("_row")[c].alias(c) for c in others])
        if done:
            # a row is covered if its batch already holds a row of the key that is at least as late
            logged = self.spark.read.parquet(*sorted({r["folder"] for r in done})).where(F.col("batch").isin(*{r["batch"] for r in done}))
            held = logged.groupBy("batch", *self.key).agg(F.max(order_struct(logged, self.order_by)).alias("_held"))
            timed = deltas.withColumn("_at", order_struct(deltas, self.order_by))
            same = [timed[c].eqNullSafe(held[c]) for c in ("batch", *self.key)]
            deltas = timed.join(held, [*same, held["_held"] >= timed["_at"]], "left_anti").drop("_at")
        folder = f"{self.path}/deltas/{uuid.uuid4().hex}"
        deltas.write.parquet(folder)
        counts = self.spark.read.parquet(folder).groupBy("batch").agg(F.count(F.lit(1)).alias("rows")).orderBy("batch").collect()
        if not counts:
            return []
        start = max((r["snapshot_id"] for r in self.committed()), default=0)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = [(r["batch"], start + i + 1, folder, now, r["rows"]) for i, r in enumerate(counts)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return [e[0] for e in entries]

    def read(self) -> DataFrame:
        """The current state: per key the latest row over all committed batches (later batch wins ties).

        Reads the newest compacted base (if any) and the batches logged after it.
        """
        done = self.committed()
        base = max((r for r in done if r["batch"].startswith(BASE)), key=lambda r: r["snapshot_id"], default=None)
        later = [r for r in done if not r["batch"].startswith(BASE) and (base is None or r["snapshot_id"] > base["snapshot_id"])]
        frames = []
        if base is not None:
            frames.append(self.spark.read.parquet(base["folder"]))
        folders = sorted({r["folder"] for r in later})
        if folders:
            frames.append(self.spark.read.parquet(*folders).where(F.col("batch").isin(*[r["batch"] for r in later])))
        if not frames:
            raise ValueError("the table has no committed batch")
        deltas = frames[0]
        for f in frames[1:]:
            deltas = deltas.unionByName(f)
        others = [c for c in deltas.columns if c not in self.key and c != "batch"]
        order = F.struct(*[F.col(c) for c in self.order_by[:1]], F.col("batch"), *[F.col(c) for c in self.order_by[1:]])
        cur = deltas.groupBy(*self.key).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), order).alias("_row"))
        return cur.select(*self.key, *[F.col("_row")[c].alias(c) for c in others])

    def compact(self) -> int:
        """Write the current state as a base folder, so reads stop merging every batch since the start.

        The base keeps, per key, the winning row with the batch it came from; later batches still win ties
        against it by batch order.  Returns the snapshot id of the compaction.
        """
        done = self.committed()
        if not done:
            raise ValueError("nothing to compact")
        state = self.read()
        last = max(r["batch"] for r in done if not r["batch"].startswith(BASE))
        folder = f"{self.path}/deltas/{uuid.uuid4().hex}"
        state.withColumn("batch", F.lit(last)).write.parquet(folder)
        sid = max(r["snapshot_id"] for r in done) + 1
        rows = self.spark.read.parquet(folder).count()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(f"{BASE}-{sid}", sid, folder, now, rows)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/log"
        )
        return sid
