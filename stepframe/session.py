"""Session helpers: table loading and a shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "stepframe.workspace.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app: str = "stepframe") -> SparkSession:
    """A session with the settings the library assumes: UTC, ANSI, AQE, no UI.

    ``master=None`` leaves the master to the launcher (``spark-submit``).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    return (
        builder
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a
    local-mode session without one gets a fresh temporary folder; on a cluster
    a missing setting is an error, because a machine-local folder would not be
    visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="stepframe-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def local_path(path: str) -> str | None:
    """The file-system path of a ``file:`` URI or plain path; None for other schemes (hdfs, s3a, ...)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def workspace_root(spark: SparkSession) -> str:
    """The folder for all that jobs write: ``stepframe.workspace.dir`` when set, else one in the checkpoint folder."""
    return spark.conf.get(WORKSPACE_CONF, None) or os.path.join(checkpoint_dir(spark), "stepframe-workspace")


def workspace_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below :func:`workspace_root` for tables a job writes (snapshots, staged builds, stream state)."""
    path = os.path.join(workspace_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def parted(df: DataFrame, key: str) -> Callable[..., DataFrame]:
    """A function that gives the rows with one value of the text column ``key``, without that column, or all rows.

    ``df`` is written once, with a folder for each value, so the rows of one value are read without touching the others.
    """
    path = workspace_dir(df.sparkSession, "parted")
    df.hint("rebalance", key).write.mode("append").partitionBy(key).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return lambda value=None: table if value is None else table.where(F.col(key) == value).drop(key)
