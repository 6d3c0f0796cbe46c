"""Stream ingest of NDJSON landing records into a versioned table, one snapshot per micro-batch.

The source is a folder where NDJSON files arrive.  Spark's file source picks
them up in arrival (modification time) order and records which files it has
seen in the checkpoint; each file is read whole and split into numbered lines.  Each micro-batch is parsed, checked and committed as the
snapshot whose id is the batch id: a batch replayed after a restart rewrites
its own snapshot instead of adding a second one, and records already in the
table (a re-delivered file) are not added again.  A batch takes files up to a
total size, so that many small files do not cost one commit each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import checks as checks_mod
from ..sources import landing
from ..tables import versioned

TABLE_ID = "landing_ndjson"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class CriticalCheckFailed(RuntimeError):
    """A critical check failed on a batch; the batch is not committed."""


def commit_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store_path: str, checks: Sequence[Mapping] = ()) -> None:
    """Parse, de-duplicate against earlier snapshots, check and commit one micro-batch.

    Check results are kept for every batch; a failed critical check stops the stream before the commit.
    """
    store = versioned.SnapshotStore(spark, store_path)
    good, bad = landing.read_ndjson_lines(batch)
    good = good.dropDuplicates(["file_name", "line_no"])  # a file may lie in one batch twice
    earlier = store.log().where((F.col("table_id") == TABLE_ID) & (F.col("snapshot_id") < batch_id))
    prev = earlier.agg(F.max("snapshot_id")).first()[0]
    if prev is not None:
        at = spark.createDataFrame([(TABLE_ID, int(prev))], "table_id string, snapshot_id bigint")
        # only records of files present in this batch can repeat; compare against those
        files = good.select("file_name").distinct()
        seen = store.read(at).select("file_name", "line_no").join(files, "file_name", "left_semi")
        good = good.join(seen, ["file_name", "line_no"], "left_anti")
    if checks:
        results = checks_mod.evaluate_checks(good, checks)
        found = spark.createDataFrame(results, checks_mod.RESULT_SCHEMA)
        found.write.mode("overwrite").parquet(f"{store_path}/check_results/batch_id={batch_id}")
        failed = [r for r in results if r[2] and not r[3]]
        if failed:
            raise CriticalCheckFailed(f"batch {batch_id}: critical checks failed: {[r[0] for r in failed]}")
    versioned.single_commit(store, TABLE_ID, good, "append", snapshot_id=int(batch_id), parent=prev)
    bad.write.mode("overwrite").parquet(f"{store_path}/quarantine/batch_id={batch_id}")


def file_lines(files: DataFrame, file_name: Callable[[F.Column], F.Column] | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` from whole files ``(path, content)`` as read by the binary file source.

    Lines are numbered from 1 in file order; a final line break does not start an empty line.
    """
    path = F.col("path")
    name = file_name(path) if file_name else path
    text = F.decode(F.col("content"), "UTF-8")
    parts = F.split(F.regexp_replace(text, "\n$", ""), "\n", -1)
    return files.select(name.alias("file_name"), F.posexplode(parts).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def start(
    spark: SparkSession,
    source_dir: str,
    store_path: str,
    checkpoint_dir: str,
    checks: Sequence[Mapping] = (),
    max_bytes_per_trigger: int = 1 << 30,
    available_now: bool = True,
    file_name: Callable[[F.Column], F.Column] | None = None,
) -> StreamingQuery:
    """Start the ingest stream over ``source_dir`` (a path or glob of NDJSON files).

    ``availableNow`` processes what has arrived, then stops.  ``file_name`` maps
    a file's path to the name recorded with its records (default: the path).
    """
    stream = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger).load(source_dir)
    lines = file_lines(stream.select("path", "content"), file_name)
    writer = (
        lines.writeStream.foreachBatch(lambda df, bid: commit_batch(spark, df, bid, store_path, checks))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_table(spark: SparkSession, store_path: str) -> DataFrame:
    """Every record committed so far."""
    store = versioned.SnapshotStore(spark, store_path)
    return store.read().where(F.col("table_id") == TABLE_ID).select("file_name", "line_no", *landing.RECORD_COLUMNS)
