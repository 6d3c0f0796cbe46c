"""Daily run counts and durations maintained from the run log read as a stream.

Rows may arrive in any order, late, or twice.  A run id is counted once
(streaming de-duplication keeps the seen ids in the state store, so late copies
are still recognised; use the RocksDB state store for large logs), and the
per-(day, kind, status) aggregates are rewritten after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RUN_SCHEMA = (
    "run_id string, analysis_id string, datasource_id string, kind string, status string, request_json string, "
    "result_json string, error_message string, created_at timestamp_ntz, completed_at timestamp_ntz, duration_ms bigint, "
    "step_timings string, query_plan string, progress double, current_step string, triggered_by string"
)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_totals(runs: DataFrame) -> DataFrame:
    """Per (day, kind, status): distinct runs, total and longest duration (batch or stream)."""
    once = runs.dropDuplicates(["run_id"])
    return once.groupBy(F.to_date("created_at").alias("day"), "kind", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def start(spark: SparkSession, source_dir: str, result_path: str, checkpoint_dir: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Start the stream; after each micro-batch ``result_path`` holds the complete result table."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = spark.readStream.schema(RUN_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return (
        daily_totals(stream).writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    out = spark.read.parquet(result_path)
    return out.select("day", "kind", "status", "runs", F.coalesce("total_ms", F.lit(0)).alias("total_ms"), "max_ms")
