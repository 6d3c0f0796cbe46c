"""Current-state table jobs: merging uploaded records batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import load, workspace_dir
from ..tables.upsert import CurrentStateTable

UPSERT_ORDER = ["ingested_at", "value", "stock"]


def upsert_current_rows(spark: SparkSession, base: str) -> DataFrame:
    """Merge the dataset into a current-state table keyed by row_id, one batch per ingestion day."""
    rows = load(spark, base, "dataset_rows").select("row_id", "account_id", "value", "stock", "ingested_at")
    table = CurrentStateTable(spark, workspace_dir(spark, "current-rows"), ["row_id"], UPSERT_ORDER)
    table.merge(rows, F.date_format("ingested_at", "yyyy-MM-dd"))
    return table.read().select("row_id", "account_id", "value", "stock", "ingested_at")


UPSERT_CURRENT_ROWS_SQL = """
SELECT row_id, account_id, value, stock, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC NULLS LAST, value DESC NULLS LAST,
    stock DESC NULLS LAST) AS rn FROM dataset_rows) WHERE rn = 1
"""
