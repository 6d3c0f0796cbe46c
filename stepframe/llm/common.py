"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps and retries read the same rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_name(name: str, docs: DataFrame) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, row: Column | None = None) -> tuple[DataFrame, str]:
    """``docs`` with one more column that is different in every row, and its name.

    ``row`` may give such values if they stay the same however often ``docs`` is read; else ``docs`` is written once.
    """
    name = new_name("_row", docs)
    return (saved(docs.withColumn(name, F.monotonically_increasing_id())) if row is None else docs.withColumn(name, row)), name


def row_in_file() -> Column:
    """What tells the rows of a table apart that is read from one folder of Parquet files."""
    return F.struct("_metadata.file_name", "_metadata.row_index")


def row_key(id_col: str, text_col: str, row: str) -> Column:
    """A key that no two rows of a numbered table share: in the order of the ids, null last, then by text and row."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.col(row).alias("row"))


def text_of(column: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def same_spacing(text: Column) -> Column:
    """Every run of ASCII white space as one space.

    The pattern only matches runs that differ from a single space, so ordinary word gaps cost no replacement.
    """
    return F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def span_text(spans: Column | str) -> Column:
    """An array of spans with kind, start and end as the text ``kind:start:end,...``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """(doc_id, a count per kind, base_sha256, spans) from rows of (id, base, spans)."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in kinds]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("spans").alias("spans"))
