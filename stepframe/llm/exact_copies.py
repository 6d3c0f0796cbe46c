"""Exact copies by progressive refinement: length, then a hash of the first characters, then a hash of the full text.

One narrow pass groups the texts by length and, within a length, by the hash of their beginnings. Only texts that are
not alone there can have copies, and only those are hashed in full. Which ones they are travels as a bit table of
fixed size, so that no text is ever shuffled; at very large sizes the table fills up and more texts are hashed than
need be, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import new_name, numbered, row_key, same_spacing, text_of

#: Bits of the table of suspects: 8 million, in rows of 32,768 bits, 1 MB together.
SUSPECT_BITS = 1 << 23


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", first_chars: int = 256, digest_all: bool = False
) -> DataFrame:
    """One row (id, keep_id, group_size, kept, text_sha256) per row of ``docs``.

    Texts are equal when they are identical after replacing every run of ASCII white space by one space; null counts
    as empty. The smallest id of a group stays. ``text_sha256`` is the digest of the normalised text, null for texts
    that are alone at an early step unless ``digest_all`` asks for every digest. Rows that repeat an id and a text count
    as copies and are all marked as kept if theirs is the smallest id. A null id never stays, unless the group has no
    other. An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), same_spacing(text_of(text_col)).alias("body")).select(
        "id", "body", F.length("body").alias("chars"), F.xxhash64(F.substring("body", 1, first_chars)).alias("head")
    )
    place = F.pmod(F.xxhash64("chars", "head"), F.lit(SUSPECT_BITS))
    shared = rows.groupBy("chars", "head").agg(F.count("*").alias("n")).where("n > 1").select(place.alias("place"))
    table = shared.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bitmap_bit_position(place) div 8 as int) + 1, 1)")), 16, 10).cast("int")
    suspect = F.coalesce(F.expr("shiftright(byte, cast(bitmap_bit_position(place) % 8 as int)) & 1 = 1"), F.lit(False))
    marked = (
        rows.withColumn("place", place)
        .join(F.broadcast(table), F.bitmap_bucket_number("place") == F.col("bucket"), "left")
        .withColumn("byte", byte)
        .select("id", "chars", "head", suspect.alias("suspect"), F.when(suspect | F.lit(digest_all), F.sha2("body", 256)).alias("text_sha256"))
    )
    key = ["chars", "head", "text_sha256"]
    groups = marked.where("suspect").groupBy(*key).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return marked.join(groups, key, "left").select(
        "id",
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row: Column | None = None) -> DataFrame:
    """``docs`` without the copies: of equal texts, exactly one row stays, one with the smallest id. A null id comes last.

    ``row`` may tell the rows apart (see ``common.numbered``); else ``docs`` is written once.
    """
    rows, name = numbered(docs, row)
    key = new_name("_key", rows)
    copies = copy_groups(rows.withColumn(key, row_key(id_col, text_col, name)), key, text_col).where("not kept")
    return rows.join(copies.select(F.col("id.row").alias(name)), name, "left_anti").select(*docs.columns)
