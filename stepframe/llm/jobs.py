"""The corpus operators applied to the tables of a folder, one function (spark, folder) -> DataFrame each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import load
from . import byte_pairs, exact_copies, language_id, lexical_search, main_text, packing, personal_data, secret_scan, simhash, source_mix, token_alignment, warc_archive
from .common import span_digest


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text, the number of equal texts and the text's digest."""
    groups = exact_copies.copy_groups(load(spark, folder, "documents"), digest_all=True)
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document that near-duplicate links lead to."""
    groups = simhash.near_duplicate_groups(load(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language; a third of the documents is held out of training."""
    docs = load(spark, folder, "documents")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held))
    return language_id.identify(docs.select("doc_id", held.alias("held_out"), "text"), model).drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    mix = source_mix.mix_sources(load(spark, folder, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 1,024 tokens."""
    return packing.pack(load(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from the web archives that the job writes."""
    archives = warc_archive.write_archives(load(spark, folder, "pages"))
    return warc_archive.read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract_main_text(load(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: a count of each known form and the places of all that was found."""
    return span_digest(secret_scan.find_secrets(load(spark, folder, "documents")), ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: a count of each known format and the places of all that was found."""
    return span_digest(personal_data.find_personal_data(load(spark, folder, "documents")), personal_data.KINDS)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how the tokens of two vocabularies cover its text, and how common their links are."""
    return token_alignment.align_tokens(load(spark, folder, "documents")).drop("groups")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and digest of its tokens, and the digest of the text that they decode to."""
    docs = load(spark, folder, "documents").select("doc_id", byte_pairs.encoded(F.col("text")).alias("ids"))
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2(byte_pairs.decoded(F.col("ids")), 256).alias("decoded_sha256")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that are most like each benchmark item by their words."""
    found = lexical_search.ranked_search(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    return found.withColumnRenamed("item", "item_id")
