"""The operators applied to whole tables, each with its parameters for production.

Every query takes the session and the folder that holds ``<table>.parquet``.
Texts, ids and files that an operator gives are reduced to digests and counts
here, so that results stay small and easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frameops.llm import (
    fingerprints,
    language_id,
    lexical_search,
    packing,
    pieces,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    warc_archives,
)
from frameops.llm.vocabularies import vocabulary_path
from frameops.session import run_folder

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces_of = packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary_path(BYTE_BPE))
    return pieces_of.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in each document, with counts and a digest of those matched by format."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"), vocabulary_path(BYTE_BPE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select(
        "doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into WARC packages and list the records that are read back from them."""
    packages = warc_archives.write_archives(spark, _table(spark, tables_dir, "pages"), run_folder(spark, "archives"))
    return warc_archives.read_archives(spark, packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary_path(PIECE_BPE))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by a model that never saw the documents marked as held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit_language_model(docs.where(~language_id.held_out()))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 16 shards with nearly equal bytes."""
    placed = sharding.shard_documents(spark, _table(spark, tables_dir, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike it is to that of a half-rewritten copy and of the next document."""
    return fingerprints.spliced_likeness(_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    encoded = pieces.encode_documents(_table(spark, tables_dir, "documents"), vocabulary_path(PIECE_BPE))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicate_components(spark, _table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    return lexical_search.rank_documents(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 20)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 50 words or more that an earlier one holds, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(spark, _table(spark, tables_dir, "documents"), least_words=50)
    return cut.select("doc_id", F.col("words").alias("n_words"), F.col("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
