"""From raw documents to packed training sequences, in stages that each write a table.

Every stage reads the table that the one before it wrote, so a run can be
resumed or inspected between stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from frameops.llm.language_id import UNDETERMINED, fit_language_model, with_identified_language
from frameops.llm.packing import pack_documents
from frameops.llm.queries import BYTE_BPE
from frameops.llm.secret_scan import redact_secrets
from frameops.llm.simhash import without_near_duplicates
from frameops.llm.vocabularies import vocabulary_path
from frameops.session import run_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with its language, learned from the labels there are, and reject texts in none."""
    return with_identified_language(docs, fit_language_model(docs)).where(f"lang != '{UNDETERMINED}'")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(spark, docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; no document is dropped."""
    return redact_secrets(docs, vocabulary_path(BYTE_BPE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenized documents into training sequences."""
    return pack_documents(docs, vocabulary_path(BYTE_BPE))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
