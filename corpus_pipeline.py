"""Prepare a text corpus: five stages from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
what a stage returns as Parquet and reads it again as the next stage's input,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import benchmark_leaks, byte_bpe, exact_copies, language_id, near_copies
from sluice.session import fresh_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text or no letters."""
    return language_id.keep_identified(docs, language_id.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the document with the largest doc_id."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest doc_id."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return benchmark_leaks.drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left: doc_id, ids."""
    return byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-copy join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        result = stage(spark, docs, folder)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
