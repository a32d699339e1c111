"""Turn raw documents into training data: filter, de-duplicate, redact, mix, encode.

Each stage takes all documents that the one before kept and is written as
Parquet below the session's checkpoint folder, so a lost executor costs at most
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsift.llm import curriculum, jaccard_join, quality_rules, queries, secret_scan, unigram_pieces
from chainsift.session import work_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies: five-word shingles, similarity 0.8 or more."""
    return jaccard_join.one_of_each_group(docs, shingle=5, percent=80)


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scan.redact_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in training order."""
    return curriculum.mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as ids of word pieces."""
    return unigram_pieces.encode_documents(docs, queries.piece_model())


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("secret scan", redacted_documents),
    ("source mix", mixed_documents),
    ("word pieces", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
