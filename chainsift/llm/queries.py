"""Ready-made runs of the training-data operators over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from chainsift.llm import (
    backoff_automaton,
    curriculum,
    quality_rules,
    secret_scan,
    unigram_pieces,
    voronoi_knn,
    warc_revisits,
    weak_labels,
)
from chainsift.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule measures and whether it is kept."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the written web archives hold it: stored, or referring to an equal page."""
    path = work_path(spark, "archives")
    warc_revisits.write_archives(_table(spark, folder, "pages"), path)
    return warc_revisits.read_archives(spark, path)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, and when."""
    docs = curriculum.sized_documents(_table(spark, folder, "documents"), "doc_id", "source", "text")
    mix = curriculum.plan_mix(docs, curriculum.alternating_schedules(docs))
    ordered = curriculum.in_training_order(mix.withColumn("position", F.get("positions", F.lit(0))))
    return ordered.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken", "positions")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and random strings."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product of scaled integer components."""
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", scaled.alias("embedding"))
    rows = voronoi_knn.usable_vectors(vectors, "vec_id", "embedding")
    best = voronoi_knn.top_inner_products(rows, rows.where("id % 20 = 0"))
    return best.withColumn("score", F.col("score").cast("long"))


def piece_model() -> unigram_pieces.PieceModel:
    """The pieces of the public model in the folder that TOKENIZER_DIR names."""
    return unigram_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ranked=True)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of word pieces, and the digest of the text that these ids decode to."""
    model = piece_model()
    encoded = unigram_pieces.encode_documents(_table(spark, folder, "documents"), model)
    return unigram_pieces.decode_documents(encoded, model).select(
        "doc_id", "ids", "n_ids", F.sha2("text", 256).alias("decoded_sha256")
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a word model of the others."""
    return backoff_automaton.score_texts(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, as learned from heuristic labellers."""
    return weak_labels.quality_scores(_table(spark, folder, "documents"))
