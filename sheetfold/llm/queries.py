"""Jobs over the text tables of one folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm import (
    centroid_clusters,
    common_lines,
    line_quality,
    packing,
    pseudonyms,
    repeated_passages,
    target_sampling,
    token_ids,
    toxicity,
    vector_links,
)

KEY_SETTING = "spark.sheetfold.pseudonymKey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether it is kept."""
    return line_quality.judge(_table(spark, folder, "documents")).drop("frequent")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number and digest of its token ids, and digest of the text decoded from them."""
    return token_ids.round_trip(_table(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per passage of 50 words or more that an earlier document holds too: both places."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: the number of near-duplicates of its label and the component that links form."""
    return vector_links.vector_links(_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, learned from the labelled documents that are not held out."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text with personal values replaced. The key is the session's ``KEY_SETTING``.

    Without the setting a public key is used, which gives stable results but protects nothing.
    """
    key = spark.conf.get(KEY_SETTING, "public test key")
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), key).select("doc_id", "text", "n_values")


def texts_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them 10 documents or more hold, and the digest of the others."""
    marked = common_lines.with_kept_lines(_table(spark, folder, "documents"), min_docs=10)
    digest = F.sha2(common_lines.kept_text(F.col("text"), F.col("keep")), 256)
    return marked.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its likeness to the benchmark texts, and its rank if it is among the 10 % drawn."""
    return target_sampling.draw_like(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its cluster of 40, its distance from the centroid, and how tight the clusters are."""
    return centroid_clusters.cluster(_table(spark, folder, "embeddings"))
