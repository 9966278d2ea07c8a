"""The corpus operations over a folder of tables, with production parameters.

Each function takes the session and the folder, reads whole tables and returns the
full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedemand.llm import (decontamination, embedding_dedup, importance_sampling, language_id, line_dedup, mixing, neighbour_graph,
                            ngram_join, repeated_bytes, repeated_passages, secret_scan, sharding)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 80% alike."""
    return ngram_join.similar_documents(_read(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighted 5, 2, 1 in turn."""
    rows = mixing.with_copies(_read(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document in 16 shards of near equal size."""
    return sharding.shard_list(_read(spark, tables_dir, "documents"))


def contained_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain at least 80% of a benchmark item's five-word shingles."""
    return decontamination.contained_items(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def new_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of each document without its earlier seen 20-word passages."""
    rows = repeated_passages.remove_repeated_passages(_read(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts and a digest of each document without 200-byte strings that occur elsewhere."""
    rows = repeated_bytes.remove_repeated_bytes(_read(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return embedding_dedup.similar_vectors(_read(spark, tables_dir, "embeddings"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold credentials, and how many of each base kind."""
    return secret_scan.secret_digest(_read(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model from three quarters of the labelled ones."""
    return language_id.predicted_languages(_read(spark, tables_dir, "documents"))


def similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of lines whose sets of five characters are at least 80% alike, and which line of each stays."""
    return line_dedup.similar_lines(_read(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the 5% that are drawn for it."""
    return importance_sampling.ranked_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to each one whose id is divisible by 50, among all others."""
    embeddings = _read(spark, tables_dir, "embeddings")
    return neighbour_graph.nearest_vectors(embeddings, embeddings.where("vec_id % 50 = 0"))
