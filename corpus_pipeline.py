"""From raw documents to the shards of a training corpus.

``STAGES`` lists the steps. Each takes the session, the documents that the step before
kept, and the folder of tables; all but the last return the columns of the documents.
``run`` applies them to the folder's documents and stores what each step returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedemand.llm import decontamination, language_id, mixing, ngram_join, sharding
from zonedemand.llm.components import written


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, of which at least half is in one language."""
    return language_id.in_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    groups = ngram_join.similar_documents(docs)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.without_items(docs, items).select(docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources reach the target weights."""
    return mixing.mix(docs)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their place in 16 shards of near equal size."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language ID", in_known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("mixing sources to target weights", mixed_to_weights),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.lower().replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
