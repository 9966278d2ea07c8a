"""Analyses over the stored trip-topic records of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedemand.operators import demand, messages
from zonedemand.plans import jobs
from zonedemand.plans.tables import load
from zonedemand.sources.tables import write_overwrite


def decode_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip rows decoded from the topic records."""
    return messages.decode_trip_messages(load(spark, tables_dir, "trip_messages"))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records decoding rejects, with reasons."""
    return messages.message_quarantine(load(spark, tables_dir, "trip_messages"))


def repeated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record contents sent more than once."""
    return messages.repeated_messages(load(spark, tables_dir, "trip_messages"))


def message_gold_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold features built from decoded topic records."""
    decoded = messages.decode_trip_messages(load(spark, tables_dir, "trip_messages"))
    return demand.gold_from_cell_rows(decoded)


def first_n_events(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first n trips in file order, numbered from 1 as event ids."""
    return messages.first_n_in_file_order(load(spark, tables_dir, "trips"), n)


def publish_trip_events(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Keyed JSON events for the trips, one per row, numbered 1..n (Monday = 1 on the wire)."""
    return jobs.publish_events(load(spark, tables_dir, "trips"), limit)


def message_gold_job(spark: SparkSession, messages_path: str, output_path: str) -> DataFrame:
    """Replace a gold table of message cells built from stored topic records; return it."""
    decoded = messages.decode_trip_messages(spark.read.parquet(messages_path))
    write_overwrite(demand.gold_from_cell_rows(decoded), output_path)
    return spark.read.parquet(output_path)


# Reference SQL (DuckDB): contents repeated on the trip topic.
REPEATED_MESSAGES_SQL = """
SELECT decode(key) AS zone_key, CAST(count(*) AS BIGINT) AS copies, min(published_at) AS first_published,
       max(published_at) AS last_published, sha256(value) AS value_sha256
FROM trip_messages GROUP BY key, value HAVING count(*) >= 2"""
