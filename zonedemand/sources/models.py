"""A store of exported linear models: one JSON document for each export, none ever replaced."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from zonedemand.sources.tables import format_for, read_table

MODEL_SCHEMA = (
    "model_id long, model_type string, exported_at timestamp_ntz, features array<string>, coefficients array<double>, "
    "intercept double, threshold double, "
    "metrics struct<accuracy: double, weightedPrecision: double, weightedRecall: double, f1: double, auc: double>, training_rows long"
)


def save_model(spark: SparkSession, document: dict, store: str) -> int:
    """Add a model document to a store and return the id it gets.

    A document without an id gets the time of the export in microseconds, so later exports
    have larger ones; exported_at is the same moment in UTC.
    """
    now = datetime.now(timezone.utc)
    stamped = {"model_id": int(now.timestamp() * 1_000_000), **document, "exported_at": now.replace(tzinfo=None).isoformat(timespec="microseconds")}
    spark.createDataFrame([(json.dumps(stamped),)], "doc string").coalesce(1).write.mode("append").text(store)
    return stamped["model_id"]


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """All models of a store, or of a model table in another format (told by its suffix)."""
    try:
        fmt = format_for(path)
    except ValueError:
        fmt = "json"
    return spark.read.schema(MODEL_SCHEMA).json(path) if fmt == "json" else read_table(spark, path)
