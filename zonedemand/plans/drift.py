"""Drift of the stored models against the labels rebuilt from the current trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedemand.operators import demand, drift
from zonedemand.plans.demand import _VALID_CELL_ROWS_SQL
from zonedemand.plans.tables import load


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scorable stored model: the share of current cells whose class differs from the label."""
    cells = demand.training_table(load(spark, tables_dir, "trips"))
    models = drift.scorable_models(load(spark, tables_dir, "demand_models"))
    return drift.model_drift(cells, models)


# Reference SQL (DuckDB, over views named after the tables): every scorable model is
# paired with every labelled cell and scored as the scoring analyses score requests.

SCORED_CELLS_SQL = "WITH" + _VALID_CELL_ROWS_SQL + """,
models AS (
    SELECT * FROM demand_models WHERE len(coefficients) > 0 AND len(coefficients) = len(features)
),
s AS (
    SELECT models.model_id, coalesce(models.threshold, 0.5) AS threshold, gold.label,
           list_reduce(list_prepend(coalesce(models.intercept, 0.0), list_transform(
               list_zip(models.features, models.coefficients),
               lambda t: t[2] * CASE t[1]
                   WHEN 'PULocationID' THEN CAST(gold.PULocationID AS DOUBLE)
                   WHEN 'hour' THEN CAST(gold.hour AS DOUBLE)
                   WHEN 'day_of_week' THEN CAST(gold.day_of_week AS DOUBLE)
                   WHEN 'month' THEN CAST(gold.month AS DOUBLE)
                   WHEN 'is_weekend' THEN CAST(gold.is_weekend AS DOUBLE)
                   ELSE 0.0 END)), lambda a, b: a + b) AS score
    FROM gold CROSS JOIN models
),
p AS (
    SELECT model_id, label, threshold,
           CASE WHEN score >= 0 THEN 1.0 / (1.0 + exp(-abs(score)))
                ELSE exp(-abs(score)) / (1.0 + exp(-abs(score))) END AS probability
    FROM s
)"""

# The predicted class is compared with the label.
MODEL_DRIFT_SQL = SCORED_CELLS_SQL + """
SELECT CAST(model_id AS BIGINT) AS model_id, CAST(count(*) AS BIGINT) AS cells,
       CAST(count(*) FILTER (WHERE (probability >= threshold) <> (label = 1.0)) AS BIGINT) AS disagreeing,
       count(*) FILTER (WHERE (probability >= threshold) <> (label = 1.0)) / count(*) AS drift_share,
       CAST(count(*) FILTER (WHERE probability >= threshold) AS BIGINT) AS predicted_high,
       CAST(count(*) FILTER (WHERE label = 1.0) AS BIGINT) AS labelled_high
FROM p GROUP BY model_id"""
