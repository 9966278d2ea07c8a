"""Scoring and model analyses over the request and model tables of a folder.

Analyses that take a ``model_id`` use the newest usable logistic model when none is
given, the same choice the scoring service makes at start-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedemand.operators import scoring
from zonedemand.plans.tables import load


def resolve_model(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> scoring.LinearModel | None:
    """The requested model, or the newest usable logistic one; None when it cannot score."""
    models = load(spark, tables_dir, "demand_models")
    if model_id is None:
        return scoring.latest_usable_model(models)
    return scoring.load_model(models, model_id)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with accepted and its broken rules."""
    return scoring.validate_requests(load(spark, tables_dir, "demand_requests")).select(
        "request_id", "accepted", "violations")


def weekday_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with a readable weekday name."""
    return scoring.weekday_names(load(spark, tables_dir, "demand_requests"))


def validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored model: usable, and its problems."""
    return scoring.validate_models(load(spark, tables_dir, "demand_models"))


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored model's type, size, metrics and scorability."""
    return scoring.model_summary(load(spark, tables_dir, "demand_models"))


def linear_probability(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Raw score and probability per accepted request."""
    model = resolve_model(spark, tables_dir, model_id)
    return scoring.linear_probability(load(spark, tables_dir, "demand_requests"), model)


def score_requests(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Bulk answers for accepted requests."""
    model = resolve_model(spark, tables_dir, model_id)
    return scoring.score_requests(load(spark, tables_dir, "demand_requests"), model)


def score_with_latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers from the newest usable logistic model, naming it."""
    model = scoring.latest_usable_model(load(spark, tables_dir, "demand_models"))
    return scoring.score_with_model_id(load(spark, tables_dir, "demand_requests"), model)


def score_zone_grid(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """The model's answer for every zone and calendar slot."""
    return scoring.score_zone_grid(spark, resolve_model(spark, tables_dir, model_id))


def request_outcome_summary(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Requests, rejections and HIGH answers per zone asked about."""
    model = resolve_model(spark, tables_dir, model_id)
    return scoring.request_outcome_summary(load(spark, tables_dir, "demand_requests"), model)


# Reference SQL (DuckDB, over views named after the tables) for the scoring analyses.
# Queries with a model parameter use the newest usable logistic model, as the plans do
# when no model id is given. Scores add the intercept first, then each term in the
# model's list order, as the Spark expression does.

ACCEPTED_SQL = """
(PULocationID BETWEEN 1 AND 263) IS TRUE AND (hour BETWEEN 0 AND 23) IS TRUE
AND (day_of_week BETWEEN 1 AND 7) IS TRUE AND (month BETWEEN 1 AND 12) IS TRUE
AND NOT (ride_count IS NOT NULL AND ((NOT isfinite(ride_count) AND NOT isinf(ride_count)) OR ride_count < 0))"""

_LATEST_MODEL_SQL = """
model AS (
    SELECT * FROM demand_models
    WHERE model_type = 'logistic_regression' AND len(coefficients) > 0 AND len(coefficients) = len(features)
    ORDER BY exported_at DESC, model_id DESC LIMIT 1
)"""

_SCORED_REQUESTS_SQL = """
WITH""" + _LATEST_MODEL_SQL + """,
r AS (
    SELECT *, CASE WHEN day_of_week IN (1, 7) THEN 1.0 ELSE 0.0 END::DOUBLE AS is_weekend_value
    FROM demand_requests WHERE """ + ACCEPTED_SQL + """
),
s AS (
    SELECT r.request_id, model.model_id, coalesce(model.threshold, 0.5) AS threshold,
           list_reduce(list_prepend(coalesce(model.intercept, 0.0), list_transform(
               list_zip(model.features, model.coefficients),
               lambda t: t[2] * CASE t[1]
                   WHEN 'PULocationID' THEN CAST(r.PULocationID AS DOUBLE)
                   WHEN 'hour' THEN CAST(r.hour AS DOUBLE)
                   WHEN 'day_of_week' THEN CAST(r.day_of_week AS DOUBLE)
                   WHEN 'month' THEN CAST(r.month AS DOUBLE)
                   WHEN 'is_weekend' THEN r.is_weekend_value
                   ELSE 0.0 END)), lambda a, b: a + b) AS score
    FROM r CROSS JOIN model
),
p AS (
    SELECT *, CASE WHEN score >= 0 THEN 1.0 / (1.0 + exp(-abs(score)))
                   ELSE exp(-abs(score)) / (1.0 + exp(-abs(score))) END AS probability
    FROM s
)"""

LINEAR_PROBABILITY_SQL = _SCORED_REQUESTS_SQL + """
SELECT request_id, score, probability FROM p"""

SCORE_WITH_LATEST_MODEL_SQL = _SCORED_REQUESTS_SQL + """
SELECT request_id, model_id, CASE WHEN probability >= threshold THEN 'HIGH' ELSE 'LOW' END AS demand,
       round(probability, 4) AS probability_high, threshold
FROM p"""

VALIDATE_REQUESTS_SQL = """
SELECT request_id, violations = [] AS accepted, violations FROM (
    SELECT request_id, list_filter([
        CASE WHEN (PULocationID BETWEEN 1 AND 263) IS NOT TRUE THEN 'PULocationID' END,
        CASE WHEN (hour BETWEEN 0 AND 23) IS NOT TRUE THEN 'hour' END,
        CASE WHEN (day_of_week BETWEEN 1 AND 7) IS NOT TRUE THEN 'day_of_week' END,
        CASE WHEN (month BETWEEN 1 AND 12) IS NOT TRUE THEN 'month' END,
        CASE WHEN ride_count IS NOT NULL AND ((NOT isfinite(ride_count) AND NOT isinf(ride_count)) OR ride_count < 0) THEN 'ride_count' END
    ], lambda x: x IS NOT NULL) AS violations
    FROM demand_requests)"""

WEEKDAY_NAMES_SQL = """
SELECT request_id, day_of_week,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][day_of_week] AS weekday_name
FROM demand_requests WHERE day_of_week BETWEEN 1 AND 7"""

VALIDATE_MODELS_SQL = """
SELECT model_id, len(coefficients) > 0 AND len(coefficients) = len(features) AS usable, list_filter([
    CASE WHEN len(coefficients) = 0 THEN 'no_coefficients' END,
    CASE WHEN len(coefficients) <> len(features) THEN 'length_mismatch' END,
    CASE WHEN len(list_filter(features, lambda f: f NOT IN ('PULocationID', 'hour', 'day_of_week', 'month', 'is_weekend'))) > 0
         THEN 'unknown_feature' END,
    CASE WHEN intercept IS NULL THEN 'default_intercept' END,
    CASE WHEN threshold IS NULL THEN 'default_threshold' END
], lambda x: x IS NOT NULL) AS problems
FROM demand_models"""

MODEL_SUMMARY_SQL = """
SELECT model_id, model_type, CAST(coalesce(training_rows, 0) AS BIGINT) AS training_rows,
       CAST(len(features) AS INTEGER) AS n_features,
       len(coefficients) > 0 AND len(coefficients) = len(features) AS scorable,
       metrics.accuracy AS accuracy, metrics.weightedPrecision AS weightedPrecision,
       metrics.weightedRecall AS weightedRecall, metrics.f1 AS f1, metrics.auc AS auc
FROM demand_models"""

REQUEST_OUTCOME_SUMMARY_SQL = _SCORED_REQUESTS_SQL + """
SELECT d.PULocationID, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE p.request_id IS NOT NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE p.request_id IS NULL) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE p.probability >= p.threshold) AS BIGINT) AS high
FROM demand_requests d LEFT JOIN p USING (request_id)
GROUP BY d.PULocationID"""
