"""From training to serving: the nightly loop, thresholds, and the proof that stream and batch agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedemand.operators import demand, drift, scoring, tuning
from zonedemand.plans import jobs
from zonedemand.plans.drift import SCORED_CELLS_SQL
from zonedemand.plans.scoring import ACCEPTED_SQL
from zonedemand.plans.tables import load, table_path
from zonedemand.session import run_folder


def retrain_and_score(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Answers to all valid demand questions from a model retrained on the trips and read back from its export."""
    outputs = [run_folder(spark, name) for name in ("answers", "rejected", "metrics", "runs")]
    jobs.retrain_and_score_job(spark, table_path(tables_dir, "trips"), load(spark, tables_dir, "demand_requests"),
                               store or run_folder(spark, "models"), *outputs)
    return spark.read.parquet(outputs[0])


def tune_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best decision threshold of each stored model on the labels of the current trips."""
    models = drift.scorable_models(load(spark, tables_dir, "demand_models"))
    return tuning.tune_thresholds(demand.training_table(load(spark, tables_dir, "trips")), models)


def promote_model(spark: SparkSession, tables_dir: str, test_start: str = "2025-06-01 00:00:00", store: str | None = None) -> DataFrame:
    """A new model against the stored ones on the latest trips, and which of them serves from now on."""
    return jobs.promote_job(spark, load(spark, tables_dir, "trips"), load(spark, tables_dir, "demand_models"), test_start,
                            store or run_folder(spark, "models"), run_folder(spark, "promotions"))


def review_served_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the models that were in service answered demand questions right, per model and zone."""
    served = scoring.served_answers(load(spark, tables_dir, "demand_requests"), load(spark, tables_dir, "demand_models"))
    return scoring.review_answers(served, demand.training_table(load(spark, tables_dir, "trips")))


def replay_and_reconcile(spark: SparkSession, tables_dir: str, limit: int | None = None,
                         max_records_per_trigger: int | None = None) -> DataFrame:
    """Each cell as the streaming count of republished trips and the batch gold table see it."""
    topics, output, checkpoint = (run_folder(spark, name) for name in ("topics", "replayed", "replayed-ckpt"))
    return jobs.replay_job(spark, table_path(tables_dir, "trips"), topics, output, checkpoint, limit=limit,
                           max_records_per_trigger=max_records_per_trigger)


# Reference SQL (DuckDB, over views named after the tables): every model's cells are
# classified at every cut.

TUNE_THRESHOLDS_SQL = SCORED_CELLS_SQL + """,
cuts AS (
    SELECT DISTINCT model_id, threshold, threshold AS cut, true AS own FROM p
    UNION ALL SELECT model_id, threshold, i / 100, false FROM (SELECT DISTINCT model_id, threshold FROM p), range(1, 100) t(i)
),
counts AS (
    SELECT model_id, threshold, cut, own, count(*) AS n, count(*) FILTER (WHERE label = 1) AS high,
           count(*) FILTER (WHERE label = 1 AND probability >= cut) AS tp, count(*) FILTER (WHERE label <> 1 AND probability >= cut) AS fp
    FROM p JOIN cuts USING (model_id, threshold) GROUP BY ALL
),
scores AS (
    SELECT *, high / n * coalesce(2 * tp / nullif(high + tp + fp, 0), 0)
              + (n - high) / n * coalesce(2 * (n - high - fp) / nullif(n - high + n - tp - fp, 0), 0) AS f1 FROM counts
)
SELECT CAST(model_id AS BIGINT) AS model_id, threshold, max(f1) FILTER (WHERE own) AS f1,
       first(cut ORDER BY round(f1, 12) DESC, own DESC, cut) AS best_threshold, max(f1) AS best_f1
FROM scores GROUP BY model_id, threshold"""

# A request's model is looked up by time; its answer is that of the same slot among all scored slots.
REVIEW_SERVED_ANSWERS_SQL = """
WITH usable AS (
    SELECT * FROM demand_models WHERE model_type = 'logistic_regression' AND len(coefficients) > 0 AND len(coefficients) = len(features)
),
asked AS (SELECT * FROM demand_requests WHERE """ + ACCEPTED_SQL + """),
last AS (
    SELECT request_id, max(struct_pack(exported_at, model_id)).model_id AS model_id FROM asked JOIN usable ON exported_at <= received_at GROUP BY request_id
),
answers AS (
    SELECT asked.*, last.model_id,
           1 / (1 + exp(-(coalesce(intercept, 0) + list_sum(list_transform(list_zip(features, coefficients), lambda t: t[2] * CASE t[1]
               WHEN 'PULocationID' THEN PULocationID WHEN 'hour' THEN hour WHEN 'day_of_week' THEN day_of_week WHEN 'month' THEN month
               WHEN 'is_weekend' THEN CAST(day_of_week IN (1, 7) AS INTEGER) ELSE 0 END))))) >= coalesce(threshold, 0.5) AS high
    FROM asked LEFT JOIN last USING (request_id) LEFT JOIN usable ON usable.model_id = last.model_id
),
counts AS (
    SELECT PULocationID, hour(tpep_pickup_datetime) AS hour, dayofweek(tpep_pickup_datetime) + 1 AS day_of_week, month(tpep_pickup_datetime) AS month, count(*) AS n
    FROM trips WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL
),
truths AS (SELECT * EXCLUDE n, n > avg(n) OVER (PARTITION BY PULocationID) AS truth FROM counts)
SELECT CAST(model_id AS BIGINT) AS model_id, PULocationID, count(*) AS requests, count(*) FILTER (WHERE high) AS high_answers,
       count(high = truth) AS judged, count(*) FILTER (WHERE high = truth) AS right_answers, count(*) FILTER (WHERE NOT high AND truth) AS missed_high
FROM answers LEFT JOIN truths USING (PULocationID, hour, day_of_week, month) GROUP BY ALL"""
