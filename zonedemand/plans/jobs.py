"""End-to-end batch jobs with explicit input and output paths.

Each job reads its input once, writes its outputs, and reports from what was written
(row counts come from the written files, previews are top-k reads of them), so the
heavy plan runs a single time per job.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedemand.operators import demand, messages, scoring, training, tuning
from zonedemand.operators.trips import parsed_pickup
from zonedemand.sources.models import read_models, save_model
from zonedemand.sources.tables import read_table, write_append, write_overwrite
from zonedemand.streaming.jobs import rollup_cells, start_cell_counts
from zonedemand.streaming.topic import RECORD_SCHEMA, last_offsets, publish_records, with_offsets

log = logging.getLogger("zonedemand.jobs")


@dataclass
class GoldReport:
    """What a gold run wrote: its row count and a ten-row preview."""

    output_path: str
    rows: int
    preview: list


def gold_job(spark: SparkSession, input_path: str, input_format: str | None, output_path: str,
             output_format: str = "parquet", partition_by: list[str] | None = None) -> GoldReport:
    """Trips (Parquet, CSV, Delta or JSON) to the gold feature table, replaced on each run.

    Rows without a pickup time or zone are dropped; the table's rows and schema are
    overwritten; the count and the preview are read back from the written table.
    """
    trips = read_table(spark, input_path, input_format)
    write_overwrite(demand.gold_features(trips), output_path, output_format, partition_by)
    written = read_table(spark, output_path, output_format)
    rows = written.count()
    preview = demand.preview(written, 10).collect()
    log.info("gold rows: %d", rows)
    return GoldReport(output_path, rows, preview)


@dataclass
class RetrainReport:
    """What a retraining run produced."""

    model_type: str
    metrics: dict
    label_counts: dict
    training_rows: int
    train_rows: int
    test_rows: int
    model_path: str | None
    metrics_path: str | None
    logged: bool
    model_id: int | None = None


def retrain_job(spark: SparkSession, input_path: str, input_format: str | None, model_type: str,
                model_output: str | None = None, metrics_output: str | None = None,
                runs_table: str | None = None, run_name: str = "demand-retrain") -> RetrainReport:
    """Read trips, build labelled cells, fit and evaluate, export, and log the run.

    The training cells are cached through fit and evaluation. ``model_output`` is a store
    that keeps every export: a logistic model is added as a JSON document (features,
    coefficients, intercept, threshold, metrics, training rows), a forest as an MLlib
    pipeline in a new folder beside the documents. The metrics go to ``metrics_output`` as
    JSON. The run is appended to ``runs_table``; a failure there is logged and does not
    fail the job.
    """
    trips = read_table(spark, input_path, input_format)
    cells = demand.training_table(trips).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run = training.train_and_evaluate(cells, model_type)
    finally:
        cells.unpersist()
    log.info("label distribution: %s", run.label_counts)
    model_id, model_path = None, model_output
    if model_output:
        if model_type == "logistic_regression":
            model_id = save_model(spark, run.linear_document(), model_output)
        else:
            model_path = f"{model_output.rstrip('/')}/_{model_type}-{uuid.uuid4().hex[:12]}"
            run.model.save(model_path)
    if metrics_output:
        doc = {"model_type": model_type, "metrics": run.metrics, "training_rows": run.training_rows,
               "train_rows": run.train_rows, "test_rows": run.test_rows}
        spark.createDataFrame([(json.dumps(doc),)], "doc string").coalesce(1).write.mode("overwrite").text(
            metrics_output)
    logged = False
    if runs_table:
        try:
            write_append(training.run_log_rows(spark, run, model_path, run_name), runs_table)
            logged = True
        except Exception as exc:  # the run record is best effort
            log.warning("could not log the training run: %s", exc)
    return RetrainReport(model_type, run.metrics, run.label_counts, run.training_rows, run.train_rows,
                         run.test_rows, model_path, metrics_output, logged, model_id)


def retrain_and_score_job(spark: SparkSession, input_path: str, requests: DataFrame, store: str, answers_output: str,
                          rejected_output: str, metrics_output: str | None = None, runs_table: str | None = None,
                          input_format: str | None = None) -> RetrainReport:
    """Nightly loop from training to serving: retrain, export, load the export, answer all demand questions.

    Answers come from the stored document, not from the fitted model, so they show what any
    later scoring job gets from the store. They are written unrounded; rejected questions
    go to their own table with their reasons.
    """
    report = retrain_job(spark, input_path, input_format, "logistic_regression", store, metrics_output, runs_table)
    model = scoring.load_model(read_models(spark, store), report.model_id)
    write_overwrite(scoring.plain_answers(requests, model), answers_output)
    write_overwrite(scoring.rejected_requests(requests).drop("accepted"), rejected_output)
    return report


def promote_job(spark: SparkSession, trips: DataFrame, models: DataFrame, test_start: str, store: str | None = None,
                runs_table: str | None = None) -> DataFrame:
    """Nightly gate before serving: (model_id, is_new, f1, serves) of a new model and the stored ones.

    The new logistic model learns from the trips picked up before ``test_start``, and every
    model is judged by its F1, at its own threshold, on the cells of the later trips alone.
    The best one serves; equal or missing values go to a stored model first, then to the
    latest export, then to the larger id. It is exported to ``store`` as the newest model.
    The run is logged with every F1; a failure there doesn't fail the job. Without earlier
    trips there is no new model.
    """
    pickup, start = parsed_pickup(trips), F.lit(test_start).cast("timestamp_ntz")
    train, test = (demand.training_table(trips.where(part)) for part in (pickup < start, pickup >= start))
    is_logistic = (F.col("model_type") == "logistic_regression") & scoring.is_scorable()
    documents = {r["model_id"]: json.loads(r["doc"]) for r in models.where(is_logistic).select(
        "model_id", F.to_json(F.struct(*models.columns), {"ignoreNullFields": "false"}).alias("doc")).collect()}
    order = [r["model_id"] for r in models.where(is_logistic).orderBy("exported_at", "model_id").select("model_id").collect()]
    new_id = None
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows := train.count():
            new_id = (models.agg(F.max("model_id")).first()[0] or 0) + 1
            intercept, coefficients = training.linear_terms(training.fit(train, "logistic_regression"))
            documents[new_id] = {"model_id": new_id, "model_type": "logistic_regression", "features": list(scoring.FEATURES),
                                 "coefficients": coefficients, "intercept": intercept, "threshold": scoring.DEFAULT_THRESHOLD,
                                 "metrics": None, "training_rows": rows}
    finally:
        train.unpersist()
    f1 = tuning.models_f1(test, [scoring.usable_model(d) for d in documents.values()])
    ranked = [*([new_id] if new_id is not None else []), *order]  # of equal ones, the last is preferred
    best = max(ranked, key=lambda m: (f1.get(m, -1.0), ranked.index(m)), default=None)
    if store and best is not None:
        save_model(spark, documents[best], store)
    found = spark.createDataFrame([(m, m == new_id, f1.get(m), m == best) for m in ranked], "model_id long, is_new boolean, f1 double, serves boolean")
    if runs_table:
        try:
            write_append(found.withColumn("run_at", F.current_timestamp()), runs_table)
        except Exception as exc:  # the run record is best effort
            log.warning("could not log the promotion run: %s", exc)
    return found


def publish_job(spark: SparkSession, input_path: str, topic: str, limit: int | None = None,
                input_format: str | None = None, bootstrap: str | None = None,
                topic_root: str | None = None, iso_weekdays: bool = True, partitions: int = 6,
                records_per_file: int = 100_000) -> DataFrame:
    """Encode trips as keyed JSON events and write them to the trip topic.

    With ``bootstrap`` the messages go to Kafka (the connector must be on the
    classpath). Otherwise they are appended to the folder ``topic_root/topic``, where each
    record gets a partition by its key, the next offset there and a publish time, so the
    streaming jobs can read it; a job that reads at most N records per micro-batch needs
    ``records_per_file`` of N or less. Returns the messages as written.
    """
    trips = read_table(spark, input_path, input_format)
    if bootstrap:
        events = publish_events(trips, limit, iso_weekdays)
        events.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()
        return events
    if not topic_root:
        raise ValueError("either bootstrap servers or a topic folder is needed")
    path = f"{topic_root.rstrip('/')}/{topic}"
    events = publish_events(trips, limit, iso_weekdays, keep=("event_id",))
    publish_records(with_offsets(events, partitions, last_offsets(spark, path)), path, records_per_file)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def publish_events(trips: DataFrame, limit: int | None = None, iso_weekdays: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed JSON events for trips: all rows numbered 1..n, or the first ``limit`` in file order."""
    if limit is not None:
        numbered = messages.first_n_in_file_order(trips, limit)
    else:
        numbered = messages.dense_ids(trips)
    return messages.encode_trip_events(numbered, iso_weekdays=iso_weekdays, keep=keep)


def replay_job(spark: SparkSession, input_path: str, topic_root: str, output: str, checkpoint: str, topic: str = "trips",
               input_format: str | None = None, limit: int | None = None, max_records_per_trigger: int | None = None) -> DataFrame:
    """Replay trips through a topic and the streaming count, and compare every cell with the batch gold table.

    Takes the first ``limit`` trips in file order, or all. With ``max_records_per_trigger``
    no micro-batch reads more records. What the topic can't carry shows as a difference: a
    trip without a zone is published as zone 0, and a missing fare as 0.
    """
    publish_job(spark, input_path, topic, limit, input_format, topic_root=topic_root,
                records_per_file=max_records_per_trigger or 100_000)
    start_cell_counts(spark, topic_root, output, checkpoint, topic, max_records_per_trigger=max_records_per_trigger,
                      available_now=True).awaitTermination()
    trips = read_table(spark, input_path, input_format)
    if limit is not None:
        trips = messages.first_n_in_file_order(trips, limit)
    return demand.reconcile_cells(demand.gold_features(trips), rollup_cells(spark, output))


def split_requests_job(spark: SparkSession, requests: DataFrame, accepted_output: str,
                       rejected_output: str) -> tuple[int, int]:
    """Write accepted and rejected demand questions to separate tables.

    The rules are evaluated once into a cached projection that both writes filter;
    rejected rows keep the list of broken rules.
    """
    checked = scoring.validate_requests(requests).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_overwrite(checked.where(F.col("accepted")).drop("accepted", "violations"), accepted_output)
        write_overwrite(checked.where(~F.col("accepted")).drop("accepted"), rejected_output)
    finally:
        checked.unpersist()
    return (spark.read.parquet(accepted_output).count(), spark.read.parquet(rejected_output).count())


def score_requests_job(spark: SparkSession, requests: DataFrame, model: scoring.LinearModel | None,
                       answers_output: str, rejected_output: str) -> None:
    """Bulk scoring: answers for accepted requests, rejected ones kept apart with reasons."""
    write_overwrite(scoring.score_requests(requests, model), answers_output)
    write_overwrite(scoring.rejected_requests(requests).drop("accepted"), rejected_output)
