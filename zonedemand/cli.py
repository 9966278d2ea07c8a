"""Command line for the batch and streaming jobs (``python -m zonedemand.cli JOB ...``).

On a cluster submit it with ``spark-submit``; the master, executor sizing and the
shared ``spark.checkpoint.dir`` come from the submit configuration.
"""

from __future__ import annotations

import argparse
import json
import logging

from zonedemand.operators import scoring
from zonedemand.plans import jobs
from zonedemand.session import build_session
from zonedemand.sources.models import read_models
from zonedemand.sources.tables import read_table
from zonedemand.streaming import start_cell_counts, start_event_scoring


def _model(spark, models_path: str, model_id: int | None):
    models = read_models(spark, models_path)
    return scoring.latest_usable_model(models) if model_id is None else scoring.load_model(models, model_id)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="zonedemand")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)

    g = sub.add_parser("gold", help="trips to the labelled gold feature table")
    g.add_argument("--input", required=True)
    g.add_argument("--format", default=None)
    g.add_argument("--output", required=True)
    g.add_argument("--output-format", default="parquet")

    r = sub.add_parser("retrain", help="fit, evaluate, export and log a demand classifier")
    r.add_argument("--input", required=True)
    r.add_argument("--format", default=None)
    r.add_argument("--model-type", default="logistic_regression", choices=["logistic_regression", "random_forest"])
    r.add_argument("--model-json-output", default=None)
    r.add_argument("--metrics-output", default=None)
    r.add_argument("--runs-table", default=None)

    n = sub.add_parser("retrain-and-score", help="retrain, export to a model store, and answer all demand questions with the export")
    n.add_argument("--input", required=True)
    n.add_argument("--format", default=None)
    n.add_argument("--requests", required=True)
    n.add_argument("--store", required=True)
    n.add_argument("--answers-output", required=True)
    n.add_argument("--rejected-output", required=True)
    n.add_argument("--metrics-output", default=None)
    n.add_argument("--runs-table", default=None)

    p = sub.add_parser("publish", help="trips to keyed JSON events on the trip topic")
    p.add_argument("--input", required=True)
    p.add_argument("--format", default=None)
    p.add_argument("--topic", required=True)
    p.add_argument("--limit", type=int, default=None)
    p.add_argument("--bootstrap", default=None)
    p.add_argument("--topic-root", default=None)

    p.add_argument("--records-per-file", type=int, default=100_000, help="size of the files of a folder topic")

    s = sub.add_parser("stream-counts", help="per-micro-batch cell counts from the trip topic")
    s.add_argument("--source", required=True, help="kafka://host:port,... or a file-topic folder")
    s.add_argument("--topic", default=None)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--output-format", default="parquet")
    s.add_argument("--starting-offsets", default="earliest", choices=["earliest", "latest"])
    s.add_argument("--max-offsets-per-trigger", type=int, default=None,
                   help="records per micro-batch; by default 200 from Kafka, all new ones from a folder")
    s.add_argument("--max-files-per-trigger", type=int, default=None)
    s.add_argument("--trigger-seconds", type=float, default=10)

    c = sub.add_parser("stream-score", help="score every trip event with a stored linear model")
    c.add_argument("--source", required=True)
    c.add_argument("--topic", default=None)
    c.add_argument("--models", required=True)
    c.add_argument("--model-id", type=int, default=None)
    c.add_argument("--output", required=True)
    c.add_argument("--checkpoint", required=True)

    b = sub.add_parser("score", help="bulk scoring of a table of demand questions")
    b.add_argument("--requests", required=True)
    b.add_argument("--models", required=True)
    b.add_argument("--model-id", type=int, default=None)
    b.add_argument("--answers-output", required=True)
    b.add_argument("--rejected-output", required=True)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(f"zonedemand-{args.job}", args.master)

    if args.job == "gold":
        report = jobs.gold_job(spark, args.input, args.format, args.output, args.output_format)
        print(f"gold rows: {report.rows}")
        for row in report.preview:
            print(row)
    elif args.job == "retrain":
        report = jobs.retrain_job(spark, args.input, args.format, args.model_type, args.model_json_output,
                                  args.metrics_output, args.runs_table)
        print(json.dumps({"label_counts": {str(k): v for k, v in report.label_counts.items()},
                          "metrics": report.metrics, "training_rows": report.training_rows}))
    elif args.job == "retrain-and-score":
        jobs.retrain_and_score_job(spark, args.input, read_table(spark, args.requests), args.store, args.answers_output,
                                   args.rejected_output, args.metrics_output, args.runs_table, args.format)
    elif args.job == "publish":
        jobs.publish_job(spark, args.input, args.topic, args.limit, args.format, args.bootstrap, args.topic_root,
                         records_per_file=args.records_per_file)
    elif args.job == "stream-counts":
        start_cell_counts(spark, args.source, args.output, args.checkpoint, args.topic, args.output_format,
                          args.starting_offsets, args.max_offsets_per_trigger, args.max_files_per_trigger,
                          args.trigger_seconds).awaitTermination()
    elif args.job == "stream-score":
        model = _model(spark, args.models, args.model_id)
        start_event_scoring(spark, args.source, model, args.output, args.checkpoint, args.topic).awaitTermination()
    elif args.job == "score":
        model = _model(spark, args.models, args.model_id)
        jobs.score_requests_job(spark, read_table(spark, args.requests), model, args.answers_output,
                                args.rejected_output)


if __name__ == "__main__":
    main()
