"""The trip topic end to end: publishing, caps, late trips, the live board, and the way back to batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from zonedemand.operators import messages, scoring
from zonedemand.plans import jobs
from zonedemand.plans.tables import load, table_path
from zonedemand.sources.models import read_models

JULY = dt.datetime(2025, 7, 1)


def _records(spark, rows: list[tuple]):
    """Topic records from (partition, offset, zone, pickup, published); made up for these tests."""
    events = [(p, o, str(zone).encode(), json.dumps({"PULocationID": zone, "tpep_pickup_datetime": pickup.isoformat()}).encode(), published)
              for p, o, zone, pickup, published in rows]
    return spark.createDataFrame(events, "msg_partition int, msg_offset long, key binary, value binary, published_at timestamp_ntz")


@pytest.fixture(scope="module")
def live_rows():
    pick, rows = random.Random(8), []
    for k in range(400):
        pickup = JULY + dt.timedelta(seconds=pick.randrange(8 * 3600))
        delay = pick.choice((5, 12, 20, 200)) * 60 if k % 7 else -7200  # some meters are ahead of time
        rows.append((k % 3, k // 3, pick.choice((1, 2, 2, 9)), pickup, pickup + dt.timedelta(seconds=delay)))
    # On the boundary: published just when the hour closes, and picked up just at its end plus the delay.
    closing = JULY + dt.timedelta(hours=9, minutes=30)
    return rows + [(0, 900, 5, closing, closing), (1, 900, 5, closing - dt.timedelta(minutes=45), closing)]


def _late(rows: list[tuple], delay: int) -> dict:
    found = {}
    for _, _, zone, pickup, published in rows:
        start = pickup.replace(minute=0, second=0)
        closers = [q for *_, p, q in rows if p <= q and p >= start + dt.timedelta(minutes=60 + delay)]
        late = bool(closers) and published > min(closers)
        counts = found.setdefault((zone, start), [0, 0])
        counts[late] += 1
    return {k: tuple(v) for k, v in found.items()}


def _as_csv(spark, trips, path: str) -> str:
    trips.coalesce(1).write.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    return path


def test_replay_agrees_outside_zone_zero(spark, sf001, scratch):
    trips = load(spark, sf001, "trips")
    source = _as_csv(spark, trips, f"{scratch}/trips.csv")
    for name, limit in (("all", None), ("some", 1_200)):
        found = jobs.replay_job(spark, source, f"{scratch}/topics", f"{scratch}/{name}", f"{scratch}/{name}-ckpt", topic=name, limit=limit,
                                max_records_per_trigger=None if limit is None else 500).collect()
        taken = trips.limit(limit) if limit else trips  # one file, so its first rows
        assert sum(r["stream_trips"] for r in found) == taken.where("tpep_pickup_datetime is not null").count()
        assert all(r["stream_trips"] == r["batch_trips"] for r in found if r["PULocationID"])
        assert all(r["agrees"] == ((r["batch_trips"], r["batch_fare"]) == (r["stream_trips"], r["stream_fare"])) for r in found)
        assert {r["batch_trips"] for r in found if r["PULocationID"] == 0} <= {0}
    batches = [n for n in os.listdir(f"{scratch}/some") if n.startswith("batch_id=")]
    assert len(batches) >= 3


def test_only_whole_objects_are_decoded(spark):
    good = '{"PULocationID": 7, "tpep_pickup_datetime": "2025-03-02T07:15:00", "fare_amount": %s}'
    # made-up values: whole ones first, then text after the object, several objects, and other JSON
    texts = [good % "8.5", f"  {good % 'NaN'}\n", good % '"Infinity"', good % '"NaN"', good % '[1, {"a": "}]"}]',
             good % "1" + " x", good % "1" + good % "2", f"{good % '1'}, {good % '2'}", good % "1" + "] x", good % "1" + "} x", f"[{good % '1'}]", "7", "null", '"{}"']
    rows = spark.createDataFrame([(0, k, t.encode()) for k, t in enumerate(texts)], "msg_partition int, msg_offset long, value binary")
    assert {r["msg_offset"]: r["fare_amount"] for r in messages.decode_trip_messages(rows).collect()} == {0: 8.5, 1: None, 2: None, 3: None, 4: None}
    assert {r["msg_offset"] for r in messages.message_quarantine(rows).where("reason = 'malformed'").collect()} == set(range(5, 14))


def test_repeats_are_told_apart_by_bytes(spark):
    rows = [(k, b"v", JULY) for k in (b"\xff", b"\xfe", b"\xfe", None, None)]
    found = messages.repeated_messages(spark.createDataFrame(rows, "key binary, value binary, published_at timestamp_ntz")).collect()
    assert sorted((r["copies"], r["zone_key"] is None) for r in found) == [(2, False), (2, True)]


def test_retrained_model_serves_from_its_export(spark, sf001, scratch):
    requests = load(spark, sf001, "demand_requests")
    paths = {n: f"{scratch}/{n}" for n in ("models", "answers", "rejected", "metrics")}
    # The run log can't be written to a file in the way; that must not fail the job.
    with open(f"{scratch}/runs", "w") as f:
        f.write("in the way")
    report = jobs.retrain_and_score_job(spark, table_path(sf001, "trips"), requests, *(paths[n] for n in ("models", "answers", "rejected", "metrics")), f"{scratch}/runs")
    assert report.logged is False
    assert json.loads(spark.read.text(paths["metrics"]).first()[0])["metrics"]["auc"] == report.metrics["auc"]
    newest = scoring.latest_usable_model(read_models(spark, paths["models"]))
    assert newest.model_id == report.model_id and newest.cut == 0.5
    answers, rejected = spark.read.parquet(paths["answers"]), spark.read.parquet(paths["rejected"])
    assert answers.count() + rejected.count() == requests.count() and rejected.where(F.size("violations") == 0).count() == 0
    joined = answers.join(requests, "request_id").withColumn("is_weekend", F.col("day_of_week").isin(1, 7).cast("int"))
    score = F.lit(newest.intercept) + sum(F.lit(c) * F.col(f) for f, c in zip(newest.features, newest.coefficients))
    off = joined.select(F.max(F.abs(F.log(F.col("probability_high") / (1 - F.col("probability_high"))) - score)),
                        F.count_if((F.col("probability_high") >= 0.5) != (F.col("demand") == "HIGH"))).first()
    assert off[0] < 1e-9 and off[1] == 0
    again = jobs.retrain_job(spark, table_path(sf001, "trips"), None, "logistic_regression", paths["models"], runs_table=f"{scratch}/log")
    assert again.logged and spark.read.parquet(f"{scratch}/log").where("kind = 'metric'").count() == 5
    assert read_models(spark, paths["models"]).count() == 2 and scoring.latest_usable_model(read_models(spark, paths["models"])).model_id == again.model_id


def test_best_model_serves(spark, sf001, scratch):
    from zonedemand.operators import demand, evaluation

    trips, models = load(spark, sf001, "trips"), load(spark, sf001, "demand_models")
    start = "2025-06-01 00:00:00"
    with open(f"{scratch}/runs", "w") as f:
        f.write("in the way")  # a log that can't be written must not fail the job
    found = {r["model_id"]: r for r in jobs.promote_job(spark, trips, models, start, f"{scratch}/store", f"{scratch}/runs").collect()}
    (new,) = [m for m, r in found.items() if r["is_new"]]
    (serving,) = [m for m, r in found.items() if r["serves"]]
    assert new == models.agg(F.max("model_id")).first()[0] + 1 and found[serving]["f1"] == max(r["f1"] for r in found.values())
    exported = scoring.latest_usable_model(read_models(spark, f"{scratch}/store").unionByName(models.select(read_models(spark, f"{scratch}/store").columns)))
    assert exported.model_id == serving
    test = demand.training_table(trips.where(F.col("tpep_pickup_datetime") >= F.lit(start).cast("timestamp_ntz")))
    for model_id in set(found) - {new}:
        model = scoring.load_model(models, model_id)
        scored = scoring.score_cells(test, model).withColumn("prediction", (F.col("demand") == "HIGH").cast("double"))
        assert evaluation.classification_metrics(scored).first()["f1"] == pytest.approx(found[model_id]["f1"], abs=1e-12)
    # Without test cells the latest stored model goes on serving; without earlier trips there is no new one.
    late = jobs.promote_job(spark, trips, models, "2100-01-01 00:00:00").collect()
    assert {r["f1"] for r in late} == {None} and [r["model_id"] for r in late if r["serves"]] == [scoring.latest_usable_model(models).model_id]
    assert not any(r["is_new"] for r in jobs.promote_job(spark, trips, models, "1900-01-01 00:00:00").collect())
