"""Laws of the demand, message, monitoring and evaluation operators on real and made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from zonedemand.operators import evaluation, messages, monitoring, profile
from zonedemand.plans import demand as demand_plans
from zonedemand.plans import jobs
from zonedemand.plans import messages as message_plans
from zonedemand.plans import monitoring as monitoring_plans
from zonedemand.plans.tables import load, table_path


def test_gold_laws(spark, sf001):
    gold = demand_plans.gold_features(spark, sf001)
    valid = demand_plans.filter_valid_trips(spark, sf001).count()
    assert gold.agg(F.sum("ride_count")).collect()[0][0] == valid
    lows = gold.groupBy("PULocationID").agg(F.count_if(F.col("demand_label") == "LOW").alias("lows"))
    assert lows.where(F.col("lows") == 0).count() == 0


def test_gold_plan_reads_once_and_prunes(spark, sf001):
    plan = demand_plans.gold_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(schema.split(",")) == ["PULocationID:int", "fare_amount:double", "tpep_pickup_datetime:timestamp_ntz",
                                         "trip_distance:double"]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    counts = demand_plans.training_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schema = counts.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(schema.split(",")) == ["PULocationID:int", "tpep_pickup_datetime:timestamp_ntz"]


def test_stage_counts_read_the_trips_once(spark, sf001):
    plan = demand_plans.stage_row_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_scoring_plan_has_no_shuffle(spark, sf001):
    from zonedemand.plans import scoring as scoring_plans

    plan = scoring_plans.score_requests(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_gold_job_overwrites_and_reports(spark, sf001, scratch):
    out = f"{scratch}/gold"
    first = jobs.gold_job(spark, table_path(sf001, "trips"), None, out)
    again = jobs.gold_job(spark, table_path(sf001, "trips"), "parquet", out)
    assert first.rows == again.rows == spark.read.parquet(out).count()
    assert len(again.preview) == 10
    with pytest.raises(ValueError):
        jobs.gold_job(spark, f"{scratch}/trips.avro", None, out)


def test_publish_then_decode_gives_trips_back(spark, sf001):
    trips = load(spark, sf001, "trips")
    events = jobs.publish_events(trips)
    assert events.count() == trips.count()
    ids = events.select(F.get_json_object(F.decode("value", "UTF-8"), "$.event_id").cast("long").alias("i"))
    stats = ids.agg(F.min("i"), F.max("i"), F.countDistinct("i")).collect()[0]
    assert tuple(stats) == (1, trips.count(), trips.count())
    decoded = messages.decode_trip_messages(events.withColumn("msg_partition", F.lit(0)).withColumn(
        "msg_offset", F.monotonically_increasing_id()))
    valid = trips.where(F.col("tpep_pickup_datetime").isNotNull())
    want = demand_plans.demand_counts(spark, sf001).select("PULocationID", "hour", "day_of_week", "month",
                                                           "ride_count")
    got = decoded.where(F.col("pickup_ts").isNotNull()).groupBy("PULocationID", "hour", "day_of_week", "month").agg(
        F.count(F.lit(1)).alias("ride_count"))
    # null zones are published as zone 0, so compare the zones that were present
    got = got.where(F.col("PULocationID") != 0)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert decoded.count() == valid.count()


def test_decoding_odd_messages(spark):
    # made-up topic records exercising each decoding rule
    good = {"event_id": 1, "tpep_pickup_datetime": "2025-03-02 07:15:00.250+00:00", "PULocationID": 7,
            "DOLocationID": 9, "trip_distance": 1.5, "fare_amount": 8.0, "passenger_count": 1, "day_of_week": 7}
    rows = [
        (0, 1, json.dumps(good)),
        (0, 2, None),
        (0, 3, '{"event_id": 2, "tpep_pickup_datetime": "2025-03-0'),
        (0, 4, json.dumps({**good, "PULocationID": "7"})),
        (0, 5, json.dumps({**good, "tpep_pickup_datetime": "2025-02-30T10:00:00"})),
        (0, 6, json.dumps({**good, "hour": 3, "month": 1}).replace('"fare_amount": 8.0', '"fare_amount": NaN')),
        (0, 7, "[1, 2]"),
        (0, 8, ""),
    ]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, v string").select(
        "msg_partition", "msg_offset", F.lit(b"7").alias("key"), F.encode("v", "UTF-8").alias("value"))
    kept = {r["msg_offset"]: r for r in messages.decode_trip_messages(df).collect()}
    assert sorted(kept) == [1, 6]
    assert kept[1]["pickup_ts"] == dt.datetime(2025, 3, 2, 7, 15, 0, 250000)
    assert (kept[1]["hour"], kept[1]["month"], kept[1]["day_of_week"]) == (7, 3, 1)
    assert (kept[6]["hour"], kept[6]["month"], kept[6]["fare_amount"]) == (3, 1, None)
    reasons = {r["msg_offset"]: r["reason"] for r in messages.message_quarantine(df).collect()}
    assert reasons == {2: "no_value", 3: "malformed", 4: "no_zone", 5: "bad_pickup", 7: "malformed",
                       8: "no_value"}


def test_first_n_follows_file_order(spark, sf001):
    got = message_plans.first_n_events(spark, sf001, 25).orderBy("event_id").collect()
    file_rows = pq.read_table(table_path(sf001, "trips")).slice(0, 25).to_pylist()
    assert [r["event_id"] for r in got] == list(range(1, 26))
    assert [r["fare_amount"] for r in got] == [r["fare_amount"] for r in file_rows]


def test_counter_rate_handles_a_restart(spark):
    t0 = dt.datetime(2025, 1, 1, 0, 0, 0)
    # made-up CPU counter samples: +1 per 5 s, a restart to 0.5 at 20 s, then +1 per 5 s
    pts = [(0, 10.0), (5, 11.0), (10, 12.0), (15, 13.0), (20, 0.5), (25, 1.5), (90, 2.5)]
    rows = [("api", "h:1", "process_cpu_seconds_total", t0 + dt.timedelta(seconds=s), v) for s, v in pts]
    rows.append(rows[1])
    df = spark.createDataFrame(rows, "job string, instance string, metric string, sample_ts timestamp_ntz, value double")
    got = [r["rate"] for r in monitoring.counter_rate(df, bucket_seconds=60).orderBy("sample_ts").collect()]
    assert got[0] is None
    assert got[1:4] == [0.2, 0.2, 0.2]
    assert got[4] == pytest.approx(3.5 / 20)
    assert got[5] == pytest.approx(4.5 / 25)
    assert got[6] == pytest.approx(1.0 / 65)
    resets = monitoring.counter_resets(df).collect()[0]
    assert (resets["samples"], resets["resets"]) == (7, 1)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact) <= slack for r in ranks)


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["PULocationID"]: r for r in demand_plans.approx_trip_quantiles(spark, sf001).collect()}
    trips = load(spark, sf001, "trips").where(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull()).toPandas()
    for zone, group in list(trips.groupby("PULocationID"))[:40]:
        fares = [x for x in group["fare_amount"] if x == x and x is not None]
        assert got[zone]["trips"] == len(group)
        if fares:
            assert _rank_ok(fares, 0.5, got[zone]["fare_p50"]) and _rank_ok(fares, 0.9, got[zone]["fare_p90"])
    lat = monitoring_plans.latency_percentiles(spark, sf001).collect()
    log = load(spark, sf001, "request_log").toPandas()
    for r in lat:
        values = list(log[log.run_id == r["run_id"]]["latency_s"])
        assert r["calls"] == len(values)
        assert _rank_ok(values, 0.5, r["p50_s"]) and _rank_ok(values, 0.99, r["p99_s"])


def test_metrics_equal_mllib_and_brute_force_auc(spark):
    # made-up labels and scores with ties
    rows = [(1.0, 0.9), (1.0, 0.6), (0.0, 0.6), (0.0, 0.2), (1.0, 0.2), (0.0, 0.1), (0.0, 0.7), (1.0, 0.55)]
    df = spark.createDataFrame(rows, "label double, probability double").withColumn(
        "prediction", F.when(F.col("probability") >= 0.5, 1.0).otherwise(0.0))
    ours = evaluation.classification_metrics(df).collect()[0]
    for name in evaluation.METRICS:
        want = MulticlassClassificationEvaluator(metricName=name).evaluate(df.drop("probability"))
        assert ours[name] == pytest.approx(want, abs=1e-12)
    pos = [p for y, p in rows if y == 1.0]
    neg = [p for y, p in rows if y == 0.0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert evaluation.exact_auc(df) == pytest.approx(brute, abs=1e-12)
    assert evaluation.exact_auc(df.where(F.col("label") == 1.0)) is None


def test_series_deltas_carry_across_empty_buckets(spark):
    t0 = dt.datetime(2025, 1, 1, 0, 0, 0)
    # made-up counter samples: 60 s buckets, with empty buckets between samples and a null job
    offsets = [0, 10, 130, 135, 400, 401, 1000]
    rows = [(job, "h:1", "process_cpu_seconds_total", t0 + dt.timedelta(seconds=s), float(i))
            for job in ("api", None) for i, s in enumerate(offsets)]
    df = spark.createDataFrame(rows, "job string, instance string, metric string, sample_ts timestamp_ntz, value double")
    got = monitoring.series_deltas(monitoring.clean_samples(df, "process_cpu_seconds_total"), bucket_seconds=60)
    got = {(r["job"], r["sample_ts"]): (r["prev_value"], r["elapsed_s"]) for r in got.collect()}
    want = {}
    for job in ("api", None):
        for i, s in enumerate(offsets):
            prev = (float(i - 1), float(s - offsets[i - 1])) if i else (None, None)
            want[(job, t0 + dt.timedelta(seconds=s))] = prev
    assert got == want


def test_profile_deals_rows_over_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(profile, "TASK_ROWS", 50)
    table = spark.range(0, 1000, 1, 1).select("id", (F.col("id") % 3).cast("double").alias("few"))
    found = profile.profile_table(table)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_portion" in plan and plan.count(", 20), REPARTITION_BY_NUM") >= 2
    assert {r["column_name"]: (r["rows"], r["distinct_values"], r["max_number"]) for r in found.collect()} == {"id": (1000, 1000, 999.0), "few": (1000, 3, 2.0)}
