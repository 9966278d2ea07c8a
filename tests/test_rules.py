"""Scalar rules as column expressions: labels, decisions, sigmoid, rounding, calendars."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from zonedemand.functions import calendar_columns, iso_to_sunday_first, rounded_mean, sigmoid, sunday_first_to_iso
from zonedemand.operators import demand, scoring


def test_label_is_strictly_above_threshold(spark):
    df = spark.createDataFrame([(7.0, 6.75), (6.5, 6.5), (0.0, 0.25), (-1.0, -2.0)], "c double, t double")
    got = [r[0] for r in df.select(demand.demand_label(F.col("c"), F.col("t"))).collect()]
    assert got == ["HIGH", "LOW", "LOW", "HIGH"]


def test_sigmoid_is_finite_and_symmetric(spark):
    xs = [0.0, 10.0, -10.0, 1000.0, -1000.0, 36.7]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in xs], "x double").select(sigmoid(F.col("x"))).collect()]
    assert got[0] == 0.5
    assert got[1] > 0.99 and got[2] < 0.01
    assert got[3] == 1.0 and got[4] == 0.0
    assert all(0.0 <= p <= 1.0 and not math.isnan(p) for p in got)


def test_decision_at_or_above_threshold(spark):
    df = spark.createDataFrame([(0.7,), (0.49,), (0.5,)], "p double")
    got = [r[0] for r in df.select(scoring.decide(F.col("p"), 0.5)).collect()]
    assert got == ["HIGH", "LOW", "HIGH"]


# A model made up for this test: score = 3 - 0.02 zone + 0.25 hour - 0.5 weekday + 0.125 month + 2 weekend.
MADE_UP = scoring.LinearModel(
    1, ("month", "is_weekend", "hour", "PULocationID", "day_of_week"), (0.125, 2.0, 0.25, -0.02, -0.5), 3.0, 0.75)


def test_model_answers_worked_out_by_hand(spark):
    req = spark.createDataFrame(
        [(1, 125, 2, 4, 8, None), (2, 50, 4, 2, 8, 9.0), (3, 100, 0, 7, 4, None)],
        "request_id long, PULocationID int, hour int, day_of_week int, month int, ride_count double")
    got = {r["request_id"]: r for r in scoring.score_requests(req, MADE_UP).collect()}
    # 1: 3 - 2.5 + 0.5 - 2 + 1 = 0; 2: 3 - 1 + 1 - 1 + 1 = 3; 3: 3 - 2 + 0 - 3.5 + 0.5 + 2 = 0
    assert [(got[i]["probability_high"], got[i]["demand"]) for i in (1, 2, 3)] == [(0.5, "LOW"), (0.9526, "HIGH"), (0.5, "LOW")]
    assert got[3]["features_used"] == {"PULocationID": 100.0, "hour": 0.0, "day_of_week": 7.0, "month": 4.0, "is_weekend": 1.0}
    assert got[2]["recommendation"] != got[1]["recommendation"]


def test_unknown_feature_adds_nothing_and_mismatch_cannot_score(spark):
    model = scoring.usable_model({"model_id": 5, "features": ["hour", "trip_distance"], "coefficients": [1.0, 9.0],
                                  "intercept": None, "threshold": None})
    req = spark.createDataFrame([(1, 10, 2, 3, 4, None)],
                                "request_id long, PULocationID int, hour int, day_of_week int, month int, ride_count double")
    row = scoring.linear_probability(req, model).collect()[0]
    assert row["score"] == 2.0
    assert scoring.usable_model({"model_id": 7, "features": ["hour", "month"], "coefficients": [1.0],
                                 "intercept": 0.0, "threshold": 0.5}) is None
    assert scoring.linear_probability(req, None).count() == 0


def test_request_rules_name_each_violation(spark):
    rows = [(1, 1, 0, 1, 1, None), (2, 264, 24, 0, 13, -1.0), (3, None, None, None, None, float("nan")),
            (4, 263, 23, 7, 12, 0.0)]
    req = spark.createDataFrame(rows, "request_id long, PULocationID int, hour int, day_of_week int, month int, "
                                      "ride_count double")
    got = {r["request_id"]: (r["accepted"], r["violations"]) for r in scoring.validate_requests(req).collect()}
    everything = ["PULocationID", "hour", "day_of_week", "month", "ride_count"]
    assert got == {1: (True, []), 2: (False, everything), 3: (False, everything), 4: (True, [])}


def test_means_are_exact_and_round_half_up(spark):
    rows = [("a", 0.0005), ("b", -0.0005), ("c", 1.0), ("c", 2.0), ("d", float("nan")), ("d", None),
            ("e", 0.1), ("e", 0.2), ("e", 0.4125)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(rounded_mean(F.col("x")).alias("m")).collect()}
    assert got == {"a": 0.001, "b": -0.001, "c": 1.5, "d": None, "e": 0.238}


def test_calendar_numbering(spark):
    sunday = dt.datetime(2025, 6, 1, 23, 59, 59)
    df = spark.createDataFrame([(sunday,)], "ts timestamp_ntz")
    cal = df.select(*[c.alias(n) for n, c in calendar_columns(F.col("ts")).items()]).collect()[0]
    assert (cal["hour"], cal["day_of_week"], cal["month"]) == (23, 1, 6)
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("d"))
    back = days.select(iso_to_sunday_first(sunday_first_to_iso(F.col("d"))).alias("d")).collect()
    assert [r["d"] for r in back] == list(range(1, 8))
    assert [r[0] for r in days.select(sunday_first_to_iso(F.col("d"))).collect()] == [7, 1, 2, 3, 4, 5, 6]
