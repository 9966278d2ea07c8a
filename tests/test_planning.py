"""Forecasts and backtests against plain Python, and that neither looks ahead."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from zonedemand.operators import backtest, forecast
from zonedemand.plans import planning

TRIPS = "tpep_pickup_datetime timestamp_ntz, PULocationID int"
WEEK = dt.datetime(2025, 3, 10, 6)


def _squared_errors(rows):
    return (sum((r["forecast"] - r["actual_trips"]) ** 2 for r in rows), sum((r["last_week_trips"] - r["actual_trips"]) ** 2 for r in rows))


def test_forecast_counts_every_hour(spark):
    hour = dt.timedelta(hours=1)
    rows = ([(WEEK + hour / 2, 1)] * 3 + [(WEEK - 168 * hour, 1)] * 2 + [(WEEK + 168 * hour, 1), (WEEK - hour / 60, 1)]
            + [(dt.datetime(2003, 1, 1), 2), (WEEK, 3), (None, 1), (WEEK - hour, None)])
    got = {(r["PULocationID"], r["hour_start"]): r for r in forecast.forecast_week(spark.createDataFrame(rows, TRIPS), WEEK).collect()}
    # Zone 2 was last seen long ago and zone 3 never before the week.
    assert set(got) == {(zone, WEEK + h * hour) for zone in (1, 2) for h in range(168)}
    assert Counter({k: r["actual_trips"] for k, r in got.items() if r["actual_trips"]}) == {(1, WEEK): 3}
    assert {k: r["last_week_trips"] for k, r in got.items() if r["last_week_trips"]} == {(1, WEEK): 2, (1, WEEK + 167 * hour): 1}
    assert sum(r["forecast"] for (zone, _), r in got.items() if zone == 1) == pytest.approx(3)
    assert all(r["forecast"] == 0 for (zone, _), r in got.items() if zone == 2)


def test_forecast_of_nothing(spark):
    assert forecast.forecast_week(spark.createDataFrame([], TRIPS), WEEK).count() == 0
    with pytest.raises(ValueError):
        forecast.forecast_week(spark.createDataFrame([], TRIPS), WEEK.replace(minute=5))


def test_zone_with_its_own_rhythm_is_followed(spark):
    # Zone 1 is busy at 08:00 and zone 2 at 20:00, each with 40 trips a day; the common profile alone would expect 20 at both.
    rows = [(WEEK.replace(hour=hour) - dt.timedelta(days=day), zone) for day in range(1, 43) for zone, hour in ((1, 8), (2, 20)) for _ in range(40)]
    got = forecast.forecast_week(spark.createDataFrame(rows, TRIPS), WEEK).where(F.hour("hour_start") == 8).groupBy("PULocationID").agg(F.avg("forecast")).collect()
    assert dict(map(tuple, got))[1] > 38 and dict(map(tuple, got))[2] < 2


def test_forecast_beats_last_week_and_ignores_later_trips(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    rows = planning.forecast_next_week(spark, sf001).collect()
    model, last_week = _squared_errors(rows)
    assert model < last_week
    blind = forecast.forecast_week(trips.where(F.col("tpep_pickup_datetime") < F.lit("2025-06-24").cast("timestamp_ntz")), planning.WEEK_START)
    key = lambda r: (r["PULocationID"], r["hour_start"])
    assert {key(r): r["forecast"] for r in blind.collect()} == {key(r): r["forecast"] for r in rows}


def _plain_metrics(pairs):
    """Accuracy and class-weighted F1 of (label, prediction) pairs."""
    score = 0.0
    for c in {label for label, _ in pairs}:
        hit = sum(p == y == c for y, p in pairs)
        labelled, predicted = sum(y == c for y, _ in pairs), sum(p == c for _, p in pairs)
        score += labelled / len(pairs) * 2 * hit / (labelled + predicted)
    return sum(y == p for y, p in pairs) / len(pairs), score


def test_backtest_of_sparse_months(spark):
    december, february = dt.datetime(2024, 12, 31, 23), dt.datetime(2025, 2, 4, 9)
    trips = spark.createDataFrame([(december, 7), (february, 7), (february, 7), (february.replace(hour=10), 7), (None, 7)], TRIPS)
    got = [tuple(r) for r in backtest.backtest_months(trips, dt.date(2024, 12, 5), dt.date(2025, 3, 1)).collect()]
    # December has nothing before it, January and March no trips. In December the only cell is as busy as the mean: LOW.
    assert got[0] == (dt.date(2024, 12, 1), 0, 1, 0, None, None, None, 1.0, 1.0)
    assert got[1][:4] == (dt.date(2025, 2, 1), 1, 2, 1) and got[1][7] == 0.5
    assert len(got) == 2
