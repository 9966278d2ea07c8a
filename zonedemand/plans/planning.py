"""Looking ahead from the trip table of a folder: next week's trips, and how far the demand model can be trusted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from zonedemand.operators import backtest, forecast
from zonedemand.plans.tables import load

WEEK_START = dt.datetime(2025, 6, 24)
FIRST_MONTH, LAST_MONTH = dt.date(2025, 2, 1), dt.date(2025, 6, 1)


def forecast_next_week(spark: SparkSession, tables_dir: str, week_start: dt.datetime = WEEK_START) -> DataFrame:
    """Each zone's expected trips for every hour of a week, next to what happened and to the week before."""
    return forecast.forecast_week(load(spark, tables_dir, "trips"), week_start)


def backtest_months(spark: SparkSession, tables_dir: str, first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Per month: quality of a demand model trained on earlier trips only, and of a guess from the month before."""
    return backtest.backtest_months(load(spark, tables_dir, "trips"), first_month, last_month)


# Reference SQL (DuckDB, over views named after the tables), for the default week and a history of 12 weeks.

FORECAST_NEXT_WEEK_SQL = """
WITH placed AS (
    SELECT CAST(PULocationID AS INTEGER) AS zone,
           date_trunc('hour', tpep_pickup_datetime) AS hour_start,
           CAST(floor(date_diff('day', DATE '2025-06-24', CAST(tpep_pickup_datetime AS DATE)) / 7.0) AS INTEGER) AS week
    FROM trips
    WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime < TIMESTAMP '2025-07-01'
),
hours AS (SELECT zone, week, hour_start - week * INTERVAL 7 DAY AS hour_start FROM placed),
grid AS (
    SELECT zone, hour_start
    FROM (SELECT DISTINCT zone FROM hours WHERE week < 0),
         range(TIMESTAMP '2025-06-24', TIMESTAMP '2025-07-01', INTERVAL 1 HOUR) AS r(hour_start)
),
counts AS (
    SELECT g.zone, g.hour_start,
           count(*) FILTER (WHERE week = 0) AS actual_trips,
           count(*) FILTER (WHERE week = -1) AS last_week_trips,
           CAST(count(*) FILTER (WHERE week BETWEEN -12 AND -1) AS DOUBLE) AS n
    FROM grid g LEFT JOIN hours h ON g.zone = h.zone AND g.hour_start = h.hour_start
    GROUP BY ALL
),
guesses AS (
    SELECT *, sum(n) OVER (PARTITION BY zone) * sum(n) OVER (PARTITION BY hour_start) / nullif(sum(n) OVER (), 0) AS g
    FROM counts
),
model AS (
    SELECT greatest((sum((n - g) * (n - g)) - sum(g)) / sum(g * g), 0) AS scatter,
           (SELECT -min(week) FROM hours WHERE week BETWEEN -12 AND -1) AS weeks
    FROM guesses
)
SELECT zone AS PULocationID, hour_start, actual_trips, last_week_trips,
       coalesce(g / weeks * (1 + scatter * n) / (1 + scatter * g), 0) AS forecast
FROM guesses, model"""
