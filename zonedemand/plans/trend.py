"""Week-over-week demand trend analyses over the trip table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedemand.operators import trend
from zonedemand.plans.tables import load


def zone_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per weekly slot and week next to the week before, with the change."""
    return trend.zone_trend(load(spark, tables_dir, "trips"))


def shifting_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and week: how many compared slots rose, fell, and the net change."""
    return trend.shifting_zones(trend.zone_trend(load(spark, tables_dir, "trips")))


# Reference SQL (DuckDB, over views named after the tables). Weeks start on Monday
# (ISO day 1) of the pickup wall clock; day_of_week counts Sunday = 1.

_TREND_SQL = """
v AS (
    SELECT CAST(PULocationID AS INTEGER) AS PULocationID,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
           CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
           CAST(tpep_pickup_datetime AS DATE) - CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS week_start
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
),
c AS (SELECT PULocationID, hour, day_of_week, week_start, count(*) AS n FROM v GROUP BY ALL),
s AS (
    SELECT PULocationID, hour, day_of_week, week_start, n AS now, 0 AS before FROM c
    UNION ALL
    SELECT PULocationID, hour, day_of_week, week_start + 7, 0, n FROM c
),
t AS (
    SELECT PULocationID, hour, day_of_week, week_start,
           CAST(sum(now) AS BIGINT) AS trips, CAST(sum(before) AS BIGINT) AS prev_week_trips
    FROM s GROUP BY ALL
),
trend AS (
    SELECT PULocationID, hour, day_of_week, week_start, trips, prev_week_trips,
           trips - prev_week_trips AS change,
           CASE WHEN prev_week_trips > 0 THEN (trips - prev_week_trips) / prev_week_trips END AS pct_change
    FROM t WHERE (week_start, day_of_week) IN (SELECT (week_start, day_of_week) FROM c)
)
"""

ZONE_TREND_SQL = "WITH" + _TREND_SQL + "SELECT * FROM trend"

SHIFTING_ZONES_SQL = "WITH" + _TREND_SQL + """
SELECT PULocationID, week_start, CAST(count(*) AS BIGINT) AS slots,
       CAST(count(*) FILTER (WHERE change > 0) AS BIGINT) AS slots_up,
       CAST(count(*) FILTER (WHERE change < 0) AS BIGINT) AS slots_down,
       CAST(sum(change) AS BIGINT) AS net_change
FROM trend WHERE prev_week_trips >= 1 GROUP BY PULocationID, week_start"""
