"""Where drivers are needed: analyses of the trips and the live trip topic of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedemand.operators import dispatch, hours, profile
from zonedemand.plans.tables import load, table_path
from zonedemand.session import run_folder
from zonedemand.streaming import jobs, refresh


def nightly_gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells that change when the live topic's new trips join the history, each trip once."""
    store, gold, changes = (run_folder(spark, name) for name in ("refresh", "gold", "changes"))
    return refresh.refresh_gold(spark, load(spark, tables_dir, "trips"), table_path(tables_dir, "live_trip_messages"), store, gold, changes)


def driver_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals minus departures per zone and calendar slot."""
    return dispatch.driver_balance(load(spark, tables_dir, "trips"))


def driver_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every HIGH slot short of drivers, the nearest zone with drivers to spare."""
    return dispatch.driver_moves(load(spark, tables_dir, "trips"))


def best_paying_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each calendar slot, the busy zones whose trips pay most per minute."""
    return dispatch.best_paying_zones(load(spark, tables_dir, "trips"), k)


def profile_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and different values and the range of each trip column."""
    return profile.profile_table(load(spark, tables_dir, "trips"))


def _count_hours(spark: SparkSession, tables_dir: str, **options) -> str:
    """Run the live topic through the hour count once; return its output."""
    output = run_folder(spark, "hours")
    jobs.start_hour_counts(spark, table_path(tables_dir, "live_trip_messages"), output, run_folder(spark, "hours-ckpt"),
                           available_now=True, **options).awaitTermination()
    return output


def stream_late_trips(spark: SparkSession, tables_dir: str, delay_minutes: int = 30) -> DataFrame:
    """Live trips per zone and pickup hour that arrived before and after the hour had closed."""
    return jobs.late_trips(spark, _count_hours(spark, tables_dir, delay_minutes=delay_minutes))


def live_zone_demand(spark: SparkSession, tables_dir: str, starting_offsets: str = "earliest",
                     max_records_per_trigger: int | None = None) -> DataFrame:
    """Live trips per zone and hour, HIGH or LOW against the zone's usual hour in the trip history."""
    output = _count_hours(spark, tables_dir, starting_offsets=starting_offsets, max_records_per_trigger=max_records_per_trigger)
    return jobs.live_demand(spark, output, hours.usual_trips(load(spark, tables_dir, "trips")))


# Reference SQL (DuckDB, over views named after the tables).

DRIVER_BALANCE_SQL = """
WITH events AS (
    SELECT PULocationID AS zone, tpep_pickup_datetime AS moment, 1 AS departures, 0 AS arrivals FROM trips
    UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, 0, 1 FROM trips
)
SELECT zone, CAST(hour(moment) AS INTEGER) AS hour, CAST(dayofweek(moment) + 1 AS INTEGER) AS day_of_week, CAST(month(moment) AS INTEGER) AS month,
       CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       CAST(sum(arrivals) - sum(departures) AS BIGINT) AS balance
FROM events WHERE zone IS NOT NULL AND moment IS NOT NULL GROUP BY ALL"""

DRIVER_MOVES_SQL = f"""
WITH balance AS ({DRIVER_BALANCE_SQL}),
norm AS (SELECT zone, avg(departures) AS norm FROM balance WHERE departures > 0 GROUP BY zone),
short AS (
    SELECT balance.* FROM balance JOIN norm USING (zone)
    WHERE zone BETWEEN 1 AND 263 AND balance < 0 AND departures > norm
),
drives AS (
    SELECT PULocationID AS from_zone, DOLocationID AS zone,
           sum(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / (count(*) * 60e6) AS drive_minutes
    FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime GROUP BY ALL
),
found AS (
    SELECT short.zone, hour, day_of_week, month, from_zone, spare.balance AS spare_drivers, drive_minutes,
           row_number() OVER (PARTITION BY short.zone, hour, day_of_week, month ORDER BY drive_minutes, from_zone) AS place
    FROM short JOIN balance spare USING (hour, day_of_week, month) JOIN drives ON from_zone = spare.zone AND drives.zone = short.zone
    WHERE spare.balance > 0 AND spare.zone BETWEEN 1 AND 263
)
SELECT short.zone AS PULocationID, hour, day_of_week, month, -balance AS missing_drivers, from_zone, spare_drivers, drive_minutes
FROM short LEFT JOIN (SELECT * FROM found WHERE place = 1) USING (zone, hour, day_of_week, month)"""

BEST_PAYING_ZONES_SQL = """
WITH rides AS (
    SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
           CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, isfinite(fare_amount) AND tpep_dropoff_datetime > tpep_pickup_datetime AS pays,
           fare_amount, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS took
    FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
),
cells AS (
    SELECT PULocationID, hour, day_of_week, month, count(*) AS ride_count, sum(took) FILTER (WHERE pays) AS took,
           sum(CAST(CASE WHEN pays THEN fare_amount END AS DECIMAL(18, 6))) AS fare
    FROM rides GROUP BY ALL
),
busy AS (SELECT *, avg(ride_count) OVER (PARTITION BY PULocationID) AS norm FROM cells),
paid AS (
    SELECT *, round(CAST(fare * 60000000 AS DOUBLE) / took, 4) AS fare_per_minute
    FROM busy WHERE ride_count > norm AND took > 0 AND PULocationID BETWEEN 1 AND 263
)
SELECT hour, day_of_week, month,
       CAST(row_number() OVER (PARTITION BY hour, day_of_week, month ORDER BY fare_per_minute DESC, PULocationID) AS INTEGER) AS rank,
       PULocationID, fare_per_minute, ride_count
FROM paid QUALIFY rank <= 10"""

_TRIP_COLUMNS = {
    "VendorID": "number", "tpep_pickup_datetime": "time", "tpep_dropoff_datetime": "time", "passenger_count": "double",
    "trip_distance": "double", "PULocationID": "number", "DOLocationID": "number", "store_and_fwd_flag": "text", "fare_amount": "double",
}


def _column_profile_sql(name: str, kind: str) -> str:
    nan = f"CAST({name} AS VARCHAR) = 'nan'"  # statistics of Parquet files leave NaN out, which misleads isnan
    value = f"CASE WHEN NOT {nan} THEN {name} + 0.0 END" if kind == "double" else name
    number = f"CAST({value} AS DOUBLE)" if kind in ("number", "double") else "CAST(NULL AS DOUBLE)"
    moment = name if kind == "time" else "CAST(NULL AS TIMESTAMP)"
    nans = f"count(*) FILTER (WHERE {nan})" if kind == "double" else "CAST(0 AS BIGINT)"
    return (f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS nulls, {nans} AS nans, "
            f"count(DISTINCT {value}) AS distinct_values, min({number}) AS min_number, max({number}) AS max_number, "
            f"min({moment}) AS min_time, max({moment}) AS max_time FROM trips")


PROFILE_TRIPS_SQL = "\nUNION ALL ".join(_column_profile_sql(*c) for c in _TRIP_COLUMNS.items())
