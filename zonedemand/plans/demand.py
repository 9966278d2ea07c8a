"""Demand analyses over the trip table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedemand.operators import demand, trips
from zonedemand.plans.tables import load
from zonedemand.sources.tables import read_table


def gold_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled zone-slot cells: counts, exact means, zone threshold and HIGH/LOW label."""
    return demand.gold_features(load(spark, tables_dir, "trips"))


def demand_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per cell with mean distance and fare."""
    return demand.demand_cells(load(spark, tables_dir, "trips"))


def demand_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per cell from pickup time and zone only."""
    return demand.demand_counts(load(spark, tables_dir, "trips"))


def zone_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's observed cells and mean cell count."""
    return demand.zone_thresholds(demand.demand_counts(load(spark, tables_dir, "trips")))


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training cells."""
    return demand.training_table(load(spark, tables_dir, "trips"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training cells per label."""
    return demand.label_distribution(demand.training_table(load(spark, tables_dir, "trips")))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of the gold job."""
    return demand.stage_row_counts(load(spark, tables_dir, "trips"))


def preview_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten gold rows in cell order."""
    return demand.preview(demand.gold_features(load(spark, tables_dir, "trips")), 10)


def filter_valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a pickup time and zone, unchanged."""
    return trips.filter_valid_trips(load(spark, tables_dir, "trips"))


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per validity outcome."""
    return trips.trip_quality_report(load(spark, tables_dir, "trips"))


def zone_demand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-zone dispatch overview."""
    return demand.zone_demand_summary(demand.gold_features(load(spark, tables_dir, "trips")))


def citywide_high_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of HIGH zone-slots per hour and weekday."""
    return demand.citywide_high_share(demand.gold_features(load(spark, tables_dir, "trips")))


def approx_trip_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fare and distance quantiles per zone."""
    return demand.approx_trip_quantiles(load(spark, tables_dir, "trips"))


def gold_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Gold features of trips delivered as headered CSV, read with inferred types."""
    return demand.gold_features(read_table(spark, csv_path, "csv"))


# Reference SQL (DuckDB, over views named after the tables) for the demand analyses.
# Means are exact: measures are summed as whole micro-units and the mean is rounded
# half away from zero with integer arithmetic. NaN and infinities are left out.

_VALID_CELL_ROWS_SQL = """
v AS (
    SELECT CAST(PULocationID AS INTEGER) AS PULocationID,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
           CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
           CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
           trip_distance * 1000000.0 AS d,
           fare_amount * 1000000.0 AS f
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
),
c AS (
    SELECT PULocationID, hour, day_of_week, month,
           CAST(CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
           CAST(count(*) AS BIGINT) AS ride_count,
           sum(CASE WHEN isfinite(d) THEN TRY_CAST(sign(d) * floor(abs(d) + 0.5) AS HUGEINT) END) AS sd,
           count(CASE WHEN isfinite(d) THEN 1 END) AS nd,
           sum(CASE WHEN isfinite(f) THEN TRY_CAST(sign(f) * floor(abs(f) + 0.5) AS HUGEINT) END) AS sf,
           count(CASE WHEN isfinite(f) THEN 1 END) AS nf
    FROM v GROUP BY ALL
),
m AS (
    SELECT PULocationID, hour, day_of_week, month, is_weekend, ride_count,
           CASE WHEN nd > 0 THEN CAST(sign(sd) * ((2 * abs(sd) + 1000 * nd) // (2000 * nd)) AS DOUBLE) / 1000.0
           END AS avg_trip_distance,
           CASE WHEN nf > 0 THEN CAST(sign(sf) * ((2 * abs(sf) + 1000 * nf) // (2000 * nf)) AS DOUBLE) / 1000.0
           END AS avg_fare_amount
    FROM c
),
g AS (
    SELECT *, avg(ride_count) OVER (PARTITION BY PULocationID) AS location_threshold FROM m
),
gold AS (
    SELECT PULocationID, hour, day_of_week, month, is_weekend, ride_count, avg_trip_distance, avg_fare_amount,
           location_threshold,
           CASE WHEN ride_count > location_threshold THEN 'HIGH' ELSE 'LOW' END AS demand_label,
           CASE WHEN ride_count > location_threshold THEN 1.0 ELSE 0.0 END::DOUBLE AS label
    FROM g
)
"""

GOLD_FEATURES_SQL = "WITH" + _VALID_CELL_ROWS_SQL + "SELECT * FROM gold"

DEMAND_CELLS_SQL = "WITH" + _VALID_CELL_ROWS_SQL + """
SELECT PULocationID, hour, day_of_week, month, is_weekend, ride_count, avg_trip_distance, avg_fare_amount FROM m"""

DEMAND_COUNTS_SQL = "WITH" + _VALID_CELL_ROWS_SQL + """
SELECT PULocationID, hour, day_of_week, month, is_weekend, ride_count FROM m"""

TRAINING_TABLE_SQL = "WITH" + _VALID_CELL_ROWS_SQL + """
SELECT PULocationID, hour, day_of_week, month, is_weekend, ride_count, location_threshold, label FROM gold"""

ZONE_THRESHOLDS_SQL = "WITH" + _VALID_CELL_ROWS_SQL + """
SELECT PULocationID, CAST(count(*) AS BIGINT) AS cells, avg(ride_count) AS location_threshold
FROM m GROUP BY PULocationID"""

LABEL_DISTRIBUTION_SQL = "WITH" + _VALID_CELL_ROWS_SQL + """
SELECT label, CAST(count(*) AS BIGINT) AS cells FROM gold GROUP BY label"""

PREVIEW_FEATURES_SQL = "WITH" + _VALID_CELL_ROWS_SQL + """
SELECT * FROM gold ORDER BY PULocationID, hour, day_of_week, month LIMIT 10"""

ZONE_DEMAND_SUMMARY_SQL = "WITH" + _VALID_CELL_ROWS_SQL + """
SELECT PULocationID, CAST(sum(ride_count) AS BIGINT) AS valid_trips, CAST(count(*) AS BIGINT) AS cells,
       CAST(count(*) FILTER (WHERE demand_label = 'HIGH') AS BIGINT) AS high_cells,
       max(location_threshold) AS location_threshold, max(ride_count) AS max_ride_count
FROM gold GROUP BY PULocationID"""

CITYWIDE_HIGH_SHARE_SQL = "WITH" + _VALID_CELL_ROWS_SQL + """
SELECT hour, day_of_week, CAST(count(*) AS BIGINT) AS cells,
       CAST(count(*) FILTER (WHERE demand_label = 'HIGH') AS BIGINT) AS high_cells,
       count(*) FILTER (WHERE demand_label = 'HIGH') / count(*) AS high_share
FROM gold GROUP BY hour, day_of_week"""

STAGE_ROW_COUNTS_SQL = "WITH" + _VALID_CELL_ROWS_SQL + """
SELECT 'input' AS stage, CAST(count(*) AS BIGINT) AS rows FROM trips
UNION ALL SELECT 'valid', CAST(count(*) AS BIGINT) FROM v
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM gold
UNION ALL SELECT 'training', CAST(count(*) AS BIGINT) FROM gold
UNION ALL SELECT 'high', CAST(count(*) AS BIGINT) FROM gold WHERE demand_label = 'HIGH'"""

FILTER_VALID_TRIPS_SQL = """
SELECT * FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL"""

TRIP_QUALITY_REPORT_SQL = """
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
                WHEN PULocationID IS NULL THEN 'no_zone' ELSE 'valid' END AS reason
    FROM trips)
GROUP BY reason"""
