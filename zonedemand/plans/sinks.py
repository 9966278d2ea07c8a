"""Landing and output checks over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedemand.plans.tables import load
from zonedemand.session import run_folder
from zonedemand.sources import tables


def land_bronze(spark: SparkSession, tables_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Copy the raw trips unchanged into the bronze area (a new run folder by default)."""
    path = bronze_path or run_folder(spark, "bronze-trips")
    return tables.land_bronze(load(spark, tables_dir, "trips"), path)


# Reference SQL (DuckDB): the bronze copy holds exactly the raw trips.
LAND_BRONZE_SQL = "SELECT * FROM trips"
