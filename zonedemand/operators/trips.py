"""Trip projection, parsing and the validity rule.

A trip is usable for demand counting when it has a pickup time and a pickup zone.
Nothing else is cleaned: negative fares, odd distances, unknown zones and stray
years are kept, because range rules belong to scoring, not to counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonedemand.functions import pickup_timestamp


@dataclass(frozen=True)
class TripColumns:
    """Column names of a trip table; defaults follow the public taxi trip schema."""

    pickup: str = "tpep_pickup_datetime"
    dropoff: str = "tpep_dropoff_datetime"
    zone: str = "PULocationID"
    dropoff_zone: str = "DOLocationID"
    distance: str = "trip_distance"
    fare: str = "fare_amount"
    passengers: str = "passenger_count"


TAXI = TripColumns()

# The six trip columns the demand jobs use, with the types they are cast to.
_PROJECTED = (("pickup", None), ("zone", "int"), ("dropoff_zone", "int"),
              ("distance", "double"), ("fare", "double"), ("passengers", "double"))


def parsed_pickup(df: DataFrame, cols: TripColumns = TAXI) -> Column:
    """The pickup column as a wall-clock ``timestamp_ntz`` (null when unparseable)."""
    return pickup_timestamp(F.col(cols.pickup), df.schema[cols.pickup].dataType)


def project_trips(df: DataFrame, cols: TripColumns = TAXI, measures: bool = True) -> DataFrame:
    """Keep the trip columns the demand jobs need, typed.

    Pickup time and zone are required. With ``measures`` the optional drop-off zone,
    distance, fare and passenger columns are kept, as typed nulls when absent, so an
    absent measure gives a null mean instead of an error.
    """
    present = set(df.columns)
    for required in (cols.pickup, cols.zone):
        if required not in present:
            raise ValueError(f"trip table lacks required column {required!r}")
    out = [parsed_pickup(df, cols).alias(cols.pickup), F.col(cols.zone).try_cast("int").alias(cols.zone)]
    if measures:
        for attr, dtype in _PROJECTED[2:]:
            name = getattr(cols, attr)
            value = F.col(name).try_cast(dtype) if name in present else F.lit(None).cast(dtype)
            out.append(value.alias(name))
    return df.select(*out)


def is_valid_trip(df: DataFrame, cols: TripColumns = TAXI) -> Column:
    """True when the trip has a parseable pickup time and a pickup zone."""
    return parsed_pickup(df, cols).isNotNull() & F.col(cols.zone).isNotNull()


def filter_valid_trips(df: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Rows with a pickup time and zone, all columns unchanged; repeats stay.

    Written as ``isNotNull`` predicates (not ``dropna``) so they reach the Parquet scan.
    """
    return df.where(is_valid_trip(df, cols))


def trip_quality_report(df: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Rows per validity outcome: 'no_pickup', else 'no_zone', else 'valid'.

    One aggregate over two columns; zero-row reasons are left out.
    """
    reason = (
        F.when(parsed_pickup(df, cols).isNull(), F.lit("no_pickup"))
        .when(F.col(cols.zone).isNull(), F.lit("no_zone"))
        .otherwise(F.lit("valid"))
    )
    return df.select(reason.alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
