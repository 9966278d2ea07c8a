"""Where free drivers gather or run out, and where to send them from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonedemand.functions import calendar_columns, epoch_micros, nan_to_null, pickup_timestamp
from zonedemand.operators.demand import demand_label
from zonedemand.operators.trips import TAXI, TripColumns, parsed_pickup

SLOT = ("hour", "day_of_week", "month")


def _dropoff(trips: DataFrame, cols: TripColumns):
    return pickup_timestamp(F.col(cols.dropoff), trips.schema[cols.dropoff].dataType)


def driver_balance(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Per zone and calendar slot: trips that start there, trips that end there, and the difference.

    A trip is two events, a departure in the slot of its pickup and an arrival in that of
    its drop-off. Both come from one scan and meet in one aggregate. An event without time
    or zone is left out; the trip's other one stays.
    """
    ends = F.array(
        F.struct(F.col(cols.zone).try_cast("int").alias("zone"), parsed_pickup(trips, cols).alias("at"), F.lit(1).alias("departure")),
        F.struct(F.col(cols.dropoff_zone).try_cast("int").alias("zone"), _dropoff(trips, cols).alias("at"), F.lit(0).alias("departure")))
    events = trips.select(F.explode(ends).alias("e")).select("e.*").where(F.col("zone").isNotNull() & F.col("at").isNotNull())
    slots = [c.alias(n) for n, c in calendar_columns(F.col("at")).items()]
    counts = events.select("zone", *slots, "departure").groupBy("zone", *SLOT).agg(
        F.sum("departure").cast("long").alias("departures"), F.sum(1 - F.col("departure")).cast("long").alias("arrivals"))
    return counts.withColumn("balance", F.col("arrivals") - F.col("departures"))


def drive_times(trips: DataFrame, zones: int = 263, cols: TripColumns = TAXI) -> DataFrame:
    """Mean minutes from zone to zone over all trips with a pickup time and a later drop-off."""
    took = epoch_micros(_dropoff(trips, cols)) - epoch_micros(parsed_pickup(trips, cols))
    rides = trips.select(F.col(cols.zone).try_cast("int").alias("from_zone"), F.col(cols.dropoff_zone).try_cast("int").alias("to_zone"), took.alias("took"))
    rides = rides.where(F.col("from_zone").between(1, zones) & F.col("to_zone").between(1, zones) & (F.col("took") > 0))
    total = F.sum(F.col("took").cast("decimal(38,0)")).cast("double")
    return rides.groupBy("from_zone", "to_zone").agg((total / (F.count(F.lit(1)) * F.lit(60e6))).alias("drive_minutes"))


def driver_moves(trips: DataFrame, zones: int = 263, cols: TripColumns = TAXI) -> DataFrame:
    """For every HIGH slot that more drivers leave than reach: the nearest zone with drivers to spare.

    Only zones 1 to ``zones`` take part. Each zone gets one list of the zones that trips
    come from, nearest first (equal times: smaller zone), and each slot one list of zones
    with a surplus. A short slot takes the first of the former that is in the latter, so
    zones are never paired row by row. Both lists are as long as there are zones at most.
    """
    balance = driver_balance(trips, cols).where(F.col("zone").between(1, zones))
    norm = F.avg(F.when(F.col("departures") > 0, F.col("departures"))).over(Window.partitionBy("zone"))
    short = balance.withColumn("_norm", norm).where((F.col("balance") < 0) & (demand_label(F.col("departures"), F.col("_norm")) == "HIGH"))
    spare = balance.where("balance > 0").groupBy(*SLOT).agg(F.map_from_entries(F.collect_list(F.struct("zone", "balance"))).alias("_spare"))
    origins = drive_times(trips, zones, cols).groupBy("to_zone").agg(
        F.array_sort(F.collect_list(F.struct("drive_minutes", "from_zone"))).alias("_origins"))
    matched = short.join(spare, list(SLOT), "left").join(origins, short["zone"] == origins["to_zone"], "left")
    near = F.filter("_origins", lambda o: F.map_contains_key("_spare", o["from_zone"]))
    return matched.withColumn("_from", F.get(near, F.lit(0))).select(
        F.col("zone").alias("PULocationID"), *SLOT, (-F.col("balance")).alias("missing_drivers"), F.col("_from.from_zone").alias("from_zone"),
        F.col("_spare")[F.col("_from.from_zone")].alias("spare_drivers"), F.col("_from.drive_minutes").alias("drive_minutes"))


def best_paying_zones(trips: DataFrame, k: int = 10, zones: int = 263, cols: TripColumns = TAXI) -> DataFrame:
    """For each calendar slot: of the zones that run HIGH then, the ``k`` whose trips pay most per minute of driving.

    A cell's pay is its summed fares by its summed minutes, over trips with a finite fare
    and a drop-off after the pickup. Sums and quotient are decimals, so halves are rounded
    up exactly (4 digits); equal pay goes to the smaller zone. Cells without such trips and
    zones outside 1 to ``zones`` are left out. One scan, and one aggregate per cell.
    """
    pickup, fare = parsed_pickup(trips, cols), nan_to_null(F.col(cols.fare))
    took = epoch_micros(_dropoff(trips, cols)) - epoch_micros(pickup)
    pays = fare.isNotNull() & (F.abs(fare) < float("inf")) & (took > 0)
    rides = trips.select(F.col(cols.zone).try_cast("int").alias("PULocationID"), *[c.alias(n) for n, c in calendar_columns(pickup).items()],
                         F.when(pays, fare).cast("decimal(25,10)").alias("fare"), F.when(pays, took).alias("took"))
    cells = rides.where(F.col("PULocationID").isNotNull() & F.col("hour").isNotNull()).groupBy("PULocationID", *SLOT).agg(
        F.count(F.lit(1)).alias("ride_count"), F.sum("fare").cast("decimal(25,10)").alias("fare"), F.sum("took").alias("took"))
    norm = F.avg("ride_count").over(Window.partitionBy("PULocationID"))
    seconds = (F.col("took").cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(6,6)")).cast("decimal(18,6)")
    paid = cells.withColumn("norm", norm).where(
        (demand_label(F.col("ride_count"), F.col("norm")) == "HIGH") & F.col("PULocationID").between(1, zones) & F.col("took").isNotNull()
    ).withColumn("fare_per_minute", F.round(F.col("fare") * F.lit(60).cast("decimal(2,0)") / seconds, 4).cast("double"))
    place = F.row_number().over(Window.partitionBy(*SLOT).orderBy(F.col("fare_per_minute").desc(), "PULocationID"))
    return paid.withColumn("rank", place).where(F.col("rank") <= k).select(*SLOT, "rank", "PULocationID", "fare_per_minute", "ride_count")
