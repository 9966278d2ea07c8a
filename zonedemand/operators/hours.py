"""Trips per zone and dated clock hour, as they arrive on a stream.

All parts are mergeable: counts add up, and what closes an hour is a minimum. So results
depend neither on how records are split into batches nor on the order they are read in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonedemand.functions import hour_start
from zonedemand.operators.trips import TAXI, TripColumns, parsed_pickup

def _minutes(count: int) -> Column:
    return F.make_dt_interval(mins=F.lit(count))


def hour_counts(events: DataFrame) -> DataFrame:
    """Events per zone and the hour of their pickup."""
    return events.groupBy("PULocationID", hour_start(F.col("pickup_ts")).alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))


def hour_arrivals(events: DataFrame, delay_minutes: int) -> DataFrame:
    """Events per zone, hour and publish time, with the end of the last hour that they close.

    A pickup at or after an hour's end plus the delay shows that the hour is over. Events
    picked up after their own publish time come from wrong clocks and close nothing.
    """
    pickup = F.col("pickup_ts")
    closes = F.when(pickup <= F.col("published_at"), hour_start(pickup - _minutes(delay_minutes)))
    return events.groupBy("PULocationID", hour_start(pickup).alias("hour_start"), "published_at", closes.alias("closes_until")).agg(
        F.count(F.lit(1)).alias("trips"))


def late_trips(arrivals: DataFrame) -> DataFrame:
    """Trips published until their hour closed, and after that, per zone and hour.

    An hour closes, for all zones, at the earliest publish time of any event that closes
    it or a later one: a running minimum from the last hour back. It runs over one row for
    each hour of the calendar that the events touch.
    """
    end = F.col("hour_start") + _minutes(60)
    firsts = arrivals.where(F.col("closes_until").isNotNull()).groupBy(F.col("closes_until").alias("end")).agg(F.min("published_at").alias("first"))
    ends = arrivals.select(end.alias("end")).distinct().withColumn("first", F.lit(None).cast("timestamp_ntz"))
    back = Window.orderBy(F.col("end").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closings = firsts.unionByName(ends).groupBy("end").agg(F.min("first").alias("first")).select("end", F.min("first").over(back).alias("closed_at"))
    late = F.coalesce(F.col("published_at") > F.col("closed_at"), F.lit(False))
    return arrivals.withColumn("end", end).join(closings, "end").groupBy("PULocationID", "hour_start").agg(
        F.sum(F.when(late, 0).otherwise(F.col("trips"))).cast("long").alias("on_time_trips"),
        F.sum(F.when(late, F.col("trips")).otherwise(0)).cast("long").alias("late_trips"))


def usual_trips(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Per zone: its trips by the number of different hours in which it had any."""
    known = trips.select(F.col(cols.zone).try_cast("int").alias("PULocationID"), hour_start(parsed_pickup(trips, cols)).alias("hour_start")).where(
        F.col("PULocationID").isNotNull() & F.col("hour_start").isNotNull())
    hours = known.groupBy("PULocationID", "hour_start").agg(F.count(F.lit(1)).alias("trips"))
    return hours.groupBy("PULocationID").agg((F.sum("trips") / F.count(F.lit(1))).alias("usual_trips"))


def live_demand(counts: DataFrame, usual: DataFrame) -> DataFrame:
    """Each zone and hour with its trips, the zone's usual ones, and HIGH if there are more, else LOW.

    The last two are null for a zone without history.
    """
    totals = counts.groupBy("PULocationID", "hour_start").agg(F.sum("trips").cast("long").alias("trips"))
    known = F.col("usual_trips").isNotNull()
    demand = F.when(known, F.when(F.col("trips") > F.col("usual_trips"), F.lit("HIGH")).otherwise(F.lit("LOW")))
    return totals.join(usual, "PULocationID", "left").select("PULocationID", "hour_start", "trips", "usual_trips", demand.alias("demand"))
