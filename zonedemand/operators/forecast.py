"""Trips expected in each hour of the coming week, per zone.

The model multiplies a zone's level by the week's common profile, and moves that guess towards
what the zone's own hour of the week has shown. How far it moves is learned as well: zones whose
hours differ from the common profile by more than chance are followed more closely (trips are
taken as Poisson counts whose rates scatter around the guess by a gamma distribution).

Plan shape: one scan and one aggregate per zone and hour of the week with map-side combining. All that
follows works on at most 168 counts for each zone, whatever the number of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonedemand.operators.trips import TAXI, TripColumns, parsed_pickup

WEEK_HOURS = 168
HISTORY_WEEKS = 12


def _wall_clock(moment: dt.datetime) -> Column:
    """A literal without any time zone."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def _weekly_counts(trips: DataFrame, week_start: dt.datetime, history_weeks: int, cols: TripColumns) -> DataFrame:
    """Per zone with trips before the week: its trips in the history, and a list of its hours of the week (0 at ``week_start``).

    Each hour holds the trips of the week, of the week before and of the history, and how many weeks the
    last go back. A list has at most 168 entries.
    """
    rows = trips.select(F.col(cols.zone).try_cast("int").alias("PULocationID"), parsed_pickup(trips, cols).alias("ts")).where(
        F.col("PULocationID").isNotNull() & (F.col("ts") < _wall_clock(week_start + dt.timedelta(days=7))))
    hours = F.datediff(F.to_date("ts"), F.lit(week_start.date())) * 24 + F.hour("ts") - week_start.hour
    placed = rows.select("PULocationID", F.pmod(hours, F.lit(WEEK_HOURS)).alias("slot"), F.floor(hours / WEEK_HOURS).cast("int").alias("week"))
    week = F.col("week")
    history = week.between(-history_weeks, -1)
    slots = placed.groupBy("PULocationID", "slot").agg(
        F.count_if(week == 0).alias("actual_trips"), F.count_if(week == -1).alias("last_week_trips"),
        F.count_if(history).alias("trips"), F.count_if(week < 0).alias("earlier"), F.max(F.when(history, -week)).alias("weeks"))
    return slots.groupBy("PULocationID").agg(
        F.sum("trips").alias("zone_trips"), F.sum("earlier").alias("earlier"),
        F.collect_list(F.struct("slot", "actual_trips", "last_week_trips", "trips", "weeks")).alias("hours")).where(F.col("earlier") > 0)


def _common_profile(zones: DataFrame) -> DataFrame:
    """Per hour of the week: its share of all trips, and what holds for all hours: weeks of history and scatter.

    With n trips where a guess g was expected, summed over all zones and hours, the scatter is
    (sum (n - g)^2 - sum g) / sum g^2: what chance alone doesn't explain. The squares are expanded,
    so zones without trips in an hour need no row. Only the 168 summed rows meet in one task.
    """
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    hours = zones.select("zone_trips", F.inline("hours")).groupBy("slot").agg(
        F.sum("trips").cast("double").alias("n"), F.sum(exact("trips") * exact("trips")).cast("double").alias("squares"),
        F.sum(exact("trips") * exact("zone_trips")).cast("double").alias("cross"), F.max("weeks").alias("weeks"))
    every = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("n").over(every)
    guesses_squared = F.sum("cross").over(every) * F.sum(F.col("n") * F.col("n")).over(every) / (total * total)
    errors = F.sum("squares").over(every) - 2 * F.sum(F.col("cross") * F.col("n")).over(every) / total + guesses_squared
    return hours.select("slot", F.when(total > 0, F.col("n") / total).alias("share"), F.max("weeks").over(every).alias("weeks"),
                        F.when(total > 0, F.greatest((errors - total) / guesses_squared, F.lit(0.0))).alias("scatter"))


def forecast_week(trips: DataFrame, week_start: dt.datetime, history_weeks: int = HISTORY_WEEKS, cols: TripColumns = TAXI) -> DataFrame:
    """Each zone's expected trips for every hour of the week, with the real ones and those of the week before.

    Zones are those with a trip before the week. The forecast is learned on the ``history_weeks`` before
    it, or as many of them as the trips go back; it is 0 for zones without trips in that time. Trips
    without a pickup time or zone are left out, repeated rows count each time.
    """
    if week_start != week_start.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"a week starts on a full hour, not at {week_start}")
    zones = _weekly_counts(trips, week_start, history_weeks, cols)
    none = F.lit(0).cast("long")
    quiet = F.transform(F.array_except(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)), F.col("hours.slot")), lambda slot: F.struct(
        slot.alias("slot"), none.alias("actual_trips"), none.alias("last_week_trips"), none.alias("trips"), F.lit(None).cast("int").alias("weeks")))
    full = zones.select("PULocationID", "zone_trips", F.inline(F.concat("hours", quiet))).drop("weeks").join(_common_profile(zones), "slot", "left")
    guess = F.col("zone_trips") * F.col("share")
    expected = guess / F.col("weeks") * (1 + F.col("scatter") * F.col("trips")) / (1 + F.col("scatter") * guess)
    return full.select("PULocationID", (_wall_clock(week_start) + F.make_dt_interval(hours=F.col("slot"))).alias("hour_start"),
                       "actual_trips", "last_week_trips", F.coalesce(expected, F.lit(0.0)).alias("forecast"))
