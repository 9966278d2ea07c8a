"""Week-over-week demand trend per zone and weekly slot.

A weekly slot is (zone, hour, day_of_week); its trend compares the trips of one
calendar week (weeks start on Monday of the pickup wall clock) with those of the
week before. Zones whose slots keep rising or falling are the ones whose HIGH/LOW
labels will move at the next retraining.

Plan shape: one scan of pickup time and zone, one partial-plus-final aggregate per
(slot, week) -- map-side combining absorbs a zone holding a large share of trips --
then each weekly count is emitted twice, as that week's trips and as the next week's
previous trips, and a second aggregate over those (at most twice the weekly counts)
pairs them. No window, join or sort is needed, and a week in which a slot dropped to
no trips still gets its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonedemand.operators.demand import valid_cell_rows
from zonedemand.operators.trips import TAXI, TripColumns

SLOT = ("PULocationID", "hour", "day_of_week")

TREND_COLUMNS = ("PULocationID", "hour", "day_of_week", "week_start", "trips", "prev_week_trips", "change",
                 "pct_change")


def weekly_slot_counts(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Valid trips per weekly slot and week, with the Monday that starts the week."""
    rows = valid_cell_rows(trips, cols, measures=False)
    ts = F.col(cols.pickup)
    week_start = F.date_sub(F.to_date(ts), F.weekday(ts))
    return rows.groupBy(*SLOT, week_start.alias("week_start")).agg(F.count(F.lit(1)).alias("trips"))


def zone_trend(trips: DataFrame, cols: TripColumns = TAXI) -> DataFrame:
    """Per weekly slot and week: trips, the week before's trips, the change and its share.

    A row exists for every week in which the slot had trips, and for the week after
    each such week (so falls to zero show), unless no zone has trips on that date, as
    where the data ends. ``prev_week_trips`` is 0 when the slot had
    no trips the week before; ``pct_change`` is ``change / prev_week_trips`` and null
    when there is nothing to compare with.
    """
    weekly = weekly_slot_counts(trips, cols)
    both = weekly.select(
        *SLOT,
        F.explode(F.array(
            F.struct(F.col("week_start").alias("week"), F.col("trips").alias("now"), F.lit(0).cast("long").alias("before")),
            F.struct(F.date_add(F.col("week_start"), 7).alias("week"), F.lit(0).cast("long").alias("now"),
                     F.col("trips").alias("before")),
        )).alias("e"),
    )
    paired = both.groupBy(*SLOT, F.col("e.week").alias("week_start")).agg(
        F.sum("e.now").cast("long").alias("trips"), F.sum("e.before").cast("long").alias("prev_week_trips"))
    change = F.col("trips") - F.col("prev_week_trips")
    return paired.join(weekly.select("week_start", "day_of_week").distinct(), ["week_start", "day_of_week"], "left_semi").select(
        *SLOT, "week_start", "trips", "prev_week_trips", change.alias("change"),
        F.when(F.col("prev_week_trips") > 0, change / F.col("prev_week_trips")).alias("pct_change"),
    )


def shifting_zones(trend: DataFrame, min_prev_trips: int = 1) -> DataFrame:
    """Per zone and week: slots compared, slots up, slots down and the net trip change.

    Only slots with at least ``min_prev_trips`` the week before are compared, so new
    slots do not count as rises.
    """
    compared = trend.where(F.col("prev_week_trips") >= min_prev_trips)
    return compared.groupBy("PULocationID", "week_start").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.col("change") > 0).alias("slots_up"),
        F.count_if(F.col("change") < 0).alias("slots_down"),
        F.sum("change").cast("long").alias("net_change"),
    )
