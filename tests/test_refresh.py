"""The nightly refresh: each live trip once, over several nights, and a gold table that equals a full rebuild."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from zonedemand.operators import demand, messages
from zonedemand.plans import dispatch
from zonedemand.plans.tables import load
from zonedemand.streaming import refresh


def _new_trips(records):
    """Kept records, one for each different content."""
    kept = messages.parse_events(records, keep=("key",)).where("reason is null")
    return kept.select(F.col("pickup_ts").alias("tpep_pickup_datetime"), "PULocationID", "trip_distance", "fare_amount", "key", "value").distinct()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_are_those_of_a_full_rebuild(spark, sf001, odd, scale):
    tables = odd if scale == "odd" else sf001
    trips, new = load(spark, tables, "trips"), _new_trips(load(spark, tables, "live_trip_messages"))
    both = trips.select("tpep_pickup_datetime", "PULocationID", "trip_distance", "fare_amount").unionByName(new.drop("key", "value"))
    gold = lambda t: {tuple(r)[:4]: (r["ride_count"], r["demand_label"]) for r in demand.gold_features(t).collect()}
    old, refreshed = gold(trips), gold(both)
    want = {k: (*old.get(k, (0, None)), *v) for k, v in refreshed.items() if old.get(k) != v}
    found = {tuple(r)[:4]: (r["old_ride_count"], r["old_label"], r["ride_count"], r["demand_label"])
             for r in dispatch.nightly_gold_refresh(spark, tables).collect()}
    assert found == want and sum(r[2] - r[0] for r in found.values()) == new.count() > 0
