"""Means, pickup text and message bytes at their limits, with answers worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from zonedemand.functions import pickup_timestamp, rounded_mean
from zonedemand.operators import demand, messages, monitoring

INF = math.inf


@pytest.mark.parametrize("values, mean", [
    ([1.0, 2e13], 10000000000000.5), ([5e12, 5e12], 5e12), ([1.0004996], 1.0), ([1.0005], 1.001), ([-1.0005], -1.001),
    ([INF, 1.0], INF), ([-INF, 2.0], -INF), ([None, math.nan], None), ([None, 3.0, math.nan], 3.0)])
def test_means_keep_every_value(spark, values, mean):
    table = spark.createDataFrame([(v,) for v in values], "x double")
    assert table.agg(rounded_mean(F.col("x"))).first()[0] == mean


def test_partial_means_merge(spark):
    rows = [(1, 8, 2, 1, d, f) for d, f in ((1.0, INF), (2e13, 1.0), (None, 2.0))]
    table = spark.createDataFrame(rows, "PULocationID int, hour int, day_of_week int, month int, trip_distance double, fare_amount double")
    parts = demand.cell_partials(table.limit(1)).unionByName(demand.cell_partials(table.subtract(table.limit(1))))
    got = demand.finish_cells(parts).first()
    assert (got["ride_count"], got["avg_trip_distance"], got["avg_fare_amount"]) == (3, 10000000000000.5, INF)


def test_a_pickup_needs_date_and_time(spark):
    texts = ["2025", "2025-03-01", "2025-03-01T07:05:00", "2025-03-01 07:05:00.5+00:00", "2025-02-30T01:00:00", "junk", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(pickup_timestamp("t").isNotNull()).collect()
    assert [r[0] for r in got] == [False, False, True, True, False, False, False]


def test_odd_bytes_are_set_aside(spark):
    # Records made up for this test; the second is deliberately not UTF-8.
    body = b'{"tpep_pickup_datetime": "2025-03-01T07:05:00", "PULocationID": 5, "fare_amount": %s}'
    values = [body % b"2.5", body % b'2.5, "note": "\xff\xfe"', body % (b" " * 40 + b"NaN" + b" " * 40)]
    table = spark.createDataFrame([(0, i, bytearray(v)) for i, v in enumerate(values)], "msg_partition int, msg_offset long, value binary")
    assert {r["msg_offset"] for r in messages.decode_trip_messages(table).collect()} == {0, 2}
    assert [(r["msg_offset"], r["reason"]) for r in messages.message_quarantine(table).collect()] == [(1, "malformed")]


def test_tied_samples_have_one_order(spark):
    rows = [("j", "i", f"2025-01-01 00:00:{s:02d}", v) for s, v in ((0, 5.0), (5, 7.0), (5, 6.0), (9, 8.0))]
    found = set()
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, "job string, instance string, at string, value double").withColumn("sample_ts", F.col("at").cast("timestamp_ntz"))
        found.add(tuple(sorted((r["value"], r["prev_value"] or 0.0) for r in monitoring.series_deltas(table).collect())))
    assert found == {((5.0, 0.0), (6.0, 5.0), (7.0, 6.0), (8.0, 7.0))}
