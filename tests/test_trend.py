"""Week-over-week trend: hand-built trips against a brute-force count in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from zonedemand.operators import trend


def _week_start(ts: dt.datetime) -> dt.date:
    return ts.date() - dt.timedelta(days=ts.weekday())


def _brute_force(rows):
    counts = Counter()
    for ts, zone in rows:
        if ts is None or zone is None:
            continue
        counts[(zone, ts.hour, ts.isoweekday() % 7 + 1, _week_start(ts))] += 1
    keys = set(counts) | {(z, h, d, w + dt.timedelta(days=7)) for z, h, d, w in counts}
    out = set()
    dates = {(w, d) for _, _, d, w in counts}
    for z, h, d, w in keys:
        if (w, d) not in dates:
            continue
        now = counts.get((z, h, d, w), 0)
        before = counts.get((z, h, d, w - dt.timedelta(days=7)), 0)
        out.add((z, h, d, w, now, before, now - before, (now - before) / before if before else None))
    return out


def test_trend_matches_brute_force(spark):
    mon = dt.datetime(2025, 1, 6, 8, 15)  # a Monday
    rows = (
        [(mon, 10)] * 5                                        # five trips in week 1
        + [(mon + dt.timedelta(days=7), 10)] * 2               # fall to two in week 2
        + [(mon + dt.timedelta(days=21, minutes=30), 10)] * 4  # back after a week with none
        + [(mon + dt.timedelta(days=6, hours=2), 10)]          # Sunday 10:15, still week 1
        + [(dt.datetime(2025, 1, 12, 23, 59), 77)]             # Sunday night ends week 1
        + [(dt.datetime(2025, 1, 13, 0, 0), 77)]               # Monday midnight starts week 2
        + [(None, 10), (mon, None)]                            # invalid rows are left out
        + [(mon, 132)] * 40                                    # a busy zone
    )
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, PULocationID int")
    got = {tuple(r) for r in trend.zone_trend(df).select(*trend.TREND_COLUMNS).collect()}
    assert got == _brute_force(rows)
    # Zone 132 falls to zero on a date with trips elsewhere; nothing is said of a week without any.
    assert (132, 8, 2, dt.date(2025, 1, 13), 0, 40, -40, -1.0) in got
    assert not any(r[3] == dt.date(2025, 1, 20) for r in got)


def test_shifting_zones_counts_compared_slots(spark):
    mon = dt.datetime(2025, 3, 3, 9, 0)
    rows = [(mon, 5)] * 3 + [(mon + dt.timedelta(days=7), 5)] * 4 + [(mon + dt.timedelta(days=7, hours=1), 5)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, PULocationID int")
    got = {tuple(r) for r in trend.shifting_zones(trend.zone_trend(df)).collect()}
    # Week 2 compares only the 09:00 slot (up by one); the new 10:00 slot is not a rise.
    # The data ends with week 2, so no slot falls after it.
    assert got == {(5, dt.date(2025, 3, 10), 1, 1, 0, 1)}
