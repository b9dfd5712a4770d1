"""Hourly fleet utilization against a direct split of each trip into clock hours."""

from __future__ import annotations

import datetime as dt

from ridewise.plans import drivers
from ridewise.sources.tables import clean_trip_table


def test_utilization_matches_direct_split(spark, sf001):
    trips = clean_trip_table(spark, sf001).select(
        "medallion", "pickup_datetime", "dropoff_datetime").collect()
    occupied: dict = {}
    for t in trips:
        p, d = t.pickup_datetime, t.dropoff_datetime
        if d <= p:
            continue
        h = p.replace(minute=0, second=0, microsecond=0)
        while h < d:
            nxt = h + dt.timedelta(hours=1)
            busy = occupied.setdefault(h, {}).setdefault(t.medallion, set())
            busy.update(range(int((max(p, h) - h).total_seconds()), int((min(d, nxt) - h).total_seconds())))
            h = nxt
    got = {r.hour_start: r for r in drivers.fleet_utilization_by_hour_job(spark, sf001).collect()}
    assert set(got) == set(occupied)
    for h, cabs in occupied.items():
        secs = sum(map(len, cabs.values()))
        assert (got[h].occupied_secs, got[h].cabs) == (secs, len(cabs))
        assert abs(got[h].utilization - secs / (len(cabs) * 3600)) < 1e-12
        assert got[h].utilization <= 1


def test_overlapping_and_repeated_trips_count_once(spark):
    # Made up: 10:00-10:30 twice, 10:20-10:40 over it, and 10:50-11:10 across the hour.
    spans = [("10:00", "10:30"), ("10:00", "10:30"), ("10:20", "10:40"), ("10:50", "11:10")]
    trips = spark.createDataFrame([("M", f"2013-01-05 {a}:00", f"2013-01-05 {b}:00") for a, b in spans],
                                  "medallion string, p string, d string").selectExpr(
        "medallion", "to_timestamp(p) AS pickup_datetime", "to_timestamp(d) AS dropoff_datetime")
    got = [(r.hour_start.hour, r.occupied_secs) for r in
           drivers.fleet_utilization_by_hour(trips).orderBy("hour_start").collect()]
    assert [secs for _, secs in got] == [50 * 60, 10 * 60]
