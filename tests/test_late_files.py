"""Ledger and restated revenue against a plain replay of the recorded files, and the demand forecast's error."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from ridewise.operators.cleaning import clean_fares, clean_trips
from ridewise.plans import demand, restatement
from ridewise.plans.feeds import feed_rows
from ridewise.schemas import CLEAN_FARE_COLUMNS, CLEAN_TRIP_COLUMNS
from ridewise.streaming import ledger

ORDER = ["received_at", "file_name", "line_no"]


def _lines(spark, tables_dir, feed, clean):
    rows = clean(feed_rows(spark, tables_dir, feed), keep=ORDER).withColumn("us", F.unix_micros("received_at"))
    return sorted(rows.collect(), key=lambda r: (r.us, r.file_name.encode(), r.line_no))


def _key(r):
    return r.medallion, r.hack_license, r.pickup_datetime


def test_ledger_holds_the_latest_lines(spark, sf001):
    trips = {_key(r): r for r in _lines(spark, sf001, "trip", clean_trips)}
    fares = {_key(r): r for r in _lines(spark, sf001, "fare", clean_fares)}
    got = {_key(r): r for r in ledger.ride_ledger_job(spark, sf001).collect()}
    assert got.keys() == trips.keys() | fares.keys()
    for key, r in got.items():
        trip, fare = trips.get(key), fares.get(key)
        assert r.status == ("no_trip" if trip is None else "no_fare" if fare is None else "complete")
        for c in CLEAN_TRIP_COLUMNS[1:]:
            assert trip is None or r[c] == trip[c]
        for c in CLEAN_FARE_COLUMNS[3:]:
            assert r[c] == (fare and fare[c])


def test_restated_revenue_follows_the_files(spark, sf001):
    lines = _lines(spark, sf001, "fare", clean_fares)
    seen = feed_rows(spark, sf001, "fare").agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()

    def instant(us):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)

    def next_month(t):
        return dt.datetime(t.year + t.month // 12, t.month % 12 + 1, 1)

    want, earlier = {}, {}
    known_at = next_month(instant(seen[0]))
    while known_at <= next_month(instant(seen[1])):
        known = {_key(r): r.total_amount for r in lines if instant(r.us) < known_at}
        months = defaultdict(lambda: [0, 0.0, 0, 0])
        for key, amount in known.items():
            row = months[key[2].date().replace(day=1)]
            row[0] += 1
            row[1] += amount
            row[2] += key not in earlier
            row[3] += key in earlier and earlier[key] != amount
        want |= {(known_at, month): row for month, row in months.items()}
        earlier, known_at = known, next_month(known_at)
    got = {(r.known_at, r.pickup_month): r for r in restatement.revenue_restatement_job(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, (rides, revenue, new, changed) in want.items():
        r = got[key]
        assert (r.rides, r.new_rides, r.changed_rides) == (rides, new, changed)
        assert math.isclose(r.revenue, revenue, rel_tol=1e-9)


def test_forecast_error_per_cell_and_hour(spark, sf001):
    rows = demand.pickup_demand_forecast_job(spark, sf001).toPandas()
    assert (rows.groupby(["cell_lon", "cell_lat"]).size() == 1464).all() and (rows.forecast >= 0).all()
    for part in [["cell_lon", "cell_lat"], rows.hour_start.dt.hour]:
        sums = rows.groupby(part)[["pickups", "forecast"]].sum()
        n = sums.pickups
        assert ((sums.forecast - n).abs() <= 0.3 * n + 8 * n ** 0.5 + 8).all()
    learned = spark.read.parquet(f"{sf001}/trips.parquet")
    from ridewise.plans.drivers import pickup_grid_counts

    before = clean_trips(learned).where("pickup_datetime < '2013-11-01'")
    mean = pickup_grid_counts(before).agg(F.sum("pickups")).first()[0] / (304 * 24)
    hourly = rows.groupby("hour_start")[["pickups", "forecast"]].sum()
    assert ((hourly.forecast - hourly.pickups) ** 2).mean() <= 1.05 * ((mean - hourly.pickups) ** 2).mean()
