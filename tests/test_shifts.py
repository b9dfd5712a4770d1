"""Shift starts against a plain reading of each driver's trips in order."""

from __future__ import annotations

import datetime as dt
import random

from ridewise.plans import drivers

START = dt.datetime(2013, 1, 1)
COLUMNS = "hack_license string, medallion string, pickup_datetime timestamp, dropoff_datetime timestamp"


def made_up_trips() -> list[tuple]:
    """A busy driver, a few others and trips without a licence; some lack a dropoff, end before they start or come twice."""
    rng, rows = random.Random(11), []
    for driver, n in [("busy", 500), ("", 60), ("once", 1), (None, 40), ("few", 30)]:
        pickup = START
        for _ in range(n):
            pickup += dt.timedelta(seconds=rng.choice([0, 600, 600, 3000, 14_000, 90_000]))
            driven = rng.choice([300, 1200, 20_000, -20_000])
            rows.append((driver, rng.choice("ABC"), pickup,
                         None if rng.random() < 0.05 else pickup + dt.timedelta(seconds=driven)))
    return rows + rows[::7]


def plain_shifts(rows: list[tuple]) -> list[tuple]:
    found, before = [], {}
    for row in sorted(set(rows), key=lambda r: (r[2], r[3] or dt.datetime.min)):
        driver, _, pickup, dropoff = row
        # Nothing tells whose trips those without a licence are; they are only held together within an hour.
        whose = driver if driver is not None else (pickup - START) // dt.timedelta(hours=1)
        last, start = before.get(whose, (None, None))
        if last is None or pickup - last > dt.timedelta(hours=4):
            start = pickup
        before[whose] = (dropoff, start)
        found.append((driver, pickup, dropoff, start))
    return found


def test_shift_starts_equal_a_plain_reading(spark):
    rows = made_up_trips()
    got = drivers.trips_with_shift(spark.createDataFrame(rows, COLUMNS))
    # Without the cab: of trips with the same times, any may come first.
    shown = got.select("hack_license", "pickup_datetime", "dropoff_datetime", "shift_start").collect()
    assert sorted(map(tuple, shown), key=str) == sorted(plain_shifts(rows), key=str)
    assert drivers.driver_shifts(spark.createDataFrame(rows[:0], COLUMNS)).isEmpty()
