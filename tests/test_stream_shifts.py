"""Shifts kept current by the stream against shifts worked out from all trips at once."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridewise.plans import feeds
from ridewise.schemas import CLEAN_TRIP_COLUMNS
from ridewise.sources.landing import land_lines
from ridewise.streaming import shifts
from ridewise.streaming.merge import append_keyed, read_keyed

BREAK = dt.timedelta(hours=4)


def plain_shifts(trips) -> set[tuple]:
    """`trips`: different (driver, cab, pickup, dropoff, ...) rows."""
    by_driver = defaultdict(list)
    for driver, cab, pickup, dropoff, *_ in trips:
        by_driver[driver].append((pickup, dropoff, cab))
    found = set()
    for driver, rows in by_driver.items():
        chains: list = []
        until = None
        for pickup, dropoff, cab in sorted(rows):
            if until is None or pickup > until:
                chains.append([])
                until = max(pickup, dropoff) + BREAK
            chains[-1].append((pickup, dropoff, cab))
            until = max(until, max(pickup, dropoff) + BREAK)
        found |= {(driver, c[0][0], max(d for _, d, _ in c), len(c), len({cab for *_, cab in c})) for c in chains}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shifts_of_the_recorded_feed(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rest = [c for c in CLEAN_TRIP_COLUMNS if c not in ("hack_license", "medallion", "pickup_datetime", "dropoff_datetime")]
    trips = feeds.clean_trip_files_job(spark, tables_dir).select(
        "hack_license", "medallion", "pickup_datetime", "dropoff_datetime", *rest).distinct()
    got = shifts.stream_driver_shifts_job(spark, tables_dir).collect()
    assert len(got) == len({(r.hack_license, r.shift_start) for r in got})
    assert {tuple(r) for r in got} == plain_shifts(trips.collect())


def test_shifts_stay_current_in_any_order(spark, scratch, monkeypatch):
    """Made-up trips of two drivers in random order, with re-sent files and trips that close gaps."""
    monkeypatch.setattr(shifts, "append_keyed", lambda *a: append_keyed(*a, every=3))
    monkeypatch.setattr(shifts, "read_keyed", lambda *a: read_keyed(*a, every=3))
    rng = random.Random(7)
    start = dt.datetime(2013, 4, 29)
    trips = [(rng.choice("DE"), rng.choice("abc"), at := start + dt.timedelta(minutes=rng.randrange(5 * 1440)),
              at + dt.timedelta(minutes=rng.choice([10, 10, 10, -300, 600]))) for _ in range(60)]
    trips += [("F", "a", start, start), ("F", "b", start + BREAK, start + BREAK),  # the second just touches
              ("G", "a", start, start), ("G", "b", start + BREAK + dt.timedelta(seconds=1), start + 2 * BREAK)]
    rng.shuffle(trips)
    seen: list = []
    for number in range(8):
        part = trips[number * 8:number * 8 + 8] + seen[:3]  # some come again
        seen += part
        lines = ["header"] + [f"{cab},{driver},CMT,1,N,{pickup},{dropoff},1,600,2.5,-73.9,40.7,-73.8,40.8"
                              for driver, cab, pickup, dropoff in part]
        rows = [(f"{number}.csv", start + dt.timedelta(days=number), n, line) for n, line in enumerate(lines, 1)]
        land_lines(spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no int, line string"),
                   f"{scratch}/landing")
        shifts.update_shifts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")
        if number == 5:  # the last micro-batch runs again after its progress record is lost
            for record in ["5", ".5.crc"]:
                os.remove(f"{scratch}/ckpt/commits/{record}")
            shifts.update_shifts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")
        got = shifts.read_shifts(spark, f"{scratch}/out").collect()
        assert {tuple(r) for r in got} == plain_shifts(set(seen)) and len(got) == len(plain_shifts(set(seen)))


