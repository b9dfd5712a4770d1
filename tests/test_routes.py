"""Frequent routes against a plain level-by-level search over the same shifts."""

from __future__ import annotations

import os
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from ridewise.plans import routes
from ridewise.plans.drivers import driver_shifts
from ridewise.sources.tables import clean_trip_table


def passes(cells: list[str], route: tuple[str, ...]) -> bool:
    left = iter(cells)
    return all(stop in left for stop in route)


def plain_routes(shifts: list[list[str]]) -> dict[str, tuple[int, int]]:
    least = max(2, -(-len(shifts) // 200))
    single = [c for c, n in Counter(c for cells in shifts for c in set(cells)).items() if n >= least]
    level, found = [(c,) for c in single], {}
    while level:
        counts = {r: sum(passes(cells, r) for cells in shifts) for r in (a + (b,) for a, b in product(level, single))}
        level = [r for r, n in counts.items() if n >= least]
        found |= {";".join(r): (len(r), counts[r]) for r in level}
    return found


@pytest.fixture(scope="module")
def trips(spark):
    return clean_trip_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).cache()


def test_every_shift_has_its_cells_in_order(trips):
    got = routes.shift_cells(trips)
    assert got.count() == driver_shifts(trips).count()
    row = got.orderBy(F.desc(F.size("cells"))).first()
    stops = (trips.where((F.col("hack_license") == row.hack_license) & (F.col("pickup_datetime") >= row.shift_start))
             .distinct().where("pickup_longitude <> 0 AND pickup_latitude <> 0")
             .selectExpr("pickup_datetime", "dropoff_datetime", "floor(100 * double(pickup_longitude)) AS lon",
                         "floor(100 * double(pickup_latitude)) AS lat").collect())
    assert row.cells == [f"{r.lon},{r.lat}" for r in sorted(stops)][:len(row.cells)]


def test_routes_equal_a_plain_search(trips):
    busiest = [r[0] for r in trips.groupBy("hack_license").count().orderBy(F.desc("count"), "hack_license")
               .limit(12).collect()]
    some = trips.where(F.col("hack_license").isin(busiest)).cache()
    shifts = [r.cells for r in routes.shift_cells(some).collect()]
    got = {r.route: (r.cells, r.shifts) for r in routes.frequent_routes(some).collect()}
    assert got == plain_routes(shifts) and max(n for n, _ in got.values()) > 2


def test_no_trips(trips):
    assert routes.frequent_routes(trips.limit(0)).isEmpty()
