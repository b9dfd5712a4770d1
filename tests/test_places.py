"""Jobs by place against plain computations over the same trips."""

from __future__ import annotations

import heapq
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridewise.plans import places
from ridewise.sources.tables import clean_trip_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def trips(spark, request):
    return clean_trip_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param)).cache()


def counted(lon: float, lat: float) -> bool:
    return lon != 0 and lat != 0 and abs(lon) <= 180 and abs(lat) <= 90


def plain_hotspots(points: list[tuple[float, float]]) -> dict:
    squares = Counter((math.floor(lon * 500), math.floor(lat * 500)) for lon, lat in points if counted(lon, lat))
    total = sum(squares.values())
    busy = {(x, y) for x, y in squares if 200 * sum(squares[x + i, y + j] for i in range(-2, 3) for j in range(-2, 3))
            >= total}
    found, left = {}, set(busy)
    while left:
        area, todo = set(), [left.pop()]
        while todo:
            x, y = todo.pop()
            area.add((x, y))
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            todo += near
        found |= {s: (squares[s], *min(area), sum(squares[a] for a in area)) for s in area}
    return found


def test_hotspots_equal_a_plain_search(trips):
    rows = trips.select("pickup_longitude", "pickup_latitude").collect()
    got = {(r.square_lon, r.square_lat): tuple(r)[2:] for r in places.pickup_hotspots(trips).collect()}
    assert got == plain_hotspots(list(map(tuple, rows))) and got


def test_hotspots_may_have_any_shape(spark):
    """A ring of busy squares, a lone one that just reaches the limit, and one that just doesn't."""
    ring = [(x, y) for x in range(8) for y in range(8) if x in (0, 7) or y in (0, 7)]
    squares = {(x - 37000, y + 20000): 700 for x, y in ring} | {(-500, -500): 100, (-400, -400): 99, (100, -44000): 101}
    assert sum(squares.values()) == 19_900
    rows = [((x + 0.5) / 500, (y + 0.5) / 500, n) for (x, y), n in squares.items()]
    df = (spark.createDataFrame(rows, "pickup_longitude float, pickup_latitude float, n int")
          .withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))))
    got = {(r.square_lon, r.square_lat): (r.hotspot_lon, r.hotspot_lat, r.hotspot_pickups)
           for r in places.pickup_hotspots(df).collect()}
    assert got == {(x - 37000, y + 20000): (-37000, 20000, 19_600) for x, y in ring} | {
        (-500, -500): (-500, -500, 100), (100, -44000): (100, -44000, 101)}


def test_travel_times_equal_dijkstra(trips):
    cells, times = Counter(), defaultdict(list)
    for a, b, c, d, secs in trips.select("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
                                         "trip_time_in_secs").collect():
        if counted(a, b) and counted(c, d):
            src, dst = (math.floor(100 * a), math.floor(100 * b)), (math.floor(100 * c), math.floor(100 * d))
            cells[src] += 1
            times[src, dst].append(secs)
    links = defaultdict(list)
    for (src, dst), secs in times.items():
        if src != dst:
            links[src].append((dst, sum(secs) / len(secs)))
    fifth = sorted(cells.values(), reverse=True)[4]
    want = {}
    for start in (c for c, n in cells.items() if n >= fifth):
        todo = [(0.0, start)]
        while todo:
            at, place = heapq.heappop(todo)
            if (start, place) not in want:
                want[start, place] = at
                for after, secs in links[place]:
                    heapq.heappush(todo, (at + secs, after))
    got = {((r.start_lon, r.start_lat), (r.cell_lon, r.cell_lat)): r.secs for r in places.cell_travel_times(trips).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)


def test_change_points_of_short_and_flat_series(spark):
    def changes(counts: list[int]) -> list[tuple]:
        rows = [(-73.995, 40.755, f"2013-03-{day + 1:02d} 12:00:00", n) for day, n in enumerate(counts) if n]
        df = (spark.createDataFrame(rows, "pickup_longitude float, pickup_latitude float, at string, n int")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
              .withColumn("pickup_datetime", F.to_timestamp("at")))
        return [(r.change_day.day, r.mean_before, r.mean_after, r.explained)
                for r in places.demand_change_points(df).collect()]

    assert changes([2] * 27) == []
    assert changes([2] * 30) == [(15, 2, 2, 0)]
    assert changes([1] * 15 + [4] * 15) == [(16, 1, 4, 1)]
    left_over = (76 - 15 ** 2 / 14 - 1 / 16) / (76 - 16 ** 2 / 30)
    assert changes([5] * 3 + [0] * 26 + [1]) == [(15, 15 / 14, 1 / 16, pytest.approx(1 - left_over))]
