"""Rides by place: nothing is lost, and few files hold any one place."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridewise.plans import tiles
from ridewise.schemas import RIDE, conform
from ridewise.sources.tables import table


def shares(rows) -> tuple[int, list[float]]:
    """The number of files, and the mean share of them whose longitudes, latitudes and both hold a row's."""
    points = defaultdict(list)
    for lon, lat, file in rows:
        if lon is not None and lat is not None and not math.isnan(lon) and not math.isnan(lat):
            points[file].append((lon, lat))
    boxes = [(min(x), max(x), min(y), max(y)) for x, y in (zip(*p) for p in points.values())]
    held = Counter(p for ps in points.values() for p in ps)
    total = [0, 0, 0]
    for (lon, lat), n in held.items():
        x = [a <= lon <= b for a, b, _, _ in boxes]
        y = [c <= lat <= d for _, _, c, d in boxes]
        for i, hits in enumerate([sum(x), sum(y), sum(a and b for a, b in zip(x, y))]):
            total[i] += n * hits
    return len(boxes), [t / sum(held.values()) / len(boxes) for t in total]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_few_files_hold_a_place(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = tiles.rides_by_place_job(spark, tables_dir).cache()
    rides = conform(table(spark, tables_dir, "rides"), RIDE)
    assert got.columns == [*rides.columns, "file_name"]
    left = got.drop("file_name")
    assert left.exceptAll(rides).isEmpty() and rides.exceptAll(left).isEmpty()
    files, (by_lon, by_lat, both) = shares(got.select(tiles.LON, tiles.LAT, "file_name").collect())
    assert files >= 16 and by_lon < 0.4 and by_lat < 0.4 and both < 0.1


def test_a_third_of_all_rows_at_one_point(spark, scratch, sf001):
    rides = conform(table(spark, sf001, "rides"), RIDE)
    one = rides.where("pickup_longitude < -70").limit(1)
    copies = one.crossJoin(spark.range(rides.count() // 2, numPartitions=40)).drop("id")
    unplaced = rides.limit(100).withColumn(tiles.LON, F.lit(float("nan")).cast("float"))
    tiles.write_rides_by_place(rides.unionByName(copies).unionByName(unplaced), scratch)
    got = spark.read.parquet(scratch).select(tiles.LON, tiles.LAT, "_metadata.file_name").collect()
    assert len(got) == rides.count() + copies.count() + 100
    files, (by_lon, by_lat, both) = shares(got)
    assert files >= 16 and by_lon < 0.5 and by_lat < 0.5
    assert max(Counter(r.file_name for r in got).values()) < 4 * len(got) / files


@pytest.mark.parametrize("points", [0, 1, 3, 20, 25, 40])
def test_few_points_get_a_file_each(spark, scratch, sf001, points):
    rides = conform(table(spark, sf001, "rides"), RIDE).limit(points)
    rides = rides.withColumn(tiles.LAT, F.monotonically_increasing_id().cast("float")).unionByName(rides.limit(0)).cache()
    tiles.write_rides_by_place(rides.unionByName(rides), scratch)
    got = spark.read.parquet(scratch)
    assert got.count() == 2 * points
    assert got.select("_metadata.file_name").distinct().count() >= min(16, points)
