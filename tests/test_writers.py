"""Writers replace what they should and only that."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridewise.plans import rides
from ridewise.schemas import RIDE
from ridewise.sources.files import read_csv, write_csv


def test_csv_export_replaces_older_larger_export(spark, sf001, scratch):
    table = spark.read.parquet(f"{sf001}/rides.parquet")
    path = f"{scratch}/export"
    write_csv(table.repartition(4), path)
    small = table.limit(10)
    write_csv(small, path)
    back = read_csv(spark, path, RIDE)
    assert back.count() == 10
    assert back.exceptAll(small).count() == 0


def test_csv_round_trip_keeps_values(spark, sf001):
    table = spark.read.parquet(f"{sf001}/rides.parquet")
    back = rides.export_rides_csv_job(spark, sf001)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_month_folders_hold_their_month(spark, sf001, scratch):
    path = f"{scratch}/by-month"
    table = spark.read.parquet(f"{sf001}/rides.parquet")
    rides.write_rides_by_month(table, path)
    one = spark.read.parquet(f"{path}/pickup_month=3")
    want = table.where(F.month("pickup_datetime") == 3)
    assert one.count() == want.count()


def test_rebuild_month_touches_only_that_month(spark, sf001, scratch):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    fares = spark.read.parquet(f"{sf001}/fares.parquet")
    path = f"{scratch}/rides"
    built = rides.build_rides(trips, fares)
    rides.write_rides_by_month(built, path)
    before = spark.read.parquet(path).where("pickup_month <> 5").collect()
    first = rides.rebuild_month(trips, fares, 5, path).collect()
    second = rides.rebuild_month(trips, fares, 5, path).collect()
    assert sorted(first) == sorted(second)
    assert sorted(spark.read.parquet(path).where("pickup_month <> 5").collect()) == sorted(before)
    assert len(first) == built.where(F.month("pickup_datetime") == 5).count()


def test_rebuild_empties_a_month_that_has_no_rides_left(spark, sf001, scratch):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    fares = spark.read.parquet(f"{sf001}/fares.parquet")
    path = f"{scratch}/rides"
    rides.write_rides_by_month(rides.build_rides(trips, fares), path)
    others = spark.read.parquet(path).where("pickup_month <> 7").count()
    no_july = trips.where(F.month("pickup_datetime") != 7)
    assert rides.rebuild_month(no_july, fares, 7, path).count() == 0
    assert spark.read.parquet(path).where("pickup_month = 7").count() == 0
    assert spark.read.parquet(path).count() == others
