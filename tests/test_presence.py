"""Retention sketches beyond their exact size, and days and times at the edges. All trips are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridewise.operators.asof import with_last_before
from ridewise.plans import presence


def test_retention_stays_within_the_error(spark):
    """40,000 drivers in January and as many in March, 10,000 of them in both; sketches of 4,096 hashes."""
    ids = spark.range(70_000, numPartitions=20)
    trips = (ids.select(F.col("id").cast("string").alias("hack_license"), F.explode(F.array(
        F.when(F.col("id") < 40_000, F.lit("2013-01-31 23:59:59")), F.when(F.col("id") >= 30_000, F.lit("2013-03-01")))).alias("at"))
        .where("at IS NOT NULL").select("hack_license", F.to_timestamp("at").alias("pickup_datetime")))
    rows = presence.driver_retention(trips.unionByName(trips), lg_k=12).collect()
    assert [(r.first_month, r.later_month) for r in rows] == [(dt.date(2013, 1, 1), dt.date(2013, 3, 1))]
    assert abs(rows[0].kept_drivers - 10_000) < 0.06 * 70_000 and abs(rows[0].lost_drivers - 30_000) < 0.06 * 70_000
    exact = presence.driver_retention(trips).first()
    assert (exact.kept_drivers, exact.lost_drivers) == (10_000, 30_000)


def test_a_blank_licence_is_a_driver(spark):
    rows = [("", "2013-01-05"), ("", "2013-02-05"), ("x", "2013-01-05"), ("y", "2013-02-05")]
    trips = spark.createDataFrame(rows, "hack_license string, at string").withColumn("pickup_datetime", F.to_timestamp("at"))
    assert [tuple(r)[2:] for r in presence.driver_retention(trips).collect()] == [(1, 1)]
    assert presence.driver_retention(trips.limit(0)).isEmpty()


def test_last_row_before_across_buckets(spark):
    """The latest earlier row counts, however many empty or busy buckets lie between."""
    left = [("a", 0), ("a", 100), ("a", 100), ("a", 101), ("a", 900_000), ("b", 5), (None, 5), ("a", None)]
    right = [("a", 100, 1.0), ("a", 100, 3.0), ("a", 90, 9.0), ("a", 172_800, 2.0), ("b", 5, 1.0), (None, 1, 7.0), ("a", None, 8.0)]

    def frame(rows, schema):
        return spark.createDataFrame(rows, schema).withColumn("at", F.timestamp_seconds("s")).drop("s")

    got = with_last_before(frame(left, "k string, s long"), frame(right, "k string, s long, v double"), ["k"], "at", "last")
    assert sorted((r.k or "", -1 if r.at is None else r.at.timestamp(), r.last and r.last.v) for r in got.collect()) == [
        ("", 5, None), ("a", -1, None), ("a", 0, None), ("a", 100, 9.0), ("a", 100, 9.0), ("a", 101, 3.0),
        ("a", 900_000, 2.0), ("b", 5, None)]
