"""Overlapping and shareable trips worked out by hand, and a report after a file without data. All rows are made up."""

from __future__ import annotations

import datetime as dt

from ridewise.plans import overlaps, restatement
from ridewise.schemas import CLEAN_TRIP_COLUMNS
from ridewise.sources.files import write_parquet

TYPES = ("medallion string, hack_license string, rate_code int, pickup_datetime timestamp, dropoff_datetime timestamp, "
         "passenger_count int, trip_time_in_secs int, trip_distance float, pickup_longitude float, pickup_latitude float, "
         "dropoff_longitude float, dropoff_latitude float, store_and_fwd_flag_binary int")


def at(time: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2013-05-01 {time}+00:00")


def trips(spark, *rows: tuple):
    """Rows of (cab, driver, pickup, dropoff, passengers, pickup latitude)."""
    return spark.createDataFrame(
        [(cab, driver, 1, at(start), at(end), riders, 600, 2.0, -73.99, lat, -73.9, 40.7, 0)
         for cab, driver, start, end, riders, lat in rows], TYPES).select(*CLEAN_TRIP_COLUMNS)


def test_double_bookings(spark):
    rows = [("a", "D", "10:00:00", "10:30:00"), ("b", "D", "10:30:00", "10:40:00"),  # touches the first only
            ("c", "D", "10:00:00", "10:10:00"), ("c", "D", "10:00:00", "10:10:00"),  # same pickup as the first, twice
            ("a", "D", "10:20:00", "10:35:00"),  # in the first one's cab, so it meets only the second
            ("b", "E", "10:00:00", "10:30:00"), ("c", "E", "10:25:00", "10:25:00")]  # ends as it starts
    df = trips(spark, *[(*r, 1, 40.75) for r in rows])
    got = {(r.hack_license, r.first_medallion, r.first_pickup.strftime("%H:%M"), r.second_medallion,
            r.second_pickup.strftime("%H:%M"), r.overlap_secs) for r in overlaps.driver_double_bookings(df).collect()}
    assert got == {("D", "a", "10:00", "c", "10:00", 600), ("D", "a", "10:20", "b", "10:30", 300)}
    assert overlaps.driver_double_bookings(df).count() == 2


def test_shareable_trips(spark):
    """0.007 degrees of latitude are 0.484 miles, 0.0075 are 0.518."""
    df = trips(spark, ("a", "1", "10:00:00", "10:10:00", 2, 40.75), ("a", "1", "10:00:00", "10:10:00", 2, 40.75),
               ("b", "2", "10:10:00", "10:20:00", 4, 40.757),  # just in time, near enough, and six riders
               ("c", "3", "10:10:01", "10:20:00", 1, 40.75),   # too late for a, but not for b
               ("d", "4", "10:05:00", "10:20:00", 5, 40.75),   # too many riders with a and b, six with c
               ("e", "5", "10:00:00", "10:20:00", 1, 40.7425),  # too far south of all
               ("a", "6", "10:01:00", "10:20:00", 1, 40.75))   # a's own cab; meets b, c and d
    got = {(r.medallion, r.hack_license): r.matches for r in overlaps.shareable_trips(df).collect()}
    assert got == {("a", "1"): 1, ("b", "2"): 3, ("c", "3"): 3, ("d", "4"): 2, ("a", "6"): 3}


def test_a_file_without_data_calls_for_a_report(spark, scratch):
    line = "A,D,CMT,2013-01-05 10:00:00,CSH,9,0,0.5,0,0,9.5"
    rows = [("a.csv", dt.datetime(2013, 1, 20), 1, "header"), ("a.csv", dt.datetime(2013, 1, 20), 2, line),
            ("b.csv", dt.datetime(2013, 3, 2), 1, "header")]
    write_parquet(spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no int, line string"),
                  f"{scratch}/fare_feed.parquet")
    got = restatement.revenue_restatement_job(spark, scratch).orderBy("known_at").collect()
    assert [(r.known_at.month, r.rides, r.revenue, r.new_rides) for r in got] == [(2, 1, 9.5, 1), (3, 1, 9.5, 0), (4, 1, 9.5, 0)]


def test_shared_trips_are_looked_for_in_few_blocks(spark):
    """Points all over the world are listed about once per edge of a block near them, and no match is lost."""
    places = [(lon + 0.5 * k, lat + 0.3 * k) for lon in (-179.9, -135.0, -73.9, 0.01, 45.0, 90.0) for lat in (-89.9, -35.26, 0.01, 40.7)
              for k in range(8)]
    points = spark.createDataFrame([(n, lon, lat, lon, min(lat + 0.006, 90.0)) for n, (lon, lat) in enumerate(places)],
                                   "n int, lon float, lat float, near_lon float, near_lat float")
    rows = points.select(overlaps._blocks("lon", "lat", 3.0, 0.5).alias("looks"),
                         overlaps._blocks("near_lon", "near_lat", 3.0).alias("listed")).collect()
    assert all(len(r.listed) == 1 and r.listed[0] in r.looks for r in rows)
    assert sum(len(r.looks) for r in rows) < 2.2 * len(rows)
