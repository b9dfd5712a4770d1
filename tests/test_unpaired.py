"""Unpaired trips: hand-made deliveries at the limits, and the recorded feeds against a batch join."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridewise.operators.cleaning import clean_fares, clean_trips
from ridewise.schemas import FARE, RIDE_KEY, TRIP
from ridewise.sources.landing import land_lines, read_landed
from ridewise.streaming import jobs, unpaired

START = dt.datetime(2013, 3, 1, tzinfo=dt.timezone.utc)  # a week before clocks change in New York


def trip_line(cab: str) -> str:
    return f"{cab},D,CMT,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,2.5,-73.9,40.7,-73.8,40.8"


def fare_line(cab: str) -> str:
    return f"{cab},D,CMT,2013-01-05 10:00:00,CSH,9,0,0.5,0,0,9.5"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_trips_are_reported_once_they_are_due(spark, scratch, zone):
    """Made-up lines: each delivery is a file of the given trips or fares, in days after the start."""
    deliveries = [
        ("fare", -120, ["early enough"]), ("fare", -120.001, ["too early"]),
        ("trip", 0, ["early enough", "too early", "in time", "late", "none"]), ("trip", 1, ["late", "open"]),
        ("fare", 7, ["in time"]), ("fare", 7.001, ["late"]),
        ("trip", 7.5, []), ("fare", 8, []),  # both feeds have now passed day 7.5, without any data lines
        ("trip", 8, []),  # just due isn't past due
    ]
    deliveries.sort(key=lambda d: d[1])
    zone_before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    reported = []
    try:
        for number, (feed, day, cabs) in enumerate(deliveries):
            make = trip_line if feed == "trip" else fare_line
            lines = [("header", 1)] + [(make(cab), n + 2) for n, cab in enumerate(cabs)]
            at = START + dt.timedelta(days=day)
            for landing in ["trip", "fare"]:
                rows = [(f"{landing}/{number}.csv", at, n, line) for line, n in lines if landing == feed]
                land_lines(spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no int, line string"),
                           f"{scratch}/{landing}")
            unpaired.report_unpaired_trips(spark, f"{scratch}/trip", f"{scratch}/fare", f"{scratch}/out", f"{scratch}/ckpt")
            found = spark.read.schema("medallion string, received_at timestamp").parquet(f"{scratch}/out").collect()
            reported.append(sorted((r.medallion, round((r.received_at.astimezone(dt.timezone.utc) - START).days))
                                   for r in found))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone_before)
    due = [("late", 0), ("none", 0), ("too early", 0)]
    # The clock passes day 7 with the trip file of day 7.5, and then stands at day 8.
    assert reported == [[]] * (len(deliveries) - 3) + [due] * 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reported_trips_equal_a_batch_join(spark, scratch, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    clean, last = {}, []
    for feed, schema, rule in [("trip_feed", TRIP, clean_trips), ("fare_feed", FARE, clean_fares)]:
        lines = spark.read.parquet(f"{tables_dir}/{feed}.parquet")
        land_lines(lines, f"{scratch}/{feed}")
        clean[feed] = rule(read_landed(spark, f"{scratch}/{feed}", schema, True), ["file_name", "line_no", "received_at"])
        last.append(lines.agg(F.max("received_at")).first()[0])
    due = clean["trip_feed"].where(F.col("received_at") + F.expr("INTERVAL 7 DAYS") < F.lit(min(last)))
    fares = clean["fare_feed"].select(*RIDE_KEY, F.col("received_at").alias("paid"))
    want = due.join(fares, [*[due[c] == fares[c] for c in RIDE_KEY],
                            fares["paid"] <= due["received_at"] + F.expr("INTERVAL 7 DAYS"),
                            fares["paid"] >= due["received_at"] - F.expr("INTERVAL 120 DAYS")], "left_anti")
    got = unpaired.stream_unpaired_trips_job(spark, tables_dir)
    assert sorted(got.collect()) == sorted(want.select("file_name", "line_no", "received_at", *RIDE_KEY).collect())


def test_copies_of_files_without_a_folder_are_delivered_once(spark, scratch):
    for day, name in enumerate(["a.csv", "a-resent.csv", "b.csv"]):
        rows = [(name, START + dt.timedelta(days=day), n, line) for n, line in enumerate(["header", "x,1", "x,1"], 1)]
        land_lines(spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no int, line string"),
                   f"{scratch}/landing")
        jobs.append_first_copies(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out").select("file_name", "line_no").collect()
    assert sorted(map(tuple, got)) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3)]


@pytest.mark.parametrize("start", [unpaired.report_unpaired_trips, jobs.append_paired_rides])
def test_state_has_as_many_parts_as_tasks_run_at_once(spark, scratch, start):
    """Whatever number of partitions the session's shuffles use; the lines are made up."""
    for feed, line in [("trip", trip_line("cab")), ("fare", fare_line("cab"))]:
        land_lines(spark.createDataFrame([(f"{feed}.csv", START, 2, line)],
                                         "file_name string, received_at timestamp, line_no int, line string"), f"{scratch}/{feed}")
    tasks = spark.sparkContext.defaultParallelism
    with jobs.settings(spark, {"spark.sql.shuffle.partitions": str(3 * tasks)}):
        start(spark, f"{scratch}/trip", f"{scratch}/fare", f"{scratch}/out", f"{scratch}/ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * tasks)
    assert len(list(Path(f"{scratch}/ckpt/state/0").glob("[0-9]*"))) == tasks
