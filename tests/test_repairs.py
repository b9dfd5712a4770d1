"""Repaired trip lines: hand-made damage, and the recorded feed against a plain reading."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ridewise.plans import feeds, repairs
from ridewise.schemas import TRIP

AT = dt.datetime(2013, 3, 1, tzinfo=dt.timezone.utc)


def line(pickup="2013-01-05 10:00:00", dropoff="2013-01-05 10:10:00", secs="600", cab="A") -> str:
    return f"{cab},D,CMT,1,N,{pickup},{dropoff},1,{secs},2.5,-73.9,40.7,-73.8,40.8"


def test_one_missing_time_is_filled(spark, scratch):
    """Made-up lines; those without an expected value stay in quarantine."""
    cases = {line(): None, line(pickup=""): "10:00:00", line(dropoff="05/01/2013"): "10:10:00", line(secs="600.0"): 600,
             line(pickup="", secs=""): None, line(secs="", cab=""): None, line(cab=""): None,
             line(dropoff="2013-01-05 09:00:00", secs=""): None,  # would be driven in less than no time
             line(dropoff="2113-01-05 09:00:00", secs=""): None}  # more seconds than fit
    rows = [("a.csv", AT, 1, "header")] + [("a.csv", AT, n, text) for n, text in enumerate(cases, 2)]
    lines = spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no int, line string")
    repairs.repaired_trips(lines).limit(0).write.parquet(f"{scratch}/clean")
    for _ in range(2):  # the second run adds nothing
        repairs.repair_quarantine(spark, lines, f"{scratch}/clean", f"{scratch}/quarantine")
        got = {r.line_no: r[r.repaired_column] for r in spark.read.parquet(f"{scratch}/clean").collect()}
        assert {n: v if isinstance(v, int) else v.strftime("%H:%M:%S") for n, v in got.items()} == {
            n: v for n, v in enumerate(cases.values(), 2) if v}
        left = spark.read.parquet(f"{scratch}/quarantine").select("line_no").collect()
        assert sorted(r[0] for r in left) == [6, 7, 8, 9, 10]


def test_each_recorded_line_is_parsed_once(spark, scratch, monkeypatch):
    """Made-up lines: a file sent twice, an empty line, a blank one, one without text and one with too few fields."""
    texts = ["header", line(), line(secs=""), "", "  ", None, "A,D", line(dropoff="", cab="")]
    rows = [("a.csv", at, n, text) for at in (AT, AT + dt.timedelta(days=1)) for n, text in enumerate(texts, 1)]
    (spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no int, line string")
     .write.parquet(f"{scratch}/trip_feed.parquet"))
    plans = []

    def noted(f):
        def call(*args, **named):
            plans.append((made := f(*args, **named))._jdf.queryExecution().optimizedPlan().toString())
            return made
        return call

    for name in ("clean_trips", "quarantine", "repaired_trips"):
        monkeypatch.setattr(repairs, name, noted(getattr(repairs, name)))
    got = repairs.repair_quarantined_trips_job(spark, scratch).collect()
    assert [(r.file_name, r.line_no, r.repaired_column, r.trip_time_in_secs) for r in got] == [
        ("a.csv", 3, "trip_time_in_secs", 600)]
    assert len(plans) == 4 and not any("from_csv" in plan for plan in plans)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repairs_of_the_recorded_feed(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    names, want = TRIP.fieldNames(), {}
    for r in feeds.parse_trip_lines_job(spark, tables_dir).collect():
        bad = [c for c in names if r[c] is None or isinstance(r[c], float) and math.isnan(r[c])]
        t = r.asDict()
        if bad == ["pickup_datetime"]:
            t[bad[0]] = t["dropoff_datetime"] - dt.timedelta(seconds=t["trip_time_in_secs"])
        elif bad == ["dropoff_datetime"]:
            t[bad[0]] = t["pickup_datetime"] + dt.timedelta(seconds=t["trip_time_in_secs"])
        elif bad == ["trip_time_in_secs"]:
            t[bad[0]] = math.floor((t["dropoff_datetime"] - t["pickup_datetime"]).total_seconds())
        else:
            continue
        if (0 < t["trip_distance"] < 22 and 0 < t["trip_time_in_secs"] < 5400 and t["rate_code"] <= 6
                and t["passenger_count"] <= 6 and t["vendor_id"] == "CMT"):
            want[t["file_name"], t["line_no"]] = (bad[0], t[bad[0]])
    got = {(r.file_name, r.line_no): (r.repaired_column, r[r.repaired_column])
           for r in repairs.repair_quarantined_trips_job(spark, tables_dir).collect()}
    assert got == want and got
