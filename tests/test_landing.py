"""Deliveries of many small files land in few, and keep the name and arrival of each. All lines are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from ridewise.schemas import TRIP
from ridewise.sources.landing import land_lines, read_landed, read_landed_lines
from ridewise.streaming import jobs, unpaired

START = dt.datetime(2013, 3, 1, tzinfo=dt.timezone.utc)
LINES = "file_name string, received_at timestamp, line_no int, line string"


def trip_line(cab: str) -> str:
    return f"{cab},D,CMT,1,N,2013-01-05 10:00:00,2013-01-05 10:10:00,1,600,2.5,-73.9,40.7,-73.8,40.8"


def fare_line(cab: str) -> str:
    return f"{cab},D,CMT,2013-01-05 10:00:00,CSH,9,0,0.5,0,0,9.5"


def land(spark, folder: str, names: list[str], lines: list[str], day: int = 0) -> int:
    """Land a file of a header and one line per name, a minute apart; returns how many files that makes."""
    rows = [(name, START + dt.timedelta(day, minutes=n), k, text) for n, (name, line) in enumerate(zip(names, lines))
            for k, text in [(1, "header"), (2, line), (3, "")]]
    land_lines(spark.createDataFrame(rows, LINES).coalesce(2), folder)
    return len(list(Path(folder).rglob("part-*")))


def taken(checkpoint: str) -> list[int]:
    """How many landed files each feed's stream took in its first micro-batch."""
    return [len(log.read_text().splitlines()) - 1 for log in Path(checkpoint).glob("sources/*/0")]


def test_small_files_share_landed_files(spark, scratch):
    names = ["null", "a,b.csv", 'c"d.csv', " e f+%41.csv ", "ü/ö=1.csv", *[f"trip_data/{n}.csv" for n in range(40)]]
    assert land(spark, f"{scratch}/landing", names, [trip_line(f"cab {n}") for n in range(len(names))]) <= 2
    want = [(name, START + dt.timedelta(minutes=n), f"cab {n}") for n, name in enumerate(names)]
    got = read_landed(spark, f"{scratch}/landing", TRIP, with_received_at=True).where("line_no = 2").collect()
    assert sorted((r.file_name, r.received_at.astimezone(dt.timezone.utc), r.medallion) for r in got) == sorted(want)
    text = read_landed_lines(spark, f"{scratch}/landing").collect()
    assert len(text) == 2 * len(names)
    assert sorted((r.file_name, r.line) for r in text if r.line_no == 2) == sorted((f, trip_line(c)) for f, _, c in want)


def test_unpaired_trips_among_many_small_files(spark, scratch):
    cabs = [f"cab {n}" for n in range(40)]
    for feed, lines in [("trip", [trip_line(c) for c in cabs]), ("fare", [fare_line(c) for c in cabs[::2]])]:
        land(spark, f"{scratch}/{feed}", [f"{feed}/{n}.csv" for n in range(len(lines))], lines)
        land(spark, f"{scratch}/{feed}", [f"{feed}/later.csv"], [""], day=8)
    unpaired.report_unpaired_trips(spark, f"{scratch}/trip", f"{scratch}/fare", f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out").select("medallion", "file_name").collect()
    assert sorted(map(tuple, got)) == sorted((f"cab {n}", f"trip/{n}.csv") for n in range(1, 40, 2))
    files = taken(f"{scratch}/ckpt")
    assert files and max(files) <= 4


def test_rides_pair_across_many_small_files(spark, scratch):
    cabs = [f"cab {n}" for n in range(40)]
    for feed, make in [("trip", trip_line), ("fare", fare_line)]:
        land(spark, f"{scratch}/{feed}", [f"{feed}/{c}.csv" for c in cabs], [make(c) for c in cabs])
    jobs.append_paired_rides(spark, f"{scratch}/trip", f"{scratch}/fare", f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out").select("medallion", "trip_file", "fare_file").collect()
    assert sorted(map(tuple, got)) == sorted((c, f"trip/{c}.csv", f"fare/{c}.csv") for c in cabs)
    files = taken(f"{scratch}/ckpt")
    assert len(files) == 2 and max(files) <= 2
