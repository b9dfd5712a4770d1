"""Landed CSV files: parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from ridewise.plans import feeds
from ridewise.schemas import FARE, RIDE_COLUMNS, RIDE_KEY, TRIP
from ridewise.sources.files import typed_columns
from ridewise.sources.landing import field_count, parse_lines
from pyspark.sql import types as T

INT = re.compile(r"^[+-]?\d+$")
DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
STAMP = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$")


def split_fields(line: str) -> list[tuple[str, bool]]:
    """Fields of a CSV line as (text, was_quoted)."""
    out, i, n = [], 0, len(line)
    while True:
        j = i
        while j < n and line[j] in " \t":
            j += 1
        if j < n and line[j] == '"':
            k, buf = j + 1, []
            while k < n:
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    break
                buf.append(line[k])
                k += 1
            end = line.find(",", k)
            out.append(("".join(buf), True))
            if end < 0:
                return out
            i = end + 1
        else:
            end = line.find(",", i)
            text = line[i:] if end < 0 else line[i:end]
            out.append((text.strip(" \t"), False))
            if end < 0:
                return out
            i = end + 1


def convert(text: str, quoted: bool, kind):
    if text == "null" or (text == "" and not quoted):
        return None
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegerType):
        if INT.match(text):
            v = int(text)
            return v if -2**31 <= v < 2**31 else None
        return None
    if isinstance(kind, T.FloatType):
        if text == "NaN":
            return float("nan")
        if text in ("Inf", "+Inf"):
            return float("inf")
        if text == "-Inf":
            return float("-inf")
        return float(np.float32(float(text))) if DECIMAL.match(text) else None
    m = STAMP.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) if x else 0 for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def expected_rows(feed_path: str, schema: T.StructType) -> dict:
    import duckdb

    lines = duckdb.sql(f"SELECT file_name, line_no, line FROM '{feed_path}'").fetchall()
    rows = {}
    for file_name, line_no, line in lines:
        if line_no == 1 or line == "":
            continue
        fields = split_fields(line)
        values = []
        for i, f in enumerate(schema.fields):
            values.append(convert(*fields[i], f.dataType) if i < len(fields) else None)
        rows[(file_name, line_no)] = values
    return rows


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed,job,schema", [
    ("trip_feed", feeds.parse_trip_lines_job, TRIP),
    ("fare_feed", feeds.parse_fare_lines_job, FARE),
])
def test_parse_matches_plain_reading(spark, scale, feed, job, schema):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = expected_rows(f"{tables_dir}/{feed}.parquet", schema)
    got = {(r["file_name"], r["line_no"]): [r[c] for c in schema.fieldNames()]
           for r in job(spark, tables_dir).collect()}
    assert set(got) == set(want)
    bad = [(k, g, want[k]) for k, g in got.items()
           if not all(_same(x, y) for x, y in zip(g, want[k]))]
    assert not bad, bad[:3]


@pytest.mark.parametrize("feed,job,schema", [
    ("trip_feed", feeds.quarantine_trip_lines_job, TRIP),
    ("fare_feed", feeds.quarantine_fare_lines_job, FARE),
])
def test_quarantine_is_exactly_the_incomplete_lines(spark, sf001, feed, job, schema):
    held = {(r["file_name"], r["line_no"]): r for r in job(spark, sf001).collect()}
    want = expected_rows(f"{sf001}/{feed}.parquet", schema)
    lines = {(f, n): line for f, _, n, line in _feed_lines(f"{sf001}/{feed}.parquet")}
    incomplete = {k for k, v in want.items()
                  if any(x is None or (isinstance(x, float) and math.isnan(x)) for x in v)}
    assert set(held) == incomplete
    names = schema.fieldNames()
    for k in incomplete:
        v = want[k]
        bad = [n for n, x in zip(names, v)
               if x is None or (isinstance(x, float) and math.isnan(x))]
        assert held[k]["bad_columns"] == bad
        assert held[k]["line"] == lines[k]
        assert held[k]["field_count"] == len(split_fields(lines[k]))


def test_file_report_counts(spark, sf001):
    report = {r["file_name"]: r for r in feeds.feed_file_report_job(spark, sf001).collect()}
    want = expected_rows(f"{sf001}/trip_feed.parquet", TRIP)
    per_file: dict = {}
    for (f, _), v in want.items():
        per_file.setdefault(f, [0, 0])
        per_file[f][0] += 1
        per_file[f][1] += all(x is not None and not (isinstance(x, float) and math.isnan(x))
                              for x in v)
    for f, (lines, complete) in per_file.items():
        assert report[f]["data_lines"] == lines
        assert report[f]["complete_rows"] == complete
        assert report[f]["feed"] == "trip"
    clean = Counter(r["file_name"] for job in (feeds.clean_trip_files_job, feeds.clean_fare_files_job)
                    for r in job(spark, sf001).select("file_name").collect())
    assert {f: r["clean_rows"] for f, r in report.items() if r["clean_rows"]} == clean


def test_rides_from_files_pair_every_clean_line(spark, sf001):
    trips = feeds.clean_trip_files_job(spark, sf001).collect()
    fares = feeds.clean_fare_files_job(spark, sf001).collect()
    by_key: dict = {}
    for t in trips:
        by_key.setdefault(tuple(t[c] for c in RIDE_KEY), []).append(t)
    frequent = sorted(Counter(f["payment_type"] for f in fares).items(), key=lambda x: (-x[1], x[0]))
    codes = {payment_type: code for code, (payment_type, _) in enumerate(frequent)}
    want = Counter()
    for f in fares:
        for t in by_key.get(tuple(f[c] for c in RIDE_KEY), []):
            pair = {**t.asDict(), **f.asDict(), "payment_type_encoded": codes[f["payment_type"]]}
            want[tuple(pair[c] for c in RIDE_COLUMNS)] += 1
    got = Counter(tuple(r[c] for c in RIDE_COLUMNS) for r in feeds.build_rides_from_files_job(spark, sf001).collect())
    assert want and got == want


def _feed_lines(path: str):
    import duckdb

    return duckdb.sql(f"SELECT file_name, received_at, line_no, line FROM '{path}'").fetchall()


def test_file_report_header_check(spark, sf001):
    report = {r["file_name"]: r for r in feeds.feed_file_report_job(spark, sf001).collect()}
    names = {"trip": [n.lower() for n in TRIP.fieldNames()],
             "fare": [n.lower() for n in FARE.fieldNames()]}
    for feed in ("trip_feed", "fare_feed"):
        for f, _, n, line in _feed_lines(f"{sf001}/{feed}.parquet"):
            if n == 1:
                ok = [x.strip(" ").lower() for x in line.split(",")] == names[report[f]["feed"]]
                assert report[f]["header_ok"] == ok


def test_late_rows_against_plain_reading(spark, sf001):
    rows = expected_rows(f"{sf001}/trip_feed.parquet", TRIP)
    arrival = {f: r for f, r, _, _ in _feed_lines(f"{sf001}/trip_feed.parquet")}
    pickup_at = TRIP.fieldNames().index("pickup_datetime")
    lines = [(f, n, v[pickup_at]) for (f, n), v in rows.items() if v[pickup_at] is not None]
    to_naive = {f: r.astimezone(dt.timezone.utc).replace(tzinfo=None) for f, r in arrival.items()}
    want = {}
    for f, n, p in lines:
        earlier = [q for g, _, q in lines if to_naive[g] < to_naive[f]]
        if earlier:
            mark = max(earlier) - dt.timedelta(hours=1)
            if p < mark:
                want[(f, n)] = int((mark - p).total_seconds())
    got = {(r["file_name"], r["line_no"]): r["behind_secs"]
           for r in feeds.late_trip_rows_job(spark, sf001).collect()}
    assert got == want


def test_arrival_lag_against_plain_reading(spark, sf001):
    rows = expected_rows(f"{sf001}/trip_feed.parquet", TRIP)
    arrival = {f: r.astimezone(dt.timezone.utc).replace(tzinfo=None)
               for f, r, _, _ in _feed_lines(f"{sf001}/trip_feed.parquet")}
    pickup_at = TRIP.fieldNames().index("pickup_datetime")
    last: dict = {}
    for (f, _), v in rows.items():
        if v[pickup_at] is not None:
            last[f] = max(last.get(f, v[pickup_at]), v[pickup_at])
    got = {r["file_name"]: r for r in feeds.feed_arrival_lag_job(spark, sf001).collect()
           if r["feed"] == "trip"}
    assert set(got) == set(last)
    for f, p in last.items():
        assert got[f]["last_pickup"] == p
        assert got[f]["lag_secs"] == int((arrival[f] - p).total_seconds())


def test_long_quoted_fields_and_short_dates(spark):
    # Made up: an incomplete line with one very long quoted field, and values that are no timestamps.
    lines = spark.createDataFrame([('a,"' + 'x,""' * 25_000 + '",b',), ('"' + "y," * 50_000,)], "line string")
    assert [r[0] for r in lines.select(field_count("line")).collect()] == [3, 1]
    schema = T.StructType([T.StructField("at", T.TimestampType())])
    given = ["2013", "2013-01", "5400", "2013-01-05 10:00", "2013-01-05", "2013-01-05 10:00:00", "2013-01-05T10:00:00"]
    rows = spark.createDataFrame([(g,) for g in given], "line string").select(parse_lines(schema).alias("v")).collect()
    assert [r.v.at is None for r in rows] == [True] * 4 + [False] * 3


def test_texts_that_are_no_floats(spark):
    schema = T.StructType([T.StructField("miles", T.FloatType())])
    given = ["2f", "0x1p3", "Infinity", "1d", "1e", ".", "1.5", "-.5", "2.", "1e2", "Inf", "-Inf", "null"]
    rows = (spark.createDataFrame([(g,) for g in given], "line string").select(parse_lines(schema).alias("row"))
            .select(*typed_columns(schema, "row")).collect())
    assert [r.miles for r in rows] == [None] * 6 + [1.5, -0.5, 2.0, 100.0, math.inf, -math.inf, None]
