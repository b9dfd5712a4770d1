"""Batch jobs over landed trip and fare CSV files.

The feed tables are line-by-line images of the files that arrived in the
landing folder. Jobs that stand for a file job first land them as real CSV
files; reports parse the recorded lines in place. Parsing is Spark's CSV reader with the
fixed schema bound by position; nothing is deduplicated, and a re-sent file
counts like any other. Quarantine and the per-file report parse the text
lines with the same reader rules (`from_csv`) so the raw line stays beside
its parsed row without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions.rules import all_of, fare_clauses, is_complete, trip_clauses
from ridewise.operators.cleaning import clean_fares, clean_trips
from ridewise.plans.rides import rides_from_clean, write_rides
from ridewise.schemas import FARE, TRIP
from ridewise.sources.files import read_table, typed_columns, write_parquet
from ridewise.sources.landing import (PROVENANCE, bad_columns, field_count, header_matches,
                                      land_lines, parse_lines, read_landed, read_landed_lines)
from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir

FEEDS = {"trip": ("trip_feed", TRIP), "fare": ("fare_feed", FARE)}


def clean_landed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trip rows of every landed trip file, with file_name and line_no."""
    return clean_trips(read_landed(spark, folder, TRIP), keep=PROVENANCE)


def clean_landed_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Clean fare rows of every landed fare file, with file_name and line_no."""
    return clean_fares(read_landed(spark, folder, FARE), keep=PROVENANCE)


def parsed_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Lines with their parsed fields as top-level columns beside the raw text.

    Lines that have these columns already, as when read from a stored copy, come back as they are.
    """
    if set(schema.fieldNames()) <= set(lines.columns):
        return lines
    return (lines.withColumn("__row", parse_lines(schema))
            .select(*lines.columns, *typed_columns(schema, "__row")))


def quarantine(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Data lines whose parsed row has a NULL or NaN, with field count and failing columns."""
    parsed = parsed_lines(lines.where(F.col("line_no") > 1), schema)
    return (parsed.where(~is_complete(schema))
            .select("file_name", "line_no", "line", field_count().alias("field_count"),
                    bad_columns(schema).alias("bad_columns")))


def file_report(lines: DataFrame, feed: str, schema: T.StructType, clauses: dict) -> DataFrame:
    """Per landed file: data lines, complete rows, rows kept by cleaning, header check."""
    flat = parsed_lines(lines, schema)
    data = F.col("line_no") > 1
    complete = is_complete(schema)
    clean = all_of(list(clauses.values()))
    return (flat.groupBy("file_name")
            .agg(F.max("received_at").alias("received_at"),
                 F.count(F.when(data, 1)).alias("data_lines"),
                 F.count(F.when(data & complete, 1)).alias("complete_rows"),
                 F.count(F.when(data & F.coalesce(clean, F.lit(False)), 1)).alias("clean_rows"),
                 F.coalesce(F.max(F.when(F.col("line_no") == 1, header_matches(schema))),
                            F.lit(False)).alias("header_ok"))
            .select("file_name", F.lit(feed).alias("feed"), "received_at", "data_lines",
                    "complete_rows", "clean_rows", "header_ok"))


def late_rows(parsed: DataFrame, allowance_secs: int = 3600) -> DataFrame:
    """Lines whose pickup is earlier than what strictly earlier files showed, minus an allowance.

    The per-file maxima are few (one row per file), so the running maximum
    over arrival times runs on that small table; lines are then joined to
    their file's watermark.
    """
    rows = parsed.where(F.col("pickup_datetime").isNotNull())
    per_arrival = rows.groupBy("received_at").agg(F.max("pickup_datetime").alias("__max"))
    earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_arrival.select(
        "received_at",
        (F.max("__max").over(earlier) - F.expr(f"INTERVAL {allowance_secs} SECONDS"))
        .alias("watermark"))
    behind = F.unix_seconds("watermark") - F.unix_seconds("pickup_datetime")
    return (rows.join(marks, "received_at")
            .where(F.col("pickup_datetime") < F.col("watermark"))
            .select("file_name", "line_no", "pickup_datetime", "received_at", "watermark",
                    behind.cast("long").alias("behind_secs")))


def arrival_lag(parsed: DataFrame, feed: str) -> DataFrame:
    """Per landed file: pickup range of its rows and how long after its last pickup it arrived.

    Sizes the event-time allowance (watermark) a stream over the feed needs.
    """
    rows = parsed.where(F.col("pickup_datetime").isNotNull())
    return (rows.groupBy("file_name")
            .agg(F.max("received_at").alias("received_at"),
                 F.count(F.lit(1)).alias("rows_with_pickup"),
                 F.min("pickup_datetime").alias("first_pickup"),
                 F.max("pickup_datetime").alias("last_pickup"))
            .select("file_name", F.lit(feed).alias("feed"), "received_at", "rows_with_pickup",
                    "first_pickup", "last_pickup",
                    (F.unix_seconds("received_at") - F.unix_seconds("last_pickup"))
                    .cast("long").alias("lag_secs")))


# Jobs over a folder of tables.

def _landed(spark: SparkSession, tables_dir: str, feed: str) -> str:
    folder = new_work_dir(spark, f"landing-{feed}")
    land_lines(table(spark, tables_dir, FEEDS[feed][0]), folder)
    return folder


def recorded_lines(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The recorded lines of a feed, without the empty ones that a CSV reader skips."""
    return table(spark, tables_dir, FEEDS[feed][0]).where(F.col("line") != "")


def feed_rows(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The recorded data lines of a feed, parsed in place."""
    return parsed_lines(recorded_lines(spark, tables_dir, feed).where(F.col("line_no") > 1), FEEDS[feed][1])


def parse_trip_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw trip rows of every landed trip line, with file_name and line_no."""
    return read_landed(spark, _landed(spark, tables_dir, "trip"), TRIP)


def parse_fare_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw fare rows of every landed fare line, with file_name and line_no."""
    return read_landed(spark, _landed(spark, tables_dir, "fare"), FARE)


def _quarantine_job(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    schema = FEEDS[feed][1]
    folder = _landed(spark, tables_dir, feed)
    held = new_work_dir(spark, f"quarantine-{feed}")
    write_parquet(quarantine(read_landed_lines(spark, folder), schema), held)
    clean = clean_landed_trips if feed == "trip" else clean_landed_fares
    write_parquet(clean(spark, folder), new_work_dir(spark, f"clean-{feed}"))
    return read_table(spark, held)


def quarantine_trip_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trip lines that cannot become a complete row, set apart from the clean rows."""
    return _quarantine_job(spark, tables_dir, "trip")


def quarantine_fare_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed fare lines that cannot become a complete row, set apart from the clean rows."""
    return _quarantine_job(spark, tables_dir, "fare")


def feed_file_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file of both feeds: data lines, complete and clean rows, header check."""
    trips = file_report(recorded_lines(spark, tables_dir, "trip"), "trip", TRIP, trip_clauses())
    fares = file_report(recorded_lines(spark, tables_dir, "fare"), "fare", FARE, fare_clauses())
    return trips.unionByName(fares)


def clean_trip_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every landed trip file into a Parquet table and read it back."""
    out = new_work_dir(spark, "clean-trips")
    write_parquet(clean_landed_trips(spark, _landed(spark, tables_dir, "trip")), out)
    return read_table(spark, out)


def clean_fare_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every landed fare file into a Parquet table and read it back."""
    out = new_work_dir(spark, "clean-fares")
    write_parquet(clean_landed_fares(spark, _landed(spark, tables_dir, "fare")), out)
    return read_table(spark, out)


def build_rides_from_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job: landed trip and fare files to the written ride table."""
    trips = clean_landed_trips(spark, _landed(spark, tables_dir, "trip")).drop(*PROVENANCE)
    fares = clean_landed_fares(spark, _landed(spark, tables_dir, "fare")).drop(*PROVENANCE)
    return write_rides(rides_from_clean(trips, fares), new_work_dir(spark, "rides"))


def late_trip_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trip lines behind the pickups that earlier files already showed, less one hour."""
    return late_rows(feed_rows(spark, tables_dir, "trip"))


def feed_arrival_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed trip and fare file: pickup range and arrival lag after its last pickup."""
    return arrival_lag(feed_rows(spark, tables_dir, "trip"), "trip").unionByName(
        arrival_lag(feed_rows(spark, tables_dir, "fare"), "fare"))
