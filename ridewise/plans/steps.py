"""Single steps of the trip and fare jobs, each runnable on its own over a folder of tables.

Every step is the same column expression the full jobs use, applied to the
raw table, so each rule can be inspected (and tested) in isolation. All are
scan-side filters or projections: no shuffle, except the trip-fare join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.functions.columns import flag_binary, month_of
from ridewise.functions.rules import fare_clauses, is_complete, trip_clauses
from ridewise.operators.joins import join_trips_fares
from ridewise.plans.cleaning import with_clean_tables
from ridewise.schemas import TRIP
from ridewise.sources.tables import clean_fare_table, clean_trip_table, table


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "trips")


def _fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "fares")


def filter_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with 0 < trip_distance < 22."""
    return _trips(spark, tables_dir).where(trip_clauses()["distance"])


def filter_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with 0 < trip_time_in_secs < 5400."""
    return _trips(spark, tables_dir).where(trip_clauses()["duration"])


def filter_rate_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with rate_code <= 6."""
    return _trips(spark, tables_dir).where(trip_clauses()["rate_code"])


def filter_passengers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with passenger_count <= 6."""
    return _trips(spark, tables_dir).where(trip_clauses()["passengers"])


def filter_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips whose vendor_id is exactly 'CMT'."""
    return _trips(spark, tables_dir).where(trip_clauses()["vendor"])


def filter_fare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fares with 0 < fare_amount < 80."""
    return _fares(spark, tables_dir).where(fare_clauses()["fare"])


def filter_charges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fares whose surcharge, tax, tip and tolls are all >= 0."""
    c = fare_clauses()
    return _fares(spark, tables_dir).where(c["surcharge"] & c["mta_tax"] & c["tip"] & c["tolls"])


def filter_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fares with 0 < total_amount < 90."""
    return _fares(spark, tables_dir).where(fare_clauses()["total"])


def drop_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips without a NULL or NaN in any column."""
    return _trips(spark, tables_dir).where(is_complete(TRIP))


def drop_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips without vendor_id and the raw store-and-forward flag."""
    return _trips(spark, tables_dir).drop("vendor_id", "store_and_fwd_flag")


def encode_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with store_and_fwd_flag_binary: 1 for exactly 'Y', else 0."""
    return _trips(spark, tables_dir).withColumn("store_and_fwd_flag_binary", flag_binary())


def pickup_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rides with the UTC month 1-12 of their pickup."""
    return table(spark, tables_dir, "rides").withColumn("pickup_month", month_of())


def scan_rides_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ride table as it is, without filtering or validation."""
    return table(spark, tables_dir, "rides")


def join_trips_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean trip beside every clean fare of the same ride key, all columns kept."""
    trips, fares = clean_trip_table(spark, tables_dir), clean_fare_table(spark, tables_dir)
    key = ("medallion", "hack_license", "pickup_datetime")
    return join_trips_fares(trips, fares).select(
        *key, *[c for c in trips.columns if c not in key], *[c for c in fares.columns if c not in key])


# Reference SQL (DuckDB dialect over tables registered under their names).

FILTER_DISTANCE_SQL = "SELECT * FROM trips WHERE trip_distance > 0 AND trip_distance < 22"
FILTER_DURATION_SQL = "SELECT * FROM trips WHERE trip_time_in_secs > 0 AND trip_time_in_secs < 5400"
FILTER_RATE_CODE_SQL = "SELECT * FROM trips WHERE rate_code <= 6"
FILTER_PASSENGERS_SQL = "SELECT * FROM trips WHERE passenger_count <= 6"
FILTER_VENDOR_SQL = "SELECT * FROM trips WHERE vendor_id = 'CMT'"
FILTER_FARE_SQL = "SELECT * FROM fares WHERE fare_amount > 0 AND fare_amount < 80"
FILTER_CHARGES_SQL = ("SELECT * FROM fares WHERE surcharge >= 0 AND mta_tax >= 0"
                      " AND tip_amount >= 0 AND tolls_amount >= 0")
FILTER_TOTAL_SQL = "SELECT * FROM fares WHERE total_amount > 0 AND total_amount < 90"
COMPLETE_TRIPS_SQL = "SELECT * FROM trips WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in TRIP.fieldNames()]
    + [f"NOT isnan({f.name})" for f in TRIP.fields if f.dataType.simpleString() == "float"])
TRIPS_WITHOUT_VENDOR_AND_FLAG_SQL = "SELECT * EXCLUDE (vendor_id, store_and_fwd_flag) FROM trips"
TRIPS_WITH_FLAG_SQL = """
SELECT *, CAST(CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END AS INTEGER)
  AS store_and_fwd_flag_binary FROM trips
"""
RIDES_WITH_MONTH_SQL = "SELECT *, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month FROM rides"
STORED_RIDES_SQL = "SELECT * FROM rides"
JOINED_TRIPS_FARES_SQL = with_clean_tables("""
SELECT t.medallion, t.hack_license, t.pickup_datetime, t.rate_code, t.dropoff_datetime,
       t.passenger_count, t.trip_time_in_secs, t.trip_distance, t.pickup_longitude,
       t.pickup_latitude, t.dropoff_longitude, t.dropoff_latitude, t.store_and_fwd_flag_binary,
       f.payment_type, f.fare_amount, f.surcharge, f.mta_tax, f.tip_amount, f.tolls_amount,
       f.total_amount
FROM clean_trips t JOIN clean_fares f
  ON t.medallion = f.medallion AND t.hack_license = f.hack_license
 AND t.pickup_datetime = f.pickup_datetime
""")

