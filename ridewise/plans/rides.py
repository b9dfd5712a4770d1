"""The ride build: clean trips and fares, code payment types, pair them, write Parquet.

Plan at scale: both cleaners are scan-side filters; fitting the payment codes
is one partially aggregated pass over clean fares; the pairing is one
sort-merge join on the full ride key; the code lookup joins a written, tiny
table, which Spark broadcasts. The result is conformed to the declared 18-column schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.columns import month_of
from ridewise.operators.cleaning import clean_fares, clean_trips
from ridewise.operators.encoding import encode_payment_types, fit_payment_codes
from ridewise.operators.joins import join_trips_fares
from ridewise.plans.cleaning import with_clean_tables
from ridewise.schemas import RIDE, RIDE_COLUMNS, conform
from ridewise.sources.files import read_csv, read_table, write_csv, write_parquet
from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir


def rides_from_clean(trips: DataFrame, fares: DataFrame,
                     codes: DataFrame | None = None) -> DataFrame:
    """Pair clean trips with clean fares into the 18-column ride table."""
    codes = fit_payment_codes(fares) if codes is None else codes
    coded = encode_payment_types(fares, codes)
    paired = join_trips_fares(trips, coded)
    return conform(paired.select(*RIDE_COLUMNS), RIDE)


def build_rides(raw_trips: DataFrame, raw_fares: DataFrame,
                codes: DataFrame | None = None) -> DataFrame:
    """Raw trips and fares -> the joined ride table (not yet written)."""
    return rides_from_clean(clean_trips(raw_trips), clean_fares(raw_fares), codes)


def with_pickup_month(rides: DataFrame) -> DataFrame:
    return rides.withColumn("pickup_month", month_of("pickup_datetime"))


def write_rides(rides: DataFrame, path: str) -> DataFrame:
    """Write the ride table as Parquet, replacing an earlier copy; return it read back."""
    write_parquet(rides, path)
    return conform(read_table(rides.sparkSession, path), RIDE)


def write_rides_by_month(rides: DataFrame, path: str) -> DataFrame:
    """Write rides partitioned by pickup month (folder per month); return it read back."""
    write_parquet(with_pickup_month(rides), path, partition_by=["pickup_month"])
    return read_rides_by_month(rides.sparkSession, path)


def read_rides_by_month(spark: SparkSession, path: str, month: int | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if month is not None:
        df = df.where(F.col("pickup_month") == month)
    return df.select(*[F.col(c) for c in RIDE_COLUMNS],
                     F.col("pickup_month").cast("int").alias("pickup_month"))


def rebuild_month(raw_trips: DataFrame, raw_fares: DataFrame, month: int, path: str,
                  codes: DataFrame | None = None) -> DataFrame:
    """Rebuild one pickup month of a month-partitioned ride table in place.

    Codes are fitted on all clean fares, but only the month's trips and fares
    are joined, and only that month's folder is replaced.
    """
    fares = clean_fares(raw_fares)
    codes = fit_payment_codes(fares) if codes is None else codes
    in_month = month_of("pickup_datetime") == month
    trips = clean_trips(raw_trips).where(in_month)
    rides = rides_from_clean(trips, fares.where(in_month), codes)
    # Writing into the month's own folder replaces it even when the month is now empty,
    # which a dynamic partition overwrite would not do.
    write_parquet(rides, f"{path.rstrip('/')}/pickup_month={int(month)}")
    return read_rides_by_month(raw_trips.sparkSession, path, month)


# Jobs over a folder of tables.

def build_rides_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the ride table from `trips` and `fares`, write it, and return it read back."""
    rides = build_rides(table(spark, tables_dir, "trips"), table(spark, tables_dir, "fares"))
    return write_rides(rides, new_work_dir(spark, "rides"))


def read_rides_conformed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored `rides` table conformed to the declared schema and order."""
    return conform(table(spark, tables_dir, "rides"), RIDE)


def export_rides_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export `rides` as CSV part files with headers and read the export back."""
    path = new_work_dir(spark, "rides-csv")
    write_csv(table(spark, tables_dir, "rides"), path)
    return read_csv(spark, path, RIDE)


def write_rides_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write `rides` partitioned by pickup month and read it back."""
    return write_rides_by_month(table(spark, tables_dir, "rides"), new_work_dir(spark, "rides-by-month"))


def rebuild_month_rides_job(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    """Build the month-partitioned ride table, then rebuild one month of it in place."""
    trips, fares = table(spark, tables_dir, "trips"), table(spark, tables_dir, "fares")
    path = new_work_dir(spark, "rides-by-month")
    codes = fit_payment_codes(clean_fares(fares))
    write_parquet(with_pickup_month(build_rides(trips, fares, codes)), path,
                  partition_by=["pickup_month"])
    return rebuild_month(trips, fares, month, path, codes)


# Reference SQL (DuckDB dialect over tables registered under their names).

PAYMENT_CODES_SQL = """
SELECT payment_type, count(*) AS fare_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, payment_type) - 1 AS INTEGER) AS code
FROM clean_fares GROUP BY payment_type
"""

RIDE_ROWS_SQL = f"""
SELECT * FROM (WITH codes AS ({PAYMENT_CODES_SQL})
SELECT c.code AS payment_type_encoded, f.fare_amount, f.surcharge, f.mta_tax, f.tip_amount,
       f.tolls_amount, f.total_amount, t.rate_code, t.store_and_fwd_flag_binary,
       t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_time_in_secs,
       t.trip_distance, t.pickup_longitude, t.pickup_latitude, t.dropoff_longitude,
       t.dropoff_latitude
FROM clean_trips t
JOIN clean_fares f ON t.medallion = f.medallion AND t.hack_license = f.hack_license
                  AND t.pickup_datetime = f.pickup_datetime
JOIN codes c ON c.payment_type = f.payment_type) rides
"""

RIDES_AS_STORED_SQL = """
SELECT payment_type_encoded, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount,
       total_amount, rate_code, store_and_fwd_flag_binary, pickup_datetime, dropoff_datetime,
       passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude
FROM rides
"""

RIDES_WITH_PICKUP_MONTH_SQL = """
SELECT *, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month FROM rides
"""


BUILT_RIDES_SQL = with_clean_tables(RIDE_ROWS_SQL)

# The rides of pickup month 1 with their pickup_month, as the month rebuild returns them.
REBUILT_MONTH_ONE_RIDES_SQL = f"""
SELECT *, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
FROM ({BUILT_RIDES_SQL}) r WHERE month(pickup_datetime) = 1
"""
