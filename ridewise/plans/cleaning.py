"""Jobs that clean the raw `trips` and `fares` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.operators.analytics import preview
from ridewise.sources.tables import clean_fare_table, clean_trip_table


def clean_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13-column clean trip table."""
    return clean_trip_table(spark, tables_dir)


def clean_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10-column clean fare table."""
    return clean_fare_table(spark, tables_dir)


def preview_clean_trips_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Five cleaned trips: the quick look at the trip job's output."""
    return preview(clean_trip_table(spark, tables_dir), n)


# Reference SQL (DuckDB dialect over tables registered under their names).

CLEAN_TRIPS_SQL = """
SELECT medallion, hack_license, rate_code, pickup_datetime, dropoff_datetime,
       passenger_count, trip_time_in_secs, trip_distance, pickup_longitude,
       pickup_latitude, dropoff_longitude, dropoff_latitude,
       CAST(CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END AS INTEGER)
         AS store_and_fwd_flag_binary
FROM trips
WHERE trip_distance > 0 AND trip_distance < 22
  AND trip_time_in_secs > 0 AND trip_time_in_secs < 5400
  AND rate_code <= 6 AND passenger_count <= 6 AND vendor_id = 'CMT'
  AND medallion IS NOT NULL AND hack_license IS NOT NULL AND vendor_id IS NOT NULL
  AND rate_code IS NOT NULL AND store_and_fwd_flag IS NOT NULL
  AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL AND trip_time_in_secs IS NOT NULL
  AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND pickup_longitude IS NOT NULL AND NOT isnan(pickup_longitude)
  AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_latitude)
  AND dropoff_longitude IS NOT NULL AND NOT isnan(dropoff_longitude)
  AND dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_latitude)
"""

CLEAN_FARES_SQL = """
SELECT medallion, hack_license, pickup_datetime, payment_type, fare_amount, surcharge,
       mta_tax, tip_amount, tolls_amount, total_amount
FROM fares
WHERE fare_amount > 0 AND fare_amount < 80
  AND surcharge >= 0 AND mta_tax >= 0 AND tip_amount >= 0 AND tolls_amount >= 0
  AND total_amount > 0 AND total_amount < 90 AND vendor_id = 'CMT'
  AND medallion IS NOT NULL AND hack_license IS NOT NULL AND vendor_id IS NOT NULL
  AND pickup_datetime IS NOT NULL AND payment_type IS NOT NULL
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND surcharge IS NOT NULL AND NOT isnan(surcharge)
  AND mta_tax IS NOT NULL AND NOT isnan(mta_tax)
  AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
  AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
"""


def with_clean_tables(sql: str) -> str:
    """Prefix SQL with `clean_trips` and `clean_fares` as common table expressions."""
    return f"WITH clean_trips AS ({CLEAN_TRIPS_SQL}), clean_fares AS ({CLEAN_FARES_SQL})\n{sql}"
