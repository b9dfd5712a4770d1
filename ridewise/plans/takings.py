"""A cab's takings from ride to ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.operators.asof import with_last_before
from ridewise.plans.cleaning import with_clean_tables
from ridewise.sources.tables import clean_fare_table, clean_trip_table


def trips_with_last_fare(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Each clean trip with the time and total of its cab's latest earlier fare.

    Of several fares at that time the largest total counts. Both columns are
    null before a cab's first fare.
    """
    latest = fares.groupBy("medallion", "pickup_datetime").agg(F.max("total_amount").alias("total_amount"))
    return with_last_before(trips, latest, ["medallion"], "pickup_datetime", "last").select(
        *trips.columns, F.col("last.pickup_datetime").alias("last_fare_at"),
        F.col("last.total_amount").alias("last_total_amount"))


def trips_with_last_fare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_with_last_fare(clean_trip_table(spark, tables_dir), clean_fare_table(spark, tables_dir))


# Reference SQL (DuckDB dialect over tables registered under their names).

TRIPS_WITH_LAST_FARE_SQL = with_clean_tables("""
, latest AS (SELECT medallion, pickup_datetime AS last_fare_at, max(total_amount) AS last_total_amount
             FROM clean_fares GROUP BY ALL)
SELECT t.*, f.last_fare_at, f.last_total_amount
FROM clean_trips t ASOF LEFT JOIN latest f
  ON t.medallion = f.medallion AND t.pickup_datetime > f.last_fare_at
""")
