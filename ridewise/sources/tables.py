"""Named Parquet tables in a folder: `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.operators.cleaning import clean_fares, clean_trips


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def clean_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The `trips` table of a folder, cleaned."""
    return clean_trips(table(spark, tables_dir, "trips"))


def clean_fare_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The `fares` table of a folder, cleaned."""
    return clean_fares(table(spark, tables_dir, "fares"))
