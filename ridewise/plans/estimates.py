"""Approximate answers with stated error bounds, for volumes where exact ones cost too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.columns import cell, day_of, point_counts
from ridewise.operators.sketches import heavy_hitters
from ridewise.sources.tables import clean_trip_table


def distinct_estimate(col: str, lg_k: int = 14) -> Column:
    """HLL sketch estimate of distinct values: exact-size lists while small, then
    a 2^lg_k register sketch (relative standard error about 1.04 / 2^(lg_k/2))."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))).cast("long")


def approx_daily_distinct_cabs(trips: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC day: exact trips and sketch estimates of distinct cabs and drivers.

    Each group's state is a mergeable HLL sketch of at most a few KiB, so the
    cost does not grow with the number of distinct values.
    """
    return trips.groupBy(day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        distinct_estimate("medallion", lg_k).alias("est_cabs"),
        distinct_estimate("hack_license", lg_k).alias("est_drivers"))


def approx_heavy_pickup_cells(trips: DataFrame, support: float = 0.005) -> DataFrame:
    """Pickup cells holding at least `support` of all counted pickups, with estimated counts."""
    counted = trips.where(point_counts("pickup_longitude", "pickup_latitude"))
    # The sketch counts single values, so both cell indexes, at most 18,000 either way, share one number.
    packed = cell("pickup_longitude").cast("long") * 100_000 + cell("pickup_latitude") + 50_000
    lat = F.pmod("item", F.lit(100_000))
    return heavy_hitters(counted, packed, support).select(
        F.floor((F.col("item") - lat) / 100_000).cast("int").alias("cell_lon"),
        (lat - 50_000).cast("int").alias("cell_lat"), F.col("est_count").alias("est_pickups"))


def approx_daily_distinct_cabs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_distinct_cabs(clean_trip_table(spark, tables_dir))


def approx_heavy_pickup_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_pickup_cells(clean_trip_table(spark, tables_dir))
