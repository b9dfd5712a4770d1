"""Ride files arranged by place, so that a section of the map lies in few of them.

Pickup points are cut into strips of equal size by longitude, and each strip
into tiles by latitude. Every tile becomes a file. Parquet keeps the range of each
column per file, so Spark skips the files outside a section by their footers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.schemas import RIDE, conform
from ridewise.sources.files import write_parquet
from ridewise.sources.tables import table
from ridewise.sources.workspace import new_work_dir

# Fewest tiles of a table, whatever its size.
LEAST_TILES = 25

LON, LAT = "pickup_longitude", "pickup_latitude"


def _has_place() -> Column:
    return F.col(LON).isNotNull() & F.col(LAT).isNotNull() & ~F.isnan(LON) & ~F.isnan(LAT)


def _cuts(value: str, parts: int) -> Column:
    """The values that cut the rows into parts of about equal size."""
    return F.percentile_approx(value, [n / parts for n in range(1, parts)], 10_000)


def _part(value: str, cuts: Column, salt: Column) -> Column:
    """The number of the part that holds the value; rows with a value that fills several parts are dealt out to them."""
    below = F.size(F.filter(cuts, lambda c: c < F.col(value)))
    equal = F.size(F.filter(cuts, lambda c: c == F.col(value)))
    return (below + F.when(equal > 1, F.pmod(salt, equal + 1)).otherwise(0)).cast("int")


def with_tile(rides: DataFrame, tiles: int) -> DataFrame:
    """Add `tile`, a number below `tiles` rounded up to full strips; tiles hold about as many rows each.

    Rows without a place are spread over all tiles.
    """
    strips = math.isqrt(tiles - 1) + 1
    height = -(-tiles // strips)
    # Repeated rows come from many tasks, and so differ in their salt.
    salt = F.xxhash64(F.spark_partition_id(), *rides.columns)
    by_lon = F.lit(rides.where(_has_place()).agg(_cuts(LON, strips)).first()[0] or []).cast("array<float>")
    salted = rides.withColumn("salt", salt)
    placed = salted.withColumn("strip", F.when(_has_place(), _part(LON, by_lon, F.col("salt"))))
    by_lat = placed.where("strip IS NOT NULL").groupBy("strip").agg(_cuts(LAT, height).alias("cuts"))
    tile = F.col("strip") * height + _part(LAT, F.col("cuts"), F.shiftright("salt", 20))
    # There is one row per strip, so the cuts fit every task.
    return (placed.join(F.broadcast(by_lat), "strip", "left")
            .select(*rides.columns, F.coalesce(tile, F.pmod("salt", F.lit(strips * height))).cast("int").alias("tile")))


def write_rides_by_place(rides: DataFrame, path: str, rows_per_tile: int = 5_000_000) -> None:
    """Write the ride table with a file per tile, replacing an earlier copy.

    A table with fewer different pickup points than tiles gets a file per point.
    """
    tiles = max(LEAST_TILES, -(-rides.count() // rows_per_tile))
    points = rides.where(_has_place()).select(LON, LAT).distinct().limit(tiles).collect()
    if len(points) < tiles:
        number = F.coalesce(*[F.when((F.col(LON) == p[0]) & (F.col(LAT) == p[1]), n) for n, p in enumerate(points)],
                            F.lit(0))
        tiled, files = rides.withColumn("tile", number), max(1, len(points))
    else:
        tiled, files = with_tile(rides, tiles), (math.isqrt(tiles - 1) + 1) ** 2
    write_parquet(tiled.repartitionById(files, "tile").drop("tile"), path)


def rides_by_place_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rides by place and read them back with the name of each row's file."""
    path = new_work_dir(spark, "rides-by-place")
    write_rides_by_place(conform(table(spark, tables_dir, "rides"), RIDE), path)
    return spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file_name"))
