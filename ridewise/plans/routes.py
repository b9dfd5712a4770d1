"""Sequences of pickup cells that many shifts have in common."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.columns import cell, point_counts
from ridewise.plans.drivers import trips_with_shift
from ridewise.sources.tables import clean_trip_table
from ridewise.sources.workspace import checkpoint_root

# Routes may have any length; Spark's miner wants a limit.
ANY_LENGTH = 2 ** 31 - 1


def shift_cells(trips: DataFrame) -> DataFrame:
    """Per shift the pickup cells of its trips in driving order, as texts such as -7399,4075.

    Trips whose pickup point doesn't count are skipped; a shift without any other has an empty list.
    """
    counted = point_counts("pickup_longitude", "pickup_latitude")
    stop = F.when(counted, F.struct("pickup_datetime", "dropoff_datetime", cell("pickup_longitude").alias("lon"),
                                    cell("pickup_latitude").alias("lat")))
    stops = F.sort_array(F.collect_list(stop))
    return (trips_with_shift(trips).groupBy("hack_license", "shift_start").agg(stops.alias("stops"))
            .select("hack_license", "shift_start",
                    F.transform("stops", lambda s: F.concat_ws(",", s["lon"], s["lat"])).alias("cells")))


def frequent_routes(trips: DataFrame, share: float = 0.005, least_shifts: int = 2) -> DataFrame:
    """Routes of two or more cells that at least `share` of all shifts pass in this order, with other cells between or not.

    Mined by PrefixSpan, which grows a route only in the shifts that contain it.
    """
    checkpoint_root(trips.sparkSession)
    shifts = shift_cells(trips).select(F.transform("cells", lambda c: F.array(c)).alias("sequence")).checkpoint()
    total = shifts.count()
    least = max(least_shifts, math.ceil(Decimal(str(share)) * total))
    # Half a shift less, so that rounding the share can't move the limit.
    miner = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(total, 1)), maxPatternLength=ANY_LENGTH)
    return (miner.findFrequentSequentialPatterns(shifts)
            .where((F.size("sequence") > 1) & (F.col("freq") >= least))
            .select(F.array_join(F.flatten("sequence"), ";").alias("route"), F.size("sequence").alias("cells"),
                    F.col("freq").alias("shifts")))


def frequent_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_routes(clean_trip_table(spark, tables_dir))
