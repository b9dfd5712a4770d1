"""Forecast of pickups per grid cell and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.columns import cell, point_counts
from ridewise.sources.tables import clean_trip_table

CELL = ["cell_lon", "cell_lat"]


def _hour_number(day: dt.date) -> int:
    """Hours from the epoch to the start of the UTC day."""
    return (day - dt.date(1970, 1, 1)).days * 24


def pickup_demand_forecast(trips: DataFrame, learn_from: dt.date = dt.date(2013, 1, 1),
                           forecast_from: dt.date = dt.date(2013, 11, 1),
                           forecast_to: dt.date = dt.date(2014, 1, 1)) -> DataFrame:
    """Per cell with earlier pickups and hour to come: actual and forecast pickups.

    The forecast is the cell's mean hourly pickups, times how busy the hour of
    the day is, times how busy the day of the week is, over all cells. Pickups
    from `forecast_from` on serve only as the actual numbers.
    """
    first, now, end = map(_hour_number, [learn_from, forecast_from, forecast_to])
    hours = (trips.where(point_counts("pickup_longitude", "pickup_latitude"))
             .groupBy(cell("pickup_longitude").alias("cell_lon"), cell("pickup_latitude").alias("cell_lat"),
                      F.floor(F.unix_seconds("pickup_datetime") / 3600).alias("hour"))
             .agg(F.count(F.lit(1)).alias("pickups")))
    learned = hours.where(F.col("hour").between(first, now - 1))
    means = learned.groupBy(*CELL).agg((F.sum("pickups") / (now - first)).alias("mean"))

    # How busy each hour of the day and each weekday is against the mean hour: 24 and 7 numbers.
    def busy(part: str, size: int) -> list[float]:
        of_part = {r[0]: r[1] for r in learned.groupBy(F.expr(part)).agg(F.sum("pickups")).collect()}
        total = sum(of_part.values()) or 1
        spans = [0] * size
        for hour in range(first, now):
            spans[hour % 24 if size == 24 else hour // 24 % 7] += 1
        return [of_part.get(i, 0) / total * (now - first) / max(spans[i], 1) for i in range(size)]

    by_hour, by_day = busy("hour % 24", 24), busy("floor(hour / 24) % 7", 7)
    level = (F.element_at(F.array(*map(F.lit, by_hour)), (F.col("hour") % 24 + 1).cast("int"))
             * F.element_at(F.array(*map(F.lit, by_day)), (F.floor(F.col("hour") / 24) % 7 + 1).cast("int")))
    coming = means.withColumn("hour", F.explode(F.sequence(F.lit(now).cast("long"), F.lit(end - 1).cast("long"))))
    return (coming.join(hours.where(F.col("hour").between(now, end - 1)), [*CELL, "hour"], "left")
            .select(*CELL, F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                    F.coalesce("pickups", F.lit(0)).alias("pickups"), (F.col("mean") * level).alias("forecast")))


def pickup_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_demand_forecast(clean_trip_table(spark, tables_dir))
