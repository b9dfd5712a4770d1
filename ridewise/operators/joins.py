"""Joins between trips and fares.

The trip-fare pairing is an equi-join on the full ride key. Hashing on all
three key columns spreads even a very busy cab over many partitions, so the
join is a plain sort-merge join; AQE may still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridewise.schemas import RIDE_KEY


def join_trips_fares(trips: DataFrame, fares: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Every pair of a trip and a fare with equal ride key; repeated keys multiply."""
    return trips.join(fares, on or RIDE_KEY, "inner")


def trips_without_fare(trips: DataFrame, fares: DataFrame, on: list[str] | None = None) -> DataFrame:
    keys = on or RIDE_KEY
    return trips.join(fares.select(*keys), keys, "left_anti").select(*trips.columns)


def fares_without_trip(fares: DataFrame, trips: DataFrame, on: list[str] | None = None) -> DataFrame:
    keys = on or RIDE_KEY
    return fares.join(trips.select(*keys), keys, "left_anti").select(*fares.columns)
