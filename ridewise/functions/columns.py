"""Column expressions shared by the jobs: flags, calendar parts, grid cells, distances.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Calendar parts are taken in UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def flag_binary(flag: str | Column = "store_and_fwd_flag") -> Column:
    """1 when the raw store-and-forward flag is exactly 'Y', else 0."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c == F.lit("Y"), 1).otherwise(0).cast("int")


def utc_wall_time(ts: str | Column) -> Column:
    """The instant shifted so that session-zone calendar functions read its UTC wall time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_utc_timestamp(c, F.current_timezone())


def month_of(ts: str = "pickup_datetime") -> Column:
    """Month 1-12 in UTC."""
    return F.month(utc_wall_time(ts)).cast("int")


def day_of(ts: str = "pickup_datetime") -> Column:
    """Calendar date in UTC."""
    return F.to_date(utc_wall_time(ts))


def hour_of(ts: str = "pickup_datetime") -> Column:
    """Hour 0-23 in UTC."""
    return F.hour(utc_wall_time(ts)).cast("int")


def iso_day_of_week(ts: str = "pickup_datetime") -> Column:
    """1 for Monday through 7 for Sunday, in UTC."""
    return ((F.dayofweek(utc_wall_time(ts)) + 5) % 7 + 1).cast("int")


def epoch_seconds(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def point_counts(lon: str, lat: str) -> Column:
    """A point is usable on the grid when both coordinates are finite, non-zero and in range."""
    lo, la = F.col(lon), F.col(lat)
    return (
        lo.isNotNull() & la.isNotNull()
        & ~F.isnan(lo) & ~F.isnan(la)
        & (lo != 0) & (la != 0)
        & (lo >= -180) & (lo <= 180)
        & (la >= -90) & (la <= 90)
    )


def cell(coordinate: str, cells_per_degree: int = 100) -> Column:
    """Index of the grid cell holding the exact 32-bit coordinate."""
    return F.floor(F.col(coordinate).cast("double") * cells_per_degree).cast("int")


def great_circle_miles(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Haversine distance between two points on a sphere of radius 3958.8 miles."""
    p1 = F.radians(F.col(lat1).cast("double"))
    p2 = F.radians(F.col(lat2).cast("double"))
    dp = p2 - p1
    dl = F.radians(F.col(lon2).cast("double")) - F.radians(F.col(lon1).cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
