"""Pairs of trips that meet in time: drivers booked twice, and trips that could share a cab.

Both jobs join trips on keys that only trips close in time (and place) have in
common, so the number of pairs compared follows the number of close trips.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.columns import EARTH_RADIUS_MILES, great_circle_miles, point_counts
from ridewise.plans.cleaning import with_clean_tables
from ridewise.schemas import CLEAN_TRIP_COLUMNS
from ridewise.sources.tables import clean_trip_table
from ridewise.sources.workspace import new_work_dir

# Widths in seconds of the time slots that trips are joined on. A trip uses the
# narrowest that it fills at most `MAX_SLOTS` of, whatever its length.
SLOT_SECONDS = [2 * 3600, 2 * 3600 * 128, 2 * 3600 * 128 * 128]
MAX_SLOTS = 128


def driver_double_bookings(trips: DataFrame) -> DataFrame:
    """Pairs of trips of one driver in different cabs that overlap, with the shared whole seconds.

    Trips with the same driver, cab and times count once. The later trip of a
    pair starts within the earlier one, so the earlier one is listed under all
    its time slots and the later one under that of its pickup.
    """
    spans = (trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
             .select("hack_license", "medallion", "pickup_datetime", "dropoff_datetime").distinct())
    start, end = F.unix_seconds("pickup_datetime"), F.unix_seconds("dropoff_datetime")
    level = F.lit(len(SLOT_SECONDS) - 1)
    for i in reversed(range(len(SLOT_SECONDS) - 1)):
        level = F.when(end - start < SLOT_SECONDS[i] * (MAX_SLOTS - 1), i).otherwise(level)
    width = F.element_at(F.array(*map(F.lit, SLOT_SECONDS)), F.col("level") + 1)
    first = (spans.withColumn("level", level)
             .select("hack_license", "level", F.col("medallion").alias("first_medallion"),
                     F.col("pickup_datetime").alias("first_pickup"), F.col("dropoff_datetime").alias("first_dropoff"),
                     F.explode(F.sequence(F.floor(start / width), F.floor(end / width))).alias("slot")))
    second = (spans.select("hack_license", F.col("medallion").alias("second_medallion"),
                           F.col("pickup_datetime").alias("second_pickup"),
                           F.col("dropoff_datetime").alias("second_dropoff"),
                           F.posexplode(F.array(*[F.floor(start / s) for s in SLOT_SECONDS])).alias("level", "slot")))
    pairs = first.join(second, ["hack_license", "level", "slot"]).where(
        (F.col("first_medallion") != F.col("second_medallion"))
        & (F.col("second_pickup") < F.col("first_dropoff"))
        & (F.struct("first_pickup", "first_medallion") < F.struct("second_pickup", "second_medallion")))
    shared = F.unix_micros(F.least("first_dropoff", "second_dropoff")) - F.unix_micros("second_pickup")
    return pairs.select("hack_license", "first_medallion", "first_pickup", "first_dropoff", "second_medallion",
                        "second_pickup", "second_dropoff", F.floor(shared / 1_000_000).alias("overlap_secs"))


def _blocks(lon: str, lat: str, miles: float, reach: float = 0.0) -> Column:
    """The blocks of space, `miles` wide, that points within `reach` miles of the point can be in.

    Points are never farther apart in space than on the ground. The ground is a
    surface, so two of the three coordinates tell its points apart: all but the
    largest, along which the ground is flattest. Near the edge of the area where one
    is the largest, points within reach can be listed by another.
    """
    lo, la = F.radians(F.col(lon).cast("double")), F.radians(F.col(lat).cast("double"))
    place = [F.cos(la) * F.cos(lo) * EARTH_RADIUS_MILES, F.cos(la) * F.sin(lo) * EARTH_RADIUS_MILES,
             F.sin(la) * EARTH_RADIUS_MILES]
    blocks = []
    for axis in range(3):
        one, other = [place[i] for i in range(3) if i != axis]
        largest = F.abs(place[axis]) + 2 * reach >= F.greatest(F.abs(one), F.abs(other))
        blocks += [F.when(largest, F.struct(F.lit(axis).alias("axis"), F.floor((one + a) / miles).alias("one"),
                                            F.floor((other + b) / miles).alias("other")))
                   for a in {-reach, reach} for b in {-reach, reach}]
    found = F.array_distinct(F.array_compact(F.array(*blocks)))
    return found if reach else F.slice(found, 1, 1)  # also where two coordinates are equally large


def shareable_trips(trips: DataFrame, minutes: int = 10, miles: float = 0.5, seats: int = 6,
                    block_miles: float = 3.0) -> DataFrame:
    """Trips that match a trip of another cab in time, pickup and dropoff place, and seats, with their matches.

    Equal rows count once. A trip is kept under the block of space of its
    pickup, that of its dropoff and its time slot. It looks for later trips in
    every block and slot that one within the limits can be in.
    """
    spark = trips.sparkSession
    folder = new_work_dir(spark, "shareable-trips")
    # Written, so that the numbers stay the same when a lost task runs again.
    (trips.where(point_counts("pickup_longitude", "pickup_latitude")
                 & point_counts("dropoff_longitude", "dropoff_latitude"))
     .distinct().withColumn("trip", F.monotonically_increasing_id()).write.parquet(folder))
    numbered = spark.read.parquet(folder)
    # The cab is told by 128 bits of a hash, as its name is the longest part of a row that is listed many times.
    used = ["trip", "cab", "pickup_datetime", "passenger_count", "pickup_longitude", "pickup_latitude",
            "dropoff_longitude", "dropoff_latitude"]
    known = numbered.withColumn("cab", F.unhex(F.md5(F.col("medallion").cast("binary"))))
    at, slot = F.unix_micros("pickup_datetime"), 2 * minutes * 60_000_000

    def listed(reach: float, slots: Column) -> DataFrame:
        """The trips under each of their blocks and slots. Only a hash of these is kept, as every pair is checked."""
        found = known.select(*used, _blocks("pickup_longitude", "pickup_latitude", block_miles, reach).alias("from"),
                                _blocks("dropoff_longitude", "dropoff_latitude", block_miles, reach).alias("to"),
                                slots.alias("slots"))
        keys = F.flatten(F.transform("from", lambda a: F.flatten(F.transform("to", lambda b: F.transform(
            "slots", lambda s: F.xxhash64(a, b, s))))))
        return found.select(*used, F.explode(F.array_distinct(keys)).alias("place_and_time"))

    later = listed(0.0, F.array(F.floor(at / slot))).select(
        "place_and_time", *[F.col(c).alias(f"later_{c}") for c in used])
    reach = miles * 1.0001  # leaves room for rounding
    looking = listed(reach, F.array_distinct(F.array(F.floor(at / slot), F.floor((at + slot / 2) / slot))))
    # Latitudes alone rule out most candidates, at little cost.
    band = math.degrees(reach / EARTH_RADIUS_MILES)
    close = F.lit(True)
    for c in ["pickup_latitude", "dropoff_latitude"]:
        close &= F.abs(F.col(c).cast("double") - F.col(f"later_{c}").cast("double")) <= band
    near = (great_circle_miles("pickup_longitude", "pickup_latitude", "later_pickup_longitude", "later_pickup_latitude")
            <= miles)
    near &= great_circle_miles("dropoff_longitude", "dropoff_latitude", "later_dropoff_longitude",
                               "later_dropoff_latitude") <= miles
    apart = F.unix_micros("later_pickup_datetime") - at
    pairs = looking.join(later, "place_and_time").where(
        apart.between(0, slot / 2) & ((apart > 0) | (F.col("trip") < F.col("later_trip")))
        & (F.col("cab") != F.col("later_cab"))
        & (F.col("passenger_count") + F.col("later_passenger_count") <= seats) & close & near)
    matches = (pairs.select(F.explode(F.array("trip", "later_trip")).alias("trip"))
               .groupBy("trip").agg(F.count(F.lit(1)).alias("matches")))
    return numbered.join(matches, "trip").select(*CLEAN_TRIP_COLUMNS, "matches")


# Jobs over a folder of tables.

def driver_double_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_double_bookings(clean_trip_table(spark, tables_dir))


def shareable_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shareable_trips(clean_trip_table(spark, tables_dir))


# Reference SQL (DuckDB dialect over tables registered under their names).

DRIVER_DOUBLE_BOOKINGS_SQL = with_clean_tables("""
, t AS (SELECT DISTINCT hack_license, medallion, pickup_datetime AS p, dropoff_datetime AS d
        FROM clean_trips WHERE dropoff_datetime > pickup_datetime)
SELECT a.hack_license, a.medallion AS first_medallion, a.p AS first_pickup, a.d AS first_dropoff,
       b.medallion AS second_medallion, b.p AS second_pickup, b.d AS second_dropoff,
       CAST(floor((epoch_us(least(a.d, b.d)) - epoch_us(b.p)) / 1000000) AS BIGINT) AS overlap_secs
FROM t a JOIN t b ON a.hack_license = b.hack_license AND a.medallion <> b.medallion
WHERE b.p < a.d AND (a.p < b.p OR (a.p = b.p AND a.medallion < b.medallion))
""")

_MILES = """2 * 3958.8 * asin(least(1.0, sqrt(
  pow(sin(radians(b.{p}_latitude::DOUBLE - a.{p}_latitude::DOUBLE) / 2), 2)
  + cos(radians(a.{p}_latitude::DOUBLE)) * cos(radians(b.{p}_latitude::DOUBLE))
    * pow(sin(radians(b.{p}_longitude::DOUBLE - a.{p}_longitude::DOUBLE) / 2), 2))))"""
_POINT = """{p}_longitude <> 0 AND {p}_latitude <> 0 AND {p}_longitude BETWEEN -180 AND 180
  AND {p}_latitude BETWEEN -90 AND 90"""

SHAREABLE_TRIPS_SQL = with_clean_tables(f"""
, t AS (SELECT DISTINCT * FROM clean_trips WHERE {_POINT.format(p="pickup")} AND {_POINT.format(p="dropoff")})
, n AS (SELECT *, row_number() OVER () AS trip FROM t)
, m AS (SELECT a.trip, count(*) AS matches FROM n a JOIN n b
          ON b.pickup_datetime BETWEEN a.pickup_datetime - INTERVAL 10 MINUTE
                                   AND a.pickup_datetime + INTERVAL 10 MINUTE
        WHERE a.medallion <> b.medallion AND a.passenger_count + b.passenger_count <= 6
          AND {_MILES.format(p="pickup")} <= 0.5 AND {_MILES.format(p="dropoff")} <= 0.5
        GROUP BY a.trip)
SELECT n.* EXCLUDE (trip), m.matches FROM n JOIN m ON n.trip = m.trip
""")
